"""Crash staging as the crash feed arrives (Structured Streaming).

The feed is a folder of Parquet files read with ``readStream``; each
micro-batch is applied by :class:`CrashStager` inside ``foreachBatch``:

1. collapse repeats within the batch to their first copy and drop records
   already stored (a repeat arriving later is dropped against its first copy);
2. clean the new records (street, borough, factors, vehicles, timestamp)
   against the static request points and vehicle mapping;
3. append the new records and cleaned rows (each with its own ZIP) to
   append-only tables;
4. merge the batch's ZIP candidates into the first-seen ZIP lookup, which
   may give earlier crashes a ZIP they lacked;
5. publish the new parts, the lookup and the borough-month counts, together
   with the batch id, in one manifest.

Readers get the staging table from one published version: cleaned rows with
missing ZIPs filled from the lookup of the same version
(:func:`staged_crashes`).  A batch therefore costs its own rows plus the
lookup, never a rewrite of earlier rows.

Progress lives in the streaming checkpoint and in the store: a replayed
batch (at-least-once delivery after a restart) finds its id already
published and changes nothing, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.plans import facts, staging
from roadmart.plans.incremental import apply_crash_increment, staged_from_parts
from roadmart.sources.raw import COLLISIONS_SCHEMA, nullify_tokens
from roadmart.sources.store import SnapshotStore

BATCH_NOTE = "crash_rows"


class CrashStager:
    """Applies crash feed batches to a snapshot store."""

    def __init__(self, store: SnapshotStore, prepared_requests: DataFrame, mapping_latest: DataFrame,
                 boroughdim: DataFrame):
        self.store = store
        self.points = staging.request_points(prepared_requests)
        self.mapping_latest = mapping_latest
        self.boroughdim = boroughdim

    def last_batch(self) -> int:
        note = self.store.note(BATCH_NOTE)
        return int(note) if note is not None else -1

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.refresh()
        if batch_id <= self.last_batch():
            return
        tx = self.store.transaction()
        new_rows = apply_crash_increment(tx, nullify_tokens(batch), self.points, self.mapping_latest)
        batch_counts = facts.crash_borough_month(new_rows, self.boroughdim)
        tx.write("crash_borough_month", facts.merge_borough_month(tx.read_or_none("crash_borough_month"), batch_counts))
        tx.set_note(BATCH_NOTE, str(batch_id))
        tx.commit()


def staged_crashes(store: SnapshotStore) -> DataFrame:
    """The staging table as of the store's published version."""
    return staged_from_parts(store.read("crash_rows"), store.read("zip_first_seen"))


def run_crash_stream(spark: SparkSession, feed_dir: str, store: SnapshotStore, prepared_requests: DataFrame,
                     mapping_latest: DataFrame, boroughdim: DataFrame, files_per_batch: int = 1) -> SnapshotStore:
    """Stage every file now in ``feed_dir`` and stop; rerunning continues
    from the checkpoint with files that arrived since."""
    stager = CrashStager(store, prepared_requests, mapping_latest, boroughdim)
    stream = (spark.readStream.schema(COLLISIONS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(feed_dir))
    query = (stream.writeStream
             .foreachBatch(stager.apply)
             .option("checkpointLocation", f"{store.root}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    store.refresh()
    return store
