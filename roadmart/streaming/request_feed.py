"""Request history as later extracts arrive (Structured Streaming).

An extract may arrive in several files and in any order: the history follows from
what was seen on which date.  So each micro-batch enters its own rows and never looks
at earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadmart.plans import request_history
from roadmart.sources.raw import REQUEST_DELTAS_SCHEMA, nullify_tokens
from roadmart.sources.store import SnapshotStore


def run_request_stream(spark: SparkSession, feed_dir: str, store: SnapshotStore, requests: DataFrame,
                       files_per_batch: int = 1000) -> DataFrame:
    """Load the history of the first full extract if the store has none, then enter
    every extract that came to ``feed_dir`` since; returns the published dimension."""
    request_history.request_history_load(store, requests, spark.createDataFrame([], REQUEST_DELTAS_SCHEMA))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        request_history.apply_request_extracts(store, nullify_tokens(batch))

    stream = (spark.readStream.schema(REQUEST_DELTAS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(feed_dir))
    query = (stream.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", f"{store.root}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    store.refresh()
    return store.read("requestdim")
