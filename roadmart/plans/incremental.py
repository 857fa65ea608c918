"""Crash staging that can be continued as more of the feed arrives.

Staged crashes depend on the whole feed in two ways: a record repeated later
is dropped against its first copy, and a crash without a ZIP takes the first
ZIP seen at its street and borough, which a later crash may supply.  Both
are kept as state in the warehouse store:

* ``crash_records``  - the distinct raw records seen so far (append-only);
* ``zip_first_seen`` - per (street, borough), the first non-null ZIP and its
  line_no (small: one row per street);
* ``staging_crashes`` - staged rows, carrying ``zip_given`` (the crash's own
  ZIP) so a later ZIP can still be filled in.

An increment only cleans its own new records; earlier rows change only where
the lookup gained an entry for their location.  Records carry a hash of their
fields: a new batch first picks the stored records sharing a hash with it
(a broadcast semi-join, so stored records are scanned but never shuffled)
and compares full rows only against those.

A continuously fed stager can keep staging as append-only parts with the
crash's own ZIP (``crash_rows``) and fill ZIPs when reading
(:func:`staged_from_parts`), so a batch never rewrites earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.dedup import dedup_records
from roadmart.operators.lookup import broadcast_if_small, fill_from_lookup, null_safe_condition
from roadmart.plans import staging
from roadmart.session import stored
from roadmart.sources.store import Transaction

ZIP_GIVEN = "zip_given"
RECORD_HASH = "_record_hash"


def with_record_hash(records: DataFrame) -> DataFrame:
    data_cols = [c for c in records.columns if c not in ("line_no", RECORD_HASH)]
    return records.withColumn(RECORD_HASH, F.xxhash64(*data_cols))


def drop_known_records(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rows of ``new`` (hashed) whose fields match no stored record, null
    equal to null."""
    if known is None:
        return new
    data_cols = [c for c in new.columns if c not in ("line_no", RECORD_HASH)]
    # Of a large batch, only hashes that stored records have too are sent to them.
    hashes = broadcast_if_small(stored(new.select(RECORD_HASH).join(known.select(RECORD_HASH), RECORD_HASH, "left_semi").distinct()))
    candidates = known.join(hashes, RECORD_HASH, "left_semi")
    r = candidates.select(*[F.col(c).alias(f"_r_{c}") for c in [RECORD_HASH, *data_cols]])
    cond = (new[RECORD_HASH] == r[f"_r_{RECORD_HASH}"]) & null_safe_condition(
        new, r, data_cols, [f"_r_{c}" for c in data_cols])
    return new.join(r, cond, "left_anti")


def first_seen_zips(rows: DataFrame) -> DataFrame:
    """(street, borough) -> first non-null ZIP and its line_no."""
    return (rows.where(F.col("zip_code").isNotNull())
                .groupBy(*staging.LOCATION_KEYS)
                .agg(F.min_by("zip_code", "line_no").alias("zip_code"), F.min("line_no").alias("line_no")))


def merge_first_seen(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    both = batch if known is None else known.unionByName(batch)
    return both.groupBy(*staging.LOCATION_KEYS).agg(F.min_by("zip_code", "line_no").alias("zip_code"),
                                                    F.min("line_no").alias("line_no"))


def staged_with_given(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged rows (ZIP filled from ``lookup``) keeping the crash's own ZIP."""
    given = rows.withColumn(ZIP_GIVEN, F.col("zip_code"))
    filled = fill_from_lookup(given, lookup.select(*staging.LOCATION_KEYS, "zip_code"),
                              staging.LOCATION_KEYS, "zip_code")
    return filled.select(*staging.CRASH_STAGING_COLUMNS, ZIP_GIVEN)


def initial_crash_state(tx: Transaction, collisions_raw: DataFrame, points: DataFrame, mapping_latest: DataFrame,
                        whole_word_directions: bool = False) -> DataFrame:
    """Write crash_records, zip_first_seen and staging_crashes from scratch."""
    records = tx.write("crash_records", with_record_hash(staging.crash_records(collisions_raw)))
    # Cleaning is the costly part; keep the rows for both the lookup and the fill.
    rows = stored(staging.clean_crashes(records.drop(RECORD_HASH), points, mapping_latest, whole_word_directions))
    lookup = tx.write("zip_first_seen", first_seen_zips(rows))
    return tx.write("staging_crashes", staged_with_given(rows, lookup))


def new_crash_records(tx: Transaction, new_raw: DataFrame) -> DataFrame:
    """Records of ``new_raw`` that aren't stored yet; they are now."""
    new = stored(drop_known_records(with_record_hash(dedup_records(new_raw, "line_no")), tx.read_or_none("crash_records")))
    tx.append("crash_records", new)
    return new.drop(RECORD_HASH)


def apply_crash_increment(tx: Transaction, new_raw: DataFrame, points: DataFrame, mapping_latest: DataFrame) -> DataFrame:
    """Add newly arrived raw crashes to the stored records, rows and ZIP lookup.

    Returns the cleaned new rows, with their ZIPs as given.
    """
    new_rows = stored(staging.clean_crashes(new_crash_records(tx, new_raw), points, mapping_latest))
    tx.write("zip_first_seen", merge_first_seen(tx.read_or_none("zip_first_seen"), first_seen_zips(new_rows)))
    tx.append("crash_rows", new_rows.withColumn(ZIP_GIVEN, F.col("zip_code")))
    return new_rows


def staged_from_parts(crash_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged crashes from append-only rows (own ZIP) and the ZIP lookup."""
    rows = crash_rows.withColumn("zip_code", F.col(ZIP_GIVEN)).select(*staging.CRASH_STAGING_COLUMNS)
    return staged_with_given(rows, lookup)
