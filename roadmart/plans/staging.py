"""Staging: raw crash and request extracts into clean, deduplicated tables.

Crashes: deduplicate whole records (first copy in feed order), clean the
street (normalize, correct spelling, then take the request street found at
exactly the same point), normalize the borough, clean the five factor slots,
recode the five vehicle slots, combine date and time, and fill missing ZIPs
from the first ZIP seen at the same street and borough.

Requests: drop administrative columns, keep the first row per project and
segment, add the request id and status category, clean street and borough,
parse the four dates and borrow a ZIP from staged crashes.

Everything is column expressions, hash aggregations and equi-joins; no row
ever passes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions import categories, datetimes, rules, streets
from roadmart.operators.dedup import dedup_records, keep_first
from roadmart.operators.lookup import (attach_lookup, fill_from_lookup, first_value_lookup,
                                       latest_first_appearance, override_by_match)
from roadmart.sources.raw import ADMIN_COLUMNS, CASUALTY_COLUMNS, FACTOR_COLUMNS, VEHICLE_COLUMNS, read_raw

CRASH_STAGING_COLUMNS = (
    "line_no", "collision_id", "crash_datetime", "borough", "zip_code", "latitude", "longitude",
    "street", *CASUALTY_COLUMNS,
    *[f"factor_{i}" for i in range(1, 6)], *[f"vehicle_{i}" for i in range(1, 6)],
)

REQUEST_STAGING_COLUMNS = (
    "line_no", "request_id", "project_code", "segment_id", "project_status", "status_category",
    "street", "borough", "zip_code", "from_street", "to_street", "from_latitude", "from_longitude",
    "to_latitude", "to_longitude", "traffic_direction_desc", "date_added", "request_date",
    "installation_date", "closed_date",
)

REQUEST_DATE_COLUMNS = ("date_added", "request_date", "installation_date", "closed_date")
LOCATION_KEYS = ("street", "borough")


@dataclass
class RawInputs:
    collisions: DataFrame
    requests: DataFrame
    vehicle_mapping: DataFrame


def read_inputs(spark: SparkSession, source_dir: str) -> RawInputs:
    return RawInputs(
        collisions=read_raw(spark, source_dir, "collisions"),
        requests=read_raw(spark, source_dir, "reducer_requests"),
        vehicle_mapping=read_raw(spark, source_dir, "vehicle_mapping"),
    )


# -- lookups -----------------------------------------------------------------
def vehicle_mapping_latest(mapping: DataFrame) -> DataFrame:
    """One row per non-null vehicle_type; the last line wins."""
    return (mapping.where(F.col("vehicle_type").isNotNull())
                   .groupBy("vehicle_type")
                   .agg(F.max_by("convert_to", "line_no").alias("convert_to")))


#: Largest vehicle mapping, in rows, that is looked up inside the row instead of joined.
MAPPING_LIMIT = 500


def recode_vehicles(df: DataFrame, mapping_latest: DataFrame,
                    slots=VEHICLE_COLUMNS, out=tuple(f"vehicle_{i}" for i in range(1, 6))) -> DataFrame:
    """Recode vehicle slots: null -> 'UNKNOWN'; an exact mapping hit -> its
    target, or 'No_Vehicle' for a null target; anything else unchanged."""
    m = mapping_latest.select("vehicle_type", F.coalesce("convert_to", F.lit(rules.UNMAPPED_TARGET_LABEL)).alias("convert_to"))
    targets = {r.vehicle_type: r.convert_to for r in m.limit(MAPPING_LIMIT + 1).collect()}
    if 0 < len(targets) <= MAPPING_LIMIT:
        found = {slot: F.try_element_at(streets.literal_map(targets), F.col(slot)) for slot in slots}
    else:
        found = {slot: F.col(f"_to_{slot}") for slot in slots}
        for slot in slots:
            df = df.join(m.select(F.col("vehicle_type").alias(slot), F.col("convert_to").alias(f"_to_{slot}")), slot, "left")
    return df.withColumns({name: F.when(F.col(slot).isNull(), F.lit(rules.EMPTY_VEHICLE_LABEL)).otherwise(
        F.coalesce(found[slot], slot)) for slot, name in zip(slots, out)}).drop(*[f"_to_{slot}" for slot in slots])


def clean_factors(df: DataFrame, slots=FACTOR_COLUMNS,
                  out=tuple(f"factor_{i}" for i in range(1, 6))) -> DataFrame:
    """Clean the factor slots, all in one step of their own.

    Spark compiles neighbouring steps into one function, and Java only interprets
    very long ones.  This step parts what comes before it from what comes after.
    """
    cleaned = df.withColumn("_factors", F.transform(F.array(*slots), categories.clean_factor))
    return cleaned.withColumns({name: F.col("_factors")[i] for i, name in enumerate(out)}).drop("_factors")


# -- requests ------------------------------------------------------------------
def drop_admin_columns(requests: DataFrame) -> DataFrame:
    """Drop the sixteen administrative columns; fail if any is missing."""
    missing = [c for c in ADMIN_COLUMNS if c not in requests.columns]
    if missing:
        raise ValueError(f"request extract lacks administrative columns: {missing}")
    return requests.drop(*ADMIN_COLUMNS)


def first_request_per_segment(requests: DataFrame) -> DataFrame:
    """First row in feed order per (project_code, segment_id), nulls equal."""
    return keep_first(requests, ["project_code", "segment_id"], "line_no")


def prepare_requests(requests_raw: DataFrame, spelling: bool = False,
                     whole_word_directions: bool = False) -> DataFrame:
    """Requests cleaned up to, but not including, the borrowed ZIP."""
    kept = streets.with_clean_street(first_request_per_segment(drop_admin_columns(requests_raw)),
                                     "on_street", "street", spelling, whole_word_directions)
    return kept.select(
        "line_no",
        categories.request_id("project_code", "segment_id").alias("request_id"),
        "project_code", "segment_id", "project_status",
        categories.status_category("project_status").alias("status_category"),
        "street",
        streets.normalize_borough("borough").alias("borough"),
        "from_street", "to_street", "from_latitude", "from_longitude", "to_latitude", "to_longitude",
        "traffic_direction_desc",
        *[datetimes.parse_timestamp(c).alias(c) for c in REQUEST_DATE_COLUMNS],
    )


def request_points(prepared_requests: DataFrame) -> DataFrame:
    """Per request point (from_latitude, to_longitude): the street whose
    first appearance is latest.  Null or NaN coordinates never form a point."""
    pts = prepared_requests.where(
        F.col("from_latitude").isNotNull() & F.col("to_longitude").isNotNull()
        & ~F.isnan("from_latitude") & ~F.isnan("to_longitude"))
    return latest_first_appearance(pts, ["from_latitude", "to_longitude"], "street", "line_no")


# -- crashes -------------------------------------------------------------------
def crash_records(collisions_raw: DataFrame) -> DataFrame:
    """Distinct crash records, each with the smallest line_no of its copies."""
    return dedup_records(collisions_raw, "line_no")


def clean_crashes(records: DataFrame, points: DataFrame, mapping_latest: DataFrame,
                  whole_word_directions: bool = False) -> DataFrame:
    """Crash rows cleaned up to, but not including, ZIP imputation."""
    df = streets.with_clean_street(records, "on_street_name", "street", spelling=True,
                                   whole_word_directions=whole_word_directions)
    df = clean_factors(df)
    df = df.withColumns({
        "borough": streets.normalize_borough("borough"),
        "crash_datetime": datetimes.crash_timestamp("crash_date", "crash_time"),
    })
    df = override_by_match(df, points, ["latitude", "longitude"], ["from_latitude", "to_longitude"], "street")
    df = recode_vehicles(df, mapping_latest)
    return df.select(*CRASH_STAGING_COLUMNS)


def zip_lookup(crash_rows: DataFrame) -> DataFrame:
    """(street, borough) -> first non-null crash ZIP in feed order."""
    return first_value_lookup(crash_rows, LOCATION_KEYS, "zip_code", "line_no")


def stage_crashes(crash_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    return fill_from_lookup(crash_rows, lookup, LOCATION_KEYS, "zip_code").select(*CRASH_STAGING_COLUMNS)


def stage_requests(prepared: DataFrame, lookup: DataFrame) -> DataFrame:
    return attach_lookup(prepared, lookup, LOCATION_KEYS, "zip_code", "zip_code").select(
        *REQUEST_STAGING_COLUMNS)


@dataclass
class Staged:
    crashes: DataFrame
    requests: DataFrame
    crash_rows: DataFrame
    prepared_requests: DataFrame
    lookup: DataFrame


def build_staging(collisions_raw: DataFrame, requests_raw: DataFrame, mapping_raw: DataFrame) -> Staged:
    """Lazy plans for both staging tables from raw (null-token-free) inputs."""
    prepared = prepare_requests(requests_raw)
    points = request_points(prepared)
    rows = clean_crashes(crash_records(collisions_raw), points, vehicle_mapping_latest(mapping_raw))
    lookup = zip_lookup(rows)
    return Staged(crashes=stage_crashes(rows, lookup), requests=stage_requests(prepared, lookup),
                  crash_rows=rows, prepared_requests=prepared, lookup=lookup)


def stage_request_extract(requests_raw: DataFrame, staged_crashes: DataFrame) -> DataFrame:
    """Stage a request extract, borrowing ZIPs from already staged crashes.

    Staged crashes carry imputed ZIPs, but an imputed ZIP always equals its
    group's first-seen ZIP, so the lookup is the same as over raw ZIPs.
    """
    return stage_requests(prepare_requests(requests_raw), zip_lookup(staged_crashes))
