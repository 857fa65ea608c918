"""Dimension members derived from the staging tables.

Calendar members are the distinct instants the data mentions (not a dense
calendar).  Vehicle and factor members are the distinct values over all five
slots.  Street members are request locations with their traffic-direction
history plus crash-only locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions import datetimes, rules
from roadmart.operators.dedup import dedup_records
from roadmart.plans.staging import REQUEST_DATE_COLUMNS

VEHICLE_SLOTS = tuple(f"vehicle_{i}" for i in range(1, 6))
FACTOR_SLOTS = tuple(f"factor_{i}" for i in range(1, 6))
STREET_KEY = ("streetname", "borough", "zipcode")
STREET_COLUMNS = ("streetid", "streetname", "borough", "zipcode",
                  "traffic_direction_previous", "traffic_direction_current")


def observed_timestamps(staged_crashes: DataFrame, staged_requests: DataFrame) -> DataFrame:
    """Distinct instants, truncated to whole seconds, named by crashes and requests."""
    crash = staged_crashes.select(F.col("crash_datetime").alias("observed"))
    req = staged_requests.select(F.explode(F.array(*REQUEST_DATE_COLUMNS)).alias("observed"))
    both = crash.unionByName(req).where(F.col("observed").isNotNull())
    return both.select(F.date_trunc("second", "observed").cast("timestamp_ntz").alias("observed")).distinct()


def dim_date(observed: DataFrame) -> DataFrame:
    """One member per date that occurs in ``observed``."""
    d = observed.select(F.to_date("observed").alias("date")).distinct()
    return d.select(
        datetimes.date_dim_id("date").alias("date_dim_id"),
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        "date",
    )


def dim_time(observed: DataFrame) -> DataFrame:
    """One member per second of the day that occurs in ``observed``."""
    t = observed.select(F.hour("observed").alias("hour"), F.minute("observed").alias("minute"),
                        F.second("observed").cast("int").alias("second")).distinct()
    two = [F.lpad(F.col(c).cast("string"), 2, "0") for c in ("hour", "minute", "second")]
    return t.select(
        F.concat(F.lit("TIME"), *two).alias("time_dim_id"),
        F.col("hour").cast("int"), F.col("minute").cast("int"), F.col("second").cast("int"),
        F.concat_ws(":", *two).alias("time"),
    )


def dim_month_year(datedim: DataFrame) -> DataFrame:
    """One member per (year, month) of the stored date dimension."""
    ym = datedim.select("year", "month").distinct()
    return ym.select(
        F.concat(F.col("month").cast("string"), F.lit("_"), F.col("year").cast("string")).alias("month_year_id"),
        F.col("month").cast("string").alias("month"),
        F.col("year").cast("int").alias("year"),
    )


def dim_borough(spark: SparkSession) -> DataFrame:
    """The five boroughs."""
    return spark.createDataFrame([(b,) for b in rules.BOROUGHS], "borough string")


def _slot_values(staged_crashes: DataFrame, slots, name: str) -> DataFrame:
    return (staged_crashes.select(F.explode(F.array(*slots)).alias(name))
                          .distinct())


def vehicle_type_members(staged_crashes: DataFrame) -> DataFrame:
    """Distinct recoded vehicle names over the five slots (null -> 'No_Vehicle')."""
    v = _slot_values(staged_crashes, VEHICLE_SLOTS, "vehiclename")
    return v.select(F.coalesce("vehiclename", F.lit(rules.UNMAPPED_TARGET_LABEL)).alias("vehiclename")).distinct()


def factor_members(staged_crashes: DataFrame) -> DataFrame:
    """Distinct cleaned factors over the five slots."""
    return _slot_values(staged_crashes, FACTOR_SLOTS, "contributing_factor").where(
        F.col("contributing_factor").isNotNull())


def complete_request_locations(staged_requests: DataFrame) -> DataFrame:
    """Staged requests with street, borough, ZIP, direction and request date all present."""
    cols = ["street", "borough", "zip_code", "traffic_direction_desc", "request_date"]
    return staged_requests.select("line_no", *cols).dropna(subset=cols)


def street_direction_history(staged_requests: DataFrame) -> DataFrame:
    """Per location: earliest direction (previous, '' when equal to current)
    and latest direction (current) by request date, ties by feed order."""
    complete = dedup_records(complete_request_locations(staged_requests), "line_no")
    by_order_first = F.struct("request_date", "line_no")
    by_order_last = F.struct("request_date", "line_no")
    agg = complete.groupBy("street", "borough", "zip_code").agg(
        F.min_by("traffic_direction_desc", by_order_first).alias("_first"),
        F.max_by("traffic_direction_desc", by_order_last).alias("traffic_direction_current"),
    )
    return agg.select(
        "street", "borough", "zip_code",
        F.when(F.col("_first") == F.col("traffic_direction_current"), F.lit(""))
         .otherwise(F.col("_first")).alias("traffic_direction_previous"),
        "traffic_direction_current",
    )


def street_id(street, borough, zipcode) -> F.Column:
    return F.concat(F.lit("STREETID_"), F.replace(street, F.lit(" "), F.lit("_")), F.lit("_"),
                    F.replace(borough, F.lit(" "), F.lit("_")), F.lit("_"), zipcode)


def dim_street(history: DataFrame, staged_crashes: DataFrame) -> DataFrame:
    """Street members: every history location plus crash-only locations.

    Nulls become '' before members are compared, so null and '' twins merge;
    a history row wins over a crash-only row with the same key.
    """
    hist = history.select(
        F.coalesce("street", F.lit("")).alias("streetname"),
        F.coalesce("borough", F.lit("")).alias("borough"),
        F.coalesce("zip_code", F.lit("")).alias("zipcode"),
        F.coalesce("traffic_direction_previous", F.lit("")).alias("traffic_direction_previous"),
        F.coalesce("traffic_direction_current", F.lit("")).alias("traffic_direction_current"),
        F.lit(0).alias("_priority"),
    )
    crash = staged_crashes.select(
        F.coalesce("street", F.lit("")).alias("streetname"),
        F.coalesce("borough", F.lit("")).alias("borough"),
        F.coalesce("zip_code", F.lit("")).alias("zipcode"),
        F.lit("").alias("traffic_direction_previous"),
        F.lit("").alias("traffic_direction_current"),
        F.lit(1).alias("_priority"),
    ).distinct()
    members = hist.unionByName(crash).groupBy(*STREET_KEY).agg(
        F.min_by(F.struct("traffic_direction_previous", "traffic_direction_current"), "_priority").alias("_d"))
    return members.select(
        street_id(F.col("streetname"), F.col("borough"), F.col("zipcode")).alias("streetid"),
        *STREET_KEY,
        F.col("_d.traffic_direction_previous").alias("traffic_direction_previous"),
        F.col("_d.traffic_direction_current").alias("traffic_direction_current"),
    )
