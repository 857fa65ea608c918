"""Fact tables built from staging and the stored dimensions.

The crash fact holds surrogate keys of streets, vehicle types and factors;
calendar ids and request ids are natural keys everywhere.  Lookups to
small dimensions become broadcast joins when Spark sees their stored size is
small; the street lookup and the request-crash pairing shuffle on the
location, where adaptive execution splits the hot location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions import categories, datetimes
from roadmart.operators.keys import assign_keys, with_names
from roadmart.operators.pairs import numbered_pairs, pair_blocks, unfold_pairs
from roadmart.plans.dimensions import FACTOR_SLOTS, VEHICLE_SLOTS

#: What the crash fact stores of the five vehicle types and factors: their members' surrogate keys.
VEHICLE_KEYS = {f"vehicle_type_{i}_id": f"vehicle_type_{i}" for i in range(1, 6)}
FACTOR_KEYS = {f"contributing_factor_{i}_id": f"contributing_factor_{i}" for i in range(1, 6)}

_MEASURES = {
    "total_injured": "number_of_persons_injured",
    "total_killed": "number_of_persons_killed",
    "pedestrians_injured": "number_of_pedestrians_injured",
    "pedestrians_killed": "number_of_pedestrians_killed",
    "cyclists_injured": "number_of_cyclist_injured",
    "cyclists_killed": "number_of_cyclist_killed",
    "motorists_injured": "number_of_motorist_injured",
    "motorists_killed": "number_of_motorist_killed",
}

#: The crash fact as stored, and with natural keys in place of surrogate ones.
CRASH_FACT_STORED = ("crash_fact_id", "street_dim_id", "date_dim_id", "time_dim_id", "month_year_id", *VEHICLE_KEYS,
                     *FACTOR_KEYS, *_MEASURES)
CRASH_FACT_COLUMNS = ("crash_fact_id", "streetid", "date_dim_id", "time_dim_id", "month_year_id",
                      *VEHICLE_KEYS.values(), *FACTOR_KEYS.values(), *_MEASURES)


def _filled_location(df: DataFrame) -> list:
    return [F.coalesce("street", F.lit("")).alias("_sn"),
            F.coalesce("borough", F.lit("")).alias("_sb"),
            F.coalesce("zip_code", F.lit("")).alias("_sz")]


def crash_fact(staged_crashes: DataFrame, streetdim: DataFrame, datedim: DataFrame, timedim: DataFrame,
               monthyeardim: DataFrame, vehicletypedim: DataFrame, factordim: DataFrame) -> DataFrame:
    """One row per dated staged crash whose 14 dimension lookups succeed.

    Streets, vehicle types and factors are held by their surrogate keys.  The
    crash's feed position, unique already, is the row's own key.
    """
    vehicles, factors = dict(zip(VEHICLE_SLOTS, VEHICLE_KEYS)), dict(zip(FACTOR_SLOTS, FACTOR_KEYS))
    c = staged_crashes.where(F.col("crash_datetime").isNotNull()).select(
        F.col("line_no").alias("crash_fact_id"), *_filled_location(staged_crashes),
        datetimes.date_dim_id(F.to_date("crash_datetime")).alias("date_dim_id"),
        datetimes.time_dim_id("crash_datetime").alias("time_dim_id"),
        datetimes.month_year_id("crash_datetime").alias("month_year_id"), *vehicles, *factors,
        *[F.col(src).alias(dst) for dst, src in _MEASURES.items()])
    s = streetdim.select(F.col("streetname").alias("_sn"), F.col("borough").alias("_sb"),
                         F.col("zipcode").alias("_sz"), "street_dim_id")
    c = c.join(s, ["_sn", "_sb", "_sz"])
    for dim, key in ((datedim, "date_dim_id"), (timedim, "time_dim_id"), (monthyeardim, "month_year_id")):
        c = c.join(dim.select(key), key, "left_semi")
    for slots, dim, key, name in ((vehicles, vehicletypedim, "vehicletype_dim_id", "vehiclename"),
                                  (factors, factordim, "contributing_factor_id", "contributing_factor")):
        for slot, slot_key in slots.items():
            c = c.join(dim.select(F.col(name).alias(slot), F.col(key).alias(slot_key)), slot)
    return c.select(*CRASH_FACT_STORED)


def with_vehicles(fact: DataFrame, vehicletypedim: DataFrame) -> DataFrame:
    """The stored crash fact with the names of the five vehicle types."""
    return with_names(fact, VEHICLE_KEYS, vehicletypedim, "vehicletype_dim_id", "vehiclename")


def with_factors(fact: DataFrame, factordim: DataFrame) -> DataFrame:
    """The stored crash fact with the names of the five contributing factors."""
    return with_names(fact, FACTOR_KEYS, factordim, "contributing_factor_id", "contributing_factor")


def crash_fact_with_natural_keys(fact: DataFrame, streetdim: DataFrame, vehicletypedim: DataFrame,
                                 factordim: DataFrame) -> DataFrame:
    """The stored crash fact as people read it."""
    named = with_factors(with_vehicles(fact, vehicletypedim), factordim)
    return named.join(streetdim.select("street_dim_id", "streetid"), "street_dim_id").select(*CRASH_FACT_COLUMNS)


REQUEST_FACT_COLUMNS = ("requestfactid", "requestid", "month_year_id", "borough", "total_approved",
                        "total_denied", "total_waiting", "total_requests")


def request_fact(staged_requests: DataFrame, boroughdim: DataFrame, monthyeardim: DataFrame,
                 current_requests: DataFrame, last_key: int = 0) -> DataFrame:
    """Approved, denied and in-review counts per request, borough and month added.

    Rows are numbered from ``last_key`` + 1.
    """
    r = staged_requests.where(F.col("date_added").isNotNull() & F.col("borough").isNotNull())
    g = (r.groupBy(F.col("request_id").alias("requestid"),
                   datetimes.month_year_id("date_added").alias("month_year_id"), "borough")
          .agg(F.count_if(categories.is_approved("status_category")).alias("total_approved"),
               F.count_if(categories.is_denied("status_category")).alias("total_denied"),
               F.count_if(categories.is_in_review("status_category")).alias("total_waiting")))
    g = g.withColumn("total_requests", F.col("total_approved") + F.col("total_denied") + F.col("total_waiting"))
    g = g.join(boroughdim.select("borough"), "borough", "left_semi")
    g = g.join(monthyeardim.select("month_year_id"), "month_year_id", "left_semi")
    g = g.join(current_requests.select("requestid"), "requestid", "left_semi")
    keyed = assign_keys(g, ["requestid", "month_year_id", "borough"], "requestfactid", last_key)
    return keyed.select(*REQUEST_FACT_COLUMNS)


RLA_COLUMNS = ("requestid", "requestdate", "requesttime", "streetid", "street", "zipcode", "borough",
               "approved_speed_reducers", "denied_speed_reducers")


def request_location_agg(staged_requests: DataFrame, streetdim: DataFrame,
                         current_requests: DataFrame) -> DataFrame:
    """Each current, dated request resolved to its street member (plain
    equality: a null part never matches) with approved and denied flags."""
    return located_requests(staged_requests, streetdim, current_requests).select(*RLA_COLUMNS)


def located_requests(staged_requests: DataFrame, streetdim: DataFrame, current_requests: DataFrame) -> DataFrame:
    """``request_location_agg`` with the requests' feed positions."""
    r = (staged_requests.where(F.col("date_added").isNotNull())
         .join(current_requests.select(F.col("requestid").alias("request_id")), "request_id", "left_semi"))
    s = streetdim.select(F.col("streetname").alias("street"), "borough", F.col("zipcode").alias("zip_code"),
                         "streetid")
    j = r.join(s, ["street", "borough", "zip_code"], "inner")
    return j.select(
        "line_no", F.col("request_id").alias("requestid"),
        F.to_date("date_added").alias("requestdate"),
        datetimes.time_text("date_added").alias("requesttime"),
        "streetid", "street", F.col("zip_code").alias("zipcode"), "borough",
        F.when(categories.is_approved("status_category"), 1).otherwise(0).cast("long").alias("approved_speed_reducers"),
        F.when(categories.is_denied("status_category"), 1).otherwise(0).cast("long").alias("denied_speed_reducers"),
    )


PAIR_FACT_COLUMNS = ("street_request_crash_fact_id", "requestid", "requestdate_dimid", "requesttime_dimid",
                     "streetid", "crashdate_dimid", "crashtime_dimid", "crash_id",
                     "approved_speed_reducers", "denied_speed_reducers")


def dated_crash_locations(staged_crashes: DataFrame) -> DataFrame:
    """Dated staged crashes with their location filled ('' for null)."""
    return staged_crashes.where(F.col("crash_datetime").isNotNull()).select(
        "line_no", "collision_id", "crash_datetime",
        F.coalesce("street", F.lit("")).alias("street"),
        F.coalesce("borough", F.lit("")).alias("borough"),
        F.coalesce("zip_code", F.lit("")).alias("zipcode"))


#: A request's side of its pairs, and a crash's.
PAIR_REQUEST_COLUMNS = ("request_line", "requestid", "street", "borough", "zipcode", "streetid", "requestdate_dimid",
                        "requesttime_dimid", "approved_speed_reducers", "denied_speed_reducers")
PLACE = ("street", "borough", "zipcode")


def pair_requests(located: DataFrame) -> DataFrame:
    """What the pairs of each request say about it, from ``located_requests``."""
    return located.withColumns({
        "request_line": F.col("line_no"), "requestdate_dimid": datetimes.date_dim_id("requestdate"),
        "requesttime_dimid": F.concat(F.lit("TIME"), F.regexp_replace("requesttime", ":", ""))}).select(*PAIR_REQUEST_COLUMNS)


def pair_crashes(staged_crashes: DataFrame) -> DataFrame:
    """What the pairs of each dated crash say about it."""
    return dated_crash_locations(staged_crashes).select(
        F.col("line_no").alias("crash_line"), *PLACE,
        datetimes.date_dim_id(F.to_date("crash_datetime")).alias("crashdate_dimid"),
        datetimes.time_dim_id("crash_datetime").alias("crashtime_dimid"),
        F.col("collision_id").cast("string").alias("crash_id"))


def street_request_crash_blocks(requests: DataFrame, crashes: DataFrame, keys: tuple[str, ...] = PLACE) -> DataFrame:
    """Every one of ``pair_requests`` with every one of ``pair_crashes`` at its place, in the blocks they are stored in.

    ``request_line`` and ``crash_line`` say which rows a pair comes from.
    """
    return pair_blocks(requests, crashes, keys, "request_line", "crash_line", "street_request_crash_fact_id").drop(*keys)


def street_request_crash_fact(requests: DataFrame, crashes: DataFrame, keys: tuple[str, ...] = PLACE) -> DataFrame:
    """The pairs of ``street_request_crash_blocks``, one row each."""
    return unfold_pairs(street_request_crash_blocks(requests, crashes, keys)).select(
        *PAIR_FACT_COLUMNS, "request_line", "crash_line")


CRASH_BOROUGH_MONTH_COLUMNS = ("borough", "month_year_id", "total_crashes", "total_injured", "total_killed",
                               "injury_rate_percentage", "killed_rate_percentage")


def per_hundred(numerator: str, denominator: str) -> Column:
    """100 * numerator / denominator as a double; null for a zero denominator."""
    return F.when(F.col(denominator) != 0,
                  F.col(numerator).cast("double") * 100.0 / F.col(denominator).cast("double"))


def crash_borough_month(staged_crashes: DataFrame, boroughdim: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths per borough and month, with rates per 100 crashes."""
    c = (staged_crashes.where(F.col("crash_datetime").isNotNull())
         .join(boroughdim.select("borough"), "borough", "left_semi"))
    g = c.groupBy("borough", datetimes.month_year_id("crash_datetime").alias("month_year_id")).agg(
        F.count("collision_id").cast("long").alias("total_crashes"),
        F.sum("number_of_persons_injured").cast("long").alias("total_injured"),
        F.sum("number_of_persons_killed").cast("long").alias("total_killed"))
    return g.select("borough", "month_year_id", "total_crashes", "total_injured", "total_killed",
                    per_hundred("total_injured", "total_crashes").alias("injury_rate_percentage"),
                    per_hundred("total_killed", "total_crashes").alias("killed_rate_percentage"))


def merge_borough_month(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Add per-(borough, month) sums of a batch to the running sums."""
    keys = ["borough", "month_year_id"]
    sums = ["total_crashes", "total_injured", "total_killed"]
    if old is None:
        merged = new.select(*keys, *sums)
    else:
        o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in sums])
        n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in sums])
        j = o.join(n, keys, "full_outer")

        def add(c):
            a, b = F.col(f"_o_{c}"), F.col(f"_n_{c}")
            return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
                F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast("long").alias(c)

        merged = j.select(*keys, *[add(c) for c in sums])
    return merged.select(*keys, *sums,
                         per_hundred("total_injured", "total_crashes").alias("injury_rate_percentage"),
                         per_hundred("total_killed", "total_crashes").alias("killed_rate_percentage"))


REQUEST_BOROUGH_MONTH_COLUMNS = ("borough", "month_year_id", "request_in_review", "approved_requests",
                                 "denied_requests")


def request_borough_month(staged_requests: DataFrame, boroughdim: DataFrame,
                          current_requests: DataFrame) -> DataFrame:
    """Current requests in review, approved and denied per borough and month added."""
    r = (staged_requests.where(F.col("date_added").isNotNull())
         .join(boroughdim.select("borough"), "borough", "left_semi")
         .join(current_requests.select(F.col("requestid").alias("request_id")), "request_id", "left_semi"))
    return r.groupBy("borough", datetimes.month_year_id("date_added").alias("month_year_id")).agg(
        F.count_if(categories.is_in_review("status_category")).cast("long").alias("request_in_review"),
        F.count_if(categories.is_approved("status_category")).cast("long").alias("approved_requests"),
        F.count_if(categories.is_denied("status_category")).cast("long").alias("denied_requests"))


BOROUGH_MONTH_FACT_COLUMNS = ("crash_fact_id", *CRASH_BOROUGH_MONTH_COLUMNS, "request_in_review",
                              "approved_requests", "denied_requests")


def borough_month_fact(crash_side: DataFrame, request_side: DataFrame) -> DataFrame:
    """Borough-months present on both sides, with crash and request measures."""
    j = crash_side.join(request_side, ["borough", "month_year_id"], "inner")
    keyed = assign_keys(j, ["borough", "month_year_id"], "crash_fact_id")
    return keyed.select(*BOROUGH_MONTH_FACT_COLUMNS)
