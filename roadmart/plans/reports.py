"""Reports over the stored warehouse.

Every report aggregates first and joins the (already small) aggregates, so
the only fact-sized work is one scan and one partial aggregation.  A crash
"holds" a factor or vehicle type when any of its five slots names it, counted
once per crash: the slots are de-duplicated into an array and exploded, an
equi-join friendly form of an OR over five columns.  Months are unpadded text
but always sorted numerically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import rules
from roadmart.plans.facts import per_hundred

FACT_FACTORS = tuple(f"contributing_factor_{i}" for i in range(1, 6))
FACT_VEHICLES = tuple(f"vehicle_type_{i}" for i in range(1, 6))


def _month_num(c: str = "month") -> Column:
    return F.col(c).cast("int")


def rate_2dp(numerator: str, denominator: str | Column) -> Column:
    """100 * n / d rounded half up to two places, exact in decimals; null for d = 0."""
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    exact = F.col(numerator).cast("decimal(20,0)") * F.lit(100) / d.cast("decimal(20,0)")
    return F.when(d != 0, F.round(exact, 2).cast("decimal(5,2)"))


def with_month_year(fact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    return fact.join(monthyeardim.select("month_year_id", "month", "year"), "month_year_id", "inner")


# -- crash reports --------------------------------------------------------------
def crashes_by_month(crash_fact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    g = crash_fact.groupBy("month_year_id").agg(F.count(F.lit(1)).cast("long").alias("total_crashes"))
    return (with_month_year(g, monthyeardim)
            .select("month", "year", "total_crashes")
            .orderBy("year", _month_num()))


def _distinct_slots(df: DataFrame, slots: Sequence[str], name: str) -> DataFrame:
    return df.withColumn(name, F.explode(F.array_distinct(F.filter(F.array(*slots), lambda x: x.isNotNull()))))


def crashes_by_month_factor(crash_fact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    exploded = _distinct_slots(crash_fact.select("month_year_id", *FACT_FACTORS), FACT_FACTORS,
                               "contributing_factor")
    g = exploded.groupBy("month_year_id", "contributing_factor").agg(
        F.count(F.lit(1)).cast("long").alias("total_crashes"))
    return (with_month_year(g, monthyeardim)
            .select("contributing_factor", "month", "year", "total_crashes")
            .orderBy("year", _month_num(), "contributing_factor"))


def top_factor_per_month(by_month_factor: DataFrame, excluded=rules.FACTOR_REPORT_EXCLUDED) -> DataFrame:
    real = by_month_factor.where(~F.col("contributing_factor").isin(*excluded))
    w = Window.partitionBy("year", "month").orderBy(F.desc("total_crashes"), F.asc("contributing_factor"))
    return (real.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
                .select("contributing_factor", "month", "year", "total_crashes")
                .orderBy("year", _month_num()))


def crashes_by_factor(crash_fact: DataFrame) -> DataFrame:
    exploded = _distinct_slots(crash_fact.select(*FACT_FACTORS), FACT_FACTORS, "contributing_factor")
    return (exploded.groupBy("contributing_factor")
                    .agg(F.count(F.lit(1)).cast("long").alias("total_crashes"))
                    .orderBy(F.desc("total_crashes"), "contributing_factor"))


def factors_for_vehicle(crash_fact: DataFrame, vehicle: str = "SEDAN") -> DataFrame:
    holds = F.array_contains(F.array(*FACT_VEHICLES), F.lit(vehicle))
    return crashes_by_factor(crash_fact.where(F.coalesce(holds, F.lit(False))))


def vehicle_type_comparison(crash_fact: DataFrame) -> DataFrame:
    exploded = _distinct_slots(crash_fact.select(*FACT_VEHICLES, "total_injured", "total_killed"),
                               FACT_VEHICLES, "vehicle_type")
    g = exploded.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).cast("long").alias("crashes"),
        F.sum("total_injured").cast("long").alias("injured"),
        F.sum("total_killed").cast("long").alias("killed"))
    return (g.select("vehicle_type", "crashes", "injured", "killed",
                     per_hundred("injured", "crashes").alias("injury_rate"))
             .orderBy(F.desc("crashes"), "vehicle_type"))


def crash_trend_by_vehicle_month(crash_fact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    """Crashes and people injured per vehicle type and month; a type counts once per crash."""
    involved = _distinct_slots(crash_fact.select("month_year_id", *FACT_VEHICLES, "total_injured"), FACT_VEHICLES,
                               "vehicle_type")
    g = involved.groupBy("month_year_id", "vehicle_type").agg(
        F.count(F.lit(1)).cast("long").alias("crashes"), F.sum("total_injured").cast("long").alias("injured"))
    return (with_month_year(g, monthyeardim).select("vehicle_type", "year", "month", "crashes", "injured")
            .orderBy("vehicle_type", "year", _month_num()))


def crash_cube(crash_fact: DataFrame, monthyeardim: DataFrame, streetdim: DataFrame) -> DataFrame:
    """Crashes and casualties for every combination of year, borough, vehicle type and factor.

    Null stands for all values.  Crashes that involve the same types and factors
    are added up before they are spread over the combinations, and years and
    boroughs, which a crash has one of, are only then rolled up.
    """
    def involved(slots: Sequence[str]) -> Column:
        return F.array_sort(F.array_distinct(F.filter(F.array(*slots), lambda x: x.isNotNull())))

    def or_all(values: str) -> Column:
        return F.explode(F.concat(F.col(values), F.array(F.lit(None).cast("string"))))

    figures = [F.sum(c).cast("long").alias(c) for c in ("crashes", "injured", "killed")]
    alike = (crash_fact.groupBy("month_year_id", "street_dim_id", involved(FACT_VEHICLES).alias("vehicles"),
                                involved(FACT_FACTORS).alias("factors"))
             .agg(F.count(F.lit(1)).alias("crashes"), F.sum("total_injured").alias("injured"),
                  F.sum("total_killed").alias("killed")))
    placed = (with_month_year(alike, monthyeardim).join(streetdim.select("street_dim_id", "borough"), "street_dim_id")
              .groupBy("year", "borough", "vehicles", "factors").agg(*figures))
    detail = (placed.withColumn("vehicle_type", or_all("vehicles")).withColumn("contributing_factor", or_all("factors"))
              .groupBy("year", "borough", "vehicle_type", "contributing_factor").agg(*figures))
    year, borough = F.col("year").cast("int"), F.col("borough")
    any_year, any_borough = F.lit(None).cast("int"), F.lit(None).cast("string")
    combinations = F.array(*[F.struct(y.alias("year"), b.alias("borough"))
                             for y in (year, any_year) for b in (borough, any_borough)])
    return (detail.withColumn("_at", F.explode(combinations))
            .groupBy("_at.year", "_at.borough", "vehicle_type", "contributing_factor").agg(*figures))


def zip_conflicts(crashes: DataFrame, zip_col: str) -> DataFrame:
    """Per street and borough with several ZIPs: the crashes of each, and which was seen first."""
    place = ["street", "borough"]
    counts = crashes.where(F.col(zip_col).isNotNull()).groupBy(*place, F.col(zip_col).alias("zip_code")).agg(
        F.count(F.lit(1)).cast("long").alias("crashes"), F.min("line_no").alias("_first"))
    here = Window.partitionBy(*place)
    return (counts.withColumns({"_zips": F.count(F.lit(1)).over(here), "_least": F.min("_first").over(here)})
            .where("_zips > 1")
            .select(*place, "zip_code", "crashes", (F.col("_first") == F.col("_least")).alias("first_seen")))


def borough_collision_ranking(crash_borough_month: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    g = (with_month_year(crash_borough_month, monthyeardim)
         .groupBy("borough", "year")
         .agg(F.sum("total_crashes").cast("long").alias("total_crashes"),
              F.sum("total_injured").cast("long").alias("total_injured"),
              F.sum("total_killed").cast("long").alias("total_killed")))
    w = Window.partitionBy("year").orderBy(F.desc("total_crashes"), F.asc("borough"))
    return (g.select("year", "borough", "total_crashes", "total_injured", "total_killed",
                     per_hundred("total_injured", "total_crashes").alias("injury_rate"),
                     per_hundred("total_killed", "total_crashes").alias("killed_rate"),
                     F.row_number().over(w).cast("int").alias("rank"))
             .orderBy("year", "rank"))


# -- request reports ------------------------------------------------------------
APPROVAL_COLUMNS = ("borough", "year", "total_approved", "total_requests", "approval_rate_percentage")


def _approval_sums(requestfact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    return (with_month_year(requestfact, monthyeardim)
            .groupBy("borough", "year")
            .agg(F.sum("total_approved").cast("long").alias("total_approved"),
                 F.sum("total_requests").cast("long").alias("total_requests")))


def approval_by_borough_year(requestfact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    g = _approval_sums(requestfact, monthyeardim)
    return (g.select(*APPROVAL_COLUMNS[:4], rate_2dp("total_approved", "total_requests").alias(APPROVAL_COLUMNS[4]))
             .orderBy("borough", "year"))


def approval_rollup(requestfact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    f = with_month_year(requestfact, monthyeardim)
    g = f.rollup("borough", "year").agg(
        F.sum("total_approved").cast("long").alias("total_approved"),
        F.sum("total_requests").cast("long").alias("total_requests"),
        F.grouping("borough").alias("_gb"), F.grouping("year").alias("_gy"))
    out = g.select(
        F.when(F.col("_gb") == 1, F.lit("ALL")).otherwise(F.col("borough")).alias("borough"),
        F.when(F.col("_gy") == 1, F.lit(-1)).otherwise(F.col("year")).cast("int").alias("year"),
        "total_approved", "total_requests",
        rate_2dp("total_approved", "total_requests").alias("approval_rate_percentage"),
        "_gb", "_gy", F.col("borough").alias("_b"), F.col("year").alias("_y"))
    return out.orderBy("_gb", "_b", "_gy", "_y").drop("_gb", "_gy", "_b", "_y")


def top_boroughs_per_year(requestfact: DataFrame, monthyeardim: DataFrame, k: int = 3) -> DataFrame:
    g = _approval_sums(requestfact, monthyeardim)
    unrounded = F.when(F.col("total_requests") != 0,
                       F.col("total_approved").cast("double") * 100.0 / F.col("total_requests").cast("double"))
    w = Window.partitionBy("year").orderBy(unrounded.desc_nulls_first(), F.asc("borough"))
    ranked = g.select(*APPROVAL_COLUMNS[:4],
                      rate_2dp("total_approved", "total_requests").alias("approval_rate_percentage"),
                      F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).orderBy("year", "rank")


def approval_by_borough_month(requestfact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    g = (with_month_year(requestfact, monthyeardim)
         .groupBy("borough", "year", "month")
         .agg(F.sum("total_requests").cast("long").alias("total_requests"),
              F.sum("total_approved").cast("long").alias("total_approved"),
              F.sum("total_denied").cast("long").alias("total_denied")))
    return (g.select("borough", "month", "year", "total_requests", "total_approved", "total_denied",
                     per_hundred("total_approved", "total_requests").alias("approval_rate"))
             .orderBy("borough", "year", _month_num()))


def request_trends(borough_month_fact: DataFrame, monthyeardim: DataFrame) -> DataFrame:
    g = (with_month_year(borough_month_fact, monthyeardim)
         .groupBy("borough", "year", "month")
         .agg(F.sum("request_in_review").cast("long").alias("total_in_review"),
              F.sum("approved_requests").cast("long").alias("total_approved"),
              F.sum("denied_requests").cast("long").alias("total_denied")))
    return (g.select("month", "year", "borough", "total_in_review", "total_approved", "total_denied")
             .orderBy("borough", "year", _month_num()))


def requests_at_location(staged_requests: DataFrame, street: str | None, zip_code: str | None,
                         borough: str | None) -> DataFrame:
    if street is None or zip_code is None or borough is None:
        return staged_requests.where(F.lit(False))
    return staged_requests.where((F.col("street") == street) & (F.col("zip_code") == zip_code)
                                 & (F.col("borough") == borough))


def request_decision_time(staged_requests: DataFrame) -> DataFrame:
    r = staged_requests.where(F.col("borough").isNotNull() & F.col("request_date").isNotNull()
                              & F.col("closed_date").isNotNull()
                              & (F.col("closed_date") >= F.col("request_date")))
    r = r.withColumn("_days", F.datediff(F.to_date("closed_date"), F.to_date("request_date")))
    return r.groupBy("borough", F.year("request_date").cast("int").alias("year"), "status_category").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.avg("_days").cast("double").alias("mean_days"),
        F.percentile("_days", 0.5).cast("double").alias("median_days"),
        F.max("_days").cast("int").alias("max_days"))


# -- location reports (request and crash at the same place) ----------------------
SUMMARY_COLUMNS = ("year", "street", "zipcode", "borough", "approved_speed_reducers",
                   "denied_speed_reducers", "total_crashes")


def street_summary_by_year(rla: DataFrame, dated_crashes: DataFrame,
                           excluded_years: Sequence[int] = (2012,)) -> DataFrame:
    """Per location and year: approved and denied requests beside crashes.

    Computed from the resolved requests and the dated crashes directly; the
    final inner join keeps only location-years present on both sides, which
    is exactly what de-duplicating the request-crash pair table gives.
    """
    req = (rla.select("requestid", F.year("requestdate").cast("int").alias("year"), "street", "zipcode",
                      "borough", "approved_speed_reducers", "denied_speed_reducers").distinct()
              .groupBy("street", "zipcode", "borough", "year")
              .agg(F.sum("approved_speed_reducers").cast("long").alias("approved_speed_reducers"),
                   F.sum("denied_speed_reducers").cast("long").alias("denied_speed_reducers")))
    crashes = (dated_crashes.select(F.year("crash_datetime").cast("int").alias("year"), "street", "zipcode",
                                    "borough", F.col("collision_id").cast("string").alias("crash_id"))
               .distinct()
               .groupBy("street", "zipcode", "borough", "year")
               .agg(F.count("crash_id").cast("long").alias("total_crashes")))
    j = req.join(crashes, ["street", "zipcode", "borough", "year"], "inner")
    if excluded_years:
        j = j.where(~F.col("year").isin(*excluded_years))
    return j.select(*SUMMARY_COLUMNS)


def street_summary_from_pairs(pair_fact: DataFrame, streetdim: DataFrame,
                              excluded_years: Sequence[int] = (2012,)) -> DataFrame:
    """The same summary computed from the request-crash pair table."""
    loc = streetdim.select("streetid", F.col("streetname").alias("street"), "zipcode", "borough")
    p = pair_fact.join(loc, "streetid", "inner")
    req = (p.select("requestid", F.substring("requestdate_dimid", 5, 4).cast("int").alias("year"), "street",
                    "zipcode", "borough", "approved_speed_reducers", "denied_speed_reducers").distinct()
            .groupBy("street", "zipcode", "borough", "year")
            .agg(F.sum("approved_speed_reducers").cast("long").alias("approved_speed_reducers"),
                 F.sum("denied_speed_reducers").cast("long").alias("denied_speed_reducers")))
    crashes = (p.select(F.substring("crashdate_dimid", 5, 4).cast("int").alias("year"), "crash_id", "street",
                        "zipcode", "borough").distinct()
                .groupBy("street", "zipcode", "borough", "year")
                .agg(F.count("crash_id").cast("long").alias("total_crashes")))
    j = req.join(crashes, ["street", "zipcode", "borough", "year"], "inner")
    if excluded_years:
        j = j.where(~F.col("year").isin(*excluded_years))
    return j.select(*SUMMARY_COLUMNS)


def decided_approval_rate(summary: DataFrame) -> DataFrame:
    g = summary.groupBy("year", "borough").agg(
        F.sum("approved_speed_reducers").cast("long").alias("approved_count"),
        F.sum("denied_speed_reducers").cast("long").alias("denied_count"),
        F.sum("total_crashes").cast("long").alias("total_crashes"))
    decided = F.col("approved_count") + F.col("denied_count")
    return (g.select("year", "borough", "approved_count", "denied_count", "total_crashes",
                     rate_2dp("approved_count", decided).alias("approval_rate"))
             .orderBy("year", "borough"))


def crash_distribution(decided: DataFrame) -> DataFrame:
    return decided.agg(
        F.min("total_crashes").cast("long").alias("min_crashes"),
        F.max("total_crashes").cast("long").alias("max_crashes"),
        F.avg("total_crashes").cast("double").alias("avg_crashes"),
        F.percentile("total_crashes", 0.25).cast("double").alias("p25"),
        F.percentile("total_crashes", 0.5).cast("double").alias("median"),
        F.percentile("total_crashes", 0.75).cast("double").alias("p75"))


def crash_level(total: Column, low_below, medium_low_max, medium_high_max) -> Column:
    """Bin name for a crash total given the three edges."""
    return (F.when(total < low_below, F.lit("Low"))
             .when(total <= medium_low_max, F.lit("Medium-Low"))
             .when(total <= medium_high_max, F.lit("Medium-High"))
             .otherwise(F.lit("High")))


def _level_order(c: str = "crash_level") -> Column:
    return (F.when(F.col(c) == "Low", 0).when(F.col(c) == "Medium-Low", 1)
             .when(F.col(c) == "Medium-High", 2).otherwise(3))


def approval_by_crash_level(decided: DataFrame, edges: Sequence[int] = rules.CRASH_LEVEL_EDGES) -> DataFrame:
    a, b, c = edges
    binned = decided.withColumn("crash_level", crash_level(F.col("total_crashes"), a, b, c))
    return _bin_averages(binned)


def mean_2dp(c: Column) -> Column:
    """Mean of the non-null values of a decimal column, rounded half up to two
    places from the exact quotient; null when there are none."""
    n = F.count(c)
    return F.when(n > 0, F.round(F.sum(c) / n.cast("decimal(20,0)"), 2).cast("decimal(5,2)"))


def _bin_averages(binned: DataFrame) -> DataFrame:
    g = binned.groupBy("borough", "crash_level").agg(
        F.count(F.lit(1)).cast("long").alias("num_records"),
        mean_2dp(F.col("approval_rate")).alias("avg_approval_rate"))
    return g.orderBy("borough", _level_order()).select("borough", "crash_level", "num_records",
                                                       "avg_approval_rate")


def approval_crash_level_pivot(decided: DataFrame, edges: Sequence[int] = rules.CRASH_LEVEL_EDGES) -> DataFrame:
    a, b, c = edges
    lvl = crash_level(F.col("total_crashes"), a, b, c)

    def avg_in(level: str) -> Column:
        return mean_2dp(F.when(lvl == level, F.col("approval_rate")))

    return (decided.groupBy("borough").agg(
        avg_in("Low").alias("low_crash_approvalrate"),
        avg_in("Medium-Low").alias("mediumcrash_approvalrate"),
        avg_in("Medium-High").alias("mediumhighcrash_approvalrate"),
        avg_in("High").alias("highcrash_approvalrate")).orderBy("borough"))


def crash_level_from_quartiles(decided: DataFrame) -> DataFrame:
    """Bin by quartiles of the same totals, computed in the same job."""
    p25, median, p75 = decided.agg(F.percentile("total_crashes", [0.25, 0.5, 0.75])).first()[0] or (None,) * 3
    t = F.col("total_crashes")
    lvl = (F.when(t < F.lit(p25), F.lit("Low"))
            .when(t <= F.lit(median), F.lit("Medium-Low"))
            .when(t <= F.lit(p75), F.lit("Medium-High"))
            .otherwise(F.lit("High")))
    return _bin_averages(decided.withColumn("crash_level", lvl))
