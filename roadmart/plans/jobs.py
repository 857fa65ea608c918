"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw extracts as Parquet tables (``collisions``,
``reducer_requests``, ``request_deltas``, ``vehicle_mapping``).  Jobs that
read the stored warehouse resolve it through :func:`warehouse_store`: the
full load is run once per state of the input files and code version into a snapshot
store under ``spark.checkpoint.dir`` and reused by later jobs, as reports in a
warehouse read published tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions import categories, datetimes, streets
from roadmart.operators import quality
from roadmart.operators.dedup import dedup_records
from roadmart.operators.keys import assign_keys
from roadmart.operators.lookup import fill_from_lookup
from roadmart.plans import dimensions as dims
from roadmart.plans import facts, refresh, reports, request_history, request_reports, staging, warehouse
from roadmart.plans.incremental import ZIP_GIVEN
from roadmart.session import checkpoint_root, stored
from roadmart.sources.raw import read_raw
from roadmart.sources.store import SnapshotStore

SPOT_LOCATION = {"street": "OCEAN PARKWAY", "zip_code": "11230", "borough": "BROOKLYN"}
MERGE_EXTRACT = dt.date(2024, 2, 1)


def _code_version() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for dirpath, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(dirpath, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


_CODE_VERSION = _code_version()


WAREHOUSE_INPUTS = ("collisions", "reducer_requests", "vehicle_mapping")


def input_state(spark: SparkSession, source_dir: str, tables=WAREHOUSE_INPUTS) -> str:
    """Changes whenever a file of these tables is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load([f"{source_dir}/{t}.parquet" for t in tables]).select(
        "path", "length", "modificationTime")
    return "|".join(map(str, files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))


def store_root(spark: SparkSession, source_dir: str, purpose: str = "warehouse", tables=WAREHOUSE_INPUTS) -> str:
    state = f"{os.path.abspath(source_dir)}|{input_state(spark, source_dir, tables)}|{_CODE_VERSION}"
    return f"{checkpoint_root(spark)}/roadmart/{purpose}-{hashlib.sha1(state.encode()).hexdigest()[:16]}"


def warehouse_store(spark: SparkSession, source_dir: str) -> SnapshotStore:
    """The published warehouse for ``source_dir``, loaded on first use."""
    store = SnapshotStore(spark, store_root(spark, source_dir))
    if not all(store.exists(t) for t in warehouse.WAREHOUSE_TABLES):
        warehouse.full_load_from(spark, store, source_dir)
    return store


def _raw(spark, source_dir, table):
    return read_raw(spark, source_dir, table)


# -- ingest and cleaning ------------------------------------------------------------
def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw crashes with declared types and null tokens as nulls."""
    return _raw(spark, source_dir, "collisions")


def vehicle_mapping_latest(spark, source_dir):
    """Vehicle recode lookup; the last line wins for a repeated type."""
    return staging.vehicle_mapping_latest(_raw(spark, source_dir, "vehicle_mapping"))


def drop_admin_columns(spark, source_dir):
    """Requests without the sixteen administrative columns."""
    return staging.drop_admin_columns(_raw(spark, source_dir, "reducer_requests"))


def dedup_crash_rows(spark, source_dir):
    """Crash records, repeats collapsed to their first copy in feed order."""
    return dedup_records(_raw(spark, source_dir, "collisions"))


def first_request_per_segment(spark, source_dir):
    """First request row per project and segment."""
    return staging.first_request_per_segment(_raw(spark, source_dir, "reducer_requests")).select(
        "line_no", "project_code", "segment_id", "project_status")


def _distinct_raw_streets(spark, source_dir) -> DataFrame:
    c = _raw(spark, source_dir, "collisions").select(F.col("on_street_name").alias("raw_street"))
    r = _raw(spark, source_dir, "reducer_requests").select(F.col("on_street").alias("raw_street"))
    return c.unionByName(r).distinct()


def street_clean(spark, source_dir):
    """Each distinct raw street value of both extracts and its cleaned form."""
    return streets.with_clean_street(_distinct_raw_streets(spark, source_dir), "raw_street", "street").select(
        "raw_street", "street")


def street_spelling(spark, source_dir):
    """Each distinct cleaned crash street and its spelling-corrected form."""
    c = _raw(spark, source_dir, "collisions").select("on_street_name").distinct()
    cleaned = streets.with_clean_street(c, "on_street_name", "street").select("street").distinct()
    return cleaned.select("street", streets.correct_street_spelling("street").alias("corrected"))


def blank_numeric_street(spark, source_dir):
    """Each distinct raw crash street and its value with all-digit text blanked."""
    c = _raw(spark, source_dir, "collisions").select(F.col("on_street_name").alias("raw_street")).distinct()
    return c.select("raw_street", streets.blank_numeric_street("raw_street").alias("blanked"))


def borough_normalize(spark, source_dir):
    """Each distinct raw borough of both extracts and its normalized form."""
    c = _raw(spark, source_dir, "collisions").select(F.col("borough").alias("raw_borough"))
    r = _raw(spark, source_dir, "reducer_requests").select(F.col("borough").alias("raw_borough"))
    return c.unionByName(r).distinct().select("raw_borough",
                                              streets.normalize_borough("raw_borough").alias("borough"))


def vehicle_recode(spark, source_dir):
    """Recoded vehicle slots of every crash record."""
    recs = dedup_records(_raw(spark, source_dir, "collisions"))
    latest = staging.vehicle_mapping_latest(_raw(spark, source_dir, "vehicle_mapping"))
    return staging.recode_vehicles(recs, latest).select("line_no", *[f"vehicle_{i}" for i in range(1, 6)])


def factor_clean(spark, source_dir):
    """Cleaned contributing-factor slots of every crash record."""
    recs = dedup_records(_raw(spark, source_dir, "collisions"))
    return staging.clean_factors(recs).select("line_no", *[f"factor_{i}" for i in range(1, 6)])


def request_id(spark, source_dir):
    """Natural request id of every request row."""
    r = _raw(spark, source_dir, "reducer_requests")
    return r.select("line_no", categories.request_id("project_code", "segment_id").alias("request_id"))


def status_category(spark, source_dir):
    """Outcome category of each distinct workflow status."""
    r = _raw(spark, source_dir, "reducer_requests").select("project_status").distinct()
    return r.select("project_status", categories.status_category("project_status").alias("status_category"))


def request_timestamps(spark, source_dir):
    """The four request dates parsed into timestamps."""
    r = _raw(spark, source_dir, "reducer_requests")
    return r.select("line_no", *[datetimes.parse_timestamp(c).alias(c) for c in staging.REQUEST_DATE_COLUMNS])


def crash_timestamp(spark, source_dir):
    """Crash date and time combined into one timestamp."""
    c = _raw(spark, source_dir, "collisions")
    return c.select("line_no", datetimes.crash_timestamp("crash_date", "crash_time").alias("crash_datetime"))


def _built(spark, source_dir) -> staging.Staged:
    return staging.build_staging(_raw(spark, source_dir, "collisions"), _raw(spark, source_dir, "reducer_requests"),
                                 _raw(spark, source_dir, "vehicle_mapping"))


def street_from_coordinates(spark, source_dir):
    """Crash streets after taking the request street at the same point."""
    return _built(spark, source_dir).crash_rows.select("line_no", "street")


def request_zip_lookup(spark, source_dir):
    """The ZIP each request borrows from crashes at its street and borough."""
    return _built(spark, source_dir).requests.select("line_no", "zip_code")


def crash_zip_impute(spark, source_dir):
    """Crash ZIPs with missing values filled from the first ZIP seen nearby."""
    # Kept, as both the first ZIPs and the crashes that take them come from these rows.
    rows = stored(_built(spark, source_dir).crash_rows.select("line_no", *staging.LOCATION_KEYS, "zip_code"))
    return fill_from_lookup(rows, staging.zip_lookup(rows), staging.LOCATION_KEYS, "zip_code").select("line_no", "zip_code")


# -- staging and dimensions from the stored warehouse -------------------------------
def _stored(spark, source_dir, name):
    return warehouse_store(spark, source_dir).read(name)


def crash_staging_load(spark, source_dir):
    """The staged crash table."""
    return _stored(spark, source_dir, "staging_crashes").select(*staging.CRASH_STAGING_COLUMNS)


def request_staging_load(spark, source_dir):
    """The staged request table."""
    return _stored(spark, source_dir, "staging_requests")


def complete_request_locations(spark, source_dir):
    """Staged requests with complete location, direction and request date."""
    return dims.complete_request_locations(_stored(spark, source_dir, "staging_requests"))


def datetime_parts(spark, source_dir):
    """Year to second of every staged crash's timestamp."""
    sc = _stored(spark, source_dir, "staging_crashes").select("line_no", "crash_datetime")
    return datetimes.with_datetime_parts(sc, "crash_datetime").drop("crash_datetime")


def _observed(spark, source_dir):
    s = warehouse_store(spark, source_dir)
    return dims.observed_timestamps(s.read("staging_crashes"), s.read("staging_requests"))


def observed_timestamps(spark, source_dir):
    """Distinct instants named by staged crashes and requests."""
    return _observed(spark, source_dir)


def dim_date(spark, source_dir):
    """Date dimension members."""
    return dims.dim_date(_observed(spark, source_dir))


def dim_time(spark, source_dir):
    """Time-of-day dimension members."""
    return dims.dim_time(_observed(spark, source_dir))


def dim_month_year(spark, source_dir):
    """Month dimension members from the date dimension."""
    return dims.dim_month_year(dims.dim_date(_observed(spark, source_dir)))


def dim_vehicle_type(spark, source_dir):
    """Vehicle-type members with surrogate keys."""
    m = dims.vehicle_type_members(_stored(spark, source_dir, "staging_crashes"))
    return assign_keys(m, ["vehiclename"], "vehicletype_dim_id").select("vehicletype_dim_id", "vehiclename")


def dim_factor(spark, source_dir):
    """Contributing-factor members with surrogate keys."""
    m = dims.factor_members(_stored(spark, source_dir, "staging_crashes"))
    return assign_keys(m, ["contributing_factor"], "contributing_factor_id").select(
        "contributing_factor_id", "contributing_factor")


def street_direction_history(spark, source_dir):
    """Earliest and latest traffic direction per request location."""
    return dims.street_direction_history(_stored(spark, source_dir, "staging_requests"))


def _dim_street(store: SnapshotStore) -> DataFrame:
    return dims.dim_street(dims.street_direction_history(store.read("staging_requests")),
                           store.read("staging_crashes"))


def dim_street(spark, source_dir):
    """Street members with readable ids and direction history."""
    return _dim_street(warehouse_store(spark, source_dir))


def calendar_dimension_load(spark, source_dir):
    """Members of the three stored calendar dimensions."""
    s = warehouse_store(spark, source_dir)
    return (s.read("datedim").select(F.lit("datedim").alias("dimension"), F.col("date_dim_id").alias("member_key"))
            .unionByName(s.read("timedim").select(F.lit("timedim").alias("dimension"),
                                                  F.col("time_dim_id").alias("member_key")))
            .unionByName(s.read("monthyeardim").select(F.lit("monthyeardim").alias("dimension"),
                                                       F.col("month_year_id").alias("member_key"))))


def street_dimension_load(spark, source_dir):
    """The stored street dimension."""
    return _stored(spark, source_dir, "streetdim").select("street_dim_id", *dims.STREET_COLUMNS)


def small_dimension_load(spark, source_dir):
    """Members of the stored borough, vehicle-type and factor dimensions."""
    s = warehouse_store(spark, source_dir)
    return (s.read("boroughdim").select(F.lit("boroughdim").alias("dimension"), F.col("borough").alias("member"),
                                         F.col("borough_dim_id").alias("member_id"))
            .unionByName(s.read("vehicletypedim").select(F.lit("vehicletypedim").alias("dimension"),
                                                         F.col("vehiclename").alias("member"),
                                                         F.col("vehicletype_dim_id").alias("member_id")))
            .unionByName(s.read("contributingfactor_dim").select(
                F.lit("contributingfactor_dim").alias("dimension"), F.col("contributing_factor").alias("member"),
                F.col("contributing_factor_id").alias("member_id"))))


def request_scd2_initial(spark, source_dir):
    """The request history dimension after its first load."""
    return _stored(spark, source_dir, "requestdim")


def _staged_extract(spark, source_dir, store, extract_date):
    deltas = _raw(spark, source_dir, "request_deltas")
    extract = deltas.where(F.col("extract_date") == F.lit(extract_date)).drop("extract_date")
    return staging.stage_request_extract(extract, store.read("staging_crashes"))


def request_scd2_merge(spark, source_dir):
    """The request history after applying the 2024-02-01 extract."""
    s = warehouse_store(spark, source_dir)
    return warehouse.merge_request_extract(s.read("requestdim"), _staged_extract(spark, source_dir, s, MERGE_EXTRACT),
                                           MERGE_EXTRACT)


def _merged_streets(spark, source_dir):
    s = warehouse_store(spark, source_dir)
    extract = _staged_extract(spark, source_dir, s, MERGE_EXTRACT)
    incoming = dims.dim_street(dims.street_direction_history(extract), s.read("staging_crashes"))
    return s.read("streetdim"), warehouse.merge_streets(s.read("streetdim"), incoming)


def street_scd3_merge(spark, source_dir):
    """The street dimension after merging members rebuilt with a later extract."""
    _, merged = _merged_streets(spark, source_dir)
    return merged.select(*dims.STREET_COLUMNS)


def surrogate_keys(spark, source_dir):
    """Street keys across the initial load and a later merge."""
    stored, merged = _merged_streets(spark, source_dir)
    start = stored.agg(F.max("street_dim_id")).first()[0] or 0
    return merged.select(*dims.STREET_KEY, "street_dim_id",
                         F.when(F.col("street_dim_id") <= F.lit(start), F.lit("initial"))
                          .otherwise(F.lit("merge")).alias("loaded_in"))


def request_history_load(spark, source_dir):
    """The request history after the initial extract and every later one."""
    hist = SnapshotStore(spark, store_root(spark, source_dir, "request-history", ("reducer_requests", "request_deltas")))
    return request_history.request_history_load(
        hist, staging.prepare_requests(_raw(spark, source_dir, "reducer_requests")), _raw(spark, source_dir, "request_deltas"))


def refreshed_store(spark, source_dir) -> SnapshotStore:
    """A warehouse of its own that every later request extract went through."""
    store = SnapshotStore(spark, store_root(spark, source_dir, "refreshed", (*WAREHOUSE_INPUTS, "request_deltas")))
    if not store.exists("requestfact"):
        warehouse.full_load_from(spark, store, source_dir)
    refresh.refresh_requests(store, _raw(spark, source_dir, "request_deltas"))
    return store


def warehouse_request_refresh(spark, source_dir):
    """The request fact after every later extract went through the warehouse."""
    return refreshed_store(spark, source_dir).read("requestfact").select(*facts.REQUEST_FACT_COLUMNS)


def request_status_transitions(spark, source_dir):
    """Moves between outcome categories from one request version to the next."""
    from roadmart.plans.history_reports import status_transitions
    return status_transitions(request_history_load(spark, source_dir))


def request_outcomes_as_of(spark, source_dir, dates=None):
    """Each borough's request outcomes as they stood on earlier dates: by default those of all extracts."""
    from roadmart.plans.history_reports import outcomes_as_of
    store = refreshed_store(spark, source_dir)
    dates = dates or [request_history.INITIAL_AS_OF, *request_history.extract_dates(_raw(spark, source_dir, "request_deltas"))]
    return outcomes_as_of(store.read("requestdim"), store.read("staging_requests"), dates)


# -- facts -----------------------------------------------------------------------------
def warehouse_full_load(spark, source_dir):
    """Row counts of every stored warehouse table after the full load."""
    return warehouse.table_counts(spark, warehouse_store(spark, source_dir))


def crash_fact_load(spark, source_dir):
    """The crash fact with natural keys."""
    return crash_fact_as_read(warehouse_store(spark, source_dir))


def crash_fact_as_read(store: SnapshotStore) -> DataFrame:
    """The stored crash fact with natural keys in place of surrogate ones."""
    return facts.crash_fact_with_natural_keys(*map(store.read, ("crash_fact", "streetdim", "vehicletypedim",
                                                                "contributingfactor_dim")))


def request_fact_load(spark, source_dir):
    """The request fact."""
    return _stored(spark, source_dir, "requestfact").select(*facts.REQUEST_FACT_COLUMNS)


def street_request_crash_fact_load(spark, source_dir):
    """The request-crash pair fact."""
    return _stored(spark, source_dir, "street_request_crash_fact").select(*facts.PAIR_FACT_COLUMNS)


def borough_month_fact_load(spark, source_dir):
    """The borough-month fact."""
    return _stored(spark, source_dir, "crash_request_borough_month_fact").select(*facts.BOROUGH_MONTH_FACT_COLUMNS)


def _rla(store: SnapshotStore) -> DataFrame:
    return facts.request_location_agg(store.read("staging_requests"), store.read("streetdim"),
                                      request_history.current_requests(store.read("requestdim")))


def request_location_agg(spark, source_dir):
    """Current requests resolved to street members, with approved and denied flags."""
    return _rla(warehouse_store(spark, source_dir))


def crash_borough_month(spark, source_dir):
    """Crash volume and casualty rates per borough and month."""
    s = warehouse_store(spark, source_dir)
    return facts.crash_borough_month(s.read("staging_crashes"), s.read("boroughdim"))


def request_borough_month(spark, source_dir):
    """Current request outcomes per borough and month added."""
    s = warehouse_store(spark, source_dir)
    return facts.request_borough_month(s.read("staging_requests"), s.read("boroughdim"),
                                       request_history.current_requests(s.read("requestdim")))


# -- quality -----------------------------------------------------------------------------
RAW_TABLES = ("collisions", "reducer_requests", "request_deltas", "vehicle_mapping")


def duplicate_count(spark, source_dir):
    """Surplus identical rows in each raw table, ignoring feed order."""
    return quality.duplicate_report({t: _raw(spark, source_dir, t) for t in RAW_TABLES})


def column_coverage(spark, source_dir):
    """Non-null count and share of every raw column."""
    return quality.column_coverage({t: _raw(spark, source_dir, t) for t in RAW_TABLES})


def row_reconciliation(spark, source_dir):
    """Rows lost or multiplied between staging and each fact."""
    return warehouse.reconciliation(warehouse_store(spark, source_dir))


def key_integrity(spark, source_dir):
    """Duplicate or null keys and orphan references in the stored warehouse."""
    from roadmart.plans.audits import warehouse_key_problems
    return warehouse_key_problems(spark, warehouse_store(spark, source_dir))


def load_quality_report(spark, source_dir):
    """Duplicate and ZIP-coverage figures of the load."""
    from roadmart.plans.audits import load_quality
    s = warehouse_store(spark, source_dir)
    return load_quality(_raw(spark, source_dir, "collisions"), _raw(spark, source_dir, "reducer_requests"),
                        s.read("staging_crashes"), s.read("staging_requests"))


# -- reports -----------------------------------------------------------------------------
def _fact_and_months(spark, source_dir, fact):
    s = warehouse_store(spark, source_dir)
    return s.read(fact), s.read("monthyeardim")


def crashes_by_month(spark, source_dir):
    """Crashes per month of each year."""
    return reports.crashes_by_month(*_fact_and_months(spark, source_dir, "crash_fact"))


def _factors(spark, source_dir) -> DataFrame:
    s = warehouse_store(spark, source_dir)
    return facts.with_factors(s.read("crash_fact"), s.read("contributingfactor_dim"))


def _vehicles(spark, source_dir) -> DataFrame:
    s = warehouse_store(spark, source_dir)
    return facts.with_vehicles(s.read("crash_fact"), s.read("vehicletypedim"))


def _vehicles_and_factors(spark, source_dir) -> DataFrame:
    return facts.with_factors(_vehicles(spark, source_dir), _stored(spark, source_dir, "contributingfactor_dim"))


def crashes_by_month_factor(spark, source_dir):
    """Crashes per month and contributing factor."""
    return reports.crashes_by_month_factor(_factors(spark, source_dir), _stored(spark, source_dir, "monthyeardim"))


def top_factor_per_month(spark, source_dir):
    """The leading real contributing factor of each month."""
    return reports.top_factor_per_month(crashes_by_month_factor(spark, source_dir))


def crashes_by_factor(spark, source_dir):
    """Contributing factors ranked by crashes naming them."""
    return reports.crashes_by_factor(_factors(spark, source_dir))


def factors_for_vehicle(spark, source_dir, vehicle: str = "SEDAN"):
    """Contributing factors among crashes involving one vehicle type."""
    return reports.factors_for_vehicle(_vehicles_and_factors(spark, source_dir), vehicle)


def vehicle_type_comparison(spark, source_dir):
    """Crash counts and casualties by vehicle type involved."""
    return reports.vehicle_type_comparison(_vehicles(spark, source_dir))


def crash_trend_by_vehicle_month(spark, source_dir):
    """Crashes and injuries per vehicle type and month."""
    return reports.crash_trend_by_vehicle_month(_vehicles(spark, source_dir), _stored(spark, source_dir, "monthyeardim"))


def crash_dashboard_cube(spark, source_dir):
    """Crashes and casualties by year, borough, vehicle type and factor, totals included."""
    return reports.crash_cube(_vehicles_and_factors(spark, source_dir), _stored(spark, source_dir, "monthyeardim"),
                              _stored(spark, source_dir, "streetdim"))


def request_zip_conflicts(spark, source_dir):
    """Streets whose crashes carry several ZIPs, with the crashes per ZIP."""
    return reports.zip_conflicts(_stored(spark, source_dir, "staging_crashes"), ZIP_GIVEN)


def location_crash_before_request(spark, source_dir):
    """Crashes at each request's location in the year before and after it."""
    s = warehouse_store(spark, source_dir)
    return request_reports.crashes_around_requests(_rla(s), s.read("staging_crashes"))


def speed_reducer_effect(spark, source_dir, radius: float = 50.0):
    """Crashes near each installed speed reducer in the year before and after it."""
    s = warehouse_store(spark, source_dir)
    return request_reports.speed_reducer_effect(s.read("staging_requests"), s.read("staging_crashes"), radius)


def request_backlog_by_month(spark, source_dir):
    """Requests received, resolved and still open per borough and month."""
    return request_reports.backlog_by_month(_stored(spark, source_dir, "staging_requests"))


def corrected_street_load(spark, source_dir):
    """Staged streets of both feeds in a warehouse loaded with corrected street names."""
    store = SnapshotStore(spark, store_root(spark, source_dir, "corrected-streets"))
    if not all(store.exists(t) for t in warehouse.WAREHOUSE_TABLES):
        warehouse.full_load_from(spark, store, source_dir, corrected_streets=True)
    crashes, requests = (store.read(t).select(F.lit(feed).alias("feed"), "line_no", "street", "borough", "zip_code")
                         for feed, t in (("crash", "staging_crashes"), ("request", "staging_requests")))
    return crashes.unionByName(requests)


def borough_collision_ranking(spark, source_dir):
    """Boroughs ranked by crashes each year."""
    s = warehouse_store(spark, source_dir)
    cbm = facts.crash_borough_month(s.read("staging_crashes"), s.read("boroughdim"))
    return reports.borough_collision_ranking(cbm, s.read("monthyeardim"))


def approval_by_borough_year(spark, source_dir):
    """Approval rate per borough and year."""
    return reports.approval_by_borough_year(*_fact_and_months(spark, source_dir, "requestfact"))


def approval_rollup(spark, source_dir):
    """Approval rates with borough subtotals and a grand total."""
    return reports.approval_rollup(*_fact_and_months(spark, source_dir, "requestfact"))


def top3_boroughs_per_year(spark, source_dir):
    """The three boroughs with the highest approval rate each year."""
    return reports.top_boroughs_per_year(*_fact_and_months(spark, source_dir, "requestfact"), k=3)


def top_borough_per_year(spark, source_dir):
    """The borough with the highest approval rate each year."""
    return reports.top_boroughs_per_year(*_fact_and_months(spark, source_dir, "requestfact"), k=1)


def approval_by_borough_month(spark, source_dir):
    """Monthly request volume and approval rate per borough."""
    return reports.approval_by_borough_month(*_fact_and_months(spark, source_dir, "requestfact"))


def request_trends(spark, source_dir):
    """Monthly request outcomes per borough for months with crashes."""
    return reports.request_trends(*_fact_and_months(spark, source_dir, "crash_request_borough_month_fact"))


def requests_at_location(spark, source_dir, street=SPOT_LOCATION["street"], zip_code=SPOT_LOCATION["zip_code"],
                         borough=SPOT_LOCATION["borough"]):
    """Staged requests at one street, ZIP and borough."""
    return reports.requests_at_location(_stored(spark, source_dir, "staging_requests"), street, zip_code, borough)


def request_decision_time(spark, source_dir):
    """Days from request to closing by borough, year and outcome."""
    return reports.request_decision_time(_stored(spark, source_dir, "staging_requests"))


def street_summary_by_year(spark, source_dir):
    """Approved and denied requests beside crashes per location and year."""
    s = warehouse_store(spark, source_dir)
    return reports.street_summary_by_year(_rla(s), facts.dated_crash_locations(s.read("staging_crashes")))


def decided_approval_rate(spark, source_dir):
    """Approval rate of decided requests per year and borough."""
    return reports.decided_approval_rate(street_summary_by_year(spark, source_dir))


def crash_distribution(spark, source_dir):
    """Spread of crash totals per borough and year at requested locations."""
    return reports.crash_distribution(decided_approval_rate(spark, source_dir))


def approval_by_crash_level(spark, source_dir):
    """Average approval rate per crash-level bin and borough."""
    return reports.approval_by_crash_level(decided_approval_rate(spark, source_dir))


def approval_crash_level_pivot(spark, source_dir):
    """Average approval rate per crash-level bin, one column per bin."""
    return reports.approval_crash_level_pivot(decided_approval_rate(spark, source_dir))


def crash_level_from_quartiles(spark, source_dir):
    """Crash-level bins from quartiles computed in the same run."""
    return reports.crash_level_from_quartiles(decided_approval_rate(spark, source_dir))



# -- location analytics and the approval model ----------------------------------------
def approx_location_crash_quantiles(spark, source_dir):
    """Estimated quantiles of crashes per location within each borough."""
    from roadmart.plans.locations import location_crash_quantiles
    return location_crash_quantiles(_stored(spark, source_dir, "staging_crashes"))


def approx_distinct_locations(spark, source_dir):
    """Estimated distinct crash locations per borough and year."""
    from roadmart.plans.locations import distinct_locations
    return distinct_locations(_stored(spark, source_dir, "staging_crashes"))


def distinct_crash_rollup(spark, source_dir):
    """Estimated number of different crashes per borough and year, from stored summaries."""
    from roadmart.plans.locations import crash_summaries, distinct_crash_rollup as rollup
    store = warehouse_store(spark, source_dir)
    if not store.exists("crash_summaries"):
        tx = store.transaction()
        tx.write("crash_summaries", crash_summaries(store.read("staging_crashes")), partition_by=["year"])
        tx.commit()
    return rollup(store.read("crash_summaries"))


def crash_hotspots(spark, source_dir):
    """Places where crashes cluster significantly, with the speed reducers installed and requested there."""
    from roadmart.plans.locations import crash_hotspots as hotspots
    s = warehouse_store(spark, source_dir)
    return hotspots(s.read("staging_crashes"), s.read("staging_requests"))


def heavy_hitter_streets(spark, source_dir):
    """Streets holding at least one percent of all crashes."""
    from roadmart.plans.locations import heavy_hitter_streets as hot_streets
    return hot_streets(_stored(spark, source_dir, "staging_crashes"))


def street_alias_groups(spark, source_dir):
    """Street spellings linked by identical crash and request points."""
    from roadmart.plans.locations import street_alias_groups as alias_groups
    recs = dedup_records(_raw(spark, source_dir, "collisions"))
    crash_nodes = streets.with_clean_street(recs, "on_street_name", "street", spelling=True).select(
        "latitude", "longitude", "street", streets.normalize_borough("borough").alias("borough"))
    request_nodes = staging.prepare_requests(_raw(spark, source_dir, "reducer_requests")).select(
        "from_latitude", "to_longitude", "street", "borough")
    return alias_groups(crash_nodes, request_nodes)


def approval_likelihood_model(spark, source_dir):
    """Approval probability of decided requests from borough, direction and crash history."""
    from roadmart.plans.model import approval_model
    s = warehouse_store(spark, source_dir)
    return approval_model(s.read("staging_requests"), s.read("staging_crashes"))
