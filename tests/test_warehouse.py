"""Whole-warehouse laws on the smallest sample: integrity, reruns, refresh,
streams equal to batch, and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadmart.plans import dimensions as dims
from roadmart.operators.history import scd2_initial
from roadmart.plans import jobs, reports, request_history, staging, warehouse
from roadmart.sources.raw import read_raw
from roadmart.sources.store import SnapshotStore
from roadmart.streaming.crash_feed import run_crash_stream, staged_crashes
from roadmart.streaming.request_feed import run_request_stream


def same_rows(a, b, drop=()):
    a = a.drop(*drop)
    b = b.drop(*drop).select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    return jobs.warehouse_store(spark, sf0001)


def test_integrity_and_counts(spark, sf0001, loaded):
    assert jobs.key_integrity(spark, sf0001).count() == 0
    counts = {r.table_name: r.row_count for r in jobs.warehouse_full_load(spark, sf0001).collect()}
    assert set(counts) == set(warehouse.WAREHOUSE_TABLES)
    assert counts["staging_crashes"] == read_raw(spark, sf0001, "collisions").drop("line_no").distinct().count()
    assert counts["boroughdim"] == 5


def test_rerun_publishes_identical_tables(spark, sf0001, loaded, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    warehouse.full_load_from(spark, store, sf0001)
    first = {t: store.read(t) for t in warehouse.WAREHOUSE_TABLES}
    warehouse.full_load_from(spark, store, sf0001)
    for t in warehouse.WAREHOUSE_TABLES:
        assert same_rows(first[t], store.read(t)), t
        assert same_rows(loaded.read(t), store.read(t)), t


def test_summary_from_pairs_equals_direct(spark, sf0001, loaded):
    direct = jobs.street_summary_by_year(spark, sf0001)
    via_pairs = reports.street_summary_from_pairs(loaded.read("street_request_crash_fact"), loaded.read("streetdim"))
    assert same_rows(direct, via_pairs)


def _halves(spark, sf):
    raw = read_raw(spark, sf, "collisions")
    n = raw.count()
    cut = raw.select("line_no").orderBy("line_no").limit((n + 1) // 2).agg(F.max("line_no")).first()[0]
    return raw, cut


def test_crash_stream_equals_batch(spark, sf0001, loaded, scratch_dir):
    raw = spark.read.parquet(os.path.join(sf0001, "collisions.parquet"))
    feed = os.path.join(scratch_dir, "feed")
    bounds = [0, 600, 1200, 1800, 10 ** 12]
    for lo, hi in zip(bounds, bounds[1:]):
        raw.where((F.col("line_no") > lo) & (F.col("line_no") <= hi)).coalesce(1).write.mode("append").parquet(feed)
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    requests = read_raw(spark, sf0001, "reducer_requests")
    mapping = read_raw(spark, sf0001, "vehicle_mapping")
    args = (staging.prepare_requests(requests), staging.vehicle_mapping_latest(mapping), dims.dim_borough(spark))
    run_crash_stream(spark, feed, store, *args)
    staged = staged_crashes(store).select(*staging.CRASH_STAGING_COLUMNS)
    assert same_rows(staged, loaded.read("staging_crashes").select(*staging.CRASH_STAGING_COLUMNS))
    assert same_rows(store.read("crash_borough_month"), jobs.crash_borough_month(spark, sf0001))
    run_crash_stream(spark, feed, store, *args)
    assert same_rows(staged_crashes(store).select(*staging.CRASH_STAGING_COLUMNS), staged)


def test_request_history_laws(spark, sf0001, loaded, scratch_dir):
    history = jobs.request_history_load(spark, sf0001)
    assert history.where("current_flag").groupBy("requestid").count().where("count <> 1").count() == 0
    assert history.select("requestid").distinct().count() == history.where("current_flag").count()
    deltas = spark.read.parquet(os.path.join(sf0001, "request_deltas.parquet"))
    feed = os.path.join(scratch_dir, "feed")
    # Every extract comes in three files, the newest first, mixed with the others.
    for part in range(3):
        for (d,) in deltas.select("extract_date").distinct().orderBy(F.desc("extract_date")).collect():
            deltas.where((F.col("extract_date") == d) & (F.col("line_no") % 3 == part)).coalesce(1).write.mode(
                "append").parquet(feed)
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    requests = staging.prepare_requests(read_raw(spark, sf0001, "reducer_requests"))
    streamed = run_request_stream(spark, feed, store, requests, 2)
    assert same_rows(streamed, history, ["requestdimid"])
    version = store.version()
    request_history.apply_request_extracts(store, read_raw(spark, sf0001, "request_deltas"))
    assert store.version() == version


def test_late_and_growing_extracts_give_the_same_history(spark, sf0001, scratch_dir):
    deltas = read_raw(spark, sf0001, "request_deltas")
    requests = staging.prepare_requests(read_raw(spark, sf0001, "reducer_requests"))
    first, second, third = request_history.extract_dates(deltas)
    of = {day: deltas.where(F.col("extract_date") == F.lit(day)) for day in (first, second, third)}
    store = SnapshotStore(spark, scratch_dir)
    request_history.request_history_load(store, requests, deltas.limit(0))
    for arrival in (of[third], of[second].where("line_no % 2 = 0"), of[first], of[second]):
        request_history.apply_request_extracts(store, arrival)
    expected = jobs.request_history_load(spark, sf0001)
    assert same_rows(store.read("requestdim"), expected, ["requestdimid"])
    ids = store.read("requestdim").select("requestdimid")
    assert ids.distinct().count() == ids.count()
    # The same history as merging the extracts one after the other, the classical way.
    merged = scd2_initial(request_history.request_versions_input(requests), request_history.INITIAL_AS_OF, ["requestid"], "requestdimid")
    for day in (first, second, third):
        merged = warehouse.merge_request_extract(merged, request_history.extract_of(deltas, day), day)
    assert same_rows(merged, expected, ["requestdimid"])


def test_stored_results_are_named_after_their_input(spark, sf0001, scratch_dir):
    for table in jobs.WAREHOUSE_INPUTS:
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).limit(5).write.parquet(f"{scratch_dir}/{table}.parquet")
    before = jobs.store_root(spark, scratch_dir)
    assert jobs.store_root(spark, scratch_dir) == before
    spark.read.parquet(os.path.join(sf0001, "collisions.parquet")).limit(1).write.mode("append").parquet(
        f"{scratch_dir}/collisions.parquet")
    assert jobs.store_root(spark, scratch_dir) != before


JOBS_WITHOUT_STATE = ("crash_staging_load", "crash_fact_load", "top_factor_per_month", "crashes_by_month_factor",
                      "factors_for_vehicle", "street_summary_by_year", "request_location_agg", "approval_rollup",
                      "street_from_coordinates", "request_zip_lookup", "vehicle_recode", "key_integrity")


@pytest.mark.parametrize("name", JOBS_WITHOUT_STATE)
def test_plans_avoid_python_rows_and_nested_loops(spark, sf0001, loaded, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (name, bad)


def test_new_reports_run_on_the_loaded_warehouse(spark, sf0001, loaded):
    total = jobs.crash_dashboard_cube(spark, sf0001).where(
        "year is null and borough is null and vehicle_type is null and contributing_factor is null").first()
    assert total.crashes == loaded.read("crash_fact").count()
    effect = jobs.speed_reducer_effect(spark, sf0001)
    assert effect.count() == effect.select("line_no").distinct().count() > 0
