"""Staging operators on small hand-built rows, and staging laws on real samples."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadmart.operators.dedup import dedup_records, distinct_count_summary, keep_first
from roadmart.operators.lookup import fill_from_lookup, first_value_lookup, latest_first_appearance, override_by_match
from roadmart.plans import jobs, staging, warehouse
from roadmart.sources.raw import COLLISIONS_SCHEMA, SCHEMAS, read_raw
from roadmart.sources.store import SnapshotStore


def test_dedup_keeps_first_copy_and_null_equal(spark):
    df = spark.createDataFrame([(5, "a", None), (2, "a", None), (3, "a", "x"), (9, None, None), (7, None, None)],
                               "line_no long, v string, w string")
    got = sorted(tuple(r) for r in dedup_records(df).collect())
    assert got == [(2, "a", None), (3, "a", "x"), (7, None, None)]
    assert sorted(tuple(r) for r in dedup_records(dedup_records(df)).collect()) == got


def test_equal_records_meet_before_copies_are_looked_for(spark):
    rows = [(i, 0.0 if i % 2 else -0.0, "a" if i % 3 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "line_no long, v double, w string").repartition(5)
    assert sorted((r.line_no, r.w) for r in dedup_records(df).collect()) == [(0, None), (1, "a")]
    assert distinct_count_summary(df).first() == (60, 2, 58)
    for found in (dedup_records(df), distinct_count_summary(df)):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        # What a task reads is dealt out by record, not gathered in its memory.
        before_shuffle = plan.partition("Exchange")[2]
        assert before_shuffle and "Aggregate" not in before_shuffle


def test_keep_first_per_key(spark):
    df = spark.createDataFrame([(4, "P", "1", "b"), (1, "P", "1", "a"), (2, None, "1", "c"), (3, None, "1", "d"),
                                (5, "P", None, "e")], "line_no long, project_code string, segment_id string, s string")
    got = sorted(tuple(r) for r in keep_first(df, ["project_code", "segment_id"]).collect())
    assert got == [(1, "P", "1", "a"), (2, None, "1", "c"), (5, "P", None, "e")]


def test_latest_first_appearance_and_override(spark):
    reqs = spark.createDataFrame([(1, 1.0, 2.0, "A"), (2, 1.0, 2.0, "B"), (3, 1.0, 2.0, "A")],
                                 "line_no long, lat double, lon double, street string")
    pts = latest_first_appearance(reqs, ["lat", "lon"], "street")
    assert [tuple(r) for r in pts.collect()] == [(1.0, 2.0, "B")]
    crashes = spark.createDataFrame([(10, 1.0, 2.0, "X"), (11, None, None, "Y"), (12, 0.0, 0.0, "Z")],
                                    "line_no long, latitude double, longitude double, street string")
    got = dict((r.line_no, r.street) for r in override_by_match(crashes, pts, ["latitude", "longitude"],
                                                                 ["lat", "lon"], "street").collect())
    assert got == {10: "B", 11: "Y", 12: "Z"}


@pytest.mark.parametrize("borough", ["BROOKLYN", None])
def test_first_seen_zip_fill(spark, borough):
    df = spark.createDataFrame([(1, "S", borough, None), (2, "S", borough, "11230"), (3, "S", borough, "11218"),
                                (4, "S", borough, "11218")], "line_no long, street string, borough string, zip_code string")
    lookup = first_value_lookup(df, ["street", "borough"], "zip_code")
    filled = dict((r.line_no, r.zip_code) for r in fill_from_lookup(df, lookup, ["street", "borough"],
                                                                      "zip_code").collect())
    assert filled == {1: "11230", 2: "11230", 3: "11218", 4: "11218"}


def test_drop_admin_columns_fails_when_missing(spark, sf0001):
    raw = read_raw(spark, sf0001, "reducer_requests")
    assert "second_study_code" not in staging.drop_admin_columns(raw).columns
    with pytest.raises(ValueError):
        staging.drop_admin_columns(raw.drop("oft"))


def test_staging_does_not_depend_on_partitioning(spark, sf0001):
    raw = staging.read_inputs(spark, sf0001)
    a = staging.build_staging(raw.collisions, raw.requests, raw.vehicle_mapping)
    b = staging.build_staging(raw.collisions.repartition(7, "borough"), raw.requests.repartition(3),
                              raw.vehicle_mapping.repartition(2))
    for x, y in ((a.crashes, b.crashes), (a.requests, b.requests)):
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    assert a.crashes.count() == dedup_records(raw.collisions).count()
    assert a.crashes.where(F.col("street").isNull()).count() == 0


def test_no_step_of_crash_cleaning_is_too_long_to_compile(spark, scratch_dir, capsys):
    """Java only interprets functions of over 8000 bytes, which takes several times as long."""
    raw = spark.createDataFrame([(1, "01/02/2020", "9:05", "queens ", "main st")],
                                "line_no long, crash_date string, crash_time string, borough string, on_street_name string")
    raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                 for f in COLLISIONS_SCHEMA]).write.parquet(f"{scratch_dir}/crashes")
    points = spark.createDataFrame([(1.0, 2.0, "ELM STREET")], "from_latitude double, to_longitude double, street string")
    mapping = spark.createDataFrame([("sedan", "SEDAN")], "vehicle_type string, convert_to string")
    rows = staging.clean_crashes(spark.read.parquet(f"{scratch_dir}/crashes"), F.broadcast(points), mapping)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
    assert [(r.street, r.borough, r.factor_1) for r in rows.collect()] == [
        ("MAIN STREET", "QUEENS", "NO CONTRIBUTING FACTOR DETAILS")]


def write_extracts(spark, folder, crashes=(), requests=()):
    for table, rows in (("collisions", crashes), ("reducer_requests", requests), ("vehicle_mapping", ())):
        spark.createDataFrame(list(rows), SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")


def test_missing_zips_are_filled_from_rows_cleaned_once(spark, scratch_dir):
    crashes = [{"line_no": i, "on_street_name": street, "borough": "QUEENS", "zip_code": zip_code} for i, street, zip_code in
               [(1, "MAIN ST", None), (2, "Main Street", "11354"), (3, "MAIN ST", "11355"), (4, "ELM AVE", None), (5, "ELM AVE", None)]]
    write_extracts(spark, scratch_dir, crashes)
    filled = jobs.crash_zip_impute(spark, scratch_dir)
    assert sorted(map(tuple, filled.collect())) == [(1, "11354"), (2, "11354"), (3, "11355"), (4, None)]
    # Neither side of the match reads the crash feed again.
    assert not [f for f in filled.inputFiles() if "collisions" in f]


def test_a_load_stages_requests_from_what_it_has_kept(spark, scratch_dir, monkeypatch):
    write_extracts(spark, scratch_dir, [{"line_no": 1, "on_street_name": "MAIN ST", "borough": "QUEENS", "zip_code": "11354"}],
                   [{"line_no": 1, "project_code": "P", "segment_id": "1", "on_street": "Main St", "borough": "Queens"}])
    stage_requests, staged = staging.stage_requests, []

    class Staged(Exception):
        """Ends the load, as the rest of it doesn't matter here."""

    def stage(*inputs):
        staged.append(([f for df in inputs for f in df.inputFiles()], stage_requests(*inputs).select("street", "zip_code").first()))
        raise Staged

    monkeypatch.setattr(staging, "stage_requests", stage)
    with pytest.raises(Staged):
        warehouse.full_load_from(spark, SnapshotStore(spark, f"{scratch_dir}/store"), scratch_dir)
    (files, row), = staged
    assert tuple(row) == ("MAIN STREET", "11354")
    # Neither the request extract is cleaned again nor are the staged crashes searched for ZIPs.
    assert files and not [f for f in files if "reducer_requests" in f or "staging_crashes" in f]
