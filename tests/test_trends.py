"""Vehicle trends, ZIP conflicts and skew keys against results worked out by hand."""

from __future__ import annotations

from roadmart.operators.lookup import fill_from_lookup, match_key, override_by_match
from roadmart.plans import reports


def test_vehicle_types_count_once_per_crash_and_month(spark):
    types = ", ".join(f"vehicle_type_{i} string" for i in range(1, 6))
    fact = spark.createDataFrame([
        ("9_2020", "SEDAN", "SEDAN", None, None, None, 2), ("9_2020", "SEDAN", "BUS", None, None, None, None),
        ("10_2020", "SEDAN", None, None, None, None, 1)], f"month_year_id string, {types}, total_injured int")
    months = spark.createDataFrame([("9_2020", "9", 2020), ("10_2020", "10", 2020)], "month_year_id string, month string, year int")
    assert [tuple(r) for r in reports.crash_trend_by_vehicle_month(fact, months).collect()] == [
        ("BUS", 2020, "9", 1, None), ("SEDAN", 2020, "9", 2, 2), ("SEDAN", 2020, "10", 1, 1)]


def test_only_places_with_several_zips_conflict(spark):
    crashes = spark.createDataFrame([
        (5, "A", None, "1"), (3, "A", None, "2"), (9, "A", None, "1"), (1, "A", None, None), (2, "A", "B", "1"), (4, "A", "B", "1")],
        "line_no long, street string, borough string, given string")
    assert {tuple(r) for r in reports.zip_conflicts(crashes, "given").collect()} == {
        ("A", None, "1", 2, False), ("A", None, "2", 1, True)}


def test_rows_that_need_no_match_spread_over_keys_of_their_own(spark):
    rows = spark.range(1000).selectExpr("id as line_no", "'BUSY' as street", "if(id < 990, '1', null) as zip")
    keys = rows.select(match_key(["street"], rows.zip.isNotNull()).alias("k"))
    assert keys.distinct().count() == 991
    lookup = spark.createDataFrame([("BUSY", "7")], "street string, zip string")
    filled = fill_from_lookup(rows, lookup, ["street"], "zip")
    assert {r.zip: r["count"] for r in filled.groupBy("zip").count().collect()} == {"1": 990, "7": 10}
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "concat(#" in plan  # the spread is part of the join key


def test_points_match_as_numbers(spark):
    rows = spark.createDataFrame([(1, 0.0, -0.0, "a"), (2, 0.5, 1e-7, "b"), (3, None, 1.0, "c"), (4, 2.0, 2.0, "d")],
                                 "line_no long, x double, y double, street string")
    points = spark.createDataFrame([(-0.0, 0.0, "P"), (0.5, 1e-7, "Q"), (None, 1.0, "R")], "u double, v double, street string")
    got = {r.line_no: r.street for r in override_by_match(rows, points, ["x", "y"], ["u", "v"], "street").collect()}
    assert got == {1: "P", 2: "Q", 3: "c", 4: "d"}
