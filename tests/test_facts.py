"""Dimensions and facts built from a few staged rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from roadmart.operators.keys import assign_keys
from roadmart.plans import dimensions as dims
from roadmart.plans import facts, reports

T = dt.datetime


@pytest.fixture(scope="module")
def crashes(spark):
    slots = ", ".join(f"vehicle_{i} string" for i in range(1, 6)) + ", " + ", ".join(f"factor_{i} string" for i in range(1, 6))
    counts = ", ".join(f"{c} int" for c in facts._MEASURES.values())
    vehicles, factors = ("SEDAN", "BUS", "SEDAN", "UNKNOWN", "UNKNOWN"), ("SPEED", "SPEED", "ICE", "NONE", "NONE")
    return spark.createDataFrame([
        (7, 70, T(2020, 3, 1, 9, 5), "S", "BRONX", "1", *vehicles, *factors, 1, 2, 3, 4, 5, 6, 7, 8),
        (8, 80, T(2020, 3, 1, 9, 5), None, None, None, *vehicles, *factors, None, 0, 0, 0, 0, 0, 0, 0),
        (9, 90, T(2020, 11, 2), "ELSEWHERE", "BRONX", "1", *vehicles, *factors, 0, 0, 0, 0, 0, 0, 0, 0),
        (10, 100, None, "S", "BRONX", "1", *vehicles, *factors, 0, 0, 0, 0, 0, 0, 0, 0)],
        f"line_no long, collision_id long, crash_datetime timestamp_ntz, street string, borough string, zip_code string, {slots}, {counts}")


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(1, "P_1", "S", "BRONX", "1", "Approved_and_Installed", T(2020, 3, 9)), (2, "P_2", "S", "BRONX", "1", "Denied", T(2020, 3, 9, 1)),
            (3, "P_3", "S", "BRONX", None, "Request_In_Review", T(2020, 3, 9)), (4, "P_4", "S", "BRONX", "1", "Other", T(2020, 4, 1)),
            (5, "P_5", "S", "BRONX", "1", "Approved_and_Installed", None), (6, "P_6", "S", "BRONX", "1", "Approved_and_Installed", T(2020, 3, 9)),
            (7, "P_7", "S", "JERSEY", "1", "Approved_and_Installed", T(2020, 3, 9))]
    return spark.createDataFrame([(*r, None, None, None) for r in rows],
                                 "line_no long, request_id string, street string, borough string, zip_code string, status_category string, "
                                 "date_added timestamp_ntz, request_date timestamp_ntz, installation_date timestamp_ntz, closed_date timestamp_ntz")


@pytest.fixture(scope="module")
def members(spark, crashes, requests):
    observed = dims.observed_timestamps(crashes, requests)
    return {
        "observed": observed, "date": dims.dim_date(observed), "time": dims.dim_time(observed),
        "month": dims.dim_month_year(dims.dim_date(observed)),
        "vehicle": assign_keys(dims.vehicle_type_members(crashes), ["vehiclename"], "vehicletype_dim_id"),
        "factor": assign_keys(dims.factor_members(crashes), ["contributing_factor"], "contributing_factor_id"),
        "borough": dims.dim_borough(spark),
        "street": spark.createDataFrame([(1, "S", "BRONX", "1", "S_ID"), (2, "", "", "", "NOWHERE")],
                                        "street_dim_id long, streetname string, borough string, zipcode string, streetid string"),
        # P_6 has no current version.
        "current": spark.createDataFrame([(f"P_{i}",) for i in (1, 2, 3, 4, 5, 7)], "requestid string")}


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_calendar_and_small_dimensions(members):
    assert rows_of(members["observed"]) == [(T(2020, 3, 1, 9, 5),), (T(2020, 3, 9),), (T(2020, 3, 9, 1),), (T(2020, 4, 1),),
                                            (T(2020, 11, 2),)]
    assert rows_of(members["date"], "year", "month", "day", "date") == [
        (d.year, d.month, d.day, d) for d in (dt.date(2020, 3, 1), dt.date(2020, 3, 9), dt.date(2020, 4, 1), dt.date(2020, 11, 2))]
    assert rows_of(members["time"]) == [("TIME000000", 0, 0, 0, "00:00:00"), ("TIME010000", 1, 0, 0, "01:00:00"),
                                        ("TIME090500", 9, 5, 0, "09:05:00")]
    assert rows_of(members["month"]) == [("11_2020", "11", 2020), ("3_2020", "3", 2020), ("4_2020", "4", 2020)]
    assert rows_of(members["vehicle"], "vehiclename") == [("BUS",), ("SEDAN",), ("UNKNOWN",)]
    assert rows_of(members["factor"], "contributing_factor") == [("ICE",), ("NONE",), ("SPEED",)]


def test_crash_fact_keeps_crashes_whose_members_exist(crashes, members):
    def fact(vehicles):
        m = members
        return facts.crash_fact(crashes, m["street"], m["date"], m["time"], m["month"], vehicles, m["factor"])

    kept = fact(members["vehicle"])
    assert {f.dataType.simpleString() for f in kept.select("street_dim_id", *facts.VEHICLE_KEYS, *facts.FACTOR_KEYS).schema} == {"bigint"}
    found = facts.crash_fact_with_natural_keys(kept, members["street"], members["vehicle"], members["factor"])
    assert rows_of(found, "crash_fact_id", "streetid", "time_dim_id", "month_year_id", "vehicle_type_2", "contributing_factor_3") == [
        (7, "S_ID", "TIME090500", "3_2020", "BUS", "ICE"), (8, "NOWHERE", "TIME090500", "3_2020", "BUS", "ICE")]
    assert tuple(found.where("crash_fact_id = 7").select(*facts._MEASURES).first()) == tuple(
        crashes.where("line_no = 7").select(*facts._MEASURES.values()).first())
    assert fact(members["vehicle"].where("vehiclename <> 'BUS'")).isEmpty()


def test_request_facts(crashes, requests, members):
    m = members
    fact = facts.request_fact(requests, m["borough"], m["month"], m["current"])
    assert rows_of(fact.drop("requestfactid")) == [
        ("P_1", "3_2020", "BRONX", 1, 0, 0, 1), ("P_2", "3_2020", "BRONX", 0, 1, 0, 1),
        ("P_3", "3_2020", "BRONX", 0, 0, 1, 1), ("P_4", "4_2020", "BRONX", 0, 0, 0, 0)]
    located = facts.request_location_agg(requests, m["street"], m["current"])
    assert rows_of(located, "requestid", "requesttime", "streetid", "approved_speed_reducers", "denied_speed_reducers") == [
        ("P_1", "00:00:00", "S_ID", 1, 0), ("P_2", "01:00:00", "S_ID", 0, 1), ("P_4", "00:00:00", "S_ID", 0, 0)]
    by_month = facts.request_borough_month(requests, m["borough"], m["current"])
    assert rows_of(by_month) == [("BRONX", "3_2020", 1, 1, 1), ("BRONX", "4_2020", 0, 0, 0)]
    both = facts.borough_month_fact(facts.crash_borough_month(crashes, m["borough"]), by_month)
    assert rows_of(both) == [(1, "BRONX", "3_2020", 1, 1, 2, 100.0, 200.0, 1, 1, 1)]
    monthly = reports.approval_by_borough_month(fact, m["month"]).collect()
    assert [tuple(r) for r in monthly] == [("BRONX", "3", 2020, 3, 1, 1, 100 / 3), ("BRONX", "4", 2020, 0, 0, 0, None)]
    assert [tuple(r) for r in reports.request_trends(both, m["month"]).collect()] == [("3", 2020, "BRONX", 1, 1, 1)]


def test_months_sort_as_numbers(crashes, members):
    m = members
    fact = facts.crash_fact(crashes.replace("ELSEWHERE", "S", "street"), m["street"], m["date"], m["time"],
                            m["month"], m["vehicle"], m["factor"])
    assert [(r.month, r.total_crashes) for r in reports.crashes_by_month(fact, m["month"]).collect()] == [("3", 2), ("11", 1)]
    by_factor = reports.crashes_by_month_factor(facts.with_factors(fact, m["factor"]), m["month"]).collect()
    assert {(r.month, r.contributing_factor): r.total_crashes for r in by_factor} == {
        ("3", "ICE"): 2, ("3", "NONE"): 2, ("3", "SPEED"): 2, ("11", "ICE"): 1, ("11", "NONE"): 1, ("11", "SPEED"): 1}
