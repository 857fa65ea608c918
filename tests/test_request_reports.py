"""Crashes around requests and the request backlog, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

from roadmart.plans import reports, request_reports

D = dt.date


def test_crashes_in_the_year_before_and_after(spark):
    requests = spark.createDataFrame(
        [("R1", D(2020, 2, 29), "S", "1", "B", 1, 0), ("R2", D(2020, 2, 29), "T", "1", "B", 0, 1),
         ("R3", D(2021, 1, 1), "S", "1", "B", 0, 0)],
        "requestid string, requestdate date, street string, zipcode string, borough string, "
        "approved_speed_reducers long, denied_speed_reducers long")
    dates = [(1, (2019, 2, 27)), (2, (2019, 2, 28)), (3, (2020, 2, 28)), (4, (2020, 2, 29)), (5, (2020, 3, 1)),
             (6, (2021, 2, 28)), (7, (2021, 3, 1)),
             # One crash under two dates before the first request, another with one date on each side.
             (8, (2019, 5, 1)), (8, (2019, 6, 1)), (9, (2020, 1, 1)), (9, (2020, 4, 1)), (None, (2020, 1, 1))]
    crashes = spark.createDataFrame(
        [(i, n, dt.datetime(*day, 8), "S", "B", "1") for i, (n, day) in enumerate(dates)] + [(99, 99, None, "S", "B", "1")],
        "line_no long, collision_id long, crash_datetime timestamp_ntz, street string, borough string, zip_code string")
    got = {r.requestid: (r.crashes_before, r.crashes_after)
           for r in request_reports.crashes_around_requests(requests, crashes).collect()}
    assert got == {"R1": (4, 3), "R2": (0, 0), "R3": (4, 2)}


def test_backlog_counts_every_month(spark):
    rows = [("B", (2020, 1, 31), None, (2020, 3, 1)), ("B", (2020, 1, 2), (2019, 5, 5), (2020, 2, 1)),
            ("B", (2020, 3, 3), None, None), ("C", (2020, 4, 1), None, None), (None, (2020, 9, 1), None, None),
            ("C", None, None, (2020, 9, 1))]
    staged = spark.createDataFrame([(b, *[d and dt.datetime(*d) for d in days]) for b, *days in rows],
                                   "borough string, date_added timestamp_ntz, installation_date timestamp_ntz, "
                                   "closed_date timestamp_ntz")
    assert sorted(tuple(r) for r in request_reports.backlog_by_month(staged).collect()) == [
        ("B", 2020, 1, 2, 1, 1), ("B", 2020, 2, 0, 0, 1), ("B", 2020, 3, 1, 1, 1), ("B", 2020, 4, 0, 0, 1),
        ("C", 2020, 4, 1, 0, 1)]
    assert request_reports.backlog_by_month(staged.limit(0)).count() == 0


def test_crashes_near_installed_reducers_equal_a_plain_comparison(spark):
    # Made-up points around a slanted segment, a point-like one, and ones with ends off the map, at a pole or in projected feet.
    ends = [(40.7, -73.9, 40.7031, -73.8963), (40.7, -73.9, 40.7, -73.9), (40.7, -73.9, 1e9, -73.9), (40.7, -73.9, None, -73.9),
            (40.7, -73.9, float("nan"), -73.9), (0.0, 0.0, 40.7, -73.9),
            (987654.0, 203456.0, 987654.002, 203456.001), (90.0, 10.0, 90.0, 10.0), (-1e300, 2.0, 1e300, 2.0)]
    requests = [(i, f"R{i}", "B", *four, dt.datetime(2020, 2, 29, 5)) for i, four in enumerate(ends)] + [
        (99, "R99", "B", *ends[0], None)]
    rng = random.Random(3)
    points = [(40.7 + rng.uniform(-0.001, 0.004), -73.9 + rng.uniform(-0.001, 0.005)) for _ in range(300)] + [(40.7, -73.9)] * 60
    crashes = [(i % 320, D(2019, 2, 20) + dt.timedelta(rng.randrange(760)), *at) for i, at in enumerate(points)]
    crashes += [(6000 + i, D(2019, 10, 1) + dt.timedelta(7 * i), at[0] + rng.uniform(-0.001, 0.003), at[1] + rng.uniform(-0.001, 0.002))
                for i in range(40) for at in [(987654.0, 203456.0), (90.0, 170.0 * i)][i % 2:][:1]]
    crashes += [(5000, D(2020, 1, 1), None, None), (None, D(2020, 1, 1), 40.7, -73.9), (5001, None, 40.7, -73.9)]

    def near(four, at):
        scale = 111195 * math.cos(math.radians(four[0]))
        x, y, ex, ey = ((at[1] - four[1]) * scale, (at[0] - four[0]) * 111195, (four[3] - four[1]) * scale, (four[2] - four[0]) * 111195)
        t = min(1, max(0, (x * ex + y * ey) / (ex * ex + ey * ey))) if ex or ey else 0
        return math.hypot(x - t * ex, y - t * ey) <= 50

    def count(four, first, last):
        return len({c for c, day, *at in crashes if c is not None and day and at[0] and first <= day <= last and near(four, at)})

    expected = {i: (count(ends[i], D(2019, 2, 28), D(2020, 2, 28)), count(ends[i], D(2020, 3, 1), D(2021, 2, 28))) for i in (0, 1, 2, 5, 6, 7)}
    found = request_reports.speed_reducer_effect(
        spark.createDataFrame(requests, "line_no long, request_id string, borough string, from_latitude double, from_longitude double, "
                                        "to_latitude double, to_longitude double, installation_date timestamp_ntz"),
        spark.createDataFrame([(c, day and dt.datetime(day.year, day.month, day.day, 8), *at) for c, day, *at in crashes],
                              "collision_id long, crash_datetime timestamp_ntz, latitude double, longitude double"))
    assert {r.line_no: (r.crashes_before, r.crashes_after) for r in found.collect()} == expected | {8: (0, 0)}
    assert min(expected[0]) > 20 and min(expected[2]) > 20 and min(expected[6]) > 0 and min(expected[7]) > 0


def test_days_to_decision_and_requests_at_a_place(spark):
    def day(n):
        return dt.datetime(2020, 3, 1, 23) + dt.timedelta(n)

    rows = [("S", "1", "B", "Approved", day(0), day(1)), ("S", "1", "B", "Approved", day(0), day(4)),
            ("S", "2", "B", "Approved", day(0), day(10)), ("S", "1", "B", "Denied", day(0), day(0)),
            ("S", "1", "B", "Denied", day(5), day(0)), ("S", "1", None, "Denied", day(0), day(3)), ("T", "1", "B", "Denied", day(0), None)]
    staged = spark.createDataFrame(rows, "street string, zip_code string, borough string, status_category string, "
                                         "request_date timestamp_ntz, closed_date timestamp_ntz")
    assert sorted(map(tuple, reports.request_decision_time(staged).collect())) == [
        ("B", 2020, "Approved", 3, 5.0, 4.0, 10), ("B", 2020, "Denied", 1, 0.0, 0.0, 0)]
    assert reports.requests_at_location(staged, "S", "1", "B").count() == 4
    assert reports.requests_at_location(staged, "S", "1", None).count() == 0
