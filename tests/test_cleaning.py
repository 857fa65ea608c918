"""Column rules for factors, statuses, ids, vehicles, null tokens and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadmart.functions import categories, datetimes
from roadmart.plans import staging
from roadmart.sources.raw import NULL_TOKENS, nullify_tokens


def test_factor_clean(spark):
    df = spark.createDataFrame([(None,), ("80",), ("UNSPECIFIED",), ("Unspecified",), ("Unspecified ",),
                                ("Driver Inattention",), ("0",), ("1",)], "f string")
    got = [r[0] for r in df.select(categories.clean_factor("f")).collect()]
    label = "NO CONTRIBUTING FACTOR DETAILS"
    assert got == [label, label, label, "UNSPECIFIED", "UNSPECIFIED ", "DRIVER INATTENTION", label, label]


def test_status_category(spark):
    df = spark.createDataFrame([("Signs Installed",), ("Study created",), ("MOSAICS closed",), ("signs installed",),
                                (None,), ("Installation Cancel, Closed",), ("Signs Installed ",)], "s string")
    got = [r[0] for r in df.select(categories.status_category("s")).collect()]
    assert got == ["Approved_and_Installed", "Request_In_Review", "Denied", "Other", "Other",
                   "Approved_and_Installed", "Other"]


def test_request_id(spark):
    df = spark.createDataFrame([("SR-1", "1000621"), (None, "1000621"), ("SR-1", None)], "p string, s string")
    got = [r[0] for r in df.select(categories.request_id("p", "s")).collect()]
    assert got == ["SR-1_1000621", "nan_1000621", "SR-1_nan"]


def test_vehicle_recode_with_last_line_winning(spark):
    mapping = spark.createDataFrame(
        [(1, "Sedan", "SEDAN"), (2, "Taxi", "CAB"), (3, "Taxi", "TAXI"), (4, "junk", None), (5, None, "UNKNOWN")],
        "line_no long, vehicle_type string, convert_to string")
    latest = staging.vehicle_mapping_latest(mapping)
    assert {r.vehicle_type: r.convert_to for r in latest.collect()} == {"Sedan": "SEDAN", "Taxi": "TAXI", "junk": None}
    crashes = spark.createDataFrame([(1, "Sedan", "Taxi", "sedan", "junk", None)],
                                    "line_no long, v1 string, v2 string, v3 string, v4 string, v5 string")
    out = staging.recode_vehicles(crashes, latest, slots=("v1", "v2", "v3", "v4", "v5")).first()
    assert [out[f"vehicle_{i}"] for i in range(1, 6)] == ["SEDAN", "TAXI", "sedan", "No_Vehicle", "UNKNOWN"]


def test_null_tokens_are_exact(spark):
    rows = [(t,) for t in NULL_TOKENS] + [("     ",), (" NA",), ("na",), ("x",)]
    df = nullify_tokens(spark.createDataFrame(rows, "v string"))
    got = [r[0] for r in df.collect()]
    assert got[:len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["     ", " NA", "na", "x"]
    again = [r[0] for r in nullify_tokens(df).collect()]
    assert again == got


def test_crash_timestamp(spark):
    rows = [("03/04/2020", "9:05"), ("02/30/2020", "9:05"), ("03/04/2020", "24:00"), ("03/04/2020", "9.05"),
            ("2020-03-04T00:00:00.000", "23:59"), ("00/00/0000", "1:00"), (None, "1:00"), ("3/4/2020", None),
            ("3/4/2020", "0:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(datetimes.crash_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2020, 3, 4, 9, 5), None, None, None, dt.datetime(2020, 3, 4, 23, 59), None, None,
                   None, dt.datetime(2020, 3, 4, 0, 0)]


def test_request_timestamps(spark):
    rows = [("03/04/2019 12:00:00 AM",), ("03/04/2019 01:30:15 PM",), ("3/4/2019 12:10:00 PM",), ("3/4/2019 17:45",),
            ("03/04/2019",), ("2019-03-04",), ("2019-03-04 08:09:10",), ("2019-03-04T08:09",), ("00/00/0000",),
            ("N/A",), (None,), ("13/01/2019",), ("03/04/2019 13:00:00 PM",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(datetimes.parse_timestamp("v")).collect()]
    d = dt.datetime
    assert got == [d(2019, 3, 4), d(2019, 3, 4, 13, 30, 15), d(2019, 3, 4, 12, 10), d(2019, 3, 4, 17, 45),
                   d(2019, 3, 4), d(2019, 3, 4), d(2019, 3, 4, 8, 9, 10), d(2019, 3, 4, 8, 9), None, None, None,
                   None, None]


def test_datetime_parts_and_calendar_ids(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 4, 9, 5, 0),), (None,)], "ts timestamp_ntz")
    parts = datetimes.with_datetime_parts(df, "ts").collect()
    assert [parts[0][f"{p}_ts"] for p in datetimes.DATETIME_PARTS] == [2020, 3, 4, 9, 5, 0]
    assert all(parts[1][f"{p}_ts"] is None for p in datetimes.DATETIME_PARTS)
    ids = df.where("ts is not null").select(datetimes.date_dim_id(F.to_date("ts")), datetimes.time_dim_id("ts"),
                                            datetimes.month_year_id("ts"), datetimes.time_text("ts")).first()
    assert tuple(ids) == ("DATE20200304", "TIME090500", "3_2020", "09:05:00")
