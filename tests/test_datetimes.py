"""Which date and time texts are read, and as what."""

from __future__ import annotations

import datetime as dt

import pytest

from roadmart.functions import datetimes

D = dt.datetime


@pytest.mark.parametrize("text,expected", [
    ("03/04/2019 12:00:00 AM", D(2019, 3, 4)), ("3/4/2019 1:02:59 PM", D(2019, 3, 4, 13, 2, 59)), ("03/04/2019", D(2019, 3, 4)),
    ("2019-03-04T05:06:07.000", D(2019, 3, 4, 5, 6, 7)), ("03/04/2019 12:00:60 AM", None), ("03/04/2019\n", None),
    ("01/01/0000", None), ("2019-03-04 05:06:60", None), ("00/00/0000", None), ("02/30/2020", None), ("N/A", None), (None, None),
])
def test_request_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(datetimes.parse_timestamp("t")).first()[0] == expected


@pytest.mark.parametrize("day,time,expected", [
    ("03/04/2019", "9:05", D(2019, 3, 4, 9, 5)), ("2019-03-04T00:00:00.000", "23:59", D(2019, 3, 4, 23, 59)),
    ("03/04/2019", "9:05\n", None), ("03/04/2019\n", "9:05", None), ("03/04/2019", "24:00", None), ("01/01/0000", "9:05", None),
    (None, "9:05", None), ("03/04/2019", None, None),
])
def test_crash_dates(spark, day, time, expected):
    df = spark.createDataFrame([(day, time)], "d string, t string")
    assert df.select(datetimes.crash_timestamp("d", "t")).first()[0] == expected
