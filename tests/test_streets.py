"""Street and borough cleaning against results worked out by hand."""

from __future__ import annotations

import pytest

from roadmart.functions import streets
from roadmart.plans import jobs

CLEANED = [
    (None, ""), ("NA", ""), ("12345", ""), ("", ""), ("na", "NORTH AVENUE"),
    ("ocean   pkwy.", "OCEAN PARKWAY"),
    ("W 42nd St.", "WEST 42 STREET"),
    ("WEST 42 STREET", "WEST EST 42 STREET"),
    ("Northern Blvd", "NORTH ORTHERN BOULEVARD"),
    ("108-15 63rd Dr", "63 DRIVE"),
    ("1 2 3 Ave", "3 AVENUE"),
    ("100 Broadway", "100 BROADWAY"),
    ("Main St 5", "MAIN ST"),
    ("Avenue A", "AVENUE AVENUE"),
    ("Atlantic Avnue", "ATLANTIC AVNUE"),
    ("\tcafé  st ", "CAFÉ STREET"),  # tab, accented letter and a non-breaking space
]


def test_cleaned_streets(spark):
    df = spark.createDataFrame([(v,) for v, _ in CLEANED], "raw string")
    got = dict(streets.with_clean_street(df, "raw", "street").select("raw", "street").collect())
    assert got == dict(CLEANED)


@pytest.mark.parametrize("raw,expected", [
    ("ATLANTIC AVNUE", "ATLANTIC AVENUE"), ("QUEENS BL", "QUEENS BLVD"), ("BELT EXPY", "BELT EXPRESSWAY"),
    ("CENTRAL PARK WEST", "CENTRAL PARK WESTBOUND"), ("", ""), ("E", "EAST"), ("AVNUE ROAD", "AVNUE ROAD"),
])
def test_spelling_of_last_words(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "street string")
    assert df.select(streets.correct_street_spelling("street")).first()[0] == expected


def test_every_raw_street_is_cleaned_once(spark, sf001):
    out = jobs.street_clean(spark, sf001).collect()
    assert len(out) == len({r.raw_street for r in out}) > 100
    assert all(r.street == r.street.strip().upper() and "  " not in r.street for r in out)


def test_blank_numeric_and_borough(spark):
    df = spark.createDataFrame([("123",), ("12 3",), ("١٢٣",), (None,), ("x1",)], "v string")
    got = [r[0] for r in df.select(streets.blank_numeric_street("v")).collect()]
    assert got == ["", "12 3", "", None, "x1"]
    b = spark.createDataFrame([(" brooklyn ",), ("Brooklyn\t",), (" QUEENS",), (None,), ("staten  island",)],
                              "v string")
    got = [r[0] for r in b.select(streets.normalize_borough("v")).collect()]
    assert got == ["BROOKLYN", "BROOKLYN", "QUEENS", None, "STATEN  ISLAND"]
