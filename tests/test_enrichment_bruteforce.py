"""Coordinate overrides and ZIP borrowing against a pandas brute force."""

from __future__ import annotations

import pandas as pd

from roadmart.functions import streets
from roadmart.operators.dedup import dedup_records
from roadmart.plans import jobs, staging
from roadmart.sources.raw import read_raw


def test_street_and_zip_enrichment(spark, sf001):
    recs = streets.with_clean_street(dedup_records(read_raw(spark, sf001, "collisions")), "on_street_name",
                                     "street", spelling=True)
    crashes = recs.select("line_no", "latitude", "longitude", "street", "zip_code",
                          streets.normalize_borough("borough").alias("borough")).toPandas()
    reqs = staging.prepare_requests(read_raw(spark, sf001, "reducer_requests")).select(
        "line_no", "from_latitude", "to_longitude", "street", "borough").toPandas()

    # Point -> street whose first appearance at that point is latest.
    pts = reqs.dropna(subset=["from_latitude", "to_longitude"])
    first = pts.groupby(["from_latitude", "to_longitude", "street"], as_index=False)["line_no"].min()
    winner = {}
    for row in first.sort_values("line_no").itertuples():
        winner[(row.from_latitude, row.to_longitude)] = row.street
    crashes["street"] = [winner.get((la, lo), s) if pd.notna(la) and pd.notna(lo) else s
                         for la, lo, s in zip(crashes.latitude, crashes.longitude, crashes.street)]

    # (street, borough) -> ZIP of the smallest line_no with a ZIP, null borough as its own group.
    lookup = {}
    for row in crashes.sort_values("line_no").itertuples():
        key = (row.street, row.borough if isinstance(row.borough, str) else None)
        if isinstance(row.zip_code, str) and key not in lookup:
            lookup[key] = row.zip_code
    expected_zip = {ln: (z if isinstance(z, str) else lookup.get((s, b if isinstance(b, str) else None)))
                    for ln, z, s, b in zip(crashes.line_no, crashes.zip_code, crashes.street, crashes.borough)}
    expected_street = dict(zip(crashes.line_no, crashes.street))

    got_street = {r.line_no: r.street for r in jobs.street_from_coordinates(spark, sf001).collect()}
    got_zip = {r.line_no: r.zip_code for r in jobs.crash_zip_impute(spark, sf001).collect()}
    assert got_street == expected_street
    assert got_zip == expected_zip

    req_zip = {r.line_no: r.zip_code for r in jobs.request_zip_lookup(spark, sf001).collect()}
    expected_req = {ln: lookup.get((s, b if isinstance(b, str) else None))
                    for ln, s, b in zip(reqs.line_no, reqs.street, reqs.borough)}
    assert req_zip == expected_req
