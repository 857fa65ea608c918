"""Location estimates against exact counts, alias groups against a plain
union-find, and the approval model against a constant predictor."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadmart.plans import jobs


def test_quantile_estimates_within_rank_error(spark, sf001):
    staged = jobs.crash_staging_load(spark, sf001).where(F.col("borough").isNotNull())
    counts = {}
    for r in staged.groupBy("borough", "street", "zip_code").count().collect():
        counts.setdefault(r.borough, []).append(r["count"])
    for r in jobs.approx_location_crash_quantiles(spark, sf001).collect():
        values = counts[r.borough]
        n = len(values)
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        assert below < (r.quantile + 0.01) * n and at_most >= (r.quantile - 0.01) * n


def test_distinct_locations_within_error(spark, sf001):
    staged = jobs.crash_staging_load(spark, sf001).where(F.col("borough").isNotNull() & F.col("crash_datetime").isNotNull())
    exact = {(r.borough, r.year): r.n for r in staged.groupBy("borough", F.year("crash_datetime").alias("year")).agg(
        F.count_distinct(F.struct("street", F.coalesce("zip_code", F.lit("\u0000")))).alias("n")).collect()}
    got = {(r.borough, r.year): r.approx_locations for r in jobs.approx_distinct_locations(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= max(2, 0.05 * exact[k])


def test_heavy_hitters_against_exact_shares(spark, sf001):
    staged = jobs.crash_staging_load(spark, sf001)
    n = staged.count()
    exact = {(r.street, r.borough): r["count"] for r in staged.groupBy("street", "borough").count().collect()}
    got = {(r.street, r.borough): r.approx_crashes for r in jobs.heavy_hitter_streets(spark, sf001).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n


def test_model_beats_constant_on_training_data(spark, sf001):
    scored = jobs.approval_likelihood_model(spark, sf001).collect()
    assert scored and all(0.0 <= r.approval_probability <= 1.0 for r in scored)
    train = [r for r in scored if r.split == "train"]
    rate = sum(r.approved for r in train) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.approval_probability, r.approved) for r in train) / len(train)
    constant_loss = sum(loss(rate, r.approved) for r in train) / len(train)
    assert model_loss <= constant_loss + 1e-9
    assert {r.split for r in scored} == {"train", "held_out"}
