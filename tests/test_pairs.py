"""Pairs kept in blocks: their size and their numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadmart.operators import pairs
from roadmart.sources.store import SnapshotStore


@pytest.fixture()
def sides(spark):
    """Made-up rows: one crowded place and one small one."""
    left = spark.range(60).select(F.when(F.col("id") < 55, "a").otherwise("b").alias("place"), F.col("id").alias("request_line"),
                                  F.concat(F.lit("R"), "id").alias("requestid"))
    right = spark.range(300).select(F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("place"), F.col("id").alias("crash_line"))
    return left, right


def test_a_crowded_place_is_stored_by_its_rows_not_its_pairs(spark, sides, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    tx = store.transaction()
    tx.write("pairs", pairs.pair_blocks(*sides, ["place"], "request_line", "crash_line", "pair"))
    tx.commit()
    written = spark.read.parquet(f"{scratch_dir}/pairs")
    assert written.agg(F.sum(F.size(pairs.LEFT) + F.size(pairs.RIGHT))).first()[0] == 60 + 300
    assert sorted(r.pair for r in store.read("pairs").collect()) == list(range(1, 55 * 270 + 5 * 30 + 1))


def test_removed_rows_take_their_pairs_along_and_the_others_keep_their_numbers(spark, sides, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    tx = store.transaction()
    blocks = pairs.pair_blocks(*sides, ["place"], "request_line", "crash_line", "pair", 20)
    before = {r.pair: (r.request_line, r.crash_line) for r in tx.write("pairs", blocks).collect()}
    tx.remove("pairs", spark.range(50, 58).select(F.col("id").alias("request_line")))
    tx.remove("pairs", spark.range(100).select(F.col("id").alias("crash_line")))
    again = pairs.pair_blocks(sides[0].where("request_line = 50"), sides[1], ["place"], "request_line", "crash_line", "pair")
    now = tx.append("pairs", again.withColumn("pair", F.col("pair") + 10 ** 6))
    kept = {r.pair: (r.request_line, r.crash_line) for r in now.where(f"pair <= {10 ** 6}").collect()}
    assert kept == {n: (r, c) for n, (r, c) in before.items() if not 50 <= r < 58 and c >= 100}
    assert now.where(f"pair > {10 ** 6}").count() == 270
