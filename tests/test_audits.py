"""What audits find in pairs that are kept in blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadmart.operators import pairs, quality


def test_audit_counts_every_pair_with_a_shared_number_or_a_missing_parent(spark):
    # Made-up rows: one crowded place and one small one.
    left = spark.range(60).select(F.when(F.col("id") < 55, "a").otherwise("b").alias("place"), F.col("id").alias("request_line"),
                                  F.concat(F.lit("R"), "id").alias("requestid"))
    right = spark.range(300).select(F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("place"), F.col("id").alias("crash_line"))
    blocks = pairs.pair_blocks(left, right, ["place"], "request_line", "crash_line", "pair", 20)
    assert pairs.blocks_sharing_numbers(blocks).isEmpty()
    moved = blocks.unionByName(blocks.where("place = 'b'").withColumn("pair", F.col("pair") + 7))
    pair = pairs.unfold_pairs(moved)
    twice = pair.groupBy("pair").count().where("count > 1").agg(F.sum("count")).first()[0]
    found = pairs.unfold_pairs(pairs.blocks_sharing_numbers(moved))
    assert found.groupBy("pair").count().where("count > 1").agg(F.sum("count")).first()[0] == twice > 0
    parents = left.where("request_line <> 3 and request_line <> 57")
    orphans = quality.orphan_references_many("pairs", pairs.side_rows(blocks, pairs.LEFT, "n"),
                                             [("requestid", parents, "requestid")], F.col("n"))
    assert [r.offending_rows for r in orphans.collect()] == [270 + 30]
