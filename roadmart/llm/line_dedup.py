"""Boilerplate lines: removed where they appear on many different sites.

Only the number of sites decides, as much boilerplate ("Read more") is short.
Blank lines are layout and stay.

How widely a line is spread is estimated with one HyperLogLog sketch per line,
merged by aggregation, so that no task ever holds a line's occurrences.  Only
for lines whose estimate is too close to the threshold to tell are the distinct
sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.columns import unused_name
from roadmart.session import stored

MIN_SITES = 8
#: A sketch has 2 ** SKETCH_BITS registers; its standard error is 1.04 / sqrt(registers).
SKETCH_BITS = 8
#: The estimate decides alone where it is further than this share from the threshold.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _occurrences(docs: DataFrame, site: str) -> DataFrame:
    return docs.where(F.col(site).isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.explode_outer(_filled_lines(F.col("text"))).alias("line")
    ).where(F.col("line").isNotNull()).select("site", _line_key(F.col("line")).alias("line"))


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Keys (``line``) of all lines found on at least ``min_sites`` distinct sites."""
    seen = _occurrences(docs, site)
    spread = seen.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    likely = stored(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)))
    clear = F.col("sites") > min_sites * (1 + MARGIN)
    close = likely.where(~clear).select("line")
    exact = (seen.join(close, "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_sites))
    return likely.where(clear).select("line").union(exact.select("line"))


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines found on at least ``min_sites`` sites.

    Lines are equal if they are so apart from blanks at both ends.  All rows
    and columns are kept, with the remaining lines in ``text`` and the number
    of removed ones in ``removed_lines``; texts made only of such lines become
    empty, null texts stay null.  Rows without a site don't count towards a
    line's spread but lose it as well.  Repeated or null ids (``doc_id``) do no
    harm, since a line is judged by its content.
    """
    lines = stored(widespread_lines(docs, site, min_sites))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text").cast("string")))
    row, gone, left = (unused_name(docs.columns, name) for name in ("row", "widespread", "kept"))
    found = docs.select(key.alias(row), F.explode_outer(F.array_distinct(F.transform(
        _filled_lines(F.col("text")), _line_key))).alias("line"))
    found = found.join(lines, "line", "left_semi").groupBy(row).agg(F.collect_set("line").alias(gone))
    kept = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(r"\S")
                    | ~F.array_contains(gone, _line_key(line)))
    own = [c for c in docs.columns if c not in ("text", "removed_lines")]
    marked = docs.withColumn(row, key).join(found, row, "left").withColumn(
        left, F.when(F.col(gone).isNotNull(), kept))
    return marked.select(
        *own, F.when(F.col(left).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col(left).isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(left))
        .alias("removed_lines"))
