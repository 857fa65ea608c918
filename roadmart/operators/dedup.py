"""Deduplication that respects feed order.

All operators are hash aggregations, and none depends on how the input is
partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def _by_record(df: DataFrame, order_col: str | None) -> GroupedData:
    """``df`` grouped by ``_record``, a struct of every column but ``order_col``.

    Equal records are brought together first.  Few records repeat, so looking for
    copies before the shuffle would find little and keep all that a task reads in
    its memory; afterwards a task only holds its share of the records.
    """
    data_cols = [c for c in df.columns if c != order_col]
    # One struct key keeps the generated aggregation code small for wide rows.
    records = df.select(*[c for c in df.columns if c == order_col], F.struct(*data_cols).alias("_record"))
    return records.repartition("_record").groupBy("_record")


def dedup_records(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Collapse rows equal in every column but ``order_col``; keep the
    smallest ``order_col``.  Nulls compare equal."""
    return (_by_record(df, order_col)
            .agg(F.min(order_col).alias(order_col))
            .select(order_col, "_record.*")
            .select(*df.columns))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """One row per ``keys`` (null matching null): the row with the smallest
    ``order_col``, all of its columns kept."""
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.col(order_col)).alias("_first")
    return (df.groupBy(*keys)
              .agg(first)
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
              .select(*df.columns))


def distinct_count_summary(df: DataFrame, order_col: str | None = "line_no") -> DataFrame:
    """One row: row_count, distinct_rows over all columns except ``order_col``,
    and surplus = row_count - distinct_rows."""
    per_record = _by_record(df, order_col).agg(F.count(F.lit(1)).alias("_n"))
    return (per_record.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                           F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .withColumn("surplus", F.col("row_count") - F.col("distinct_rows")))
