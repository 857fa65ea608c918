"""Data-quality audits: duplicates, column coverage, reconciliation, keys.

Each audit is one or two aggregations over the audited table; results are
small summary tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.dedup import distinct_count_summary


def duplicate_report(tables: dict[str, DataFrame], order_col: str = "line_no") -> DataFrame:
    """Per table: row_count, distinct_rows (ignoring ``order_col``) and surplus."""
    parts = [distinct_count_summary(df, order_col).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: row_count, non_null and coverage_percent.

    One pass per table computes every column's non-null count together.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
        stacked = counts.select(
            F.col("_rows").alias("row_count"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null"))
                for i, c in enumerate(df.columns)])).alias("_c"))
        parts.append(stacked.select(
            F.lit(name).alias("table_name"),
            F.col("_c.column_name").alias("column_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.col("_c.non_null").cast("long").alias("non_null"),
            F.when(F.col("row_count") > 0,
                   F.col("_c.non_null").cast("double") * 100.0 / F.col("row_count")).alias("coverage_percent")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_reconciliation(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per fact: source_rows, fact_rows and their difference."""
    parts = []
    for name, source, fact in pairs:
        tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_f"))
                  .unionByName(fact.select(F.lit(0).alias("_s"), F.lit(1).alias("_f"))))
        counts = tagged.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
                            F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("fact_rows"))
        parts.append(counts.select(F.lit(name).alias("fact_name"), "source_rows", "fact_rows",
                                   (F.col("source_rows") - F.col("fact_rows")).alias("difference")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PROBLEM_SCHEMA = "table_name string, column_name string, problem string, offending_rows bigint"


def key_problems(table_name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows with a null key part, and rows sharing a (non-null) key, in one
    aggregation per key."""
    label = ",".join(key_cols)
    null_any = None
    for k in key_cols:
        term = F.col(k).isNull()
        null_any = term if null_any is None else null_any | term
    per_key = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_c"))
    sums = per_key.agg(
        F.coalesce(F.sum(F.when(null_any, F.col("_c"))), F.lit(0)).cast("long").alias("null_key"),
        F.coalesce(F.sum(F.when(~null_any & (F.col("_c") > 1), F.col("_c"))), F.lit(0)).cast("long")
         .alias("duplicate_key"))
    return sums.select(F.lit(table_name).alias("table_name"), F.lit(label).alias("column_name"),
                       F.explode(F.array(
                           F.struct(F.lit("null_key").alias("problem"), F.col("null_key").alias("offending_rows")),
                           F.struct(F.lit("duplicate_key").alias("problem"),
                                    F.col("duplicate_key").alias("offending_rows")))).alias("_p")).select(
        "table_name", "column_name", "_p.problem", "_p.offending_rows")


def orphan_references_many(table_name: str, df: DataFrame,
                           references: Sequence[tuple[str, DataFrame, str]], rows: Column | None = None) -> DataFrame:
    """Orphan counts for several single-column foreign keys of one table.

    The table is scanned once: its foreign-key values are unpivoted to
    (column, value) pairs and counted per distinct pair, then anti-joined
    with the parents' (column, value) pairs.  ``rows`` says how many rows of the
    table each row of ``df`` stands for, if not one.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c, _, _ in references])).alias("_fk")
    per_value = (df.select(F.lit(1) if rows is None else rows, pairs).toDF("_n", "_fk").select("_n", "_fk.*")
                   .where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("_n").alias("_rows")))
    parents = None
    for c, parent, pc in references:
        part = parent.select(F.lit(c).alias("column_name"), F.col(pc).cast("string").alias("value"))
        parents = part if parents is None else parents.unionByName(part)
    orphans = per_value.join(parents.distinct(), ["column_name", "value"], "left_anti")
    return (orphans.groupBy("column_name").agg(F.sum("_rows").cast("long").alias("offending_rows"))
                   .select(F.lit(table_name).alias("table_name"), "column_name",
                           F.lit("orphan_reference").alias("problem"), "offending_rows"))


def orphan_references(table_name: str, df: DataFrame, fk_cols: Sequence[str], parent: DataFrame,
                      parent_cols: Sequence[str]) -> DataFrame:
    """Rows whose non-null foreign key has no parent row.

    Rows are counted per distinct key value first (a partial aggregation), so
    only the distinct values, not the fact rows, meet the parent in the join.
    """
    label = ",".join(fk_cols)
    nn = None
    for c in fk_cols:
        term = F.col(c).isNotNull()
        nn = term if nn is None else nn & term
    p = parent.select(*[F.col(pc).alias(fc) for pc, fc in zip(parent_cols, fk_cols)]).distinct()
    per_value = df.where(nn).groupBy(*fk_cols).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_value.join(p, list(fk_cols), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("offending_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(label).alias("column_name"),
        F.lit("orphan_reference").alias("problem"), "offending_rows")


def combine_problems(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], _PROBLEM_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out.where(F.col("offending_rows") > 0)
