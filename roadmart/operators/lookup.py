"""Lookup-based enrichment: first-seen values, imputation, match overrides.

Lookups are built by aggregation (partial, map-side) and applied with an
equi-join, so a value shared by millions of rows is combined before the
shuffle and a hot join key is left to adaptive skew splitting.  A lookup is
broadcast only when its row count has been checked against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that may be shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def match_key(columns: Sequence[str], spread: Column | None = None, spread_by: str = "line_no") -> Column:
    """One text key of all ``columns``, with null equal to null.

    Rows for which ``spread`` holds don't need a match.  They get a key of
    their own that equals no other, so a crowd of them is dealt over all tasks
    instead of meeting in the one that holds their street or point.
    """
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    key = F.concat_ws("\u0001", *parts)
    if spread is None:
        return key
    return F.when(spread, F.concat(F.lit("#"), F.col(spread_by).cast("string"))).otherwise(key)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` holds at most
    ``max_rows`` rows; otherwise return it unchanged for a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_condition(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                        right_keys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def first_value_lookup(df: DataFrame, keys: Sequence[str], value_col: str,
                       order_col: str = "line_no") -> DataFrame:
    """Per ``keys`` group (null keys forming their own group): the non-null
    ``value_col`` of the row with the smallest ``order_col``."""
    return (df.where(F.col(value_col).isNotNull())
              .groupBy(*keys)
              .agg(F.min_by(value_col, order_col).alias(value_col)))


def attach_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], value_col: str,
                  alias: str) -> DataFrame:
    """Left-join ``lookup`` on ``keys`` with null matching null, adding the
    looked-up ``value_col`` as ``alias``."""
    lk = lookup.select(*[F.col(k).alias(f"_lk_{k}") for k in keys], F.col(value_col).alias(alias))
    cond = null_safe_condition(df, lk, keys, [f"_lk_{k}" for k in keys])
    return df.join(lk, cond, "left").drop(*[f"_lk_{k}" for k in keys])


def fill_from_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], value_col: str,
                     spread_by: str = "line_no") -> DataFrame:
    """Fill null ``value_col`` values from ``lookup``; known values stay.

    Rows that already hold a value take no part in the match.
    """
    found = lookup.select(match_key(keys).alias("_lk_key"), F.col(value_col).alias("_looked_up"))
    known = F.col(value_col).isNotNull()
    joined = df.withColumn("_key", match_key(keys, known, spread_by)).join(found, F.col("_key") == F.col("_lk_key"), "left")
    return joined.withColumn(value_col, F.coalesce(F.col(value_col), F.col("_looked_up"))).select(*df.columns)


def latest_first_appearance(points: DataFrame, point_cols: Sequence[str], value_col: str,
                            order_col: str = "line_no") -> DataFrame:
    """Per point, the value whose first appearance (smallest ``order_col`` for
    that point and value) is the latest."""
    first_seen = points.groupBy(*point_cols, value_col).agg(F.min(order_col).alias("_first"))
    return first_seen.groupBy(*point_cols).agg(F.max_by(value_col, "_first").alias(value_col))


def override_by_match(df: DataFrame, matches: DataFrame, df_point: Sequence[str],
                      match_point: Sequence[str], value_col: str, spread_by: str = "line_no") -> DataFrame:
    """Replace ``value_col`` where ``df_point`` equals a point of ``matches``
    exactly (null never matches); rows without a match keep their value.
    Rows without a point take no part in the match.

    ``matches`` must hold one row per point (see :func:`latest_first_appearance`).
    """
    # Adding 0.0 makes -0.0 and 0.0 one text, as they are one number.
    own, theirs = ([F.col(c) + F.lit(0.0) for c in cols] for cols in (df_point, match_point))
    m = matches.select(*[c.alias(f"_p{i}") for i, c in enumerate(theirs)], F.col(value_col).alias("_m_value"))
    points = [f"_p{i}" for i in range(len(own))]
    m = m.select(match_key(points).alias("_m_key"), "_m_value")
    d = df.withColumns(dict(zip(points, own)))
    no_point = F.lit(False)
    for c in points:
        no_point = no_point | F.col(c).isNull()
    joined = d.withColumn("_key", match_key(points, no_point, spread_by)).join(m, F.col("_key") == F.col("_m_key"), "left")
    return (joined.withColumn(value_col, F.when(F.col("_m_key").isNotNull(), F.col("_m_value"))
                              .otherwise(F.col(value_col))).select(*df.columns))
