"""Surrogate keys that are unique, deterministic and stable across loads.

A global ``row_number`` would run in a single task.  Instead members are
hashed into buckets, numbered inside each bucket in natural-key order, and
shifted by the running total of the bucket sizes.  Only the bucket sizes (one
row per bucket, a fixed bound) are combined in one place.  Keys depend only
on the natural keys, so a rerun over the same members gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Number of buckets.  It is part of what decides a member's key, so it doesn't
#: follow any session setting; a bucket of a billion members has 250,000 rows.
BUCKETS = 4096


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Largest stored key, or 0 for an empty or missing table."""
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def running_start(rows: DataFrame, natural_key: Sequence[str], size: Column, out: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """Add ``out``: the total ``size`` of all rows that come before a row.

    ``rows`` must be unique on ``natural_key``; their order is fixed by it and
    does not depend on partitioning.
    """
    keyed = rows.withColumns({
        "_bucket": F.pmod(F.xxhash64(*[F.col(k) for k in natural_key]), F.lit(buckets)).cast("int"),
        "_size": size.cast("long")})
    totals = keyed.groupBy("_bucket").agg(F.sum("_size").alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    earlier = (Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in natural_key])
               .rowsBetween(Window.unboundedPreceding, -1))
    inside = keyed.withColumn("_inside", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    return (inside.join(F.broadcast(offsets), "_bucket").withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_size", "_inside", "_offset"))


def assign_keys(members: DataFrame, natural_key: Sequence[str], key_col: str,
                start: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """Add ``key_col`` = ``start`` + 1 .. ``start`` + n to ``members``.

    ``members`` must be unique on ``natural_key``.  Keys are dense and their
    assignment does not depend on partitioning.
    """
    numbered = running_start(members, natural_key, F.lit(1), key_col, buckets)
    return numbered.withColumn(key_col, F.col(key_col) + F.lit(start + 1).cast("long"))


def new_members(stored: DataFrame | None, incoming: DataFrame, natural_key: Sequence[str], key_col: str,
                buckets: int = BUCKETS) -> DataFrame:
    """Incoming members that aren't stored yet (null equal to null), with keys above every stored one."""
    new = incoming.select(*natural_key).distinct()
    if stored is not None:
        s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in natural_key])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in natural_key])
        new = new.join(s, same, "left_anti")
    return assign_keys(new, natural_key, key_col, max_key(stored, key_col), buckets)


def keys_for_new_members(stored: DataFrame | None, incoming: DataFrame, natural_key: Sequence[str],
                         key_col: str, buckets: int = BUCKETS) -> DataFrame:
    """Stored members with their keys, plus incoming members not stored yet with fresh keys."""
    fresh = new_members(stored, incoming, natural_key, key_col, buckets)
    return fresh if stored is None else stored.select(*natural_key, key_col).unionByName(fresh)


#: Largest dimension, in members, whose names are sent to every task as one array.
NAMES_LIMIT = 100_000


def with_names(rows: DataFrame, key_columns: dict[str, str], members: DataFrame, key_col: str, name_col: str,
               limit: int = NAMES_LIMIT) -> DataFrame:
    """Add the members' names to ``rows``, for each ``{column of keys: new column}``.

    Keys count from 1 without gaps, so the names of a dimension of checked size form an
    array with a name at each key's place, and no join is needed however many columns
    there are.  Larger dimensions are joined.
    """
    if members.limit(limit + 1).count() <= limit:
        entries = F.array_sort(F.collect_list(F.struct(key_col, name_col)))
        names = members.agg(F.transform(entries, lambda e: e[name_col])).scalar()
        return rows.withColumns({name: F.get(names, (F.col(key) - 1).cast("int")) for key, name in key_columns.items()})
    for key, name in key_columns.items():
        rows = rows.join(members.select(F.col(key_col).alias(key), F.col(name_col).alias(name)), key, "left")
    return rows
