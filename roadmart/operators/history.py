"""Slowly changing dimensions as pure functions ``(stored, incoming) -> next``.

Each function returns the complete next snapshot; the caller writes it to a
new location and publishes it, so a merge is applied whole or not at all.
Both merges are one equi-join on the business key plus a union, which
partitions by key and never gathers a dimension in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import rules
from roadmart.operators.keys import assign_keys, max_key

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "current_flag"


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def scd2_initial(incoming: DataFrame, as_of: str | dt.date, natural_key: Sequence[str],
                 key_col: str) -> DataFrame:
    """First load: every incoming row becomes one open, current version."""
    versions = incoming.withColumns({
        START: _date(as_of),
        END: _date(rules.OPEN_END_DATE),
        CURRENT: F.lit(True),
    })
    keyed = assign_keys(versions, [*natural_key, START], key_col)
    return keyed.select(key_col, *incoming.columns, START, END, CURRENT)


def scd2_merge(stored: DataFrame, incoming: DataFrame, business_key: str, tracked: Sequence[str],
               as_of: str | dt.date, key_col: str) -> DataFrame:
    """Apply one extract as type 2 history.

    A new key opens a version from ``as_of``.  A key whose tracked values
    differ from its current version (null equal to null) closes that version
    at ``as_of`` and opens a new one.  Unchanged and absent keys keep their
    rows.  Validity intervals are [start, end).
    """
    attrs = [c for c in incoming.columns]
    current = (stored.where(F.col(CURRENT))
                     .select(F.col(business_key).alias("_bk"),
                             *[F.col(t).alias(f"_cur_{t}") for t in tracked],
                             F.lit(True).alias("_stored")))
    joined = incoming.join(current, incoming[business_key] == current["_bk"], "left")
    unchanged = None
    for t in tracked:
        term = F.col(t).eqNullSafe(F.col(f"_cur_{t}"))
        unchanged = term if unchanged is None else unchanged & term
    is_new = F.col("_stored").isNull()
    opened = (joined.where(is_new | ~unchanged)
                    .select(*attrs, F.when(is_new, F.lit(False)).otherwise(F.lit(True)).alias("_closes")))
    closing_keys = opened.where("_closes").select(F.col(business_key).alias("_close_bk"))
    open_rows = opened.drop("_closes").withColumns({
        START: _date(as_of), END: _date(rules.OPEN_END_DATE), CURRENT: F.lit(True)})

    marked = stored.join(closing_keys, stored[business_key] == closing_keys["_close_bk"], "left")
    closes = F.col(CURRENT) & F.col("_close_bk").isNotNull()
    kept = marked.withColumns({
        END: F.when(closes, _date(as_of)).otherwise(F.col(END)),
        CURRENT: F.when(closes, F.lit(False)).otherwise(F.col(CURRENT)),
    }).drop("_close_bk")

    start = max_key(stored, key_col)
    fresh = assign_keys(open_rows, [business_key, START], key_col, start)
    return kept.select(*stored.columns).unionByName(fresh.select(*stored.columns))


def versions_from_observations(observations: DataFrame, key: str, observed: str, order: str,
                               tracked: Sequence[str]) -> DataFrame:
    """Type 2 history that follows from what was seen when, in whatever order it became known.

    ``observations`` says what a ``key`` was like on a date.  In the order of dates,
    each run of equal ``tracked`` values (null equal to null) is one version, from
    the run's first date to the next run's.  Of several rows of a key for one date
    the first by ``order`` counts.  Other columns are those of a run's first row.
    """
    rest = [c for c in observations.columns if c not in (key, observed)]
    seen = observations.groupBy(key, observed).agg(F.min_by(F.struct(*rest), order).alias("_seen")).select(
        key, observed, "_seen.*")
    by_date = Window.partitionBy(key).orderBy(observed)
    same = reduce(and_, [F.col(t).eqNullSafe(F.lag(t).over(by_date)) for t in tracked])
    first = F.row_number().over(by_date) == 1
    runs = seen.withColumn("_starts", first | ~same).where("_starts").drop("_starts", order)
    following = F.lead(observed).over(by_date)
    return runs.withColumns({END: F.coalesce(following, _date(rules.OPEN_END_DATE)), CURRENT: following.isNull()}).withColumnRenamed(
        observed, START)


def scd3_merge(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], current: str,
               previous: str, key_col: str | None = None) -> DataFrame:
    """Apply incoming members as type 3 history.

    New members are inserted as they come.  For a member in both whose
    incoming ``current`` differs from the stored one (null equal to null),
    ``previous`` takes the stored current and ``current`` the incoming value.
    Other stored members stay as stored.  Presence is tracked with flags, so a
    stored null direction is never mistaken for a missing member.  With
    ``key_col``, stored members keep their surrogate keys and new members get
    fresh ones above them.
    """
    s_cols = [c for c in stored.columns]
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in s_cols], F.lit(True).alias("_in_s"))
    i = incoming.select(*[F.col(c).alias(f"_i_{c}") for c in incoming.columns], F.lit(True).alias("_in_i"))
    cond = None
    for k in keys:
        term = F.col(f"_s_{k}").eqNullSafe(F.col(f"_i_{k}"))
        cond = term if cond is None else cond & term
    j = s.join(i, cond, "full_outer")
    in_s = F.col("_in_s").isNotNull()
    in_i = F.col("_in_i").isNotNull()
    changed = in_s & in_i & ~F.col(f"_s_{current}").eqNullSafe(F.col(f"_i_{current}"))

    out_cols = []
    for c in s_cols:
        if c == key_col:
            out_cols.append(F.col(f"_s_{c}").alias(c))
            continue
        inc = F.col(f"_i_{c}") if c in incoming.columns else F.lit(None)
        if c == previous:
            value = F.when(~in_s, inc).when(changed, F.col(f"_s_{current}")).otherwise(F.col(f"_s_{c}"))
        elif c == current:
            value = F.when(~in_s, inc).when(changed, F.col(f"_i_{current}")).otherwise(F.col(f"_s_{c}"))
        else:
            value = F.when(~in_s, inc).otherwise(F.col(f"_s_{c}"))
        out_cols.append(value.alias(c))
    merged = j.select(*out_cols)
    if key_col is None:
        return merged
    start = max_key(stored, key_col)
    old = merged.where(F.col(key_col).isNotNull())
    new = assign_keys(merged.where(F.col(key_col).isNull()).drop(key_col), keys, key_col, start)
    return old.unionByName(new.select(*merged.columns))
