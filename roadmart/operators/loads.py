"""Loading policies for dimensions: what is stored stays, and only new rows are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.keys import new_members
from roadmart.session import stored
from roadmart.sources.store import Transaction


def append_new_keys(tx: Transaction, table: str, incoming: DataFrame, key_cols: Sequence[str],
                    extra: dict | None = None) -> DataFrame:
    """Append to ``table`` the incoming rows whose key it does not hold yet.

    A missing table is created.  ``extra`` adds literal columns to the appended
    rows.  Returns the whole table.
    """
    new = incoming.dropDuplicates(list(key_cols))
    if tx.exists(table):
        new = new.join(tx.read(table).select(*key_cols), list(key_cols), "left_anti")
    return tx.append(table, new.withColumns({k: F.lit(v) for k, v in (extra or {}).items()}))


def seed_if_empty(tx: Transaction, table: str, incoming: DataFrame) -> DataFrame:
    """Write ``incoming`` to ``table`` only when the table is absent or has no
    rows; otherwise leave it as stored."""
    stored = tx.read_or_none(table)
    if stored is not None and not stored.isEmpty():
        return stored
    return tx.write(table, incoming)


def append_members(tx: Transaction, table: str, incoming: DataFrame, natural_key: Sequence[str],
                   key_col: str) -> DataFrame:
    """Append new members with fresh surrogate keys; stored members keep theirs.

    The table holds ``key_col`` and the natural key columns.
    """
    fresh = new_members(tx.read_or_none(table), incoming, natural_key, key_col)
    return tx.append(table, fresh.select(key_col, *natural_key))


def replace_rows(tx: Transaction, table: str, key: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to ``table`` in place of those with the same ``key``; returns the whole table."""
    rows = stored(rows)
    if rows.isEmpty():
        return tx.read(table)
    tx.remove(table, rows.select(key))
    return tx.append(table, rows)
