"""The warehouse's stored tables: Parquet tables partitioned by load.

Each write adds a partition ``load=<number>`` to its table's folder and touches
no other file.  When everything of a run is written, the table
``finished_loads`` gets a row for each of its writes, all in one file.  Readers only take
partitions named there, so they see a run whole or not at all, and a run that
was stopped leaves nothing but partitions nobody reads.

Rows that a run changes are replaced one by one: their keys are noted in a table
of their own, and readers leave out what was written under these keys before.
So a small change to a large table writes a few rows.

A table written as blocks of pairs (see ``operators.pairs``) is read as its pairs.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.operators.pairs import LEFT, unfold_pairs, without_rows

_LOADS_SCHEMA = "load long, table_name string, replaces boolean, schema string, note string"
_LOAD = "load"


@dataclass(frozen=True)
class _Write:
    """One partition of a table; with ``replaces``, earlier partitions no longer count."""

    load: int
    table_name: str
    replaces: bool
    schema: str
    note: str | None = None


class SnapshotStore:
    """Tables in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._finished: list[_Write] | None = None

    def finished(self) -> list[_Write]:
        """All writes of finished runs, in order."""
        if self._finished is None:
            try:
                rows = self.spark.read.schema(_LOADS_SCHEMA).parquet(f"{self.root}/finished_loads").collect()
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._finished = sorted((_Write(**r.asDict()) for r in rows), key=lambda w: w.load)
        return self._finished

    def refresh(self) -> None:
        """Look again which runs have finished."""
        self._finished = None

    def version(self) -> int:
        """The number of the last write of a finished run; 0 if there is none."""
        return self.finished()[-1].load if self.finished() else 0

    def note(self, name: str) -> str | None:
        """What the run that last wrote to ``name`` noted with it."""
        return next((w.note for w in reversed(self.finished()) if w.table_name == name), None)

    def exists(self, name: str) -> bool:
        return any(w.table_name == name for w in self.finished())

    def read(self, name: str) -> DataFrame:
        return self._read(name, self.finished())

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def transaction(self) -> "Transaction":
        return Transaction(self)

    def read_blocks(self, name: str) -> DataFrame:
        """A table of pairs in the blocks it is stored in."""
        return self._current_rows(name, self.finished()).drop(_LOAD)

    def _read(self, name: str, writes: Sequence[_Write]) -> DataFrame:
        rows = self._current_rows(name, writes).drop(_LOAD)
        return unfold_pairs(rows) if LEFT in rows.columns else rows

    def _current_rows(self, name: str, writes: Sequence[_Write]) -> DataFrame:
        current = _current(name, writes)
        if not current:
            raise KeyError(f"no table {name!r} in {self.root}")
        rows = self._partitions(name, current)
        for gone in sorted({w.table_name for w in writes if w.table_name.startswith(f"{name}_gone_by_")}):
            later = [w for w in _current(gone, writes) if w.load > current[0].load]
            if later:
                key = gone.removeprefix(f"{name}_gone_by_")
                keys = self._partitions(gone, later).select(F.col(key).alias("_gone"), F.col(_LOAD).alias("_gone_in"))
                if LEFT in rows.columns:
                    rows = without_rows(rows, key, keys, _LOAD)
                else:
                    rows = rows.join(keys, (F.col(key) == F.col("_gone")) & (F.col(_LOAD) < F.col("_gone_in")), "left_anti")
        return rows

    def _columns(self, name: str, writes: Sequence[_Write]) -> T.StructType:
        """The columns of table ``name`` as its files hold them."""
        return self._partitions(name, _current(name, writes)).drop(_LOAD).schema

    def _partitions(self, name: str, writes: Sequence[_Write]) -> DataFrame:
        folder = f"{self.root}/{name}"
        schema = T.StructType.fromJson(json.loads(writes[-1].schema)).add(_LOAD, "long")
        return self.spark.read.schema(schema).option("basePath", folder).parquet(
            *[f"{folder}/{_LOAD}={w.load}" for w in writes])


def _current(name: str, writes: Sequence[_Write]) -> list[_Write]:
    """The writes that make up a table: the last one that replaced it, and what was added since."""
    own = [w for w in writes if w.table_name == name]
    return own[max((i for i, w in enumerate(own) if w.replaces), default=0):]


class Transaction:
    """The writes of one run, which sees them at once; others do after ``commit``."""

    def __init__(self, store: SnapshotStore):
        self.store = store
        self.spark = store.spark
        self.pending: list[_Write] = []

    def _write(self, name: str, df: DataFrame, replaces: bool, partition_by: Sequence[str]) -> None:
        last = self.pending[-1].load if self.pending else self.store.version()
        load = max(last + 1, time.time_ns() // 1000)
        df.write.partitionBy(*partition_by).parquet(f"{self.store.root}/{name}/{_LOAD}={load}")
        self.pending.append(_Write(load, name, replaces, df.schema.json()))

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Make ``df`` the content of table ``name``, and return it as read from there."""
        self._write(name, df, True, partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add ``df`` to table ``name``, which is made if it doesn't exist, and return the whole table.

        A table's columns and their types stay as they are.
        """
        if self.exists(name):
            df = df.select(*[F.col(c.name).cast(c.dataType) for c in self.store._columns(name, self._writes())])
        self._write(name, df, not self.exists(name), partition_by)
        return self.read(name)

    def remove(self, name: str, keys: DataFrame) -> None:
        """Take the rows out of table ``name`` whose value in the only column of ``keys`` is in ``keys``.

        What is added under these keys afterwards counts.
        """
        (key,) = keys.columns
        self._write(f"{name}_gone_by_{key}", keys, False, ())

    def set_note(self, name: str, note: str) -> None:
        """Note something with this run's last write to ``name``."""
        i = max(i for i, w in enumerate(self.pending) if w.table_name == name)
        self.pending[i] = replace(self.pending[i], note=note)

    def _writes(self) -> list[_Write]:
        return [*self.store.finished(), *self.pending]

    def writes(self, name: str) -> int:
        """How often table ``name`` has been written or added to."""
        return sum(w.table_name == name for w in self._writes())

    def exists(self, name: str) -> bool:
        return self.store.exists(name) or any(w.table_name == name for w in self.pending)

    def read(self, name: str) -> DataFrame:
        return self.store._read(name, self._writes())

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def commit(self) -> int:
        """Let readers see this run's writes; returns the store's new version."""
        if self.pending:
            rows = [(w.load, w.table_name, w.replaces, w.schema, w.note) for w in self.pending]
            self.spark.createDataFrame(rows, _LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{self.store.root}/finished_loads")
            self.store._finished = [*self.store.finished(), *self.pending]
            self.pending = []
        return self.store.version()
