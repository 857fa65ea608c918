"""Jobs compared with their DuckDB statements over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from roadmart.plans import jobs, sql_statements


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", sorted(sql_statements.ORACLE_SQL))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_dir, name, sample):
    folder = os.path.join(data_dir, sample)
    con = duckdb.connect()
    for t in ("collisions", "reducer_requests", "request_deltas", "vehicle_mapping"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql_statements.ORACLE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert _rows(got) == _rows(expected)
