"""Warehouse loads: raw extracts to a published, consistent snapshot.

``full_load`` writes both staging tables, appends new members to the eight
dimensions, builds the four facts from staging and publishes everything at once.
Rerunning it on the same inputs, or after a stop, gives identical tables:
dimensions only gain members they lack, facts are rebuilt rather than appended,
and surrogate keys depend only on natural keys.  ``plans.refresh`` keeps a
loaded warehouse up to date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.history import scd2_merge, scd3_merge
from roadmart.operators.keys import assign_keys
from roadmart.operators.loads import append_members, append_new_keys, replace_rows
from roadmart.operators.quality import row_reconciliation
from roadmart.plans import dimensions as dims
from roadmart.plans import facts
from roadmart.plans import staging
from roadmart.plans.incremental import initial_crash_state
from roadmart.plans.request_history import (INITIAL_AS_OF, REQUESTDIM_COLUMNS, current_requests, observe_requests,
                                            request_versions_input)
from roadmart.session import stored
from roadmart.sources.csv_extract import read_csv_extract
from roadmart.sources.raw import read_raw
from roadmart.sources.store import SnapshotStore, Transaction

REQUEST_TRACKED = ("projectstatus", "statuscategory")

WAREHOUSE_TABLES = (
    "staging_crashes", "staging_requests", "datedim", "timedim", "monthyeardim", "boroughdim",
    "vehicletypedim", "contributingfactor_dim", "streetdim", "requestdim", "crash_fact", "requestfact",
    "street_request_crash_fact", "crash_request_borough_month_fact",
)


def merge_request_extract(requestdim: DataFrame, staged_extract: DataFrame, as_of) -> DataFrame:
    """The history after one more extract, which must be later than all before."""
    return scd2_merge(requestdim, request_versions_input(staged_extract), "requestid", REQUEST_TRACKED,
                      as_of, "requestdimid").select(*REQUESTDIM_COLUMNS)


def merge_streets(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge street members as type 3 history, keeping stored surrogate keys."""
    if stored is None:
        return assign_keys(incoming, dims.STREET_KEY, "street_dim_id").select(
            "street_dim_id", *dims.STREET_COLUMNS)
    return scd3_merge(stored, incoming, dims.STREET_KEY, "traffic_direction_current",
                      "traffic_direction_previous", "street_dim_id").select("street_dim_id", *dims.STREET_COLUMNS)


@dataclass
class LoadResult:
    version: int
    tables: dict[str, DataFrame]


def load_calendar(tx: Transaction, *staged: DataFrame) -> dict[str, DataFrame]:
    """Add the dates and times that staged crashes and requests mention."""
    observed = stored(dims.observed_timestamps(*staged))
    datedim = append_new_keys(tx, "datedim", dims.dim_date(observed), ["date_dim_id"])
    timedim = append_new_keys(tx, "timedim", dims.dim_time(observed), ["time_dim_id"])
    monthyeardim = append_new_keys(tx, "monthyeardim", dims.dim_month_year(datedim), ["month_year_id"])
    return {"datedim": datedim, "timedim": timedim, "monthyeardim": monthyeardim}


def load_street_dimension(tx: Transaction, staged_crashes: DataFrame, staged_requests: DataFrame) -> DataFrame:
    """Merge the streets of staged crashes and requests; only members that are new or change are written."""
    incoming = dims.dim_street(dims.street_direction_history(staged_requests), staged_crashes)
    known = tx.read_or_none("streetdim")
    merged = merge_streets(known, incoming)
    if known is None:
        return tx.write("streetdim", merged)
    return replace_rows(tx, "streetdim", "street_dim_id", merged.subtract(known.select(*merged.columns)))


def load_small_dimensions(tx: Transaction, spark: SparkSession, staged_crashes: DataFrame) -> dict[str, DataFrame]:
    return {
        "boroughdim": append_members(tx, "boroughdim", dims.dim_borough(spark), ["borough"], "borough_dim_id"),
        "vehicletypedim": append_members(tx, "vehicletypedim", dims.vehicle_type_members(staged_crashes),
                                         ["vehiclename"], "vehicletype_dim_id"),
        "contributingfactor_dim": append_members(tx, "contributingfactor_dim",
                                                 dims.factor_members(staged_crashes),
                                                 ["contributing_factor"], "contributing_factor_id"),
    }


def build_facts(tx: Transaction, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the four facts, and what later refreshes of them start from."""
    sc, sr = t["staging_crashes"], t["staging_requests"]
    current = current_requests(t["requestdim"])
    out = {"crash_fact": tx.write("crash_fact", facts.crash_fact(
        sc, *[t[d] for d in ("streetdim", "datedim", "timedim", "monthyeardim", "vehicletypedim", "contributingfactor_dim")]))}
    out["requestfact"] = tx.write("requestfact", facts.request_fact(sr, t["boroughdim"], t["monthyeardim"], current))
    requests = tx.write("pair_requests", facts.pair_requests(facts.located_requests(sr, t["streetdim"], current)))
    out["street_request_crash_fact"] = tx.write("street_request_crash_fact",
                                                facts.street_request_crash_blocks(requests, facts.pair_crashes(sc)))
    tx.write("crash_borough_month", facts.crash_borough_month(sc, t["boroughdim"]))
    out["crash_request_borough_month_fact"] = build_borough_month_fact(tx)
    return out


def build_borough_month_fact(tx: Transaction) -> DataFrame:
    """Write the borough-month fact from the stored crash counts and the staged requests."""
    requests = facts.request_borough_month(tx.read("staging_requests"), tx.read("boroughdim"),
                                           current_requests(tx.read("requestdim")))
    return tx.write("crash_request_borough_month_fact", facts.borough_month_fact(tx.read("crash_borough_month"), requests))


def full_load(spark: SparkSession, store: SnapshotStore, collisions_raw: DataFrame,
              requests_raw: DataFrame, mapping_raw: DataFrame, as_of=INITIAL_AS_OF,
              corrected_streets: bool = False) -> LoadResult:
    """Raw extracts to a published warehouse snapshot (see module docstring).

    With ``corrected_streets``, only a standalone compass letter is expanded, and
    request streets get the spelling corrections that crash streets always get.
    """
    tx = store.transaction()
    t: dict[str, DataFrame] = {}
    prepared = stored(staging.prepare_requests(requests_raw, corrected_streets, corrected_streets))
    t["staging_crashes"] = initial_crash_state(tx, collisions_raw, staging.request_points(prepared),
                                               staging.vehicle_mapping_latest(mapping_raw), corrected_streets)
    t["staging_requests"] = tx.write("staging_requests", staging.stage_requests(prepared, tx.read("zip_first_seen")))
    t.update(load_calendar(tx, t["staging_crashes"], t["staging_requests"]))
    t["streetdim"] = load_street_dimension(tx, t["staging_crashes"], t["staging_requests"])
    t.update(load_small_dimensions(tx, spark, t["staging_crashes"]))
    observe_requests(tx, t["staging_requests"], as_of)
    t["requestdim"] = tx.read("requestdim")
    t.update(build_facts(tx, t))
    version = tx.commit()
    return LoadResult(version, t)


def full_load_from(spark: SparkSession, store: SnapshotStore, source_dir: str, as_of=INITIAL_AS_OF,
                   corrected_streets: bool = False) -> LoadResult:
    return full_load(spark, store, read_raw(spark, source_dir, "collisions"),
                     read_raw(spark, source_dir, "reducer_requests"),
                     read_raw(spark, source_dir, "vehicle_mapping"), as_of, corrected_streets)


def full_load_from_csv(spark: SparkSession, store: SnapshotStore, collisions: str, requests: str, mapping: str,
                       as_of=INITIAL_AS_OF, corrected_streets: bool = False) -> LoadResult:
    """The full load from headed CSV extracts; each path names a file or a folder of files."""
    return full_load(spark, store, read_csv_extract(spark, collisions, "collisions"),
                     read_csv_extract(spark, requests, "reducer_requests"),
                     read_csv_extract(spark, mapping, "vehicle_mapping"), as_of, corrected_streets)


def table_counts(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """One row per stored warehouse table: table_name, row_count."""
    out = None
    for name in WAREHOUSE_TABLES:
        part = store.read(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def reconciliation(store: SnapshotStore) -> DataFrame:
    """Rows lost or multiplied between staging and each fact."""
    sc, sr = store.read("staging_crashes"), store.read("staging_requests")
    cbm = facts.crash_borough_month(sc, store.read("boroughdim"))
    return row_reconciliation([
        ("crash_fact", sc, store.read("crash_fact")),
        ("requestfact", sr, store.read("requestfact")),
        ("street_request_crash_fact", sr, store.read("street_request_crash_fact")),
        ("crash_request_borough_month_fact", cbm, store.read("crash_request_borough_month_fact")),
    ])
