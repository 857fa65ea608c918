"""The request history dimension, derived from what each extract said.

``request_observations`` keeps the status of every request on the date of every
extract that held it; ``requestdim`` has the versions that follow.  Both only get
what an extract changes, and since versions follow from the dates alone, extracts
may arrive in any order, late, in parts or again, with the same history in the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.history import CURRENT, END, START, versions_from_observations
from roadmart.operators.keys import assign_keys, max_key
from roadmart.plans import staging
from roadmart.session import stored
from roadmart.sources.store import SnapshotStore, Transaction

INITIAL_AS_OF = dt.date(2024, 1, 1)

REQUESTDIM_COLUMNS = ("requestdimid", "requestid", "projectcode", "segmentid", "projectstatus", "statuscategory",
                      START, END, CURRENT)
OBSERVATIONS = "request_observations"


_ATTRIBUTES = tuple(f"{column} as {name}" for column, name in (
    ("request_id", "requestid"), ("project_code", "projectcode"), ("segment_id", "segmentid"),
    ("project_status", "projectstatus"), ("status_category", "statuscategory")))


def request_versions_input(requests: DataFrame) -> DataFrame:
    """Staged or prepared requests as request-dimension attributes."""
    return requests.selectExpr(*_ATTRIBUTES)


def current_requests(requestdim: DataFrame) -> DataFrame:
    return requestdim.where(F.col(CURRENT))


def observe_requests(tx: Transaction, requests: DataFrame, day: dt.date) -> bool:
    """Enter an extract's requests, as they were on ``day``, into the history.

    ``requests`` are prepared ones, one per project and segment.  Returns whether
    any of them hadn't been entered before.
    """
    seen = requests.selectExpr("line_no", *_ATTRIBUTES).withColumn("observed", F.lit(day))
    if tx.exists(OBSERVATIONS):
        known = tx.read(OBSERVATIONS).where(F.col("observed") == F.lit(day)).select("line_no")
        seen = seen.join(known, "line_no", "left_anti")
    seen = stored(seen)
    if seen.isEmpty():
        return False
    touched = seen.select("requestid").distinct()
    observations = tx.append(OBSERVATIONS, seen, partition_by=["observed"]).join(touched, "requestid", "left_semi")
    versions = versions_from_observations(observations, "requestid", "observed", "line_no", ["projectstatus"])
    _write_versions(tx, versions.select(*REQUESTDIM_COLUMNS[1:]), touched)
    return True


def _write_versions(tx: Transaction, versions: DataFrame, touched: DataFrame) -> None:
    """Bring the stored versions of the ``touched`` requests to ``versions``, writing only what differs."""
    version = ["requestid", START]
    if not tx.exists("requestdim"):
        tx.write("requestdim", assign_keys(versions, version, "requestdimid").select(*REQUESTDIM_COLUMNS))
        return
    known = stored(tx.read("requestdim").join(touched, "requestid", "left_semi"))
    versions = stored(versions)
    keys = known.select(*version, "requestdimid")
    changed = versions.subtract(known.select(*versions.columns)).join(keys, version, "left")
    fresh = assign_keys(changed.where("requestdimid is null").drop("requestdimid"), version, "requestdimid",
                        max_key(tx.read("requestdim"), "requestdimid"))
    rows = stored(changed.where("requestdimid is not null").unionByName(fresh).select(*REQUESTDIM_COLUMNS))
    gone = known.select(*versions.columns).subtract(versions).join(keys, version).select("requestdimid")
    tx.remove("requestdim", gone)
    tx.append("requestdim", rows)


def extract_dates(deltas_raw: DataFrame) -> list[dt.date]:
    return [r[0] for r in deltas_raw.select("extract_date").distinct().orderBy("extract_date").collect()]


def extract_of(deltas_raw: DataFrame, day: dt.date) -> DataFrame:
    """One extract's requests, cleaned up to, but not including, the borrowed ZIP."""
    return staging.prepare_requests(deltas_raw.where(F.col("extract_date") == F.lit(day)).drop("extract_date"))


def apply_request_extracts(store: SnapshotStore, deltas_raw: DataFrame) -> DataFrame:
    """Enter every extract of ``deltas_raw`` into the stored history, published after each one.

    Whatever was entered before changes nothing, so a stopped run can be repeated.
    """
    for day in extract_dates(deltas_raw):
        tx = store.transaction()
        if observe_requests(tx, extract_of(deltas_raw, day), day):
            tx.commit()
    return store.read("requestdim")


def request_history_load(store: SnapshotStore, requests: DataFrame, deltas_raw: DataFrame,
                         as_of: dt.date = INITIAL_AS_OF) -> DataFrame:
    """The history of the first full extract (staged or prepared ``requests``) and every later one."""
    if not store.exists("requestdim"):
        tx = store.transaction()
        observe_requests(tx, requests, as_of)
        tx.commit()
    return apply_request_extracts(store, deltas_raw)
