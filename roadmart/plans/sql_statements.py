"""DuckDB statements of what some jobs return, used to check them.

Each statement reads the raw tables, registered as views under their own
names (``collisions``, ``reducer_requests``, ``request_deltas``,
``vehicle_mapping``), and applies the feed's null tokens itself.
"""

from __future__ import annotations

from roadmart.functions import rules
from roadmart.sources.raw import NULL_TOKENS, SCHEMAS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _ingested(table: str) -> str:
    cols = []
    for f in SCHEMAS[table].fields:
        cols.append(f"{_clean(f.name)} AS {f.name}" if f.dataType.simpleString() == "string" else f.name)
    return f"(SELECT {', '.join(cols)} FROM {table})"


def _data_cols(table: str) -> str:
    return ", ".join(f.name for f in SCHEMAS[table].fields if f.name != "line_no")


_STATUS_CASE = " ".join(
    f"WHEN project_status IN ({', '.join(repr(s) for s in statuses)}) THEN '{cat}'"
    for cat, statuses in rules.STATUS_CATEGORIES.items())

VEHICLE_MAPPING_LATEST_SQL = f"""
SELECT vehicle_type, arg_max(convert_to, line_no) AS convert_to
FROM {_ingested('vehicle_mapping')} m
WHERE vehicle_type IS NOT NULL
GROUP BY vehicle_type
"""

FIRST_REQUEST_PER_SEGMENT_SQL = f"""
SELECT line_no, project_code, segment_id, project_status
FROM (SELECT *, row_number() OVER (PARTITION BY project_code, segment_id ORDER BY line_no) AS rn
      FROM {_ingested('reducer_requests')} r) t
WHERE rn = 1
"""

REQUEST_ID_SQL = f"""
SELECT line_no, coalesce(project_code, 'nan') || '_' || coalesce(segment_id, 'nan') AS request_id
FROM {_ingested('reducer_requests')} r
"""

STATUS_CATEGORY_SQL = f"""
SELECT project_status, CASE {_STATUS_CASE} ELSE 'Other' END AS status_category
FROM (SELECT DISTINCT project_status FROM {_ingested('reducer_requests')} r) s
"""

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {_data_cols(t)} FROM {_ingested(t)} a) d) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_data_cols(t)} FROM {_ingested(t)} b) e) AS BIGINT)
           AS surplus
FROM {t}"""
    for t in ("collisions", "reducer_requests", "request_deltas", "vehicle_mapping"))

_FACTORS = ", ".join(
    f"CASE WHEN contributing_factor_vehicle_{i} IS NULL OR contributing_factor_vehicle_{i} IN "
    f"({', '.join(repr(p) for p in rules.FACTOR_PLACEHOLDERS)}) THEN '{rules.NO_FACTOR_LABEL}' "
    f"ELSE upper(contributing_factor_vehicle_{i}) END AS factor_{i}"
    for i in range(1, 6))

FACTOR_CLEAN_SQL = f"""
SELECT line_no, {_FACTORS}
FROM (SELECT min(line_no) AS line_no, {_data_cols('collisions')}
      FROM {_ingested('collisions')} c GROUP BY ALL) d
"""

_BLANKS = r"[\s\x{00A0}\x{0085}\x{000B}\x{001C}-\x{001F}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

BOROUGH_NORMALIZE_SQL = f"""
SELECT raw_borough, upper(regexp_replace(raw_borough, '^{_BLANKS}+|{_BLANKS}+$', '', 'g')) AS borough
FROM (SELECT DISTINCT borough AS raw_borough FROM {_ingested('collisions')} c
      UNION SELECT DISTINCT borough FROM {_ingested('reducer_requests')} r) b
"""

ORACLE_SQL = {
    "vehicle_mapping_latest": VEHICLE_MAPPING_LATEST_SQL,
    "first_request_per_segment": FIRST_REQUEST_PER_SEGMENT_SQL,
    "request_id": REQUEST_ID_SQL,
    "status_category": STATUS_CATEGORY_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "factor_clean": FACTOR_CLEAN_SQL,
    "borough_normalize": BOROUGH_NORMALIZE_SQL,
}
