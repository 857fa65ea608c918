"""Raw extracts: declared schemas and the source's null tokens.

Every load starts here.  Tables are read with a declared schema (never
inferred, so ZIP codes stay text) and string values that the source feed
uses as "missing" markers become real nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values that the source feed writes for a missing value.  A string field
# exactly equal to one of them (case and blanks counting) is read as null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CASUALTY_COLUMNS = (
    "number_of_persons_injured", "number_of_persons_killed",
    "number_of_pedestrians_injured", "number_of_pedestrians_killed",
    "number_of_cyclist_injured", "number_of_cyclist_killed",
    "number_of_motorist_injured", "number_of_motorist_killed",
)
FACTOR_COLUMNS = tuple(f"contributing_factor_vehicle_{i}" for i in range(1, 6))
VEHICLE_COLUMNS = tuple(f"vehicle_type_code_{i}" for i in range(1, 6))

COLLISIONS_SCHEMA = _schema(
    ("line_no", _L), ("collision_id", _L), ("crash_date", _S), ("crash_time", _S),
    ("borough", _S), ("zip_code", _S), ("latitude", _D), ("longitude", _D),
    ("on_street_name", _S), ("cross_street_name", _S), ("off_street_name", _S),
    *[(c, _I) for c in CASUALTY_COLUMNS],
    *[(c, _S) for c in FACTOR_COLUMNS],
    *[(c, _S) for c in VEHICLE_COLUMNS],
)

# The sixteen administrative request columns the warehouse never uses.
ADMIN_COLUMNS = (
    "second_study_code", "cb_letter_request_date", "cb_letter_recieved_date",
    "requestor_letter_reply_date", "bcts_num", "ccu_num", "markings_date",
    "old_sign", "new_sign", "lion_key", "oft", "cb", "old_sign1", "new_sign1",
    "old_sign2", "new_sign2",
)

_REQUEST_FIELDS = (
    ("project_code", _S), ("segment_id", _S), ("project_status", _S),
    ("on_street", _S), ("from_street", _S), ("to_street", _S), ("borough", _S),
    ("from_latitude", _D), ("from_longitude", _D), ("to_latitude", _D),
    ("to_longitude", _D), ("traffic_direction_desc", _S), ("date_added", _S),
    ("request_date", _S), ("installation_date", _S), ("closed_date", _S),
    *[(c, _S) for c in ADMIN_COLUMNS],
)

REQUESTS_SCHEMA = _schema(("line_no", _L), *_REQUEST_FIELDS)
REQUEST_DELTAS_SCHEMA = _schema(("line_no", _L), ("extract_date", T.DateType()), *_REQUEST_FIELDS)
VEHICLE_MAPPING_SCHEMA = _schema(("line_no", _L), ("vehicle_type", _S), ("convert_to", _S))

SCHEMAS = {
    "collisions": COLLISIONS_SCHEMA,
    "reducer_requests": REQUESTS_SCHEMA,
    "request_deltas": REQUEST_DELTAS_SCHEMA,
    "vehicle_mapping": VEHICLE_MAPPING_SCHEMA,
}


def null_token_to_null(c: Column) -> Column:
    """Null for a value exactly equal to a null token, the value otherwise."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nullify_tokens(df: DataFrame) -> DataFrame:
    """Apply :func:`null_token_to_null` to every string column of ``df``."""
    cols = {
        f.name: null_token_to_null(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(cols) if cols else df


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw extract with its declared schema and null tokens removed.

    Column selection and filters applied later reach the Parquet scan, since
    the token rule is a per-column projection.
    """
    schema = SCHEMAS[table]
    df = spark.read.schema(schema).parquet(table_path(source_dir, table))
    return nullify_tokens(df)


def raw_data_columns(df: DataFrame, order_col: str = "line_no") -> list[str]:
    """Columns that make up a record: everything except the feed position."""
    return [c for c in df.columns if c != order_col]
