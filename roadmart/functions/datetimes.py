"""Date and time parsing and calendar keys.

Parsing is explicit: each accepted text form is a whole-value pattern, the
parts are assembled with ``try_make_timestamp_ntz``, and anything else (an
impossible date, hour 24, a stray token) gives null instead of raising.
Results are zoneless timestamps, so no session time zone or clock change can
shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_US_DATE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

# month/day/year alone, with 24-hour hour:minute, or with 12-hour time, seconds and AM/PM
_US = rf"^{_US_DATE}(?: ([0-9]{{1,2}}):([0-9]{{2}})(?::([0-9]{{2}}) ([AaPp])[Mm])?)?\z"
# ISO year-month-day, optionally with a time
_ISO = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
        r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?)?\z")
_MARK = "\u0001"
# Crash dates, joined to their time: month/day/year, or ISO with a midnight time. There is no year 0.
_CRASH_TIME = r"\|([0-9]{1,2}:[0-9]{2})\z"
_CRASH_US = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})" + _CRASH_TIME
_CRASH_ISO = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})T00:00:00(?:\.0+)?" + _CRASH_TIME


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ts(y, mo, d, h, mi, s) -> Column:
    """The timestamp of these parts; null if there is none (year 0 and second 60 included)."""
    return F.when((y > 0) & (s < 60), F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_timestamp(c: Column | str) -> Column:
    """Parse a request date column into ``timestamp_ntz``; null when unreadable."""
    c = _as_col(c)
    # Each pattern puts its parts in one order: year, month, day, hour, minute, second, A or P.
    marked = F.regexp_replace(F.when(~F.contains(c, F.lit(_MARK)), c), _US, _MARK.join(f"${i}" for i in (3, 1, 2, 4, 5, 6, 7)))
    marked = F.regexp_replace(marked, _ISO, _MARK.join(f"${i}" for i in range(1, 7)) + _MARK)

    def timestamp(part: Column) -> Column:
        year, month, day, hour, minute, second = (part[i].try_cast("int") for i in range(6))
        half = F.upper(part[6])
        hour = F.when(half == "", F.coalesce(hour, F.lit(0))).when(
            hour.between(1, 12), hour % 12 + F.when(half == "P", 12).otherwise(0))
        return F.when(F.size(part) == 7, _ts(year, month, day, hour, F.coalesce(minute, F.lit(0)), F.coalesce(second, F.lit(0))))

    # Inside ``transform`` the parts are found once, not again wherever one is used.
    return F.transform(F.array(F.split(marked, _MARK)), timestamp)[0]


def crash_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Combine crash date and time text into one ``timestamp_ntz``.

    Null when either part is null or unreadable, or the date or time is
    impossible ('02/30/2020', '24:00', '9.05').
    """
    # Text in neither form keeps its bar, with which nothing is a timestamp.
    text = F.concat(_as_col(date_col), F.lit("|"), _as_col(time_col))
    text = F.regexp_replace(text, _CRASH_US, "$3-$1-$2 $4:00")
    return F.regexp_replace(text, _CRASH_ISO, "$1 $2:00").try_cast("timestamp_ntz")


DATETIME_PARTS = ("year", "month", "day", "hour", "minute", "second")


def with_datetime_parts(df: DataFrame, column: str) -> DataFrame:
    """Add integer columns ``<part>_<column>`` for the six parts of a timestamp."""
    c = F.col(column)
    exprs = {
        f"year_{column}": F.year(c),
        f"month_{column}": F.month(c),
        f"day_{column}": F.dayofmonth(c),
        f"hour_{column}": F.hour(c),
        f"minute_{column}": F.minute(c),
        f"second_{column}": F.second(c).cast("int"),
    }
    return df.withColumns({k: v.cast("int") for k, v in exprs.items()})


def date_dim_id(date: Column | str) -> Column:
    """'DATE' followed by yyyyMMdd."""
    return F.concat(F.lit("DATE"), F.date_format(_as_col(date), "yyyyMMdd"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def time_text(ts: Column | str) -> Column:
    """Time of day as 'HH:mm:ss'."""
    ts = _as_col(ts)
    return F.concat_ws(":", _two(F.hour(ts)), _two(F.minute(ts)), _two(F.second(ts).cast("int")))


def time_dim_id(ts: Column | str) -> Column:
    """'TIME' followed by HHmmss of a timestamp."""
    ts = _as_col(ts)
    return F.concat(F.lit("TIME"), _two(F.hour(ts)), _two(F.minute(ts)), _two(F.second(ts).cast("int")))


def month_year_id(ts_or_date: Column | str) -> Column:
    """Unpadded month, '_', year ('3_2020')."""
    c = _as_col(ts_or_date)
    return F.concat(F.month(c).cast("string"), F.lit("_"), F.year(c).cast("string"))
