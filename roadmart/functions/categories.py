"""Column expressions for categorical request and crash fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.functions import rules
from roadmart.functions.streets import literal_map


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_category(c: Column | str) -> Column:
    """Outcome category of a workflow status; unlisted or null give 'Other'.

    Matching is exact (case, blanks and punctuation count).
    """
    lookup = {status: cat for cat, statuses in rules.STATUS_CATEGORIES.items() for status in statuses}
    return F.coalesce(F.try_element_at(literal_map(lookup), _as_col(c)), F.lit(rules.OTHER_CATEGORY))


def clean_factor(c: Column | str) -> Column:
    """Null and placeholder codes become one label; other values upper-cased.

    The placeholder test is case-sensitive and comes first, so
    'Unspecified' survives as 'UNSPECIFIED'.
    """
    c = _as_col(c)
    return (F.when(c.isNull() | c.isin(*rules.FACTOR_PLACEHOLDERS), F.lit(rules.NO_FACTOR_LABEL))
            .otherwise(F.upper(c)))


def request_id(project_code: Column | str, segment_id: Column | str) -> Column:
    """Natural request id 'project_segment'; a null part is written 'nan'."""
    return F.concat(
        F.coalesce(_as_col(project_code), F.lit("nan")),
        F.lit("_"),
        F.coalesce(_as_col(segment_id), F.lit("nan")),
    )


def is_approved(category: Column | str) -> Column:
    return _as_col(category).startswith(rules.APPROVED_PREFIX)


def is_denied(category: Column | str) -> Column:
    return _as_col(category) == rules.DENIED_CATEGORY


def is_in_review(category: Column | str) -> Column:
    return _as_col(category) == rules.IN_REVIEW_CATEGORY
