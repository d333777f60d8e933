"""Scalar lifecycle expressions used by the issue fact and its reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"
EN_DASH = "–"

# Status and bucket labels of the issue fact.
CLOSED = "closed"
DEFAULT_STATUS = "raised"
BUCKET_CLOSED = "Closed"
BUCKET_NEW = "New (<7 Days)"
BUCKET_STALE = "Stale (8-30 Days)"
BUCKET_CRITICAL = "Critical (>30 Days)"
UNKNOWN_DATE_KEY = 19000101


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def drop_null_rows(df, column: str):
    """Keep rows whose ``column`` is not null."""
    return df.where(F.col(column).isNotNull())


def normalize_dashes(title) -> Column:
    """Every em dash and en dash becomes '-'; nothing else changes (length is kept)."""
    return F.translate(_c(title), EM_DASH + EN_DASH, "--")


def default_status(status) -> Column:
    return F.coalesce(_c(status), F.lit(DEFAULT_STATUS))


def date_key(ts) -> Column:
    """Integer yyyyMMdd of a timestamp's date; the unknown member when null."""
    return F.coalesce(F.date_format(_c(ts), "yyyyMMdd").cast("int"), F.lit(UNKNOWN_DATE_KEY))


def clamped_days(start, end) -> Column:
    """Calendar days from start to end, never negative; a missing side counts as 0."""
    return F.coalesce(F.greatest(F.lit(0), F.datediff(_c(end), _c(start))), F.lit(0))


def is_closed(status) -> Column:
    """True only when the status is exactly 'closed' (case-sensitive, null is not closed)."""
    return F.coalesce(_c(status) == F.lit(CLOSED), F.lit(False))


def age_bucket(status, identified_date, as_of_date) -> Column:
    """Closed first; then the unclamped age in days: <=7 new, <=30 stale, else critical."""
    age = F.datediff(_c(as_of_date), _c(identified_date))
    return (
        F.when(is_closed(status), F.lit(BUCKET_CLOSED))
        .when(age <= 7, F.lit(BUCKET_NEW))
        .when(age <= 30, F.lit(BUCKET_STALE))
        .otherwise(F.lit(BUCKET_CRITICAL))
    )


def element_count(array) -> Column:
    """Number of elements, 0 for a null array (independent of the sizeOfNull setting)."""
    a = _c(array)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def map_non_null_count(bag) -> Column:
    """Number of entries with a non-null value in a map, 0 for a null map."""
    m = _c(bag)
    return F.when(m.isNull(), F.lit(0)).otherwise(
        F.size(F.filter(F.map_values(m), lambda x: x.isNotNull()))
    )
