"""Mixed-format timestamp text to UTC timestamps, as native column expressions.

Rule, first match wins, for a text value ``v``:

1. exactly 13 digits: epoch milliseconds;
2. length exactly 10: must be a valid ``yyyy-MM-dd`` date, giving midnight UTC;
3. otherwise ``v`` trimmed of surrounding white space must be an ISO 8601 date or
   date-time: ``T`` or a space between date and time, optional fraction, optional ``Z``
   or ``+hh:mm``/``-hh:mm`` offset; no offset means UTC.

Anything else (impossible dates, epoch seconds, bare times, other date orders, empty
text, ``n/a``) is null. Every parsed text carries an explicit zone before it is cast, so
the session time zone never changes the instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MILLIS_PATTERN = r"^[0-9]{13}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
WHITE_SPACE_EDGES = r"^\s+|\s+$"


def _as_column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def normalize_timestamp(value) -> Column:
    """UTC timestamp for one mixed-format text column (name or Column); null if unusable.

    Works on plain columns and on lambda variables inside ``transform``/``filter``.
    """
    v = _as_column(value)
    trimmed = F.regexp_replace(v, WHITE_SPACE_EDGES, "")
    iso_text = (
        F.when(trimmed.rlike(DATE_PATTERN), F.concat(trimmed, F.lit("T00:00:00Z")))
        .when(trimmed.rlike(ZONE_SUFFIX_PATTERN), trimmed)
        .otherwise(F.concat(trimmed, F.lit("Z")))
    )
    return (
        F.when(v.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(v.cast("long")))
        .when(
            F.length(v) == 10,
            F.when(v.rlike(DATE_PATTERN), F.try_to_timestamp(F.concat(v, F.lit("T00:00:00Z")))),
        )
        .when(trimmed.rlike(ISO_PATTERN), F.try_to_timestamp(iso_text))
    )


def normalize_timestamps(df, columns: dict[str, str]):
    """Table-level form: ``{output: input}`` text columns to UTC timestamp columns."""
    return df.withColumns({out: normalize_timestamp(src) for out, src in columns.items()})


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in the (pinned UTC) session zone."""
    return _as_column(ts).cast("date")
