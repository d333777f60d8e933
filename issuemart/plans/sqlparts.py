"""Shared fragments of the DuckDB reference queries kept beside each job.

The reference queries restate each job's result in plain SQL over the same tables
(registered as views under their table names) so that tests can compare the Spark
plan with an independent formulation.
"""

from __future__ import annotations

# Current records: each non-null Id's row with the latest received_at.
CURRENT_RECORDS_CTE = (
    "cur AS (SELECT * FROM issue_records WHERE Id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY Id ORDER BY received_at DESC) = 1)"
)

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO = _DATE + "([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"


def ts(v: str) -> str:
    """DuckDB expression: UTC timestamp of mixed-format text ``v`` (null if unusable)."""
    t = f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({v}, '[0-9]{{13}}') THEN epoch_ms(TRY_CAST({v} AS BIGINT)) "
        f"WHEN length({v}) = 10 THEN CASE WHEN regexp_full_match({v}, '{_DATE}') "
        f"THEN CAST(TRY_CAST({v} AS DATE) AS TIMESTAMP) END "
        f"WHEN regexp_full_match({t}, '{_DATE}') THEN CAST(TRY_CAST({t} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '{_ISO}') THEN timezone('UTC', TRY_CAST("
        f"CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {t} "
        f"ELSE {t} || '+00:00' END AS TIMESTAMPTZ)) END)"
    )


def days(start: str, end: str) -> str:
    """Calendar days between two dates as INTEGER (null if either is null)."""
    return f"CAST(date_diff('day', {start}, {end}) AS INTEGER)"


def clamp(expr: str) -> str:
    return f"CAST(coalesce(greatest(0, {expr}), 0) AS INTEGER)"


# The issue fact restated: one row per current record with dates, KPIs and bucket.
FACT_CTES = (
    "WITH " + CURRENT_RECORDS_CTE + ", "
    "base AS (SELECT Id, Title, Type, ImpactsCustomer, IsExternalIssue, issueStatus.Status AS st, "
    "modifiedByUser.Id AS mod_id, coalesce(len(owners), 0) AS n_owners, "
    + ts("RaisedAtTimestamp") + " AS c_ts, " + ts("DateIdentified") + " AS i_ts, "
    + ts("DateOccurred") + " AS o_ts, "
    "(SELECT max(" + ts("e.timestamp") + ") FROM (SELECT unnest(events) AS e) "
    "WHERE e.event = 'closed') AS r_ts FROM cur), "
    "snap AS (SELECT max(c_ts) AS s FROM base), "
    "sightings AS ("
    "SELECT o.user.Id AS uid, o.user.FriendlyName AS nm, o.user.Email AS em, 'Owner' AS role "
    "FROM (SELECT unnest(owners) AS o FROM cur) "
    "UNION ALL SELECT c.user.Id, c.user.FriendlyName, c.user.Email, 'Contributor' "
    "FROM (SELECT unnest(contributors) AS c FROM cur) "
    "UNION ALL SELECT modifiedByUser.Id, modifiedByUser.FriendlyName, modifiedByUser.Email, 'Modifier' FROM cur "
    "UNION ALL SELECT e.by.Id, e.by.FriendlyName, NULL, 'EventActor' "
    "FROM (SELECT unnest(events) AS e FROM cur)), "
    "people AS (SELECT CAST(row_number() OVER (ORDER BY uid) AS BIGINT) AS PersonKey, uid AS SourceUserId, "
    "coalesce(max(nm), 'Unknown') AS Name, coalesce(max(em), 'Unknown') AS Email, "
    "string_agg(DISTINCT role, ',' ORDER BY role) AS KnownRoles "
    "FROM sightings WHERE uid IS NOT NULL GROUP BY uid), "
    "fact AS (SELECT CAST(row_number() OVER (ORDER BY b.Id) AS BIGINT) AS IssueKey, b.Id AS NaturalKey, "
    "p.PersonKey AS ModifiedByPersonKey, CAST(c_ts AS DATE) AS CreatedDate, CAST(o_ts AS DATE) AS OccurredDate, "
    "CAST(i_ts AS DATE) AS IdentifiedDate, CAST(r_ts AS DATE) AS ResolutionDate, "
    "coalesce(CAST(strftime(c_ts, '%Y%m%d') AS INTEGER), 19000101) AS CreatedDateKey, "
    "replace(replace(b.Title, '—', '-'), '–', '-') AS Title, b.Type, "
    "coalesce(st, 'raised') AS CurrentStatus, IsExternalIssue, ImpactsCustomer, "
    "CAST(n_owners AS BIGINT) AS OwnerCount, "
    + clamp(days("CAST(o_ts AS DATE)", "CAST(i_ts AS DATE)")) + " AS DaysToIdentify, "
    + clamp(days("CAST(i_ts AS DATE)", "CAST(r_ts AS DATE)")) + " AS DaysToResolve, "
    + clamp(days("CAST(i_ts AS DATE)", "CAST(s AS DATE)")) + " AS IssueAgeDays, "
    "coalesce(st, '') <> 'closed' AS IsOpen, n_owners = 0 AS IsOrphaned, "
    "CASE WHEN st = 'closed' THEN 'Closed' "
    "WHEN " + days("CAST(i_ts AS DATE)", "CAST(s AS DATE)") + " <= 7 THEN 'New (<7 Days)' "
    "WHEN " + days("CAST(i_ts AS DATE)", "CAST(s AS DATE)") + " <= 30 THEN 'Stale (8-30 Days)' "
    "ELSE 'Critical (>30 Days)' END AS AgeBucket "
    "FROM base b CROSS JOIN snap LEFT JOIN people p ON p.SourceUserId = b.mod_id)"
)
