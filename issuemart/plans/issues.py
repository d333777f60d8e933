"""Issue marts: current records, the eight source tables, the person dimension,
the two bridges, the issue fact and the attribute fact.

Every job reads ``issue_records`` from ``tables_dir`` and reduces repeated deliveries
to each issue's current record (its latest ``received_at``) before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.functions.columns import drop_null_rows
from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.modeling import (
    latest_per_key,
    left_join_nullable_key,
    resolve_link_keys,
    survivorship,
    tagged_union,
    with_dense_key,
)
from issuemart.operators.nested import flatten_child_array, unpivot_bag
from issuemart.plans import sqlparts as Q
from issuemart.session import checkpoint_dir, pin_utc
from issuemart.sources.tables import read_table

RECORDS = "issue_records"

OWNER_FIELDS = {"UserId": "user.Id", "Name": "user.FriendlyName", "Email": "user.Email"}
DEPARTMENT_FIELDS = {"DepartmentTypeId": "type.DepartmentTypeId", "DepartmentName": "type.Name"}
ATTACHMENT_FIELDS = {
    "AttachmentId": "attachment_id",
    "FileName": "file_name",
    "FileSize": "size_bytes",
    "Source": "source",
}
EVENT_FIELDS = {
    "EventName": "event",
    "EventTimestamp": "timestamp",
    "TriggeredByUserId": "by.Id",
    "TriggeredByName": "by.FriendlyName",
    "Carrier": "carrier",
}

# Roles of the person dimension.
ROLE_OWNER = "Owner"
ROLE_CONTRIBUTOR = "Contributor"
ROLE_MODIFIER = "Modifier"
ROLE_EVENT_ACTOR = "EventActor"


# ---------------------------------------------------------------- current records

def current_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each non-null Id's latest delivery (copies at the same received_at are identical)."""
    cols = columns if columns is not None else [c for c in records.columns if c != "Id"]
    if "received_at" not in cols:
        cols = cols + ["received_at"]
    return latest_per_key(records.select("Id", *cols), "Id", "received_at", cols)


def load_current(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Read issue_records (only the needed columns) and reduce it to current records."""
    pin_utc(spark)
    return current_records(read_table(spark, tables_dir, RECORDS), columns)


def staged_current(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current records written once to the reliable checkpoint folder.

    For jobs that read the current records in several branches (dimension and fact,
    links and keys): the reduction of all deliveries, a full shuffle, then runs once,
    and the branches read its compact result.
    """
    checkpoint_dir(spark)
    return load_current(spark, tables_dir, columns).checkpoint(eager=True)


# ---------------------------------------------------------------- source tables

def src_issues_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The thirteen flat source columns (then ``extra``); a null parent struct gives null leaves."""
    return issues.select(
        F.col("Id").alias("IssueId"),
        "Title",
        "Type",
        F.col("RaisedAtTimestamp").alias("CreatedAt"),
        "DateIdentified",
        "DateOccurred",
        "Details",
        "ImpactsCustomer",
        "IsExternalIssue",
        F.col("issueStatus.Status").alias("SourceStatus"),
        F.col("modifiedByUser.Id").alias("ModifiedBy_UserId"),
        F.col("modifiedByUser.FriendlyName").alias("ModifiedBy_Name"),
        F.col("modifiedByUser.Email").alias("ModifiedBy_Email"),
        *(extra or []),
    )


def src_owners_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return flatten_child_array(issues, "Id", "owners", OWNER_FIELDS, extra=extra)


def src_contributors_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return flatten_child_array(issues, "Id", "contributors", OWNER_FIELDS, extra=extra)


def src_departments_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return flatten_child_array(issues, "Id", "departments", DEPARTMENT_FIELDS, extra=extra)


def src_tags_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return flatten_child_array(issues, "Id", "tags", None, extra=extra)


def src_attachments_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return flatten_child_array(issues, "Id", "attachments", ATTACHMENT_FIELDS, extra=extra)


def src_events_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return flatten_child_array(issues, "Id", "events", EVENT_FIELDS, extra=extra)


def src_custom_attributes_from(issues: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return unpivot_bag(issues, "Id", "CustomAttributeData", extra=extra)


SOURCE_TABLE_BUILDERS = {
    "src_Issues": src_issues_from,
    "src_Owners": src_owners_from,
    "src_Contributors": src_contributors_from,
    "src_Departments": src_departments_from,
    "src_Tags": src_tags_from,
    "src_Attachments": src_attachments_from,
    "src_Events": src_events_from,
    "src_CustomAttributes": src_custom_attributes_from,
}

FLAT_SOURCE_FIELDS = ["Title", "Type", "RaisedAtTimestamp", "DateIdentified", "DateOccurred", "Details",
         "ImpactsCustomer", "IsExternalIssue", "issueStatus", "modifiedByUser"]


def src_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current issue record projected to the thirteen flat source columns."""
    return src_issues_from(load_current(spark, tables_dir, FLAT_SOURCE_FIELDS))


def src_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per owners element of each current issue record."""
    return src_owners_from(load_current(spark, tables_dir, ["owners"]))


def src_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per contributors element of each current issue record."""
    return src_contributors_from(load_current(spark, tables_dir, ["contributors"]))


def src_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per departments element of each current issue record."""
    return src_departments_from(load_current(spark, tables_dir, ["departments"]))


def src_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tags element of each current issue record."""
    return src_tags_from(load_current(spark, tables_dir, ["tags"]))


def src_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attachments element of each current issue record."""
    return src_attachments_from(load_current(spark, tables_dir, ["attachments"]))


def src_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per events element of each current issue record; timestamps stay text."""
    return src_events_from(load_current(spark, tables_dir, ["events"]))


def src_custom_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-value rows of each current record's attribute bag, null values dropped."""
    return src_custom_attributes_from(load_current(spark, tables_dir, ["CustomAttributeData"]))


SRC_ISSUES_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueId, Title, Type, RaisedAtTimestamp AS CreatedAt, "
    "DateIdentified, DateOccurred, Details, ImpactsCustomer, IsExternalIssue, issueStatus.Status AS SourceStatus, "
    "modifiedByUser.Id AS ModifiedBy_UserId, modifiedByUser.FriendlyName AS ModifiedBy_Name, "
    "modifiedByUser.Email AS ModifiedBy_Email FROM cur"
)


def _child_sql(array: str, select: str) -> str:
    return (
        "WITH " + Q.CURRENT_RECORDS_CTE + f" SELECT Id AS IssueId, {select} "
        f"FROM (SELECT Id, unnest({array}) AS e FROM cur)"
    )


SRC_OWNERS_SQL = _child_sql("owners", "e.user.Id AS UserId, e.user.FriendlyName AS Name, e.user.Email AS Email")
SRC_CONTRIBUTORS_SQL = _child_sql(
    "contributors", "e.user.Id AS UserId, e.user.FriendlyName AS Name, e.user.Email AS Email"
)
SRC_DEPARTMENTS_SQL = _child_sql(
    "departments", "e.type.DepartmentTypeId AS DepartmentTypeId, e.type.Name AS DepartmentName"
)
SRC_TAGS_SQL = _child_sql("tags", "e AS Value")
SRC_ATTACHMENTS_SQL = _child_sql(
    "attachments",
    "e.attachment_id AS AttachmentId, e.file_name AS FileName, e.size_bytes AS FileSize, e.source AS Source",
)
SRC_EVENTS_SQL = _child_sql(
    "events",
    "e.event AS EventName, e.timestamp AS EventTimestamp, e.by.Id AS TriggeredByUserId, "
    "e.by.FriendlyName AS TriggeredByName, e.carrier AS Carrier",
)
SRC_CUSTOM_ATTRIBUTES_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT IssueId, AttributeKey, AttributeValue FROM ("
    "SELECT Id AS IssueId, unnest(map_keys(CustomAttributeData)) AS AttributeKey, "
    "unnest(map_values(CustomAttributeData)) AS AttributeValue FROM cur) WHERE AttributeValue IS NOT NULL"
)


# ---------------------------------------------------------------- timestamps and lifecycle parts

def normalized_timestamps_from(issues: DataFrame) -> DataFrame:
    return issues.select(
        F.col("Id").alias("IssueId"),
        normalize_timestamp("RaisedAtTimestamp").alias("CreatedAt"),
        normalize_timestamp("DateIdentified").alias("DateIdentified"),
        normalize_timestamp("DateOccurred").alias("DateOccurred"),
    )


def normalize_issue_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three mixed-format timestamp fields of each current record as UTC timestamps."""
    cur = load_current(spark, tables_dir, ["RaisedAtTimestamp", "DateIdentified", "DateOccurred"])
    return normalized_timestamps_from(cur)


NORMALIZE_ISSUE_TIMESTAMPS_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueId, " + Q.ts("RaisedAtTimestamp") + " AS CreatedAt, "
    + Q.ts("DateIdentified") + " AS DateIdentified, " + Q.ts("DateOccurred") + " AS DateOccurred FROM cur"
)


def latest_closed_time(events) -> F.Column:
    """Greatest normalised time among events named exactly 'closed' (null if none parses).

    Evaluated inside each record's own array, so it needs no join or shuffle.
    """
    closed = F.filter(events, lambda e: e["event"] == F.lit(C.CLOSED))
    return F.array_max(F.transform(closed, lambda e: normalize_timestamp(e["timestamp"])))


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data's own 'today': the greatest normalised creation time of current records."""
    cur = load_current(spark, tables_dir, ["RaisedAtTimestamp"])
    return cur.agg(F.max(normalize_timestamp("RaisedAtTimestamp")).alias("SnapshotDate"))


SNAPSHOT_DATE_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT max(" + Q.ts("RaisedAtTimestamp") + ") AS SnapshotDate FROM cur"
)


def resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest 'closed' event time of each current record that has events."""
    cur = load_current(spark, tables_dir, ["events"])
    return cur.where(C.element_count("events") > 0).select(
        F.col("Id").alias("IssueId"), latest_closed_time(F.col("events")).alias("ResolutionTimestamp")
    )


RESOLUTION_TIME_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueId, (SELECT max(" + Q.ts("e.timestamp") + ") "
    "FROM (SELECT unnest(events) AS e) WHERE e.event = 'closed') AS ResolutionTimestamp "
    "FROM cur WHERE len(events) > 0"
)


def owner_count_from(issues: DataFrame) -> DataFrame:
    """Owner entries per issue, counted inside each record's own array (no shuffle)."""
    return issues.select(F.col("Id").alias("IssueId"), C.element_count("owners").cast("long").alias("OwnerCount"))


def owner_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner entries per current issue (repeats and null users count), 0 when none."""
    return owner_count_from(load_current(spark, tables_dir, ["owners"]))


OWNER_COUNT_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueId, CAST(coalesce(len(owners), 0) AS BIGINT) AS OwnerCount FROM cur"
)


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with em and en dashes replaced by '-', nothing else changed."""
    cur = load_current(spark, tables_dir, ["Title"])
    return cur.select(F.col("Id").alias("IssueId"), C.normalize_dashes("Title").alias("Title"))


NORMALIZE_TITLES_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueId, replace(replace(Title, '—', '-'), '–', '-') AS Title FROM cur"
)


# ---------------------------------------------------------------- person dimension

_PERSON_SIGHTING = "struct<uid:string,name:string,email:string,role:string>"


def _or_empty(array, ddl: str):
    return F.coalesce(array, F.array().cast(f"array<{ddl}>"))


def person_sightings(issues: DataFrame) -> DataFrame:
    """Every sighting of a person id in one pass: owners, contributors, modifier, event actors.

    All four roles are gathered into one array per record and exploded once, so the
    records are scanned a single time.
    """
    def entry(role):
        return lambda p: F.struct(
            p["user"]["Id"].alias("uid"),
            p["user"]["FriendlyName"].alias("name"),
            p["user"]["Email"].alias("email"),
            F.lit(role).alias("role"),
        )

    owners = F.transform("owners", entry(ROLE_OWNER))
    contributors = F.transform("contributors", entry(ROLE_CONTRIBUTOR))
    modifier = F.array(
        F.struct(
            F.col("modifiedByUser.Id").alias("uid"),
            F.col("modifiedByUser.FriendlyName").alias("name"),
            F.col("modifiedByUser.Email").alias("email"),
            F.lit(ROLE_MODIFIER).alias("role"),
        )
    )
    actors = F.transform(
        "events",
        lambda e: F.struct(
            e["by"]["Id"].alias("uid"),
            e["by"]["FriendlyName"].alias("name"),
            F.lit(None).cast("string").alias("email"),
            F.lit(ROLE_EVENT_ACTOR).alias("role"),
        ),
    )
    every = F.concat(
        _or_empty(owners, _PERSON_SIGHTING),
        _or_empty(contributors, _PERSON_SIGHTING),
        modifier,
        _or_empty(actors, _PERSON_SIGHTING),
    )
    return (
        issues.select(F.explode(every).alias("s"))
        .select(
            F.col("s.uid").alias("SourceUserId"),
            F.col("s.name").alias("Name"),
            F.col("s.email").alias("Email"),
            F.col("s.role").alias("Role"),
        )
        .where(F.col("SourceUserId").isNotNull())
    )


PERSON_COLUMNS = ["owners", "contributors", "modifiedByUser", "events"]


def dim_person_from(issues: DataFrame) -> DataFrame:
    """One profile per person id with surviving name/email, sorted roles and a dense key."""
    profiles = survivorship(person_sightings(issues), "SourceUserId", ["Name", "Email"], role_col="Role")
    keyed = with_dense_key(profiles, "SourceUserId", "PersonKey")
    return keyed.select("PersonKey", "SourceUserId", "Name", "Email", "KnownRoles")


def dim_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person dimension over owners, contributors, modifiers and event actors."""
    return dim_person_from(load_current(spark, tables_dir, PERSON_COLUMNS))


DIM_PERSON_SQL = Q.FACT_CTES + " SELECT PersonKey, SourceUserId, Name, Email, KnownRoles FROM people"


# ---------------------------------------------------------------- bridges

def bridge_issue_people_from(issues: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct issue-to-person links for owners and contributors (natural issue id).

    Links with a null user id are dropped, repeats collapse, and a person in both roles
    keeps one link per role; user ids become person keys by an inner join.
    """
    def links(array):
        return flatten_child_array(issues, "Id", array, {"SourceUserId": "user.Id"}, key_alias="IssueKey")

    tagged = tagged_union({ROLE_OWNER: links("owners"), ROLE_CONTRIBUTOR: links("contributors")}, "RoleType")
    distinct_links = drop_null_rows(tagged, "SourceUserId").distinct()
    return resolve_link_keys(distinct_links, people, "SourceUserId", "PersonKey").select(
        "IssueKey", "PersonKey", "RoleType"
    )


def bridge_issue_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links from issue to person for owners and contributors."""
    cur = staged_current(spark, tables_dir, PERSON_COLUMNS)
    return bridge_issue_people_from(cur, dim_person_from(cur))


BRIDGE_ISSUE_PEOPLE_SQL = (
    Q.FACT_CTES + ", links AS ("
    "SELECT DISTINCT Id AS IssueKey, o.user.Id AS uid, 'Owner' AS RoleType FROM (SELECT Id, unnest(owners) AS o FROM cur) "
    "UNION SELECT DISTINCT Id, c.user.Id, 'Contributor' FROM (SELECT Id, unnest(contributors) AS c FROM cur)) "
    "SELECT DISTINCT l.IssueKey, p.PersonKey, l.RoleType FROM links l JOIN people p ON p.SourceUserId = l.uid"
)


def bridge_issue_departments_from(issues: DataFrame) -> DataFrame:
    """Distinct issue-to-department links; null names are kept and compare equal."""
    return flatten_child_array(issues, "Id", "departments", DEPARTMENT_FIELDS, key_alias="IssueKey").distinct()


def bridge_issue_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links from issue to department, keeping null names."""
    return bridge_issue_departments_from(load_current(spark, tables_dir, ["departments"]))


BRIDGE_ISSUE_DEPARTMENTS_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT DISTINCT Id AS IssueKey, d.type.DepartmentTypeId AS DepartmentTypeId, "
    "d.type.Name AS DepartmentName FROM (SELECT Id, unnest(departments) AS d FROM cur)"
)


# ---------------------------------------------------------------- issue fact

FACT_COLUMNS = ["Title", "Type", "RaisedAtTimestamp", "DateIdentified", "DateOccurred", "ImpactsCustomer",
                "IsExternalIssue", "issueStatus", "modifiedByUser", "owners", "events"]

FACT_OUTPUT = [
    "IssueKey", "NaturalKey", "ModifiedByPersonKey", "CreatedDate", "OccurredDate", "IdentifiedDate",
    "ResolutionDate", "CreatedDateKey", "Title", "Type", "CurrentStatus", "IsExternalIssue",
    "ImpactsCustomer", "OwnerCount", "DaysToIdentify", "DaysToResolve", "IssueAgeDays", "IsOpen",
    "IsOrphaned", "AgeBucket",
]


def issue_lifecycle(issues: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per-record lifecycle inputs: normalised times, status, owner count, modifier id.

    ``keep`` names extra columns of ``issues`` carried through unchanged.
    """
    return issues.select(
        *(keep or []),
        F.col("Id").alias("NaturalKey"),
        normalize_timestamp("RaisedAtTimestamp").alias("_created"),
        normalize_timestamp("DateIdentified").alias("_identified"),
        normalize_timestamp("DateOccurred").alias("_occurred"),
        latest_closed_time(F.col("events")).alias("_resolved"),
        C.normalize_dashes("Title").alias("Title"),
        "Type",
        F.col("issueStatus.Status").alias("_status"),
        "IsExternalIssue",
        "ImpactsCustomer",
        C.element_count("owners").cast("long").alias("OwnerCount"),
        F.col("modifiedByUser.Id").alias("_modifier"),
    )


def issue_facts(issues: DataFrame, as_of=None, keep: list[str] | None = None) -> DataFrame:
    """Fact columns that need no other table: dates, KPIs, flags and age bucket.

    The snapshot ('today') is the greatest creation date unless ``as_of`` (a date
    Column) is given; it is a one-row aggregate, broadcast to every issue.
    Keeps ``_modifier`` (the modifier's person id) for the key lookup, and the extra
    ``keep`` columns of each record, so per-issue extras need no join back.
    """
    life = issue_lifecycle(issues, keep)
    if as_of is None:
        snap = life.agg(F.max("_created").cast("date").alias("_snapshot"))
        life = life.crossJoin(F.broadcast(snap))
    else:
        life = life.withColumn("_snapshot", as_of)
    identified = F.col("_identified").cast("date")
    return life.select(
        "NaturalKey",
        "_modifier",
        F.col("_created").cast("date").alias("CreatedDate"),
        F.col("_occurred").cast("date").alias("OccurredDate"),
        identified.alias("IdentifiedDate"),
        F.col("_resolved").cast("date").alias("ResolutionDate"),
        C.date_key("_created").alias("CreatedDateKey"),
        "Title",
        "Type",
        C.default_status("_status").alias("CurrentStatus"),
        "IsExternalIssue",
        "ImpactsCustomer",
        "OwnerCount",
        C.clamped_days(F.col("_occurred").cast("date"), identified).alias("DaysToIdentify"),
        C.clamped_days(identified, F.col("_resolved").cast("date")).alias("DaysToResolve"),
        C.clamped_days(identified, "_snapshot").alias("IssueAgeDays"),
        (~C.is_closed("_status")).alias("IsOpen"),
        (F.col("OwnerCount") == 0).alias("IsOrphaned"),
        C.age_bucket("_status", identified, "_snapshot").alias("AgeBucket"),
        *(keep or []),
    )


def fct_issues_from(issues: DataFrame, people: DataFrame, as_of=None) -> DataFrame:
    """The issue fact: surrogate key, modifier key, dates, KPIs, flags and age bucket."""
    modifiers = people.select(
        F.col("SourceUserId").alias("_modifier"), F.col("PersonKey").alias("ModifiedByPersonKey")
    )
    fact = left_join_nullable_key(issue_facts(issues, as_of), modifiers, "_modifier")
    return with_dense_key(fact, "NaturalKey", "IssueKey").select(*FACT_OUTPUT)


def load_facts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unkeyed fact rows, for reports that group or filter the fact."""
    return issue_facts(load_current(spark, tables_dir, FACT_COLUMNS), as_of)


def load_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = staged_current(spark, tables_dir, FACT_COLUMNS + ["contributors"])
    return fct_issues_from(cur, dim_person_from(cur))


def fct_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current issue with surrogate key, dates, KPIs, flags and age bucket."""
    return load_fact(spark, tables_dir)


FCT_ISSUES_SQL = Q.FACT_CTES + " SELECT * FROM fact"


def age_bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current issues per age bucket and their mean age in days."""
    fact = load_facts(spark, tables_dir)
    return fact.groupBy("AgeBucket").agg(
        F.count(F.lit(1)).alias("issues"), F.avg("IssueAgeDays").cast("double").alias("avg_age_days")
    )


AGE_BUCKET_SUMMARY_SQL = (
    Q.FACT_CTES + " SELECT AgeBucket, count(*) AS issues, avg(IssueAgeDays) AS avg_age_days FROM fact GROUP BY AgeBucket"
)


# ---------------------------------------------------------------- attribute fact and keys

def fct_issue_attributes_from(attributes: DataFrame) -> DataFrame:
    return attributes.withColumnRenamed("IssueId", "IssueKey")


def fct_issue_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open attribute rows of current issues under the mart's key name."""
    return fct_issue_attributes_from(src_custom_attributes(spark, tables_dir))


FCT_ISSUE_ATTRIBUTES_SQL = SRC_CUSTOM_ATTRIBUTES_SQL.replace(
    "SELECT IssueId, AttributeKey", "SELECT IssueId AS IssueKey, AttributeKey", 1
)


def issue_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys 1..N for every distinct issue id of any delivery, in ascending order."""
    pin_utc(spark)
    ids = read_table(spark, tables_dir, RECORDS).select("Id").where(F.col("Id").isNotNull()).distinct()
    return with_dense_key(ids, "Id", "IssueKey").select("Id", "IssueKey")


ISSUE_SURROGATE_KEYS_SQL = (
    "SELECT Id, CAST(row_number() OVER (ORDER BY Id) AS BIGINT) AS IssueKey "
    "FROM (SELECT DISTINCT Id FROM issue_records WHERE Id IS NOT NULL)"
)


# ---------------------------------------------------------------- delivery history

def latest_issue_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue's current record with its delivery count and event count."""
    pin_utc(spark)
    records = read_table(spark, tables_dir, RECORDS).where(F.col("Id").isNotNull())
    return records.groupBy("Id").agg(
        F.max_by(
            F.struct(
                "received_at",
                "source_file",
                F.col("issueStatus.Status").alias("SourceStatus"),
                C.element_count("events").alias("event_count"),
            ),
            "received_at",
        ).alias("_c"),
        F.count_distinct("received_at").alias("deliveries"),
    ).select(
        "Id", "_c.received_at", "_c.source_file", "_c.SourceStatus",
        F.col("deliveries").cast("long").alias("deliveries"), F.col("_c.event_count").cast("int").alias("event_count"),
    )


LATEST_ISSUE_RECORDS_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + ", d AS (SELECT Id, count(DISTINCT received_at) AS deliveries "
    "FROM issue_records WHERE Id IS NOT NULL GROUP BY Id) "
    "SELECT cur.Id, received_at, source_file, issueStatus.Status AS SourceStatus, CAST(d.deliveries AS BIGINT) AS deliveries, "
    "CAST(coalesce(len(events), 0) AS INTEGER) AS event_count FROM cur JOIN d ON d.Id = cur.Id"
)


# ---------------------------------------------------------------- identity clusters

def person_identity_clusters_from(issues: DataFrame, people: DataFrame) -> DataFrame:
    """Person ids grouped through shared mailboxes (trimmed, lower-cased), transitively."""
    from issuemart.operators.graph import min_label_components

    mailboxes = person_sightings(issues).where(F.col("Email").isNotNull()).select(
        "SourceUserId", F.lower(F.trim("Email")).alias("mailbox")
    )
    labels = min_label_components(people.select("SourceUserId"), mailboxes, "SourceUserId", "mailbox",
                                  label="cluster_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("SourceUserId", "cluster_id", "cluster_size")


def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids that share a mailbox, linked transitively, with cluster id and size."""
    cur = staged_current(spark, tables_dir, PERSON_COLUMNS)
    return person_identity_clusters_from(cur, dim_person_from(cur))


PERSON_IDENTITY_CLUSTERS_SQL = (
    "WITH RECURSIVE " + Q.FACT_CTES[len("WITH "):]
    + ", m AS (SELECT DISTINCT uid, lower(trim(em)) AS mb FROM sightings WHERE uid IS NOT NULL AND em IS NOT NULL), "
    "e AS (SELECT m1.uid AS a, m2.uid AS b FROM m m1 JOIN m m2 ON m1.mb = m2.mb "
    "UNION SELECT SourceUserId, SourceUserId FROM people), "
    "reach(src, dst) AS (SELECT a, b FROM e UNION SELECT r.src, e.b FROM reach r JOIN e ON e.a = r.dst) "
    "SELECT src AS SourceUserId, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src"
)
