"""The five issue marts kept up to date by deltas, with surrogate keys that never change.

The marts lie in bucketed tables (see ``sources.buckets``) beside the current records that
they describe, so a refresh reads and writes only what new deliveries touch:

* An issue delivered again gets a new fact row, and its bridge and attribute rows are
  swapped as a set.
* People sighted on an old or new version of such an issue get a new profile from all
  current records. Those no longer sighted anywhere keep their last one.
* Issues and people keep their stored keys; new ones continue from the greatest.

Age in days and age bucket change every day for all issues, so they aren't stored but
derived from the snapshot date when the fact is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.operators.modeling import latest_per_key, left_join_nullable_key, survivorship, with_dense_key
from issuemart.plans import incremental as INC
from issuemart.plans import issues as I
from issuemart.plans import marts as M
from issuemart.plans import sqlparts as Q
from issuemart.session import checkpoint_dir, pin_utc, scratch_path
from issuemart.sources.buckets import BucketTable
from issuemart.sources.sinks import write_parquet_table
from issuemart.sources.tables import read_table

CURRENT = "_current"
_KEYS = {CURRENT: "Id", M.DIM_PERSON: "SourceUserId", M.BRIDGE_PEOPLE: "IssueKey", M.BRIDGE_DEPARTMENTS: "IssueKey",
         M.FCT_ISSUES: "NaturalKey", M.FCT_ATTRIBUTES: "IssueKey"}
_RECORD = ["Id", *I.FACT_COLUMNS, "contributors", "departments", "CustomAttributeData", "received_at"]
_STORED_FACT = [c for c in I.FACT_OUTPUT if c not in ("IssueAgeDays", "AgeBucket")]


def mart_tables(spark: SparkSession, path: str) -> dict[str, BucketTable]:
    return {name: BucketTable(spark, f"{path}/{name}", key) for name, key in _KEYS.items()}


def new_keys(ids: DataFrame, stored: DataFrame | None, natural: str, key: str) -> DataFrame:
    """``natural`` and ``key`` of distinct ids: stored keys stay, new ones follow the greatest in ascending order."""
    if stored is None:
        return with_dense_key(ids, natural, key)
    known = stored.select(natural, key)
    last = known.agg(F.coalesce(F.max(key), F.lit(0)).alias("_last"))
    fresh = with_dense_key(ids.join(known, natural, "left_anti"), natural, "_n").crossJoin(F.broadcast(last))
    return ids.join(known, natural).select(natural, key).unionByName(
        fresh.select(natural, (F.col("_last") + F.col("_n")).alias(key)))


def refresh_marts(spark: SparkSession, deliveries: DataFrame, path: str, load: str) -> dict[str, BucketTable]:
    """Apply raw issue deliveries to the marts stored under ``path`` (none: build them).

    Deliveries not newer than an issue's stored record change nothing, so a repeated load
    leaves the marts as they are. A load that failed midway is finished by repeating it
    under the same name: the current records, from which changes are told, come last.
    """
    checkpoint_dir(spark)
    tables = mart_tables(spark, path)
    stored = {name: table.read() for name, table in tables.items()}
    latest = latest_per_key(deliveries.select(*_RECORD), "Id", "received_at", _RECORD[1:])
    old = stored[CURRENT]
    if old is not None:
        known = old.select("Id", F.col("received_at").alias("_stored_at"))
        latest = latest.join(known, "Id", "left").where("_stored_at is null or received_at > _stored_at").drop("_stored_at")
    changed = latest.select(*_RECORD).checkpoint()
    if old is not None and changed.isEmpty():
        return tables
    ids = changed.select("Id")

    # People: everyone sighted on a changed issue, before or after, has a new profile.
    sightings = I.person_sightings(changed)
    if old is not None:
        replaced = I.person_sightings(old.join(ids, "Id", "left_semi"))
        affected = sightings.unionByName(replaced).select("SourceUserId").distinct().checkpoint()
        unchanged = I.person_sightings(old.join(ids, "Id", "left_anti")).join(affected, "SourceUserId", "left_semi")
        sightings = sightings.unionByName(unchanged)
    profiles = survivorship(sightings, "SourceUserId", ["Name", "Email"], role_col="Role").checkpoint()
    keys = new_keys(profiles.select("SourceUserId"), stored[M.DIM_PERSON], "SourceUserId", "PersonKey")
    dim = profiles.join(keys, "SourceUserId").select("PersonKey", "SourceUserId", "Name", "Email", "KnownRoles").checkpoint()
    tables[M.DIM_PERSON].replace(dim, dim, load)
    people = tables[M.DIM_PERSON].read()

    issue_keys = new_keys(ids.withColumnRenamed("Id", "NaturalKey"), stored[M.FCT_ISSUES], "NaturalKey", "IssueKey")
    modifiers = people.select(F.col("SourceUserId").alias("_modifier"), F.col("PersonKey").alias("ModifiedByPersonKey"))
    facts = left_join_nullable_key(I.issue_facts(changed), modifiers, "_modifier").join(issue_keys, "NaturalKey")
    tables[M.FCT_ISSUES].replace(ids.withColumnRenamed("Id", "NaturalKey"), facts.select(*_STORED_FACT).checkpoint(), load)

    of_issue = ids.withColumnRenamed("Id", "IssueKey")
    tables[M.BRIDGE_PEOPLE].replace(of_issue, I.bridge_issue_people_from(changed, people), load)
    tables[M.BRIDGE_DEPARTMENTS].replace(of_issue, I.bridge_issue_departments_from(changed), load)
    attributes = I.fct_issue_attributes_from(I.src_custom_attributes_from(changed))
    tables[M.FCT_ATTRIBUTES].replace(of_issue, attributes, load)
    tables[CURRENT].replace(ids, changed, load)
    return tables


def read_fact(facts: BucketTable) -> DataFrame:
    """The stored issue fact with age and age bucket as of the latest creation date."""
    rows = facts.read()
    dated = rows.crossJoin(F.broadcast(rows.agg(F.max("CreatedDate").alias("_today"))))
    return dated.withColumns({
        "IssueAgeDays": C.clamped_days("IdentifiedDate", "_today"),
        "AgeBucket": C.age_bucket("CurrentStatus", "IdentifiedDate", "_today"),
    }).select(*I.FACT_OUTPUT)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the marts as of the stored mark, apply the deliveries since, and return the issue fact.

    ``out_dir`` may hold the marts of an earlier run, which are then refreshed. Checks of the
    new deliveries are written beside the marts; the mark moves after all of them are stored.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "live-marts")
    marks = read_table(spark, tables_dir, INC.MARKS, raw=True)
    mark = INC.stored_mark(marks, I.RECORDS)
    records = read_table(spark, tables_dir, I.RECORDS, raw=True)
    if mark is not None and mart_tables(spark, out)[CURRENT].read() is None:
        before = records.where(F.col("received_at") <= F.lit(mark).cast(records.schema["received_at"].dataType))
        refresh_marts(spark, before, out, f"up to {mark}")
    delta = INC.after_mark(records, "received_at", mark)
    flat = INC.flat_deliveries(delta.where("Id is not null"))
    write_parquet_table(INC.validation_report(flat, latest_per_key(flat, "IssueId", "LoadedAt")), out + "/validation")
    next_mark = delta.agg(F.max("received_at").alias("mark_at"))
    tables = refresh_marts(spark, delta, out, f"after {mark} up to {next_mark.first()[0]}")
    run = 1 + (marks.where(F.col("source") == I.RECORDS).agg(F.max("run_id")).first()[0] or 0)
    INC.store_marks(INC.advanced_marks(marks, I.RECORDS, next_mark, run), f"{out}/{INC.MARKS}")
    return read_fact(tables[M.FCT_ISSUES])


_BEFORE = Q.FACT_CTES.replace(
    "FROM issue_records WHERE Id IS NOT NULL",
    "FROM issue_records WHERE Id IS NOT NULL AND received_at <= (SELECT mark_at FROM load_marks WHERE source = 'issue_records')")

INCREMENTAL_MART_REFRESH_SQL = (
    "WITH i0 AS (" + _BEFORE + " SELECT IssueKey, NaturalKey FROM fact), "
    "p0 AS (" + _BEFORE + " SELECT PersonKey, SourceUserId FROM people), "
    "f AS (" + Q.FACT_CTES + " SELECT fact.*, people.SourceUserId AS uid FROM fact LEFT JOIN people "
    "ON people.PersonKey = fact.ModifiedByPersonKey), "
    "p1 AS (" + Q.FACT_CTES + " SELECT SourceUserId FROM people), "
    "ik AS (SELECT * FROM i0 UNION ALL SELECT (SELECT coalesce(max(IssueKey), 0) FROM i0) + row_number() OVER (ORDER BY NaturalKey), "
    "NaturalKey FROM f WHERE NaturalKey NOT IN (SELECT NaturalKey FROM i0)), "
    "pk AS (SELECT * FROM p0 UNION ALL SELECT (SELECT coalesce(max(PersonKey), 0) FROM p0) + row_number() OVER (ORDER BY SourceUserId), "
    "SourceUserId FROM p1 WHERE SourceUserId NOT IN (SELECT SourceUserId FROM p0)) "
    "SELECT ik.IssueKey, f.NaturalKey, pk.PersonKey AS ModifiedByPersonKey, "
    "f.* EXCLUDE (IssueKey, NaturalKey, ModifiedByPersonKey, uid) "
    "FROM f JOIN ik ON ik.NaturalKey = f.NaturalKey LEFT JOIN pk ON pk.SourceUserId = f.uid"
)
