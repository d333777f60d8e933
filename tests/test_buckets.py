"""Bucketed tables and the marts kept in them: what a load touches, repeats, failures, full rebuilds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from issuemart.plans import issues as I
from issuemart.plans import marts as M
from issuemart.plans import refresh as R
from issuemart.plans.incremental import MERGED_COLUMNS
from issuemart.plans.versions import load_month
from issuemart.sources.buckets import BucketTable
from issuemart.sources.tables import read_table

ROWS = "id string, n int"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_loads_rewrite_only_their_buckets(spark, scratch):
    table = BucketTable(spark, scratch + "/t", "id", buckets=8)
    assert table.read() is None
    first = spark.createDataFrame([(f"k{i}", i) for i in range(100)], ROWS)
    assert table.replace(first, first, "one")
    new = spark.createDataFrame([("k1", -1), ("k1", -2)], ROWS)
    assert table.replace(new.select("id").distinct(), new, "two")
    assert not table.replace(new, new, "two")  # known by its name
    one, two = table.versions()
    assert sum(one["buckets"][b] != two["buckets"][b] for b in one["buckets"]) == 1
    kept = [(f"k{i}", i) for i in range(100) if i != 1]
    assert rows(table.read()) == sorted([*kept, ("k1", -1), ("k1", -2)])
    assert rows(table.read(version=1)) == rows(first)
    assert BucketTable(spark, scratch + "/t", "id").buckets == 8


def test_removed_keys_leave_and_empty_loads_count(spark, scratch):
    table = BucketTable(spark, scratch + "/t", "id", buckets=2)
    first = spark.createDataFrame([("a", 1)], ROWS)
    table.replace(first, first, "one")
    table.replace(first, first.where("false"), "two")
    assert table.read().collect() == [] and table.read(1).count() == 1
    table.replace(first.where("false"), first.where("false"), "three")
    assert len(table.versions()) == 3 and table.read().columns == ["id", "n"]


def test_monthly_loads_shuffle_their_rows_once(spark, scratch, monkeypatch):
    table = BucketTable(spark, scratch + "/t", "IssueId", buckets=4)
    values = [F.lit(None).cast("string").alias(c) for c in MERGED_COLUMNS if c != "IssueId"]
    plans, rewrite = [], table.rewrite

    def watched(keys, change, load, dealt=False):
        def changed(stored):
            found = change(stored)
            plans.append(found._jdf.queryExecution().executedPlan().toString())
            return found

        assert dealt  # else writing shuffles them again
        return rewrite(keys, changed, load, dealt=dealt)

    monkeypatch.setattr(table, "rewrite", watched)
    for month, ids in (("2024-01-01", range(0, 60)), ("2024-02-01", range(40, 90))):
        load_month(table, spark.createDataFrame([(f"i{i}",) for i in ids], "IssueId string").select("IssueId", *values), month)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    found = {r["IssueId"]: (r["first_version"], r["last_version"]) for r in table.read().collect()}
    assert found == {f"i{i}": (1 if i < 60 else 2, 1 if i < 40 else 2) for i in range(90)}
    assert "bucket" not in table.read().columns and table.read(1).count() == 60


def test_a_failed_load_leaves_the_last_version(spark, scratch):
    table = BucketTable(spark, scratch + "/t", "id")
    first = spark.createDataFrame([("a", 1), ("b", 2)], ROWS)
    table.replace(first, first, "one")
    broken = first.select("id", F.raise_error(F.lit("stop")).cast("int").alias("n"))
    with pytest.raises(Exception, match="stop"):
        table.replace(first, broken, "two")
    assert rows(table.read()) == rows(first) and len(table.versions()) == 1
    assert table.replace(first, first.withColumn("n", F.lit(3)), "two")
    assert rows(table.read()) == [("a", 3), ("b", 3)]


def test_refreshed_marts_equal_a_full_rebuild(spark, sf001, scratch):
    records = read_table(spark, sf001, I.RECORDS)
    cuts = [F.lit(d).cast("timestamp") for d in ("2000-01-01", "2025-01-10", "2025-09-01", "2100-01-01")]
    for n, (after, until) in enumerate(zip(cuts, cuts[1:], strict=False)):
        part = records.where((F.col("received_at") > after) & (F.col("received_at") <= until))
        tables = R.refresh_marts(spark, part, scratch + "/live", f"load {n}")
    full = {name: spark.read.parquet(path) for name, path in M.build_marts(spark, records, scratch + "/full").items()}
    people, built = tables[M.DIM_PERSON].read(), full[M.DIM_PERSON]
    columns = ["SourceUserId", "Name", "Email", "KnownRoles"]
    assert built.select(columns).exceptAll(people.select(columns)).isEmpty()  # those no longer sighted stay, too
    assert people.select("PersonKey").distinct().count() == people.count() == people.agg(F.max("PersonKey")).first()[0]
    for name in (M.BRIDGE_DEPARTMENTS, M.FCT_ATTRIBUTES):
        assert rows_equal(tables[name].read(), full[name])
    named = lambda links, dim: links.join(dim, "PersonKey").select("IssueKey", "SourceUserId", "RoleType")
    assert rows_equal(named(tables[M.BRIDGE_PEOPLE].read(), people), named(full[M.BRIDGE_PEOPLE], built))
    facts = R.read_fact(tables[M.FCT_ISSUES])
    assert rows_equal(facts.drop("IssueKey", "ModifiedByPersonKey"), full[M.FCT_ISSUES].drop("IssueKey", "ModifiedByPersonKey"))
    versions = {name: len(t.versions()) for name, t in tables.items()}
    again = R.refresh_marts(spark, part, scratch + "/live", "the same rows again")
    assert {name: len(t.versions()) for name, t in again.items()} == versions


def rows_equal(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
