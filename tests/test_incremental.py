"""Laws of the incremental loads on made-up deliveries and on the tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from issuemart.plans import incremental as INC
from issuemart.sources.buckets import BucketTable
from issuemart.sources.tables import read_table

def _flat(spark, rows):
    df = spark.createDataFrame(rows, "IssueId string, Title string, LoadedAt timestamp")
    extra = [c for c in INC.MERGED_COLUMNS if c not in df.columns]
    filled = df.select("*", *[F.lit(None).cast("boolean" if c in ("ImpactsCustomer", "IsExternalIssue") else "string")
                              .alias(c) for c in extra])
    return filled.select(*INC.MERGED_COLUMNS)


def _rows(df):
    return sorted((r["IssueId"], r["Title"], r["LoadedAt"]) for r in df.collect())


T = dt.datetime(2025, 1, 1)
STORED = [("a", "stored a", T), ("b", "stored b", T + dt.timedelta(days=5)), ("c", "stored c", T)]
DELTA = [("a", "a1", T + dt.timedelta(days=1)), ("a", "a2", T + dt.timedelta(days=2)),
         ("b", "b old", T + dt.timedelta(days=1)), ("b", "b tie", T + dt.timedelta(days=5)),
         ("d", "new d", T + dt.timedelta(days=3))]


def _one_at_a_time(stored, delta):
    table = {r[0]: r for r in stored}
    for row in sorted(delta, key=lambda r: r[2]):
        old = table.get(row[0])
        if old is None or old[2] < row[2]:
            table[row[0]] = row
    return sorted(table.values())


def test_merge_equals_sequential_application(spark):
    merged = INC.merge_latest(_flat(spark, STORED), _flat(spark, DELTA))
    assert _rows(merged) == _one_at_a_time(STORED, DELTA)


def test_merge_is_idempotent_and_order_free(spark):
    once = INC.merge_latest(_flat(spark, STORED), _flat(spark, DELTA))
    twice = INC.merge_latest(once, _flat(spark, DELTA))
    assert _rows(twice) == _rows(once)
    for first, second in itertools.permutations([DELTA[:2], DELTA[2:]]):
        step = INC.merge_latest(INC.merge_latest(_flat(spark, STORED), _flat(spark, first)), _flat(spark, second))
        assert _rows(step) == _rows(once)


def test_children_of_replaced_parents_are_swapped_as_a_set(spark):
    stored = spark.createDataFrame([("a", "u1"), ("a", "u2"), ("c", "u3")], "IssueId string, UserId string")
    fresh = spark.createDataFrame([("a", "u1"), ("d", "u4")], "IssueId string, UserId string")
    keys = spark.createDataFrame([("a",), ("d",)], "IssueId string")
    out = sorted(tuple(r) for r in INC.replace_children(stored, fresh, keys).collect())
    assert out == [("a", "u1"), ("c", "u3"), ("d", "u4")]


def test_merge_job_replay_changes_nothing(spark, sf001, scratch):
    first = INC.incremental_issue_merge(spark, sf001, out_dir=os.path.join(scratch, "one"))
    second = INC.incremental_issue_merge(spark, sf001, out_dir=os.path.join(scratch, "two"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    marks = spark.read.parquet(os.path.join(scratch, "one", "load_marks"))
    old = read_table(spark, sf001, "load_marks").where("source = 'issue_records'").first()["mark_at"]
    new = marks.where("source = 'issue_records'").first()["mark_at"]
    assert new >= old
    assert spark.read.parquet(os.path.join(scratch, "one", "quarantine")).where(F.col("Id").isNotNull()).count() == 0


def test_batch_rerun_keeps_exactly_the_delivered_rows(spark, sf001, scratch):
    INC.rerun_batch_partition(spark, sf001, out_dir=scratch).collect()
    table = spark.read.parquet(os.path.join(scratch, "deliveries"))
    records = read_table(spark, sf001, "issue_records", raw=True)
    cols = ["Id", "source_file", "received_at"]
    assert table.select(*cols).exceptAll(records.select(*cols)).count() == 0
    assert records.select(*cols).exceptAll(table.select(*cols)).count() == 0


def test_audit_load_rerun_replaces_only_its_dates(spark, sf001, scratch):
    first = INC.audit_log_incremental_load(spark, sf001, out_dir=scratch)
    n = first.count()
    again = INC.audit_log_incremental_load(spark, sf001, out_dir=scratch)
    assert again.count() == n
    assert again.select("event_seq").distinct().count() == n


def test_merges_rewrite_only_the_buckets_of_new_deliveries(spark, sf001, scratch):
    INC.incremental_issue_merge(spark, sf001, out_dir=scratch)
    store = BucketTable(spark, os.path.join(scratch, INC.CURRENT), "IssueId")
    before = store.read()
    update = before.limit(1).withColumns({"LoadedAt": F.lit("2100-01-01").cast(before.schema["LoadedAt"].dataType), "Title": F.lit("new")})
    update = update.checkpoint()
    INC.merge_into(store, update, "one issue")
    old, new = store.versions()[-2:]
    assert sum(old["buckets"][b] != new["buckets"][b] for b in old["buckets"]) == 1
    assert store.read().exceptAll(before).collect() == update.collect() and store.read().count() == before.count()
