"""Keys, marks, loads and document parsing on rows made up for the purpose."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from issuemart.operators.modeling import with_dense_key
from issuemart.plans import incremental as INC
from issuemart.sources.documents import is_single_json_object, issue_elements

AUDIT = ("event_seq long, IssueId string, event string, timestamp string, "
         "by struct<Id:string,FriendlyName:string>, carrier string, received_at timestamp_ntz")
MARKS = "source string, mark_at timestamp_ntz, run_id long, updated_at timestamp_ntz"


def test_dense_keys_are_exact_with_other_columns(spark, scratch):
    rows = spark.range(0, 400_000, 1, 16).select(
        F.sha2(F.col("id").cast("string"), 256).alias("name"), (F.col("id") * 2).alias("other"), F.rand(1).alias("x"))
    with_dense_key(rows, "name", "k").write.parquet(scratch + "/keys")
    keys = spark.read.parquet(scratch + "/keys")
    assert keys.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 400_000, 400_000)


def _audit(spark, folder, events, mark):
    rows = [(seq, "i", "commented", when, None, "web", at) for seq, when, at in events]
    spark.createDataFrame(rows, AUDIT).write.mode("overwrite").parquet(folder + "/audit_log.parquet")
    marks = [] if mark is None else [("audit_log", mark, 3, mark)]
    spark.createDataFrame(marks, MARKS).write.mode("overwrite").parquet(folder + "/load_marks.parquet")


def test_successive_loads_keep_late_events_and_reruns_change_nothing(spark, scratch):
    day = dt.datetime(2025, 3, 1)
    first = [(1, "2025-03-01", day), (2, "2025-03-02", day)]
    late = [(3, "2025-03-01", day + dt.timedelta(days=9)), (1, "2025-03-01", day + dt.timedelta(days=9))]
    out, table = scratch + "/load", scratch + "/load/audit_events"
    _audit(spark, scratch, first, None)
    assert INC.audit_log_incremental_load(spark, scratch, out).count() == 2
    stored = spark.read.parquet(out + "/load_marks").first()
    assert (stored["source"], stored["mark_at"], stored["run_id"]) == ("audit_log", day, 1)

    spark.createDataFrame([tuple(stored)], MARKS).write.mode("overwrite").parquet(scratch + "/load_marks.parquet")
    rows = [(seq, "i", "commented", when, None, "web", at) for seq, when, at in first + late]
    spark.createDataFrame(rows, AUDIT).write.mode("overwrite").parquet(scratch + "/audit_log.parquet")
    for _ in range(2):
        assert [r["event_seq"] for r in INC.audit_log_incremental_load(spark, scratch, out).collect()] == [3]
        assert sorted(r["event_seq"] for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_marks_ignore_the_host_time_zone(spark, monkeypatch):
    mark = dt.datetime(2025, 3, 1, 12)
    marks = spark.createDataFrame([("audit_log", mark, 1, mark)], MARKS)
    rows = spark.createDataFrame([(h, mark + dt.timedelta(hours=h)) for h in (-5, -1, 0, 1, 5)], "h int, at timestamp_ntz")
    for zone in ("America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        try:
            found = INC.after_mark(rows, "at", INC.stored_mark(marks, "audit_log")).collect()
        finally:
            monkeypatch.undo()
            time.tzset()
        assert sorted(r["h"] for r in found) == [1, 5]


def test_documents_with_trailing_text_or_odd_elements(spark):
    texts = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1}]': False, '{"a":1}] junk {': False,
             '{"a":1},{}]': False, '{"a":1} {"b":2}': False, "": False, "[]": False, "5": False}
    rows = spark.createDataFrame(list(texts.items()), "payload string, good boolean")
    assert rows.where(is_single_json_object("payload") != F.col("good")).collect() == []
    issues = [5, {"Id": "b"}, None, "text", {"Id": "c", "tags": ["x"]}]
    doc = spark.createDataFrame([(json.dumps({"issues": issues}),)], "payload string")
    found = issue_elements(doc, []).orderBy("position").select("position", "issue.Id", "issue.tags").collect()
    assert [tuple(r) for r in found] == [(0, None, None), (1, "b", None), (2, None, None), (3, None, None), (4, "c", ["x"])]
