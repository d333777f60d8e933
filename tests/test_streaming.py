"""Stream jobs on made-up landings: restarts, re-landed files and malformed payloads.

Every payload, file name and id below is invented for the test; the truncated and
non-JSON payloads are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.modeling import latest_per_key
from issuemart.plans import files as FI
from issuemart.sources import documents as D
from issuemart.sources.tables import read_table
from issuemart.streaming import audit as SA
from issuemart.streaming import files as SF
from issuemart.streaming import risks as SR


def _doc(n_issues: int, tag: str) -> str:
    issues = [{"Id": f"{tag}-{i}", "Title": f"EV-{i} — t", "owners": [{"user": {"Id": f"u{i}"}}],
               "RaisedAtTimestamp": 1714567890123, "CustomAttributeData": {"k": 1, "o": {"a": 1}, "n": None}}
              for i in range(n_issues)]
    return json.dumps({"exported_at": "2025-01-01", "issues": issues})


LANDINGS = [
    ("f1.json", _doc(2, "a")),
    ("f2.json", _doc(3, "b")),
    ("f1.json", _doc(2, "a")),
    ("f3.json", '{"issues": [{"Id": "c-0"}'),
    ("f4.json", "not json at all"),
    ("f5.json", ""),
    ("f6.json", '{"exported_at": "x"}'),
    ("f7.json", '{"issues": []} {"issues": []}'),
]


def _land(folder: str, rows, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, (name, payload) in enumerate(rows, start):
        path = os.path.join(folder, f"landing-{i:04d}.json")
        landed = (dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)).isoformat()
        with open(path, "w") as out:
            out.write(json.dumps({"file_name": name, "landed_at": landed, "payload": payload}) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _counts(spark, out):
    return {r["table_name"]: r["row_count"] for r in SF.table_row_counts(spark, out).collect()}


def _batch_counts(spark, rows):
    files = spark.createDataFrame(
        [(n, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), p) for i, (n, p) in enumerate(rows)],
        "file_name string, landed_at timestamp, payload string",
    )
    docs = D.classify_documents(D.distinct_documents(files))
    issues = D.typed_issues(D.issue_elements(docs.where("valid"), ["file_name"]))
    counts = {name: build(issues).count() for name, build in FI.I.SOURCE_TABLE_BUILDERS.items()}
    counts["quarantine"] = docs.where(~F.col("valid")).count()
    return counts


def test_stream_equals_batch_across_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    _land(landing, LANDINGS[:3], 0)
    SF.stream_file_ingest(spark, landing, out, ckpt, max_files=1)
    _land(landing, LANDINGS[3:], 3)
    SF.stream_file_ingest(spark, landing, out, ckpt, max_files=2)
    got = _counts(spark, out)
    assert got == _batch_counts(spark, LANDINGS)
    assert got["src_Issues"] == 5 and got["quarantine"] == 4
    assert got["src_CustomAttributes"] == 10


def test_stream_result_ignores_batch_size(spark, scratch):
    runs = []
    for cap in (1, 100):
        base = os.path.join(scratch, f"cap{cap}")
        _land(base + "/landing", LANDINGS, 0)
        SF.stream_file_ingest(spark, base + "/landing", base + "/out", base + "/ckpt", max_files=cap)
        runs.append(_counts(spark, base + "/out"))
    assert runs[0] == runs[1]


def test_replayed_batch_rewrites_only_its_partition(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    _land(landing, LANDINGS, 0)
    SF.stream_file_ingest(spark, landing, out, ckpt, max_files=2)
    before = _counts(spark, out)
    replay = spark.read.schema(SF.LANDED_FILE).json(landing).where(F.col("file_name").isin("f2.json", "f1.json"))
    SF.unpack_batch(spark, replay, out, 1)
    assert _counts(spark, out) == before


def test_documents_valid_plus_quarantined_equal_distinct(spark):
    rows = spark.createDataFrame([(n, dt.datetime(2025, 1, 1), p) for n, p in LANDINGS],
                                 "file_name string, landed_at timestamp, payload string")
    docs = D.classify_documents(D.distinct_documents(rows))
    assert docs.count() == 7
    assert {r["file_name"] for r in docs.where(~F.col("valid")).collect()} == {"f3.json", "f4.json", "f5.json", "f7.json"}


def _audit_rows():
    base = dt.datetime(2025, 3, 1, 9)
    rows = []
    for seq in range(40):
        t = base + dt.timedelta(minutes=7 * seq)
        rows.append((seq, f"I{seq % 3}", "commented" if seq % 5 else "closed", t.isoformat() + "Z",
                     {"Id": f"a{seq % 4}", "FriendlyName": None}, "web", t + dt.timedelta(minutes=2)))
        if seq % 6 == 0:
            rows.append((seq, f"I{seq % 3}", "commented" if seq % 5 else "closed", t.isoformat() + "Z",
                         {"Id": f"a{seq % 4}", "FriendlyName": None}, "web", t + dt.timedelta(days=2)))
    return rows


def _land_audit(spark, folder, rows, parts):
    df = spark.createDataFrame(rows, SA.AUDIT_EVENT)
    df.repartitionByRange(parts, "received_at").write.mode("overwrite").parquet(folder + "_all")
    names = sorted(n for n in os.listdir(folder + "_all") if n.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        os.utime(os.path.join(folder + "_all", name), (1_700_000_000 + i, 1_700_000_000 + i))
    return [os.path.join(folder + "_all", n) for n in names]


def test_audit_streams_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "audit")
    parts = _land_audit(spark, landing, _audit_rows(), 4)
    for part in parts[:2]:
        os.replace(part, os.path.join(landing, os.path.basename(part)))
    SA.stream_audit_dedup(spark, landing, scratch + "/dedup", scratch + "/ck1", max_files=1)
    SA.stream_latest_issue_state(spark, landing, scratch + "/state", scratch + "/ck2", max_files=1)
    for part in parts[2:]:
        os.replace(part, os.path.join(landing, os.path.basename(part)))
    dedup = SA.stream_audit_dedup(spark, landing, scratch + "/dedup", scratch + "/ck1", max_files=1)
    state = SA.stream_latest_issue_state(spark, landing, scratch + "/state", scratch + "/ck2", max_files=1)
    rows = dedup.collect()
    assert len(rows) == 40
    first = {r["event_seq"]: r["received_at"] for r in rows}
    assert first[0] == dt.datetime(2025, 3, 1, 9, 2)
    by_issue = {r["IssueId"]: r for r in state.collect()}
    assert sum(r["events"] for r in by_issue.values()) == 40
    assert by_issue["I0"]["last_event_time"] == dt.datetime(2025, 3, 1, 9) + dt.timedelta(minutes=7 * 39)
    assert all(r["closed_seen"] for r in by_issue.values())


def test_hourly_volume_drops_only_late_rows_however_files_are_grouped(spark, scratch):
    # Made-up audit rows in four landed files; the last event arrives too late for its hour.
    base = dt.datetime(2025, 3, 1, 10)

    def row(seq, minutes, received_minutes):
        t = base + dt.timedelta(minutes=minutes)
        return (seq, "I1", "commented", t.isoformat() + "Z", {"Id": "a1", "FriendlyName": None}, "web",
                base + dt.timedelta(minutes=received_minutes))

    waves = [[row(1, 0, 1), row(2, 20, 21)], [row(3, 150, 151)], [row(5, 70, 153), row(1, 0, 154)],
             [row(4, -50, 160)]]
    landing = os.path.join(scratch, "volume")
    os.makedirs(landing, exist_ok=True)
    for i, rows in enumerate(waves):
        part = os.path.join(scratch, f"wave{i}")
        spark.createDataFrame(rows, SA.AUDIT_EVENT).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.startswith("part-"))
        os.utime(os.path.join(part, name), (1_700_000_000 + i, 1_700_000_000 + i))
        os.replace(os.path.join(part, name), os.path.join(landing, f"{i}-{name}"))
    for grouped in (1, 2, 100):
        work = f"{scratch}/grouped{grouped}"
        out = SA.stream_hourly_volume(spark, landing, work + "/out", work + "/checkpoint", max_files=grouped)
        got = {(r["window_start"], r["n"]) for r in out.collect()}
        assert got == {(base, 2), (base + dt.timedelta(hours=1), 1), (base + dt.timedelta(hours=2), 1)}


def _risk(exported, issues):
    rows = [{"Id": i, "Type": t, "issueStatus": {"Status": s}, "RaisedAtTimestamp": "2025-01-01", "DateIdentified": "2025-01-02", "Title": title}
            for i, t, s, title in issues]
    return json.dumps({"exported_at": exported, "issues": rows})


def test_open_risk_events_after_every_batch(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    steps = [
        (_risk("2025-02-01", [("a", "risk_event", "open", "1"), ("b", "risk_event", None, "1"), ("c", "issue", "open", "1")]), {"a": "1", "b": "1"}),
        (_risk("2025-03-01", [("a", "risk_event", "closed", "2"), ("c", "risk_event", "open", "2")]), {"b": "1", "c": "2"}),
        (_risk("2025-01-01", [("a", "risk_event", "open", "0"), ("c", "issue", "open", "0")]), {"b": "1", "c": "2"}),  # older, lands later
        ("broken {", {"b": "1", "c": "2"}),
        (_risk("2025-02-01", [("b", "risk_event", "open", "Z"), ("b", "risk_event", "open", "0")]), {"b": "0", "c": "2"}),  # same time, greater text
        (_risk("2025-04-01", [("b", "incident", "open", "3"), ("c", "risk_event", "open", "3")]), {"c": "3"}),
        (_risk("2025-02-01", [("a", "risk_event", "open", "1")]), {"c": "3"}),
    ]
    assert steps[4][0] > steps[0][0]
    for n, (payload, expected) in enumerate(steps):
        _land(landing, [(f"f{n}.json", payload)], n)
        found = SR.stream_open_risk_events(spark, landing, out, ckpt)
        assert {r["NaturalKey"]: r["Title"] for r in found.collect()} == expected
    again = spark.read.schema(SF.LANDED_FILE).json(landing + "/landing-0005.json")
    SR.apply_batch(spark, again, out, 5)  # replayed after a failure
    assert [r["NaturalKey"] for r in SR.open_risk_events(spark, out).collect()] == ["c"]


def test_open_risk_events_equal_one_pass_over_all_files(spark, sf001, scratch):
    files = read_table(spark, sf001, FI.FILES)
    parts = F.pmod(F.xxhash64("file_name", "landed_at"), F.lit(4))
    for n in (2, 0, 3, 1):
        SR.apply_batch(spark, files.where(parts == n), scratch, n)
    docs = D.classify_documents(D.distinct_documents(files)).where("valid")
    order = F.struct(normalize_timestamp(F.get_json_object("payload", "$.exported_at")), "payload").alias("order")
    elements = D.typed_issues(D.issue_elements(docs.select("payload", order), ["order"]))
    current = latest_per_key(elements.withColumn("order", F.struct("order", "position")), "Id", "order")
    expected = FI.I.issue_facts(current).where("Type = 'risk_event' and IsOpen").select(SR.OUTPUT)
    found = SR.open_risk_events(spark, scratch)
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_one_partition_is_written_without_another_shuffle(spark, scratch):
    from issuemart.sources.sinks import overwrite_partitions

    rows = spark.range(0, 100, 1, 4).selectExpr("id", "7L as batch_id")
    for _ in range(2):
        overwrite_partitions(rows, scratch + "/out", ["batch_id"], deal=False)
    stored = spark.read.parquet(scratch + "/out")
    assert stored.count() == 100 and len(stored.inputFiles()) == 4  # each task wrote its own rows
