"""Round trips through files: landing-zone reads, whole-file documents, CSV and Parquet.

The documents below are made up; one is deliberately truncated.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from issuemart.sources import documents as D
from issuemart.sources import io
from issuemart.sources.sinks import append_new_rows, export_csv, overwrite_partitions, write_parquet_table

DOCS = {
    "a.json": json.dumps({"exported_at": "2025-01-01", "issues": [{"Id": "x1", "owners": [{"user": {"Id": "u"}}]}]},
                         indent=2),
    "b.json": json.dumps({"issues": [{"Id": "x2"}, {"Id": "x3", "extra": {"deep": [1, 2]}}]}),
    "c.json": '{"issues": [{"Id": "x4"}',
}


def _write_docs(folder):
    os.makedirs(folder, exist_ok=True)
    for name, text in DOCS.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)


def test_landed_files_read_back_untouched(spark, scratch):
    _write_docs(scratch + "/land")
    files = io.read_landed_files(spark, scratch + "/land")
    got = {os.path.basename(r["file_name"]): r["payload"] for r in files.collect()}
    assert got == DOCS
    docs = D.classify_documents(D.distinct_documents(files))
    valid = {os.path.basename(r["file_name"]): r["valid"] for r in docs.collect()}
    assert valid == {"a.json": True, "b.json": True, "c.json": False}
    ids = D.issue_ids(docs.where("valid"), ["file_name"])
    assert sorted(r["Id"] for r in ids.collect()) == ["x1", "x2", "x3"]


def test_whole_file_documents_with_explicit_schema(spark, scratch):
    _write_docs(scratch + "/docs")
    docs = io.read_json_documents(spark, scratch + "/docs").cache()
    issues = docs.where(F.col("_corrupt_record").isNull()).select(F.explode("issues").alias("i")).select("i.Id")
    assert sorted(r["Id"] for r in issues.collect()) == ["x1", "x2", "x3"]
    assert docs.where(F.col("_corrupt_record").isNotNull()).count() == 1


def test_parquet_partition_overwrite_and_append_once(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v int, p string")
    path = overwrite_partitions(df, scratch + "/t", ["p"])
    overwrite_partitions(spark.createDataFrame([(9, "b")], "v int, p string"), path, ["p"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "a"), (9, "b")]
    raw = scratch + "/raw"
    for _ in range(2):
        append_new_rows(spark, df, raw, ["v"], ["p"])
    assert spark.read.parquet(raw).count() == 3
    assert spark.read.parquet(write_parquet_table(df, scratch + "/w")).count() == 3


def test_csv_keeps_nulls_empty_text_and_spaces(spark, scratch):
    df = spark.createDataFrame([("a ", None, True), ("", "x,y", None)], "s string, t string, b boolean")
    path = export_csv(df, scratch + "/csv", single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    from issuemart.plans.marts import read_csv_mart

    back = {r["s"]: (r["t"], r["b"]) for r in read_csv_mart(spark, path).collect()}
    assert back == {"": ("x,y", None), "a ": (None, "true")}


def test_preview_and_row_count(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "v int")
    assert [r["v"] for r in io.table_preview(df, 3, ["v"]).collect()] == [0, 1, 2]
    assert io.load_row_count(df, "t").first()["row_count"] == 50


def test_raw_landing_rerun_adds_nothing(spark, sf001, scratch):
    from issuemart.plans import files as FI

    first = FI.land_raw_issue_files(spark, sf001, raw_dir=scratch + "/raw").count()
    again = FI.land_raw_issue_files(spark, sf001, raw_dir=scratch + "/raw").count()
    assert first == again > 0


def test_command_line_runs_a_job(spark, sf001, scratch):
    from issuemart.__main__ import jobs, main

    assert {"fct_issues", "build_issue_marts", "stream_file_ingest"} & set(jobs()) == {"fct_issues", "build_issue_marts"}
    assert main(["age_bucket_summary", sf001, scratch + "/out"]) == 0
    assert spark.read.parquet(scratch + "/out").count() > 0
    assert main(["no_such_job", sf001, scratch + "/x"]) == 2
