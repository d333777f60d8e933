"""A folder of made-up JSON export files becomes source tables and marts."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from issuemart.operators.nested import flatten_child_array, unpivot_bag
from issuemart.plans import exports, marts
from issuemart.sources.tables import read_table


def test_folder_of_exports_becomes_marts(spark, scratch):
    # One file is deliberately truncated. No file has attachments.
    old = {"exported_at": "2025-01-01", "issues": [{"Id": "a", "Title": "old", "RaisedAtTimestamp": "2025-01-01"}, {"Id": "b"}]}
    new = {"exported_at": "2025-02-01T00:00:00Z", "issues": [
        {"Id": "a", "Title": "first"}, {"Id": "a", "Title": "last", "owners": [{"user": {"Id": "u"}}]}]}
    texts = {"z/1.json": json.dumps(old), "a/2.json": json.dumps(new, indent=1), "3.json": '{"issues": ['}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/land/{name}"), exist_ok=True)
        with open(f"{scratch}/land/{name}", "w") as out:
            out.write(text)
    for _ in range(2):
        found = exports.json_export_to_marts(spark, scratch + "/land", scratch + "/out").collect()
        counts = {(r["layer"], r["table_name"]): r["row_count"] for r in found}
        assert len(found) == 14
        assert counts["source", "src_Issues"] == 4 and counts["source", "src_Attachments"] == 0
        assert counts["quarantine", "quarantine"] == 1
        assert counts["mart", "fct_Issues"] == 2 and counts["mart", "dim_Person"] == 1
    current = {r["Id"]: r["Title"] for r in spark.read.parquet(scratch + "/out/parquet/_current").collect()}
    assert current == {"a": "last", "b": None}


_RANK_LONG_DOCUMENTS = """
import sys
from pyspark.sql import SparkSession
from issuemart.plans.exports import export_documents
spark = SparkSession.builder.master("local[2]").config(map={
    "spark.driver.maxResultSize": "2m", "spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC", "spark.checkpoint.dir": sys.argv[2]}).getOrCreate()
rows = export_documents(spark, sys.argv[1]).selectExpr("payload_no", "right(payload, 5) as ending").collect()
print([r["ending"][:3] for r in sorted(rows)])
"""


def test_long_documents_are_ranked_without_sending_them_to_the_driver(scratch):
    """Made-up documents of 8 MB in all, alike but for their last characters; results may take 2 MB."""
    os.makedirs(scratch + "/land")
    for i in range(40):
        with open(f"{scratch}/land/{i * 7 % 40}.json", "w") as out:
            out.write(json.dumps({"exported_at": "2025-01-01", "note": "x" * 200_000 + f"{i:03}"}))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", _RANK_LONG_DOCUMENTS, scratch + "/land", scratch + "/kept"],
                         env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    assert run.stdout.split("\n")[-2] == str([f"{i:03}" for i in range(40)])


def test_marts_from_source_tables_equal_those_from_nested_records(spark, sf001, scratch):
    """Also with the same text under two names, which must not double an issue's owners."""
    docs = read_table(spark, sf001, "issue_files").select("payload").distinct()
    for name in ("a", "b"):
        docs.write.option("maxRecordsPerFile", 1).text(f"{scratch}/land/{name}")
    exports.json_export_to_marts(spark, scratch + "/land", scratch + "/out")
    staged = spark.read.parquet(scratch + "/out/source/_staged_issues")
    nested = marts.build_marts(spark, staged.withColumn("received_at", F.struct(*exports.DELIVERY)), scratch + "/nested")
    for name, path in nested.items():
        expected, found = spark.read.parquet(path), spark.read.parquet(f"{scratch}/out/parquet/{name}")
        assert found.schema == expected.schema and found.count() == expected.count() > 0
        assert found.exceptAll(expected).count() == 0, name


def test_absent_arrays_and_struct_bags(spark):
    issues = spark.createDataFrame([("a", ("1", None))], "Id string, bag struct<`odd key`:string,none:string>")
    owners = flatten_child_array(issues, "Id", "owners", {"UserId": "user.Id"})
    assert owners.columns == ["IssueId", "UserId"] and owners.count() == 0
    assert [tuple(r) for r in unpivot_bag(issues, "Id", "bag").collect()] == [("a", "odd key", "1")]
