"""Mart build properties: CSV round trip, repeatable keys, checks written beside the marts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from issuemart.plans import marts as M
from issuemart.sources.tables import read_table


def _as_text(df):
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "boolean":
            c = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def test_csv_export_reads_back_exactly(spark, sf001, scratch):
    M.export_marts_csv(spark, sf001, out_dir=scratch).collect()
    for name in M.MART_NAMES:
        mart = spark.read.parquet(os.path.join(scratch, "parquet", name))
        back = M.read_csv_mart(spark, os.path.join(scratch, "csv", name))
        assert back.columns == mart.columns
        assert _as_text(mart).exceptAll(back).count() == 0
        assert back.exceptAll(_as_text(mart)).count() == 0


def test_rebuild_is_identical_and_keys_ignore_partitioning(spark, sf001, scratch):
    first = os.path.join(scratch, "a")
    second = os.path.join(scratch, "b")
    M.build_issue_marts(spark, sf001, out_dir=first).collect()
    records = read_table(spark, sf001, "issue_records").repartition(5)
    M.build_marts(spark, records, second)
    for name in M.MART_NAMES:
        a = spark.read.parquet(os.path.join(first, "parquet", name))
        b = spark.read.parquet(os.path.join(second, name))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    checks = spark.read.parquet(os.path.join(first, "_checks"))
    assert {r["check"] for r in checks.collect()} >= {"check_unique_issue_ids", "check_modifier_foreign_key"}
