"""Laws that tie the jobs together on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuemart.plans import analytics as A
from issuemart.plans import issues as I
from issuemart.plans import quality as QC


def test_child_tables_reconcile_with_their_parents(spark, odd_dir):
    counts = QC.unpack_reconciliation(spark, odd_dir).agg(
        *[F.sum(c).alias(c) for c in ["owners_n", "contributors_n", "departments_n", "tags_n", "attachments_n",
                                      "events_n", "attributes_n"]]
    ).first()
    assert counts["owners_n"] == I.src_owners(spark, odd_dir).count()
    assert counts["contributors_n"] == I.src_contributors(spark, odd_dir).count()
    assert counts["departments_n"] == I.src_departments(spark, odd_dir).count()
    assert counts["tags_n"] == I.src_tags(spark, odd_dir).count()
    assert counts["attachments_n"] == I.src_attachments(spark, odd_dir).count()
    assert counts["events_n"] == I.src_events(spark, odd_dir).count()
    assert counts["attributes_n"] == I.src_custom_attributes(spark, odd_dir).count()


def test_dense_keys_are_exactly_one_to_n(spark, odd_dir):
    for df, key in [(I.dim_person(spark, odd_dir), "PersonKey"), (I.fct_issues(spark, odd_dir), "IssueKey"),
                    (I.issue_surrogate_keys(spark, odd_dir), "IssueKey")]:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                       F.count_distinct(key).alias("d")).first()
        assert (stats["lo"], stats["hi"], stats["d"]) == (1, stats["n"], stats["n"])


def test_backlog_ends_at_open_issue_count(spark, odd_dir):
    trend = A.backlog_trend(spark, odd_dir).orderBy(F.desc("Date")).first()
    fact = I.load_facts(spark, odd_dir).where(F.col("IdentifiedDate").isNotNull())
    assert trend["backlog"] == fact.where(F.col("CurrentStatus") != "closed").count()


def test_titles_keep_their_length(spark, odd_dir):
    raw = I.load_current(spark, odd_dir, ["Title"]).select(F.col("Id").alias("IssueId"), F.length("Title").alias("a"))
    clean = I.normalize_titles(spark, odd_dir).select("IssueId", F.length("Title").alias("b"))
    assert raw.join(clean, "IssueId").where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
