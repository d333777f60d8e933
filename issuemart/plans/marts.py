"""Full rebuild of the five issue marts, their quality checks and their CSV export.

The current records are staged once as Parquet (every mart reads the same snapshot and
the lineage to the raw deliveries is cut), the person dimension is computed once and
read back by the bridge and the fact, and each mart replaces only its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.operators.quality import check_foreign_key, union_all
from issuemart.plans import issues as I
from issuemart.plans import quality as QC
from issuemart.session import pin_utc, scratch_path
from issuemart.sources.sinks import export_csv, row_counts, write_parquet_table
from issuemart.sources.tables import read_table

DIM_PERSON = "dim_Person"
BRIDGE_PEOPLE = "bridge_Issue_People"
BRIDGE_DEPARTMENTS = "bridge_Issue_Departments"
FCT_ISSUES = "fct_Issues"
FCT_ATTRIBUTES = "fct_Issue_Attributes"
MART_NAMES = [DIM_PERSON, BRIDGE_PEOPLE, BRIDGE_DEPARTMENTS, FCT_ISSUES, FCT_ATTRIBUTES]

_STAGED_COLUMNS = I.FACT_COLUMNS + ["contributors", "departments", "CustomAttributeData"]


def build_marts(spark: SparkSession, records: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the five marts under ``out_dir`` from raw deliveries; returns name -> path."""
    staged = spark.read.parquet(
        write_parquet_table(I.current_records(records.select("Id", *_STAGED_COLUMNS, "received_at")),
                            out_dir + "/_current")
    )
    paths = {DIM_PERSON: write_parquet_table(I.dim_person_from(staged), out_dir + "/" + DIM_PERSON)}
    people = spark.read.parquet(paths[DIM_PERSON])
    paths[BRIDGE_PEOPLE] = write_parquet_table(I.bridge_issue_people_from(staged, people), out_dir + "/" + BRIDGE_PEOPLE)
    paths[BRIDGE_DEPARTMENTS] = write_parquet_table(
        I.bridge_issue_departments_from(staged), out_dir + "/" + BRIDGE_DEPARTMENTS
    )
    paths[FCT_ISSUES] = write_parquet_table(I.fct_issues_from(staged, people), out_dir + "/" + FCT_ISSUES)
    paths[FCT_ATTRIBUTES] = write_parquet_table(
        I.fct_issue_attributes_from(I.src_custom_attributes_from(staged)), out_dir + "/" + FCT_ATTRIBUTES
    )
    return paths


def mart_checks(spark: SparkSession, tables_dir: str, people: DataFrame) -> DataFrame:
    """Violation counts of the three rules run with every build (0 means clean)."""
    unique = QC.check_unique_issue_ids(spark, tables_dir).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("check_unique_issue_ids").alias("check"), "violations"
    )
    stored = read_table(spark, tables_dir, "issue_current").select("IssueId", "ModifiedBy_UserId")
    modifiers = check_foreign_key(stored, people, "ModifiedBy_UserId", "SourceUserId").agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("check_modifier_foreign_key").alias("check"), "violations")
    required = QC.check_required_fields(spark, tables_dir).select(
        F.concat(F.lit("check_required_fields:"), "column_name").alias("check"),
        F.col("unusable_count").alias("violations"),
    )
    return union_all([unique, modifiers, required])


def build_issue_marts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the five marts as Parquet, export them as CSV and run the quality checks.

    Returns one row per mart with its row count, read back from the written Parquet.
    The check results are written next to the marts (``_checks``).
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "marts")
    paths = build_marts(spark, read_table(spark, tables_dir, I.RECORDS), out + "/parquet")
    for name, path in paths.items():
        export_csv(spark.read.parquet(path), out + "/csv/" + name)
    write_parquet_table(mart_checks(spark, tables_dir, spark.read.parquet(paths[DIM_PERSON])), out + "/_checks")
    return row_counts(spark, paths, name_col="mart")


BUILD_ISSUE_MARTS_SQL = (
    "WITH cur AS (SELECT * FROM issue_records WHERE Id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY Id ORDER BY received_at DESC) = 1) "
    "SELECT 'dim_Person' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (" + I.DIM_PERSON_SQL + ") "
    "UNION ALL SELECT 'bridge_Issue_People', CAST(count(*) AS BIGINT) FROM (" + I.BRIDGE_ISSUE_PEOPLE_SQL + ") "
    "UNION ALL SELECT 'bridge_Issue_Departments', CAST(count(*) AS BIGINT) FROM (" + I.BRIDGE_ISSUE_DEPARTMENTS_SQL + ") "
    "UNION ALL SELECT 'fct_Issues', CAST(count(*) AS BIGINT) FROM cur "
    "UNION ALL SELECT 'fct_Issue_Attributes', CAST(count(*) AS BIGINT) FROM (" + I.FCT_ISSUE_ATTRIBUTES_SQL + ")"
)


_EMPTY_TEXT = "\u0001"


def read_csv_mart(spark: SparkSession, path: str) -> DataFrame:
    """A CSV mart read back as text with its header: empty fields are null, and a
    quoted empty field (``""``) is the empty string."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in raw.columns})


def export_marts_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     single_file: bool = False) -> DataFrame:
    """Export the five marts as CSV folders with a header row; null is an empty field.

    Each mart replaces only its own folder and is written in parallel (one file only on
    request). Returns per mart the rows and header fields read back from the CSV.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "csv_export")
    paths = build_marts(spark, read_table(spark, tables_dir, I.RECORDS), out + "/parquet")
    frames = []
    for name in MART_NAMES:
        csv_path = export_csv(spark.read.parquet(paths[name]), out + "/csv/" + name, single_file=single_file)
        back = read_csv_mart(spark, csv_path)
        frames.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart"), "row_count", F.lit(len(back.columns)).cast("int").alias("columns")
            )
        )
    return union_all(frames)


EXPORT_MARTS_CSV_SQL = (
    "SELECT mart, row_count, CAST(CASE mart WHEN 'dim_Person' THEN 5 WHEN 'bridge_Issue_People' THEN 3 "
    "WHEN 'bridge_Issue_Departments' THEN 3 WHEN 'fct_Issues' THEN 20 ELSE 3 END AS INTEGER) AS columns "
    "FROM (" + BUILD_ISSUE_MARTS_SQL + ")"
)
