"""Landed export files: raw landing, quarantine, envelope unwrapping and unpacking
into the eight source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.plans import issues as I
from issuemart.session import pin_utc, scratch_path
from issuemart.sources import documents as D
from issuemart.sources.sinks import append_new_rows, row_counts, write_parquet_table
from issuemart.sources.tables import read_table

FILES = "issue_files"
QUARANTINE = "quarantine"
STAGED_ISSUES = "_staged_issues"


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents of the landing table, classified valid or malformed."""
    pin_utc(spark)
    files = read_table(spark, tables_dir, FILES).select("file_name", "landed_at", "payload")
    return D.classify_documents(D.distinct_documents(files))


def quarantine_from(docs: DataFrame) -> DataFrame:
    return docs.where(~F.col("valid")).select("file_name", "payload", "first_landed_at")


def quarantine_malformed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documents that are not exactly one JSON object, written to a quarantine table."""
    out = out_dir or scratch_path(spark, "quarantine")
    path = write_parquet_table(quarantine_from(load_documents(spark, tables_dir)), out)
    return spark.read.parquet(path)


QUARANTINE_MALFORMED_FILES_SQL = (
    "SELECT file_name, payload, min(landed_at) AS first_landed_at FROM issue_files "
    "WHERE NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) GROUP BY file_name, payload"
)


def unwrap_issue_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per issue element of each valid document: file, position and element Id."""
    docs = load_documents(spark, tables_dir).where("valid")
    return D.issue_ids(docs, ["file_name"])


UNWRAP_ISSUE_ENVELOPE_SQL = (
    "WITH d AS (SELECT DISTINCT file_name, payload FROM issue_files "
    "WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END), "
    "a AS (SELECT file_name, json_extract(payload, '$.issues') AS arr FROM d WHERE json_type(payload, '$.issues') = 'ARRAY') "
    "SELECT file_name, CAST(i - 1 AS INTEGER) AS position, json_extract_string(arr, '$[' || (i - 1) || '].Id') AS Id "
    "FROM (SELECT file_name, arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS i FROM a)"
)


def unpack_documents(spark: SparkSession, docs: DataFrame, out_dir: str, keep: list[str] | None = None) -> dict[str, str]:
    """Parse valid documents once into a staging table, then write the eight source tables
    and the quarantine table, each replacing only its own folder. Returns name -> path.

    The source tables also have the documents' columns named in ``keep`` and, with any, each
    issue's ``position`` in its document.
    """
    staged_path = write_parquet_table(
        D.typed_issues(D.issue_elements(docs.where("valid"), keep or ["file_name"])), out_dir + "/" + STAGED_ISSUES
    )
    staged = spark.read.parquet(staged_path)
    extra = [*keep, "position"] if keep else None
    written = {}
    for name, build in I.SOURCE_TABLE_BUILDERS.items():
        written[name] = write_parquet_table(build(staged, extra), out_dir + "/" + name)
    written[QUARANTINE] = write_parquet_table(quarantine_from(docs), out_dir + "/" + QUARANTINE)
    return written


def unpack_issue_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack every distinct landed document into the source tables; report row counts.

    Valid plus quarantined documents equal the distinct documents.
    """
    out = out_dir or scratch_path(spark, "unpack")
    written = unpack_documents(spark, load_documents(spark, tables_dir), out)
    return row_counts(spark, written)


def land_raw_issue_files(spark: SparkSession, tables_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Append each landed file untouched (name, time, payload, byte size) to a raw table.

    Rows already in the raw table (same file name and landing time) are not appended
    again; the table is partitioned by landing date so that check probes only those days.
    """
    pin_utc(spark)
    target = raw_dir or scratch_path(spark, "raw_files")
    files = read_table(spark, tables_dir, FILES).select(
        "file_name",
        "landed_at",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.to_date("landed_at").alias("landed_date"),
    )
    append_new_rows(spark, files, target, ["file_name", "landed_at"], ["landed_date"])
    return spark.read.parquet(target).select("file_name", "landed_at", "payload", "payload_bytes")


LAND_RAW_ISSUE_FILES_SQL = (
    "SELECT DISTINCT file_name, landed_at, payload, CAST(octet_length(encode(payload)) AS BIGINT) AS payload_bytes FROM issue_files"
)


def _element_rows(array: str) -> str:
    return (
        f"SELECT coalesce(sum(CASE WHEN json_type(j, '$.{array}') = 'ARRAY' "
        f"THEN json_array_length(j, '$.{array}') ELSE 0 END), 0) FROM issues"
    )


# Row counts of the unpacked tables, from DuckDB's own JSON functions.
UNPACK_ISSUE_FILES_SQL = (
    "WITH docs AS (SELECT DISTINCT file_name, payload FROM issue_files), "
    "valid AS (SELECT * FROM docs WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END), "
    "issues AS (SELECT unnest(CAST(json_extract(payload, '$.issues') AS JSON[])) AS j FROM valid "
    "WHERE json_type(payload, '$.issues') = 'ARRAY') "
    "SELECT 'src_Issues' AS table_name, CAST((SELECT count(*) FROM issues) AS BIGINT) AS row_count "
    + "".join(
        f"UNION ALL SELECT '{name}', CAST(({_element_rows(array)}) AS BIGINT) "
        for name, array in [("src_Owners", "owners"), ("src_Contributors", "contributors"),
                            ("src_Departments", "departments"), ("src_Tags", "tags"),
                            ("src_Attachments", "attachments"), ("src_Events", "events")]
    )
    + "UNION ALL SELECT 'src_CustomAttributes', CAST((SELECT count(*) FROM (SELECT unnest(json_keys(j, '$.CustomAttributeData')) AS k, j FROM issues "
    "WHERE json_type(j, '$.CustomAttributeData') = 'OBJECT') WHERE json_type(j, '$.CustomAttributeData.\"' || k || '\"') <> 'NULL') AS BIGINT) "
    "UNION ALL SELECT 'quarantine', CAST((SELECT count(*) FROM docs) - (SELECT count(*) FROM valid) AS BIGINT)"
)
