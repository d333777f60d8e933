"""Readers for a landing zone of export files, and small table utilities.

``read_landed_files`` reads each file whole and untouched, with its path and
modification time, which is what the raw audit table and the quarantine need.
``read_json_documents`` parses whole-file JSON documents with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.sources.schemas import ISSUE

DOCUMENT = T.StructType([T.StructField("exported_at", T.StringType()),
                         T.StructField("issues", T.ArrayType(ISSUE))])


def read_landed_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per file under ``path``: file_name, landed_at (modification time), payload.

    Files are read whole (``wholetext``), so a payload is exactly the file's text.
    """
    raw = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .text(path, wholetext=True)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = DOCUMENT) -> DataFrame:
    """Whole-file JSON documents (one object per file). ``schema=None`` infers it.

    An explicit schema keeps drifting fields from changing the table layout; malformed
    files land in ``_corrupt_record`` instead of failing the read.
    """
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.json(path)


def table_preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, so only n rows per task move)."""
    return df.orderBy(*order_by).limit(n)


def load_row_count(df: DataFrame, name: str) -> DataFrame:
    """One row: the table name and its row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
