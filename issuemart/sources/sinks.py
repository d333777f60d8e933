"""Writers: Parquet tables, partition-scoped overwrites, append-once tables, CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace one table (its folder only) with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], deal: bool = True) -> str:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Rerunning a batch rewrites exactly its own partitions and leaves the others alone.
    The rebalance hint lets adaptive execution group rows by partition value into
    evenly sized write tasks, splitting a partition that holds a large share of rows.
    Without ``deal`` each task writes the rows it has, which saves a shuffle where ``df``
    falls into one partition and is spread evenly.
    """
    (
        (df.hint("rebalance", *partition_by) if deal else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new_rows(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None) -> str:
    """Append the rows of ``df`` whose keys are not in the table yet (rerun adds nothing).

    With ``partition_by`` the existing table is only probed in the partitions the new
    rows fall into: their values, as few as the partitions one load writes, filter the scan.
    """
    fresh = df.dropDuplicates(keys)
    if table_exists(spark, path):
        existing = spark.read.parquet(path)
        if partition_by:
            for column in partition_by:
                touched = [r[0] for r in df.select(column).distinct().collect()]
                known = F.col(column).isin([v for v in touched if v is not None])
                existing = existing.where(known | F.col(column).isNull() if None in touched else known)
        fresh = fresh.join(existing.select(*keys), keys, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV folder with a header row; null is an empty field, dates yyyy-MM-dd.

    Text is written as given (Spark's writer would trim surrounding white space).
    Files are written in parallel; one file only on request (that narrows the last stage).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts)


def row_counts(spark: SparkSession, tables: dict[str, str], name_col: str = "table_name") -> DataFrame:
    """One row per written table with its row count, read back from storage."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, path in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
