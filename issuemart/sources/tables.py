"""Named Parquet tables under one folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, name + ".parquet")


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less top-level timestamps (TIMESTAMP_NTZ) hold UTC wall-clock times: make them
    instants (TIMESTAMP). Requires the session time zone to be UTC (see ``pin_utc``)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, tables_dir: str, name: str, raw: bool = False) -> DataFrame:
    """Read one named Parquet table; Spark prunes columns and pushes filters into the scan.

    Arrival times are returned as UTC instants unless ``raw`` is set (filters on the raw
    zone-less column reach the Parquet scan unchanged).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df if raw else utc_timestamps(df)


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> list[str]:
    """Register each present table as a temporary view; return the names that are missing.

    A missing table is logged rather than raised so that jobs not touching it still run.
    """
    missing = []
    for name in names:
        path = table_path(tables_dir, name)
        if not os.path.exists(path) and "://" not in path:
            log.warning("table %s not found at %s", name, path)
            missing.append(name)
            continue
        spark.read.parquet(path).createOrReplaceTempView(name)
    return missing
