"""Data-quality rules as DataFrame operators that return the violating rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: list[str], version_col: str | None = None) -> DataFrame:
    """Keys occurring in more than one row, with their row count (and distinct versions)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if version_col:
        aggs.append(F.count_distinct(version_col).alias("versions"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent (left anti join)."""
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: total rows and null rows, from a single aggregate pass."""
    cols = columns or df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    )
    return agg.select(F.col("_rows").alias("rows"), stacked.alias("p")).select(
        "p.column_name", "rows", "p.nulls"
    )


def required_field_counts(df: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """Per required column: null rows and unusable rows (null or failing a usability test).

    ``rules`` maps an output name to ``(value column, usable predicate)``.
    """
    aggs = []
    for i, (name, (value, usable)) in enumerate(rules.items()):
        aggs.append(F.count_if(value.isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(value.isNull() | ~F.coalesce(usable, F.lit(False))).alias(f"_u{i}"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.col(f"_u{i}").alias("unusable_count"))
        for i, name in enumerate(rules)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
