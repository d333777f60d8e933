"""Dimensional-modelling operators: latest versions, unions, links, keys, survivorship."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir, shuffle_partitions


def latest_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """For each non-null ``key``, its row with the greatest ``order`` value.

    Implemented as one ``max_by`` aggregate, so the map side already reduces every
    partition to one row per key before the shuffle: a key delivered millions of times
    (or a group of exact copies) never reaches a single task whole.
    Ties in ``order`` must be identical rows.
    """
    cols = columns if columns is not None else [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_latest"))
        .select(key, "_latest.*")
    )


def earliest_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None,
                     prefer_complete: bool = False) -> DataFrame:
    """For each non-null ``key``, its row with the least ``order`` value (see latest_per_key).

    With ``prefer_complete``, copies tied on ``order`` are resolved deterministically:
    the copy with the fewest null values wins, then the smallest values.
    """
    cols = columns if columns is not None else [c for c in df.columns if c != key]
    if prefer_complete:  # the rank holds all columns, so it is the result too: nothing is shuffled twice
        nulls = sum(F.col(c).isNull().cast("int") for c in cols)
        first = F.min(F.struct(F.col(order), nulls.alias("_nulls"), *[F.col(c) for c in cols if c != order]))
    else:
        first = F.min_by(F.struct(*cols), F.col(order))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("_first")).select(
        key, *[F.col("_first")[c].alias(c) for c in cols])


def tagged_union(frames: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Bag union of tables aligned by name, each labelled; missing columns become null."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def with_dense_key(df: DataFrame, order_col: str | list[str], key_col: str, partitions: int | None = None,
                   range_by: list[str | Column] | None = None) -> DataFrame:
    """Add ``key_col`` = 1..N in ascending (binary) order of the unique ``order_col`` (one or several, nulls first).

    Same result as ``row_number().over(Window.orderBy(order_col))`` but without pulling
    every row into one partition. Rows are range-partitioned and sorted, and written with
    their partition and position to the session's reliable checkpoint folder, once. The
    per-partition counts (bounded by the partition count, so broadcast) and the keys both
    come from that copy: a second range shuffle could draw other boundaries. The keys
    never depend on how the input was partitioned.

    Range boundaries are drawn from samples that go to the driver. For long texts give
    ``range_by``: short values that never fall where ``order_col`` rises, such as beginnings.
    """
    order = [order_col] if isinstance(order_col, str) else order_col
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n, *(range_by or order))
        .sortWithinPartitions(*order)
        .withColumn("_kpart", F.spark_partition_id())
        .withColumn("_kpos", F.monotonically_increasing_id() - F.shiftleft(F.col("_kpart").cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kcount"))
    before = Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kpart", F.coalesce(F.sum("_kcount").over(before), F.lit(0)).alias("_koffset"))
    return (
        ranged.join(F.broadcast(offsets), "_kpart")
        .withColumn(key_col, (F.col("_koffset") + F.col("_kpos") + 1).cast("long"))
        .drop("_kpart", "_kpos", "_koffset")
    )


def survivorship(sightings: DataFrame, key: str, values: list[str], role_col: str | None = None,
                 roles_out: str = "KnownRoles", unknown: str = "Unknown") -> DataFrame:
    """One row per key: each value column is its greatest non-null value, else ``unknown``.

    Values are chosen independently, so name and email may come from different rows.
    With ``role_col`` the distinct roles are listed in ascending order, comma-separated.
    All aggregates combine map-side, so a key sighted in most rows stays cheap.
    """
    aggs = [F.coalesce(F.max(v), F.lit(unknown)).alias(v) for v in values]
    if role_col:
        aggs.append(F.concat_ws(",", F.sort_array(F.collect_set(role_col))).alias(roles_out))
    return sightings.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def resolve_link_keys(links: DataFrame, keys: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """Swap a natural id for its surrogate key (inner join: unknown ids drop out)."""
    return links.join(keys.select(F.col(natural), F.col(surrogate)), natural, "inner").drop(natural)


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` without sending every null-key row to one task.

    Rows whose key is null can match nothing, so they skip the join and get null right
    columns; a shuffle would otherwise hash all of them to the same partition.
    """
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unmatched = left.where(F.col(key).isNull()).select(*left.columns, *extra)
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    return matched.unionByName(unmatched)


def count_children(parents: DataFrame, children: DataFrame, key: str, out: str) -> DataFrame:
    """Child rows per parent key, 0 when a parent has none (partial counts combine map-side)."""
    counts = children.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return parents.select(key).join(counts, key, "left").fillna(0, subset=[out])
