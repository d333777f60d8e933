"""Previous and next rows within a key's ordered history, balanced when one key dominates.

``Window.partitionBy(key).orderBy(order)`` with ``lag``/``lead`` sends every row of a key
to one task. Here each key's history is cut into time chunks; neighbours are found inside
each (key, chunk) and the chunk edges are stitched from a summary with one row per
(key, chunk), whose size follows the time span rather than the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: str, order: str, carry: list[str],
                    chunk: str = "day") -> DataFrame:
    """Add ``next_<order>`` and ``prev_<c>`` for each ``c`` in ``carry``, plus ``is_first``.

    ``order`` must be a non-null timestamp that is unique within a key. ``chunk`` is a
    ``date_trunc`` unit that bounds the rows sorted together.
    """
    chunked = df.withColumn("_chunk", F.date_trunc(chunk, order))
    inside = Window.partitionBy(key, "_chunk").orderBy(order)
    local = (
        chunked.withColumn("_pos", F.row_number().over(inside))
        .withColumn("_next", F.lead(order).over(inside))
        .withColumn("_prev", F.lag(F.struct(*carry)).over(inside))
    )
    summary = chunked.groupBy(key, "_chunk").agg(
        F.min(order).alias("_first_at"), F.max_by(F.struct(*carry), F.col(order)).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    edges = summary.select(
        key,
        "_chunk",
        F.lead("_first_at").over(across).alias("_next_chunk_first"),
        F.lag("_last").over(across).alias("_prev_chunk_last"),
        F.lag("_chunk").over(across).isNull().alias("_first_chunk"),
    )
    joined = local.join(edges, [key, "_chunk"], "inner")
    first_in_chunk = F.col("_pos") == 1
    prev = F.when(first_in_chunk, F.col("_prev_chunk_last")).otherwise(F.col("_prev"))
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_next"), F.col("_next_chunk_first")).alias("next_" + order),
        *[prev[c].alias("prev_" + c) for c in carry],
        (first_in_chunk & F.col("_first_chunk")).alias("is_first"),
    )


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str,
               carry: list[str], chunk: str = "day") -> DataFrame:
    """Add ``valid_from`` and the ``carry`` columns of the version valid at each event's time.

    That is the version of the same ``key`` with the latest ``valid_from`` (non-null) not
    after ``at``; all are null where there is none. Events and versions are merged in time
    order inside each (key, chunk) only; what was valid before a chunk comes from a summary
    with one row per (key, chunk). So a key with a large share of all events is shared out.
    """
    version = F.struct(valid_from, *carry)
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    rows = events.where(usable).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_event"))
    known = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(valid_from).alias("_at"), version.alias("_version"))
    both = rows.unionByName(known, allowMissingColumns=True).withColumn("_chunk", F.date_trunc(chunk, "_at"))
    # Versions come before events of the same time.
    inside = Window.partitionBy("_key", "_chunk").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_local", F.last("_version", ignorenulls=True).over(inside)).where("_event is not null")
    chunks = both.groupBy("_key", "_chunk").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_latest"))
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = chunks.select("_key", "_chunk", F.last("_latest", ignorenulls=True).over(before).alias("_earlier"))
    found = local.join(earlier, ["_key", "_chunk"]).select("_event.*", F.coalesce("_local", "_earlier").alias("_found"))
    missing = events.where(~usable).withColumn("_found", F.lit(None).cast(found.schema["_found"].dataType))
    return found.unionByName(missing).select(*events.columns, "_found.*")
