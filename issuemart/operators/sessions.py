"""Gap-based sessionisation that stays balanced when one key dominates.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends all of a key's rows to one task;
an automation account that acts in a third of all events would then sort a third of the
data alone. Here each key's timeline is cut into fixed time chunks, sessions are found
inside every (key, chunk) independently, and only chunk edges are stitched afterwards
from a summary with one row per (key, chunk), whose size follows the time span rather
than the number of events. The windowed rows are written once to the reliable
checkpoint folder, since both the rows and the summary read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir


def assign_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
                    chunk: str = "hour", session_col: str = "session_no") -> DataFrame:
    """Add ``session_no`` (1, 2, ... per key in time order); a gap above ``gap_seconds`` splits.

    Rows with equal timestamps always share a session. ``chunk`` is a ``date_trunc`` unit.
    """
    gap_us = F.lit(gap_seconds * 1_000_000)
    chunked = events.withColumn("_chunk", F.date_trunc(chunk, ts))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts)
    local = chunked.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros(F.col(ts)) - F.unix_micros(F.lag(ts).over(in_chunk))) > gap_us, F.lit(True)
        ).cast("int"),
    ).withColumn("_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    checkpoint_dir(events.sparkSession)
    local = local.drop("_new").checkpoint(eager=True)
    summary = local.groupBy(key, "_chunk").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_local").alias("_count")
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    stitched = (
        summary.withColumn(
            "_continues",
            F.coalesce(
                (F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_chunk))) <= gap_us, F.lit(False)
            ).cast("long"),
        )
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_count").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            - F.sum("_continues").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(key, "_chunk", "_offset")
    )
    return (
        local.join(stitched, [key, "_chunk"], "inner")
        .withColumn(session_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_chunk", "_local", "_offset")
    )
