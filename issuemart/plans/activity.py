"""Audit activity over ranges of days, answered from one small stored summary per day.

A day's summary holds its event count, a HyperLogLog sketch of its actors and a KLL sketch of
its delivery delays. Sketches merge, so any range costs as many sketches as it has days,
however many events those days hold, and someone active on several days counts once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemart.plans.audit import load_events
from issuemart.session import scratch_path
from issuemart.sources.sinks import write_parquet_table

RANGE_DAYS = (7, 28, 90)
ACTOR_SKETCH_BITS = 13  # 2^13 registers: a standard error of about 1.2%
DELAY_SKETCH_K = 400  # ranks within about 0.7%
BLOCK_DAYS = 366


def daily_activity(events: DataFrame) -> DataFrame:
    """One summary per UTC day with events; those without a usable time have no day."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6)
    return events.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("actor", ACTOR_SKETCH_BITS).alias("actors"),
        F.kll_sketch_agg_double(delay, DELAY_SKETCH_K).alias("delays"),
    )


def _merged(over=lambda aggregate: aggregate) -> dict[str, Column]:
    """The estimates for all summaries of a group, or of a window that ``over`` adds."""
    delays = over(F.kll_merge_agg_double("delays", DELAY_SKETCH_K))
    return {
        "events": over(F.sum("events")),
        "actors_est": F.hll_sketch_estimate(over(F.hll_union_agg("actors"))),
        "delay_p50": F.kll_sketch_get_quantile_double(delays, F.lit(0.5)),
        "delay_p90": F.kll_sketch_get_quantile_double(delays, F.lit(0.9)),
    }


def activity_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row for the days from ``first`` to ``last``, both included; none if they have no events."""
    found = summaries.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    return found.groupBy().agg(*[c.alias(name) for name, c in _merged().items()]).where(F.col("events") > 0)


def trailing_activity(summaries: DataFrame, lengths: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """For every day with a summary, the ranges of each length in days that end with it.

    Days are dealt to blocks of a year; those that ranges of the next block reach back to are
    copied there, so blocks are worked out apart.
    """
    day = F.unix_date("event_date")
    block, reached = (F.floor(d / BLOCK_DAYS) for d in (day, day + (max(lengths) - 1)))
    copies = summaries.select("*", day.alias("day"), block.alias("own_block"),
                              F.explode(F.sequence(block, reached)).alias("block"))

    def trailing(days: int) -> Column:
        window = Window.partitionBy("block").orderBy("day").rangeBetween(1 - days, Window.currentRow)
        return F.struct(F.lit(days).alias("days"),
                        *[c.alias(name) for name, c in _merged(lambda a: a.over(window)).items()])

    ranges = copies.select("event_date", "own_block", "block", F.array(*map(trailing, lengths)).alias("ranges"))
    return ranges.where(F.col("block") == F.col("own_block")).select(
        F.col("event_date").alias("range_end"), F.inline("ranges"))


def activity_range_estimates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events, estimated distinct actors and delivery delays (seconds) of the last 7, 28 and 90
    days, for every UTC day with an event. The daily summaries are stored and alone read."""
    out = out_dir or scratch_path(spark, "daily_activity")
    return trailing_activity(spark.read.parquet(write_parquet_table(daily_activity(load_events(spark, tables_dir)), out)))
