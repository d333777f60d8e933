"""Range estimates from daily summaries against exact counts and ranks of the events."""

from __future__ import annotations

import datetime as dt

import pytest

from issuemart.plans import activity, audit


def check_range(events, row, first, last):
    """Exact figures of one range; returns how far off the estimated actors are."""
    inside = [e for e in events if first <= e["event_time"].date() <= last]
    delays = [(e["received_at"] - e["event_time"]).total_seconds() for e in inside]
    assert row["events"] == len(inside)
    for q, estimate in ((0.5, row["delay_p50"]), (0.9, row["delay_p90"])):
        assert sum(d <= estimate for d in delays) >= (q - 0.02) * len(delays)
        assert sum(d < estimate for d in delays) <= (q + 0.02) * len(delays)
    actors = len({e["actor"] for e in inside} - {None})
    return abs(row["actors_est"] - actors) / max(actors, 1)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_trailing_ranges_are_near_the_exact_figures(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    rows = activity.activity_range_estimates(spark, folder, scratch + "/daily").collect()
    events = [e for e in audit.load_events(spark, folder).collect() if e["event_time"]]
    days = {e["event_time"].date() for e in events}
    assert sorted((r["range_end"], r["days"]) for r in rows) == sorted((d, n) for d in days for n in (7, 28, 90))
    chosen = sorted(rows, key=lambda r: (r["range_end"], r["days"]))[::7]
    off = [check_range(events, r, r["range_end"] - dt.timedelta(days=r["days"] - 1), r["range_end"]) for r in chosen]
    assert max(off) <= 0.15 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)
    stored = spark.read.parquet(scratch + "/daily")
    assert stored.count() == len(days)
    first, last = min(days) + dt.timedelta(days=10), min(days) + dt.timedelta(days=300)
    assert check_range(events, activity.activity_between(stored, first, last).first(), first, last) <= 0.05


def test_gaps_and_missing_values(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2024, 12, 30, 5, tzinfo=utc), "a"), (dt.datetime(2025, 1, 4, tzinfo=utc), "a"),
            (dt.datetime(2025, 3, 1, tzinfo=utc), None), (None, "z")]
    events = spark.createDataFrame([(t, actor, dt.datetime(2025, 4, 1, tzinfo=utc)) for t, actor in rows],
                                   "event_time timestamp, actor string, received_at timestamp")
    daily = activity.daily_activity(events)
    found = {(str(r["range_end"]), r["days"]): (r["events"], r["actors_est"]) for r in activity.trailing_activity(daily).collect()}
    assert found == {
        ("2024-12-30", 7): (1, 1), ("2024-12-30", 28): (1, 1), ("2024-12-30", 90): (1, 1),
        ("2025-01-04", 7): (2, 1), ("2025-01-04", 28): (2, 1), ("2025-01-04", 90): (2, 1),
        ("2025-03-01", 7): (1, 0), ("2025-03-01", 28): (1, 0), ("2025-03-01", 90): (3, 1)}
    assert activity.trailing_activity(activity.daily_activity(events.limit(0))).count() == 0
    assert activity.activity_between(daily, dt.date(2025, 2, 1), dt.date(2025, 2, 9)).count() == 0
