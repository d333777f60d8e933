"""The timestamp rule against a plain Python statement of it, on generated values.

Values are generated in every accepted shape and in broken variants (impossible dates,
out-of-range times, wrong digit counts, stray text), all made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from issuemart.functions.timestamps import normalize_timestamp

EDGE_SPACE = "[ \t\n\x0b\f\r]"
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def reference(v):
    """UTC wall-clock time of ``v`` by the rule, or None."""
    if v is None:
        return None
    if re.fullmatch(r"[0-9]{13}", v):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(v))
    if len(v) == 10:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d")
        except ValueError:
            return None
    t = re.sub(f"^{EDGE_SPACE}+|{EDGE_SPACE}+$", "", v)
    m = ISO.fullmatch(t)
    if not m:
        return None
    year, month, day, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime(int(year), int(month), int(day))
        if hh is None:
            return base
        if int(hh) > 23 or int(mm) > 59 or int(ss) > 59:
            return None
        micros = int((frac or "0")[:6].ljust(6, "0"))
        local = base.replace(hour=int(hh), minute=int(mm), second=int(ss), microsecond=micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
dates = st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2040), st.integers(0, 13),
                  st.integers(0, 32))
times = st.builds(lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61),
                  st.integers(0, 61))
fractions = st.one_of(st.just(""), st.integers(1, 6).flatmap(lambda n: st.text("0123456789", min_size=n, max_size=n))
                      .map(lambda s: "." + s))
zones = st.one_of(st.just(""), st.just("Z"),
                  st.builds(lambda s, h, m: f"{s}{h:02d}:{m:02d}", st.sampled_from("+-"), st.integers(0, 14),
                            st.sampled_from([0, 30, 45])))
iso = st.builds(lambda d, sep, t, f, z: d + sep + t + f + z, dates, st.sampled_from("T "), times, fractions, zones)
epochs = st.one_of(st.integers(10**12, 2 * 10**12).map(str), st.integers(10**9, 2 * 10**9).map(str),
                   st.integers(10**11, 10**12 - 1).map(str))
padded = st.builds(lambda pre, v, post: pre + v + post, st.sampled_from(["", " ", "  ", "\t"]),
                   st.one_of(dates, iso), st.sampled_from(["", " ", "\n"]))
junk = st.one_of(st.sampled_from(["", "n/a", "TBD", "10:00:00", "01/02/2024", "2024/01/02", "2024-1-2"]),
                 st.builds(lambda a, b: a + "x" + b, dates, two))
values = st.lists(st.one_of(dates, iso, epochs, padded, junk, st.none()), min_size=50, max_size=150)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_rule_matches_plain_statement(spark, batch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", normalize_timestamp("v").alias("t")).collect()}
    for i, v in enumerate(batch):
        assert got[i] == reference(v), v


def test_rule_on_spark_side_only_columns(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00Z",)], "v string")
    assert df.select(F.unix_micros(normalize_timestamp("v"))).first()[0] == 1704103200000000
