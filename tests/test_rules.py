"""Edge cases of the column rules and the issue marts, on small hand-made rows.

All ids, names and mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.functions import columns as C
from issuemart.functions.timestamps import normalize_timestamp
from issuemart.plans import issues as I
from issuemart.sources.schemas import ISSUE_FIELDS

RECORD = T.StructType(ISSUE_FIELDS + [T.StructField("source_file", T.StringType()),
                                      T.StructField("received_at", T.TimestampType())])
T0 = dt.datetime(2025, 4, 1, 12, 0, 0)


def utc(*args):
    return dt.datetime(*args)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1714567890123", utc(2024, 5, 1, 12, 51, 30, 123000)),
        ("2024-01-01", utc(2024, 1, 1)),
        ("2024-01-01T10:00:00Z", utc(2024, 1, 1, 10)),
        ("2024-01-01 10:00:00", utc(2024, 1, 1, 10)),
        ("2024-01-01T02:00:00+05:00", utc(2023, 12, 31, 21)),
        ("2024-01-01T10:00:00.250-02:30", utc(2024, 1, 1, 12, 30, 0, 250000)),
        (" 2024-01-01T10:00:00Z", utc(2024, 1, 1, 10)),
        ("1714567890", None),
        ("946684799000", None),
        ("2024-02-30", None),
        ("2025-06-31", None),
        ("01/02/2024", None),
        ("n/a", None),
        ("TBD", None),
        ("", None),
        ("10:00:00", None),
        (None, None),
    ],
)
def test_timestamp_rule(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(text,)], "v string").select(normalize_timestamp("v").alias("t"))
    got = df.first()["t"]
    assert got == expected


def test_timestamp_rule_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T02:00:00+05:00",), ("2024-01-01",), ("1714567890123",)], "v string")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = [r[0] for r in df.select(F.unix_micros(normalize_timestamp("v"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [r[0] for r in df.select(F.unix_micros(normalize_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_dash_rule_keeps_length(spark):
    rows = [("EV-1 — a – b - c",), ("  padded — ",), (None,)]
    out = spark.createDataFrame(rows, "t string").select(C.normalize_dashes("t").alias("t")).collect()
    assert [r["t"] for r in out] == ["EV-1 - a - b - c", "  padded - ", None]


def _user(uid, name=None, email=None):
    return {"user": {"Id": uid, "FriendlyName": name, "Email": email}}


def _issue(iid, raised, occurred, identified, status, closed, owners, **extra):
    events = [{"event": "closed", "timestamp": t, "by": {"Id": "actor-1", "FriendlyName": None}, "carrier": None}
              for t in closed]
    row = {
        "Id": iid, "Title": f"EV-{iid} — sample", "Type": "issue", "RaisedAtTimestamp": raised,
        "DateIdentified": identified, "DateOccurred": occurred, "Details": None,
        "ImpactsCustomer": None, "IsExternalIssue": None,
        "issueStatus": None if status is None else {"Status": status},
        "modifiedByUser": None, "owners": owners, "contributors": None, "departments": None, "tags": None,
        "attachments": None, "events": events, "CustomAttributeData": None,
        "source_file": "made_up.json", "received_at": T0,
    }
    row.update(extra)
    return row


@pytest.fixture()
def lifecycle_records(spark):
    rows = [
        _issue("E1", "2025-03-31T10:00:00Z", "2025-03-20", "2025-03-24", "open", [], [_user("u1")]),
        _issue("E2", "1740787200000", "2025-03-25", "2025-03-23", None, ["2025-03-28"], [_user("u1"), _user("u1")]),
        _issue("E3", "2025-03-01T02:00:00+05:00", "2025-02-01", "2025-03-01", "on_hold", [], []),
        _issue("E4", "2025-02-01", "2025-02-27T23:59:00Z", "2025-02-28T00:01:00Z", "in_review", [], None),
        _issue("E5", "2025-01-10", "2025-01-01", "2025-01-05", "closed", ["2025-01-20", "2025-02-04"], [_user("u2")]),
        _issue("E6", None, None, None, "open", [], [_user("u2")]),
        _issue("E7", "n/a", "2025-04-01", "2025-04-10", "Closed", ["2025-04-02"], [_user("u1"), _user("u2")]),
    ]
    return spark.createDataFrame(rows, RECORD)


EXPECTED_FACT = {
    "E1": (20250331, "open", 1, 4, 0, 7, True, False, "New (<7 Days)"),
    "E2": (20250301, "raised", 2, 0, 5, 8, True, False, "Stale (8-30 Days)"),
    "E3": (20250228, "on_hold", 0, 28, 0, 30, True, True, "Stale (8-30 Days)"),
    "E4": (20250201, "in_review", 0, 1, 0, 31, True, True, "Critical (>30 Days)"),
    "E5": (20250110, "closed", 1, 4, 30, 85, False, False, "Closed"),
    "E6": (19000101, "open", 1, 0, 0, 0, True, False, "Critical (>30 Days)"),
    "E7": (19000101, "Closed", 2, 9, 0, 0, True, False, "New (<7 Days)"),
}


def test_issue_fact_edge_cases(spark, lifecycle_records):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cur = I.current_records(lifecycle_records)
    fact = I.fct_issues_from(cur, I.dim_person_from(cur))
    cols = ["CreatedDateKey", "CurrentStatus", "OwnerCount", "DaysToIdentify", "DaysToResolve", "IssueAgeDays",
            "IsOpen", "IsOrphaned", "AgeBucket"]
    got = {r["NaturalKey"]: tuple(r[c] for c in cols) for r in fact.collect()}
    assert got == EXPECTED_FACT
    keys = {r["NaturalKey"]: r["IssueKey"] for r in fact.collect()}
    assert keys == {f"E{i}": i for i in range(1, 8)}


def test_latest_delivery_wins_and_null_ids_drop(spark):
    early = _issue("A", "2025-01-01", None, None, "open", [], None)
    late = dict(_issue("A", "2025-01-01", None, None, "closed", [], None), received_at=T0 + dt.timedelta(days=1))
    broken = _issue(None, "2025-01-01", None, None, "open", [], None)
    records = spark.createDataFrame([early, late, late, broken], RECORD)
    cur = I.current_records(records).collect()
    assert [(r["Id"], r["issueStatus"]["Status"]) for r in cur] == [("A", "closed")]


def test_person_survivorship_roles_and_bridge(spark):
    owner = _issue("P1", "2025-01-01", None, None, "open", [], [_user("u9", "Al", "z@example.com"), _user(None, "X")],
                   contributors=[_user("u9", "Bo", "a@example.com")],
                   events=[{"event": "commented", "timestamp": "2025-01-02", "by": {"Id": "u8", "FriendlyName": None},
                            "carrier": None}])
    records = spark.createDataFrame([owner], RECORD)
    cur = I.current_records(records)
    people = {r["SourceUserId"]: r for r in I.dim_person_from(cur).collect()}
    assert set(people) == {"u8", "u9"}
    assert (people["u9"]["Name"], people["u9"]["Email"], people["u9"]["KnownRoles"]) == (
        "Bo", "z@example.com", "Contributor,Owner")
    assert (people["u8"]["Name"], people["u8"]["Email"], people["u8"]["KnownRoles"]) == ("Unknown", "Unknown", "EventActor")
    bridge = I.bridge_issue_people_from(cur, I.dim_person_from(cur)).collect()
    assert sorted(r["RoleType"] for r in bridge) == ["Contributor", "Owner"]
    owners = I.owner_count_from(cur).collect()
    assert owners[0]["OwnerCount"] == 2


def test_unnesting_keeps_repeats_and_odd_keys(spark):
    bag = {"priority": "P1", "it's": "x", "`legacy_ref`": "7", "risk.score": "0.5", "gone": None}
    row = _issue("K1", "2025-01-01", None, None, "open", [], None, tags=["a", "a", None],
                 CustomAttributeData=bag, attachments=[])
    records = spark.createDataFrame([row], RECORD)
    cur = I.current_records(records)
    tags = [r["Value"] for r in I.src_tags_from(cur).collect()]
    assert sorted(map(str, tags)) == ["None", "a", "a"]
    attrs = {r["AttributeKey"]: r["AttributeValue"] for r in I.src_custom_attributes_from(cur).collect()}
    assert attrs == {"priority": "P1", "it's": "x", "`legacy_ref`": "7", "risk.score": "0.5"}
    assert I.src_attachments_from(cur).count() == 0
