"""Explicit schemas of the issue export format.

Timestamps stay text (they arrive in mixed formats and are normalised later) and the
open attribute bag is a ``map<string,string>`` so that new keys need no schema change.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

USER = T.StructType(
    [T.StructField("Id", S), T.StructField("FriendlyName", S), T.StructField("Email", S)]
)
ACTOR = T.StructType([T.StructField("Id", S), T.StructField("FriendlyName", S)])
PERSON_ENTRY = T.StructType([T.StructField("user", USER)])
DEPARTMENT_ENTRY = T.StructType(
    [
        T.StructField(
            "type",
            T.StructType([T.StructField("DepartmentTypeId", S), T.StructField("Name", S)]),
        )
    ]
)
ATTACHMENT = T.StructType(
    [
        T.StructField("attachment_id", S),
        T.StructField("file_name", S),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("source", S),
    ]
)
EVENT = T.StructType(
    [
        T.StructField("event", S),
        T.StructField("timestamp", S),
        T.StructField("by", ACTOR),
        T.StructField("carrier", S),
    ]
)

ISSUE_FIELDS = [
    T.StructField("Id", S),
    T.StructField("Title", S),
    T.StructField("Type", S),
    T.StructField("RaisedAtTimestamp", S),
    T.StructField("DateIdentified", S),
    T.StructField("DateOccurred", S),
    T.StructField("Details", S),
    T.StructField("ImpactsCustomer", T.BooleanType()),
    T.StructField("IsExternalIssue", T.BooleanType()),
    T.StructField("issueStatus", T.StructType([T.StructField("Status", S)])),
    T.StructField("modifiedByUser", USER),
    T.StructField("owners", T.ArrayType(PERSON_ENTRY)),
    T.StructField("contributors", T.ArrayType(PERSON_ENTRY)),
    T.StructField("departments", T.ArrayType(DEPARTMENT_ENTRY)),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("attachments", T.ArrayType(ATTACHMENT)),
    T.StructField("events", T.ArrayType(EVENT)),
    T.StructField("CustomAttributeData", T.MapType(S, S)),
]

# One issue element of an export document.
ISSUE = T.StructType(ISSUE_FIELDS)

# Loosely typed variant for parsing raw export text: scalar leaves that are not text in
# the model (flags, sizes) are read as text and converted afterwards, so that a value
# delivered as "true" or "1024" cannot turn a well-formed document into a parse failure.
ATTACHMENT_TEXT = T.StructType(
    [
        T.StructField("attachment_id", S),
        T.StructField("file_name", S),
        T.StructField("size_bytes", S),
        T.StructField("source", S),
    ]
)
_LOOSE = {
    "ImpactsCustomer": S,
    "IsExternalIssue": S,
    "attachments": T.ArrayType(ATTACHMENT_TEXT),
}
ISSUE_TEXT_LEAVES = T.StructType(
    [T.StructField(f.name, _LOOSE.get(f.name, f.dataType)) for f in ISSUE_FIELDS]
)

# The flat issue table kept between loads (``issue_current``) and produced by ``src_issues``.
FLAT_ISSUE_COLUMNS = [
    "IssueId",
    "Title",
    "Type",
    "CreatedAt",
    "DateIdentified",
    "DateOccurred",
    "Details",
    "ImpactsCustomer",
    "IsExternalIssue",
    "SourceStatus",
    "ModifiedBy_UserId",
    "ModifiedBy_Name",
    "ModifiedBy_Email",
]
