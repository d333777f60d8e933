"""The stored issues and their list of fields against a plain walk through the documents."""

from __future__ import annotations

import json

import pytest

from compare import duck_rows
from issuemart.plans import fields, files
from issuemart.plans import issues as I

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def walk(value, path=()):
    inner = value.items() if isinstance(value, dict) else [("*", v) for v in value] if isinstance(value, list) else []
    for name, below in inner:
        yield "/".join([*path, name]), NAMES[type(below)]
        yield from walk(below, [*path, name])


def plain_counts(payloads):
    counts = {}
    for text in payloads:
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        found = doc.get("issues") if isinstance(doc, dict) else None
        for issue in found if isinstance(found, list) else []:
            for field in set(walk(issue)):
                counts[field] = counts.get(field, 0) + 1
    return counts


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_every_field_is_listed_and_source_tables_are_the_same(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    rows = fields.schema_free_issue_load(spark, folder, scratch + "/free").collect()
    payloads = [r[1] for r in duck_rows(folder, "SELECT DISTINCT file_name, payload FROM issue_files")[1]]
    assert {(r["path"], r["json_type"]): r["issues"] for r in rows} == plain_counts(payloads)
    files.unpack_issue_files(spark, folder, scratch + "/typed")
    for name in [*I.SOURCE_TABLE_BUILDERS, files.QUARANTINE]:
        free, typed = (spark.read.parquet(f"{scratch}/{kind}/{name}") for kind in ("free", "typed"))
        assert free.schema == typed.schema
        assert free.exceptAll(typed).count() == 0 and typed.exceptAll(free).count() == 0, name


def test_odd_members_and_unknown_fields(spark, scratch):
    # Made-up documents: names with special characters, a member named twice, elements that are no objects.
    deep = {"Id": "a", "a/b": {"": [[1, None], "}{"]}, "CustomAttributeData": {"new": 1.50}, "owners": [{"user": {"id": "x"}}]}
    texts = [json.dumps({"exported_at": "2025-02-01", "issues": [deep, 7, None]}),
             '{"exported_at": "2025-01-01", "issues": [{"Id": "b", "twice": 1, "twice": "x"}]}', '{"issues": {}}']
    docs = spark.createDataFrame([(str(i), t, True) for i, t in enumerate(texts)], "file_name string, payload string, valid boolean")
    stored = spark.read.parquet(fields.store_issues(docs, scratch + "/issues"))
    rows = {(r["path"], r["json_type"]): r for r in fields.list_fields(stored).collect()}
    assert {k: r["issues"] for k, r in rows.items()} == plain_counts(texts)
    assert str(rows["Id", "string"]["first_exported_at"]) == "2025-01-01 00:00:00"
    assert {path for (path, _), r in rows.items() if r["known"]} == {
        "Id", "CustomAttributeData", "CustomAttributeData/new", "owners", "owners/*", "owners/*/user"}
    again = stored.selectExpr("try_variant_get(issue, '$.twice', 'string') AS twice").where("twice IS NOT NULL")
    assert [r[0] for r in again.collect()] == ["x"]
