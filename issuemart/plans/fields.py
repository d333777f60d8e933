"""Exported issues stored with every field they have, and the list of those fields.

The typed source tables keep the fields that the schema names. Here an issue is stored as a
VARIANT too, so a field that the tracker adds tomorrow is kept, listed and can be queried
(``variant_get(issue, '$.newField', 'string')``) without any change to the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.functions.timestamps import normalize_timestamp
from issuemart.plans import files as FI
from issuemart.plans import issues as I
from issuemart.session import scratch_path
from issuemart.sources import documents as D
from issuemart.sources.schemas import ISSUE
from issuemart.sources.sinks import write_parquet_table

ISSUES = "issues"
BAG = "CustomAttributeData"
ELEMENT = "*"

_JSON_STRINGS = r'"(?:[^"\\]++|\\.)*+"'
_TYPE_NAMES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
_FRONTIER = "array<struct<path:string,value:variant>>"


def known_paths(kind: T.DataType = ISSUE, path: str = "") -> list[str]:
    """The paths of all columns, struct fields and array elements of an issue's schema."""
    if isinstance(kind, T.StructType):
        inner = [(path + field.name, field.dataType) for field in kind.fields]
    else:
        inner = [(path + ELEMENT, kind.elementType)] if isinstance(kind, T.ArrayType) else []
    return [p for name, below in inner for p in [name, *known_paths(below, name + "/")]]


def json_depth(text: Column) -> Column:
    """How deeply objects and arrays are nested in a JSON text."""
    brackets = F.regexp_replace(F.regexp_replace(text, _JSON_STRINGS, ""), r"[^\[\]{}]", "")
    step = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def follow(at: Column, bracket: Column) -> Column:
        now = at["now"] + F.when(bracket.isin("[", "{"), 1).when(bracket.isin("]", "}"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(at["most"], now).alias("most"))

    return F.aggregate(F.split(brackets, ""), step, follow, lambda at: at["most"])


def json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(x) for pair in _TYPE_NAMES.items() for x in pair])
    return F.when(value.isNull(), "null").otherwise(F.coalesce(F.try_element_at(named, kind), F.lit("number")))


def _fields_below(parent: Column) -> Column:
    """Members of an object or elements of an array, with their paths; null for other values."""
    def at(name: Column, value: Column) -> Column:
        return F.struct(F.concat_ws("/", parent["path"], name).alias("path"), value.alias("value"))

    members = F.map_entries(F.try_variant_get(parent["value"], "$", "map<string,variant>"))
    elements = F.try_variant_get(parent["value"], "$", "array<variant>")
    return F.coalesce(F.transform(members, lambda m: at(m["key"], m["value"])),
                      F.transform(elements, lambda e: at(F.lit(ELEMENT), e)),
                      F.array().cast(_FRONTIER))


def field_labels(issue: Column, depth: Column) -> Column:
    """The distinct ``type:path`` of all fields of an issue, found level by level within its row."""
    top = F.array(F.struct(F.lit(None).cast("string").alias("path"), issue.alias("value")))
    start = F.struct(top.cast(_FRONTIER).alias("level"), F.array().cast("array<string>").alias("found"))

    def descend(at: Column, _: Column) -> Column:
        def noted(level: Column) -> Column:
            labels = F.transform(level, lambda f: F.concat(json_type(f["value"]), F.lit(":"), f["path"]))
            return F.struct(level.alias("level"), F.array_distinct(F.concat(at["found"], labels)).alias("found"))

        # The array of one element gives the next level a name, so it is worked out once.
        return F.transform(F.array(F.flatten(F.transform(at["level"], _fields_below))), noted)[0]

    levels = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, start, descend, lambda at: at["found"])


def store_issues(docs: DataFrame, path: str) -> str:
    """Write one row per issue element of the valid documents: where it comes from, its exact text
    (``issue_text``) and its fields (``issue``). Of a member named twice the last one counts."""
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    exported = normalize_timestamp(F.get_json_object("payload", "$.exported_at"))
    found = D.issue_texts(docs.where("valid").withColumn("exported_at", exported), ["file_name", "exported_at"])
    return write_parquet_table(found.withColumn("issue", F.try_parse_json("issue_text")), path)


def list_fields(stored: DataFrame) -> DataFrame:
    """Every path and JSON type among stored issues: how many issues have it, since when, and
    whether the typed schema knows it. Everything in the attribute bag counts as known."""
    labels = stored.select("exported_at", F.explode(field_labels(F.col("issue"), json_depth(F.col("issue_text")))).alias("label"))
    fields = labels.groupBy("label").agg(F.count(F.lit(1)).alias("issues"), F.min("exported_at").alias("first_exported_at"))
    colon = F.locate(":", F.col("label"))
    path = F.col("label").substr(colon + 1, F.length("label"))
    return fields.select(
        path.alias("path"), F.col("label").substr(F.lit(1), colon - 1).alias("json_type"), "issues", "first_exported_at",
        (path.isin(known_paths()) | path.startswith(BAG + "/")).alias("known"))


def schema_free_issue_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the issues of all landed export files with all their fields, build the eight source
    tables from the stored issues, quarantine malformed documents and list every field."""
    out = out_dir or scratch_path(spark, "fields")
    docs = FI.load_documents(spark, tables_dir)
    stored = spark.read.parquet(store_issues(docs, out + "/" + ISSUES))
    write_parquet_table(FI.quarantine_from(docs), out + "/" + FI.QUARANTINE)
    typed = D.typed_issues(stored.select("file_name", "position", D.parsed_issue("issue_text").alias("issue")))
    for name, build in I.SOURCE_TABLE_BUILDERS.items():
        write_parquet_table(build(typed), out + "/" + name)
    return list_fields(stored)
