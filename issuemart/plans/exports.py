"""From a folder of JSON export files to the source tables and the five marts."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.modeling import latest_per_key, with_dense_key
from issuemart.operators.quality import union_all
from issuemart.plans import files as FI
from issuemart.plans import marts as M
from issuemart.session import pin_utc, scratch_path
from issuemart.sources import documents as D
from issuemart.sources.io import read_landed_files, table_preview
from issuemart.sources.sinks import export_csv, row_counts

PREVIEW_ROWS = 3
# Documents are dealt to tasks by their time and so many first characters, and sorted there by all.
TEXT_START = 256
# What tells one delivery of an issue from the others, the greatest being the current one.
DELIVERY = ["exported_at", "payload_no", "position", "file_name"]
_log = logging.getLogger(__name__)


def export_documents(spark: SparkSession, files_dir: str) -> DataFrame:
    """Every file under ``files_dir`` as a classified document with what orders it: the time
    it says it was exported at, then ``payload_no``, its rank by that time and its text."""
    docs = D.classify_documents(D.distinct_documents(read_landed_files(spark, files_dir)))
    exported = F.when(F.col("valid"), normalize_timestamp(F.get_json_object("payload", "$.exported_at")))
    return with_dense_key(docs.withColumn("exported_at", exported), ["exported_at", "payload"], "payload_no",
                          range_by=["exported_at", F.substring("payload", 1, TEXT_START)])


def records_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The current record of each issue, put together again from the source tables.

    Child rows are matched with the current delivery and gathered by issue, so a list is never
    longer than the array that it had in its document.
    """
    flat = tables["src_Issues"].where(F.col("IssueId").isNotNull())
    current = latest_per_key(flat.withColumn("delivery", F.struct(*DELIVERY)), "IssueId", "delivery")

    def person(uid: str, name: str, email: str) -> Column:
        return F.struct(F.col(uid).alias("Id"), F.col(name).alias("FriendlyName"), F.col(email).alias("Email"))

    user = F.struct(person("UserId", "Name", "Email").alias("user"))
    actor = F.struct(F.col("TriggeredByUserId").alias("Id"), F.col("TriggeredByName").alias("FriendlyName"))
    children = {
        "owners": ("src_Owners", user),
        "contributors": ("src_Contributors", user),
        "departments": ("src_Departments", F.struct(F.struct("DepartmentTypeId", F.col("DepartmentName").alias("Name")).alias("type"))),
        "events": ("src_Events", F.struct(F.col("EventName").alias("event"), F.col("EventTimestamp").alias("timestamp"),
                                          actor.alias("by"), F.col("Carrier").alias("carrier"))),
        "CustomAttributeData": ("src_CustomAttributes", F.struct("AttributeKey", "AttributeValue")),
    }
    rows = [tables[table].select("IssueId", F.struct(*DELIVERY).alias("delivery"), entry.alias(array))
            for array, (table, entry) in children.items()]
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    wanted = current.select("IssueId", F.col("delivery").alias("current"))
    gathered = entries.join(wanted, "IssueId").where(F.col("delivery").eqNullSafe(F.col("current"))).groupBy("IssueId").agg(
        *[F.collect_list(array).alias(array) for array in children])
    return current.join(gathered, "IssueId", "left").select(
        F.col("IssueId").alias("Id"), "Title", "Type", F.col("CreatedAt").alias("RaisedAtTimestamp"), "DateIdentified",
        "DateOccurred", "ImpactsCustomer", "IsExternalIssue", F.struct(F.col("SourceStatus").alias("Status")).alias("issueStatus"),
        person("ModifiedBy_UserId", "ModifiedBy_Name", "ModifiedBy_Email").alias("modifiedByUser"), *children,
        F.col("delivery").alias("received_at"))


def json_export_to_marts(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack a folder of export files, one JSON document each, and build the marts from them.

    An issue's current record is its element from the latest exported document; among equal
    times the greatest text wins, and within a document the last element. Arrays and fields
    that no file has give empty tables or nulls. Malformed documents are quarantined; files
    of zero bytes hold no document and are passed over. The first rows of each source table
    are logged. The marts are built from the written source tables. Returns the row count of each written table with its layer.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "export")
    keep = [name for name in DELIVERY if name != "position"]
    sources = FI.unpack_documents(spark, export_documents(spark, files_dir), out + "/source", keep=keep)
    quarantine = {FI.QUARANTINE: sources.pop(FI.QUARANTINE)}
    for name, path in sources.items():
        _log.info("%s: %s", name, table_preview(spark.read.parquet(path), PREVIEW_ROWS, ["IssueId"]).collect())

    records = records_from_tables({name: spark.read.parquet(path) for name, path in sources.items()})
    marts = M.build_marts(spark, records, out + "/parquet")
    for name, path in marts.items():
        export_csv(spark.read.parquet(path), out + "/csv/" + name)
    return union_all([
        row_counts(spark, tables).select(F.lit(layer).alias("layer"), "table_name", "row_count")
        for layer, tables in [("source", sources), ("quarantine", quarantine), ("mart", marts)]
    ])
