"""Whole-file JSON export documents: validity, envelope and issue elements.

A document is the text of one landed file. It is valid when it is exactly one JSON
object; anything else (empty, truncated, other text, several values) is quarantined.
Parsing is two native passes over each document: a skim that only checks the syntax
(no values are built) and one full parse with the explicit issue schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.sources.schemas import ISSUE_TEXT_LEAVES

# Strict JSON: Spark accepts single quotes and NaN/Infinity unless told otherwise.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

_SKIM = T.ArrayType(T.StructType([T.StructField("_unused", T.StringType())]))
_ENVELOPE = T.StructType([T.StructField("issues", T.ArrayType(ISSUE_TEXT_LEAVES))])
_ELEMENT_TEXTS = T.StructType([T.StructField("issues", T.ArrayType(T.StringType()))])
_ISSUE_IDS = T.StructType([T.StructField("issues", T.ArrayType(T.StructType([T.StructField("Id", T.StringType())])))])


def is_single_json_object(payload) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed).

    The text is wrapped in brackets and skimmed as an array of objects: a second value
    makes the array longer, a non-object element fails the conversion. The parser ignores
    what follows the array, so the text is skimmed again with another object behind it: a
    text that closes the array itself hides that object.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    alone, followed = (F.from_json(F.concat(F.lit("["), p, F.lit(end)), _SKIM, STRICT_JSON) for end in ("]", ",{}]"))
    return F.coalesce(
        (F.size(alone) == 1) & F.get(alone, 0).isNotNull() & (F.size(followed) == 2), F.lit(False))


def distinct_documents(files: DataFrame) -> DataFrame:
    """One row per distinct (file_name, payload) with its first landing time.

    A hash of the payload is the grouping key so the shuffle compares 32-byte digests;
    the payload rides along as an aggregate value. Repeated landings combine map-side.
    """
    return (
        files.select("file_name", "payload", "landed_at", F.sha2("payload", 256).alias("doc_hash"))
        .groupBy("file_name", "doc_hash")
        .agg(F.first("payload").alias("payload"), F.min("landed_at").alias("first_landed_at"))
    )


def classify_documents(docs: DataFrame) -> DataFrame:
    """Add ``valid``: the payload is exactly one JSON object."""
    return docs.withColumn("valid", is_single_json_object("payload"))


def parsed_issue(text, issue: T.StructType = ISSUE_TEXT_LEAVES) -> Column:
    """The text of one element of ``issues`` as an issue; one that is no object becomes an issue of nulls."""
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in issue.fields])
    return F.coalesce(F.from_json(text, issue, STRICT_JSON), empty)


def _issues(schema: T.StructType) -> Column:
    """The ``issues`` array of a document. One element that is no object would make the whole
    array null; the elements of such a document are then parsed one by one."""
    issue = schema["issues"].dataType.elementType
    texts = F.from_json("payload", _ELEMENT_TEXTS, STRICT_JSON)["issues"]
    one_by_one = F.transform(texts, lambda text: parsed_issue(text, issue))
    return F.coalesce(F.from_json("payload", schema, STRICT_JSON)["issues"], one_by_one)


def issue_texts(valid_docs: DataFrame, keep: list[str]) -> DataFrame:
    """Like ``issue_elements``, with each element as the text it has in the document."""
    texts = F.from_json("payload", _ELEMENT_TEXTS, STRICT_JSON)["issues"]
    return valid_docs.select(*keep, F.posexplode(texts).alias("position", "issue_text"))


def issue_elements(valid_docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of a valid document's ``issues`` array, with its 0-based position.

    An absent, null, empty or non-array ``issues`` member yields no rows.
    """
    return valid_docs.select(*keep, F.posexplode(_issues(_ENVELOPE)).alias("position", "issue"))


def issue_ids(valid_docs: DataFrame, keep: list[str]) -> DataFrame:
    """Like ``issue_elements`` but parses only each element's Id."""
    return valid_docs.select(*keep, F.posexplode(_issues(_ISSUE_IDS)).alias("position", "issue")).select(
        *keep, F.col("position").cast("int").alias("position"), F.col("issue.Id").alias("Id")
    )


def typed_issues(elements: DataFrame) -> DataFrame:
    """Issue structs with the model's types: flags to boolean, sizes to bigint (null if not convertible)."""
    i = F.col("issue")
    attachments = F.transform(
        i["attachments"],
        lambda a: F.struct(
            a["attachment_id"].alias("attachment_id"),
            a["file_name"].alias("file_name"),
            a["size_bytes"].try_cast("bigint").alias("size_bytes"),
            a["source"].alias("source"),
        ),
    )
    return elements.withColumn(
        "issue",
        i.withField("ImpactsCustomer", i["ImpactsCustomer"].try_cast("boolean"))
        .withField("IsExternalIssue", i["IsExternalIssue"].try_cast("boolean"))
        .withField("attachments", attachments),
    ).select("*", "issue.*").drop("issue")
