"""Unnesting: child arrays to child tables, attribute bags to key-value rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unwrap_envelope(documents: DataFrame, array_col: str, keep: list[str] | None = None,
                    position: str | None = None) -> DataFrame:
    """One row per element of ``array_col`` (null or empty arrays give none)."""
    keep = keep or []
    if position:
        return documents.select(*keep, F.posexplode(array_col).alias(position, "element"))
    return documents.select(*keep, F.explode(array_col).alias("element"))


def flatten_child_array(parents: DataFrame, parent_key: str, array_col: str,
                        fields: dict[str, str] | None, key_alias: str = "IssueId",
                        value_alias: str = "Value", extra: list[str] | None = None) -> DataFrame:
    """Child table of one array column, with the parents' ``extra`` columns at its end.

    ``fields`` maps output column -> path inside the element (``user.Id``); when it is
    None the element itself becomes ``value_alias``. A null or empty array gives no
    rows, repeated elements give repeated rows, a null element gives null leaves. Without
    the array column the table is empty, with text columns.
    """
    if array_col not in parents.columns:
        names = [value_alias] if fields is None else list(fields)
        return parents.where(F.lit(False)).select(
            F.col(parent_key).alias(key_alias), *[F.lit(None).cast("string").alias(name) for name in names], *(extra or []))
    exploded = parents.select(F.col(parent_key).alias(key_alias), F.explode(array_col).alias("_e"), *(extra or []))
    if fields is None:
        return exploded.select(key_alias, F.col("_e").alias(value_alias), *(extra or []))
    return exploded.select(
        key_alias, *[F.col("_e." + path).alias(name) for name, path in fields.items()], *(extra or [])
    )


def unpivot_bag(parents: DataFrame, parent_key: str, bag_col: str, key_alias: str = "IssueId",
                name_alias: str = "AttributeKey", value_alias: str = "AttributeValue",
                extra: list[str] | None = None) -> DataFrame:
    """Entity-attribute-value rows of a bag, null values dropped, then the parents' ``extra``
    columns. The bag is a ``map<string,string>``, an array of its entries, or a struct as an
    inferred JSON schema has it.

    Keys are data, not columns, so new or oddly named keys (quotes, dots, backticks)
    need no change to the job.
    """
    bag = F.col(bag_col)
    if isinstance(parents.schema[bag_col].dataType, T.StructType):
        bag = F.from_json(F.to_json(bag), "map<string,string>")
    entries = F.inline(bag) if isinstance(parents.schema[bag_col].dataType, T.ArrayType) else F.explode(bag)
    return (
        parents.select(F.col(parent_key).alias(key_alias), entries.alias(name_alias, value_alias), *(extra or []))
        .where(F.col(value_alias).isNotNull())
    )
