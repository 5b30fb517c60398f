"""Exact duplicates: documents whose texts are identical up to white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.texts import SPACE_RUN


def content_key(body: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.md5(F.encode(body, "UTF-8"))


def exact_duplicates(
    docs: DataFrame, key: Callable[[Column], Column] = content_key
) -> DataFrame:
    """Find for every row of ``docs`` (doc_id, text) the document that stays in its place.

    Rows are grouped by a content hash and, inside it, by the bytes of the normalised text,
    so different texts with the same hash stay apart. Copies are combined before the shuffle:
    a text that a third of all rows share arrives as one row per task.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256 (of the normalised text), one row per input row. A null text counts as
    empty. Rows without doc_id stay only where their whole group has none. Repeated rows
    count in group_size, and those that carry keep_id are all marked kept. Other columns are
    ignored. An empty table gives an empty result.
    """
    body = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ")
    rows = docs.select("doc_id", body.alias("body")).select(
        "doc_id",
        "body",
        key(F.col("body")).alias("key"),
        F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256"),
    )
    groups = (
        rows.groupBy("key", "text_sha256", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .drop("body")
    )
    return (
        rows.drop("body")
        .join(groups, ["key", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
