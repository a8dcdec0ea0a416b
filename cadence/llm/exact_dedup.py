"""Exact de-duplication by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and
only those that still share a group have their full content read and hashed.
Each step drops the documents that cannot have a copy, so the expensive hash
runs on the few that might.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import NO_ID, id_or_none, named, text_or_empty, unused
from cadence.operators.materialize import materialize

RESULTS = ("keep_id", "group_size", "kept")


def mark_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      prefix_chars: int = 64) -> DataFrame:
    """Mark which document of every group of equal texts stays.

    Returns one row per input row with the caller's columns except the text, and

    * ``keep_id``: the largest id among the rows with the same text,
    * ``group_size``: how many rows have that text, the row itself included,
    * ``kept``: whether the row is the one that stays.

    A null text equals an empty one. A row without an id stays only when no row
    with an id has its text; ``keep_id`` is then null. Exactly one row of every group
    stays, also of rows that share their id or have none. An empty table gives no rows.
    """
    docs = docs.drop(*(set(RESULTS) - {text, doc_id}))
    key, length, prefix, content, shared, row, last = unused(
        docs, "document_key", "length", "prefix_hash", "content_hash", "shared", "row_number", "keep_row")
    rows = docs.withColumns({
        key: id_or_none(doc_id),
        length: F.octet_length(text_or_empty(text)),
        prefix: F.xxhash64(F.substring(text_or_empty(text), 1, prefix_chars)),
    })
    same_length = rows.groupBy(length).count().where("count > 1").select(length)
    same_prefix = (rows.join(same_length, length, "left_semi")
                   .groupBy(length, prefix).count().where("count > 1")
                   .select(length, prefix, F.lit(True).alias(shared)))
    # A document that shares nothing needs no content hash; its id keeps the next join spread.
    hashed = rows.join(same_prefix, [length, prefix], "left").withColumn(
        content, F.when(named(shared), F.sha2(text_or_empty(text), 256))
        .otherwise(named(key).cast("string")))
    # The number tells rows with the same id apart; written once, it stays the same.
    narrow = materialize(hashed.drop(text, length, prefix).withColumn(row, F.monotonically_increasing_id()),
                         "exact-copies")
    groups = (narrow.where(named(shared)).groupBy(content)
              .agg(F.max(F.struct(named(key).alias("id"), named(row).alias("row"))).alias("last"),
                   F.count("*").alias("group_size"))
              .select(content, "group_size", F.col("last.id").alias("keep_id"), F.col("last.row").alias(last)))
    keep = F.coalesce("keep_id", named(key))
    return narrow.join(groups, content, "left").select(
        *[named(c) for c in docs.columns if c != text],
        F.nullif(keep, F.lit(NO_ID)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce(named(last), named(row)) == named(row)).alias("kept"),
    )
