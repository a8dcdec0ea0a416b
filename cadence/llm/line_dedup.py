"""Removal of lines that many documents share, such as menus, banners and licence notes.

Only hashes, ids and positions of lines are shuffled to find the repeated ones.
The texts move once, to meet the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import (
    ASCII_SPACE, id_or_none, lower_ascii, named, text_or_empty, unused,
)
from cadence.operators.materialize import materialize


def _lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n", -1)


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the largest id.

    Lines are compared without ASCII white space at their ends and with A to Z in
    lower case. Shorter ones than ``min_chars`` characters always stay. The other
    lines stay as they are, in order. Returns the caller's rows with the shortened
    text, ``n_lines`` (before dropping) and ``n_dropped``.

    A null text counts as one empty line and stays null. Rows with the same id are
    one document, and so are all rows without an id, whose id counts as the
    smallest. An empty table gives no rows.
    """
    docs = docs.drop(*({"n_lines", "n_dropped"} - {text, doc_id}))
    key, version, dropped = unused(docs, "document_key", "text_version", "dropped_lines")
    rows = docs.withColumns({key: id_or_none(doc_id), version: F.xxhash64(text_or_empty(text))})

    lines = rows.select(named(key).alias("doc"), named(version).alias("version"),
                        F.posexplode(_lines(text)).alias("position", "line"))
    line = F.btrim("line", F.lit(ASCII_SPACE))
    lines = (lines.where(F.char_length(line) >= min_chars)
             .select("doc", "version", "position", lower_ascii(line).alias("line"))
             # Two hashes with different seeds: 128 bits tell the lines of any corpus apart.
             .select("doc", "version", "position",
                     F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    # Written first: once its size is known, a short list goes to the lines of every task, and the copies
    # of a very common line need not meet in one.
    shared = materialize(
        lines.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"), "shared-lines")
    drops = (lines.join(shared, ["h1", "h2"]).where(F.col("doc") != F.col("keeper"))
             .groupBy(F.col("doc").alias(key), F.col("version").alias(version))
             # Repeated rows give each position more than once.
             .agg(F.collect_set("position").alias(dropped)))

    kept = F.array_except(F.sequence(F.lit(0), F.size(_lines(text)) - 1), named(dropped))
    return rows.join(drops, [key, version], "left").select(
        *[named(c) for c in docs.columns if c != text],
        F.when(named(dropped).isNull(), named(text).cast("string"))
        .otherwise(F.array_join(F.get(F.transform(
            # The outer function names the lines, so a text is split once and not for every line.
            F.array(_lines(text)), lambda lines: F.transform(kept, lambda i: F.get(lines, i))), 0), "\n"))
        .alias(text),
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size(named(dropped)), F.lit(0)).cast("long").alias("n_dropped"),
    )
