"""Collapse log lines delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Sixteen bytes that are the same for rows of ``df`` equal in all ``columns``; NULLs compare equal.

    It is the first half of a SHA-256 over the values with their names, so different rows do
    not share it in practice. Whatever has to remember or move rows only to recognise their
    copies can keep these bytes instead of all columns.
    """
    # Adding zero turns -0.0 into 0.0, which compare equal.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if df.schema[c].dataType.typeName() in ("float", "double") else F.col(c)
              for c in columns]
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)), 1, 16)


def row_hashes(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that are both the same for rows of ``df`` equal in all ``columns``; NULLs compare equal.

    One takes the values forwards and one backwards, so different rows do not share both in practice.
    They cost a fraction of a ``row_digest`` and suit rows that are compared within one query. What is
    stored to be compared later, such as a stream's state, keeps the digest.
    """
    # A hash leaves NULLs out, so it also takes where they are.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values), F.xxhash64(*reversed(values))]


def collapse_repeats(df: DataFrame, columns: Sequence[str], ignore: tuple[str, ...] = ("log_file",),
                     near: Sequence[str] = ()) -> DataFrame:
    """The ``columns`` of each row, where rows equal in every column except ``ignore`` count once.

    NULLs compare equal. Rows are recognised by their ``row_hashes``, so the aggregation and
    its shuffle hold those and ``columns``, not whole rows. Its map-side combine collapses copies
    inside one input split before the shuffle. Filters on ``columns`` applied afterwards are
    pushed below it by the optimizer.

    With ``near``, some of the ``columns``, rows are dealt to tasks by those. Grouping by them afterwards
    needs no further shuffle. No value of ``near`` should hold a large share of the rows.
    """
    forwards, backwards = row_hashes(df, [c for c in df.columns if c not in ignore])
    rows = df.select(*columns, forwards.alias("_row"), backwards.alias("_back"))
    return (rows.repartition(*near) if near else rows).distinct().drop("_row", "_back")


def repeated_groups(df: DataFrame, ignore: str = "log_file", near: Sequence[Column] = ()) -> DataFrame:
    """Groups of rows equal in every column except ``ignore``, with more than one row.

    Adds ``copies`` (rows in the group) and ``files`` (distinct ``ignore``
    values). Counted in two aggregations, first per (line, file) and then per
    line, so no distinct-aggregate expansion is needed. Rows are shuffled once, dealt by ``near``
    (by default all columns but ``ignore``): values that follow from those columns. Where rows with
    the same ``near`` have much text in common, the shuffle compresses well.
    """
    keep = [c for c in df.columns if c != ignore]
    dealt = df.withColumn("_near", F.xxhash64(*(near or keep))).repartition("_near")
    per_file = dealt.groupBy("_near", *keep, ignore).agg(F.count(F.lit(1)).alias("n"))
    per_line = per_file.groupBy("_near", *keep).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )
    return per_line.where(F.col("copies") > 1).drop("_near")
