"""Dense, deterministic row numbers without a single-task window.

A global ``row_number()`` sorts every row in one task. Here rows are hashed
into buckets: each bucket is numbered by its own window, a small table of
bucket sizes gives each bucket its starting offset, and the two are joined.
The number of buckets grows with the shuffle parallelism, so a bucket stays a
task-sized sort at any scale; the offsets table has one row per bucket, which
bounds what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, name: str, order: list[str] | None = None, start: int = 0,
              buckets: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows ``start``, ``start + 1``, ... with no gaps.

    Rows are ordered by (hash bucket of ``order``, then ``order``); with
    ``order`` covering distinct rows the numbering is the same however the
    input is partitioned or recomputed. ``order`` defaults to every column.
    """
    spark = df.sparkSession
    order = order or list(df.columns)
    if buckets is None:
        buckets = max(1024, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in order]), F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
    numbered = keyed.withColumn("_row", F.row_number().over(within) - F.lit(1))
    joined = numbered.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        (F.col("_offset") + F.col("_row") + F.lit(start)).cast("bigint").alias(name),
        *[F.col(f"`{c}`") for c in df.columns],
    )
