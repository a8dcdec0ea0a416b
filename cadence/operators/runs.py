"""Change points and runs in ordered per-key event sequences, safe for hot keys.

A window partitioned only by the key would send all events of a hot key (one
listener can make a tenth of all rows) to one task. Here each key's events are
split into time buckets: changes inside a bucket come from a window over
(key, bucket), and changes at bucket boundaries from a second window over one
summary row per (key, bucket), which is small. The result equals a single
window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def change_points(events: DataFrame, key: str, order: list[str], value: str,
                  time_ms: str = "ts", bucket_ms: int = HOUR_MS) -> DataFrame:
    """Events whose ``value`` differs from the previous event's within ``key``.

    Events are ordered by ``order`` (its first column must be ``time_ms``,
    epoch milliseconds). Returns the changing events' ``key``, ``order``
    columns, ``value`` and ``previous`` (the value before the change). A key's
    first event is never a change. NULL values compare as equal to each other.
    """
    if order[0] != time_ms:
        raise ValueError("the first order column must be the time column")
    cols = [key, *order, value]
    e = events.select(*cols).withColumn("_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    e = e.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v"))).over(inner))

    inside = e.where(F.col("_prev").isNotNull() & ~F.col("_prev.v").eqNullSafe(F.col(value)))
    inside = inside.select(*cols, F.col("_prev.v").alias("previous"))

    summary = e.groupBy(key, "_bucket").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order)).alias("first"),
        F.max_by(F.col(value), _order_struct(order)).alias("last_value"),
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag(F.struct(F.col("last_value").alias("v"))).over(across))
    boundary = summary.where(
        F.col("_prev_last").isNotNull() & ~F.col("_prev_last.v").eqNullSafe(F.col(f"first.{value}"))
    ).select(*[F.col(f"first.{c}").alias(c) for c in cols], F.col("_prev_last.v").alias("previous"))
    return inside.unionByName(boundary)


def runs(events: DataFrame, key: str, order: list[str], value: str, time_ms: str = "ts",
         bucket_ms: int = HOUR_MS) -> DataFrame:
    """Maximal runs of equal ``value`` per key: (key, value, start_ms, next_start_ms).

    A run starts at a key's first event or at a change point; it ends where
    the next run starts (NULL for the last run). The window that pairs each
    start with the next one runs over run starts only, not over events.
    """
    cols = [*order, value]
    firsts = events.groupBy(key).agg(
        F.min_by(F.struct(*cols), _order_struct(order)).alias("f")).select(key, *[f"f.{c}" for c in cols])
    changes = change_points(events, key, order, value, time_ms, bucket_ms).select(key, *cols)
    # All order columns decide between runs that start in the same millisecond.
    w = Window.partitionBy(key).orderBy(*order)
    return firsts.unionByName(changes).select(
        key, value, F.col(time_ms).alias("start_ms"), F.lead(time_ms).over(w).alias("next_start_ms"))
