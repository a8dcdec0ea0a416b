"""Counts over a star schema, taken before its tables are joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counted(df: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))


def plays_by_time_and_gender(fact: DataFrame, users: DataFrame, time: DataFrame,
                             parts: Sequence[str]) -> DataFrame:
    """Rows of fact joined to ``users`` and ``time``, counted by the ``time`` columns ``parts`` and gender.

    The counts are those of plain-equality joins, in which repeated users and time
    rows multiply the fact's rows. Every table is counted per join key first and the
    counts are multiplied, so no join gives more than one row per listener, time and
    gender, and a busy listener is summed up before it reaches one task.
    """
    plays = _counted(fact, ["user_id", "start_time"], "plays")
    times = _counted(time, ["start_time", *parts], "times")
    profiles = _counted(users, ["user_id", "gender"], "profiles")
    by_listener = plays.join(times, "start_time").groupBy("user_id", *parts).agg(
        F.sum(F.col("plays") * F.col("times")).alias("plays"))
    return by_listener.join(profiles, "user_id").groupBy(*parts, "gender").agg(
        F.sum(F.col("plays") * F.col("profiles")).alias("count"))
