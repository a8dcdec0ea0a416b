"""Equi-joins on several key pairs.

Plain ``=`` on every pair: NULL keys never match and duplicate keys multiply
rows. No strategy is forced. Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks that against the real shuffle output); beyond it the join is a
sort-merge join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
              how: str = "inner") -> DataFrame:
    """Join ``left`` to ``right`` where ``left[a] = right[b]`` for every ``(a, b)`` in ``pairs``.

    Both sides' columns are kept; callers select what they need, so column
    pruning reaches both scans.
    """
    l = left.alias("l")
    r = right.alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.`{a}`") == F.col(f"r.`{b}`") for a, b in pairs])
    return l.join(r, cond, how)
