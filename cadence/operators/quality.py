"""Data-quality operators: NULL guards, key uniqueness, orphan keys and configured checks.

Every check over a table is one aggregation pass; only the check outcomes
(a handful of numbers) ever reach the driver.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A check did not pass; the load that ran it stops."""


# Comparators a configured check may use, by name.
COMPARATORS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
    "eq": operator.eq,
}


def null_counts(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """One row per (table, column): how many rows hold NULL there, and whether that rejects it.

    Each table is scanned once, counting all of its columns in the same pass.
    """
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")
                     .select(F.lit(table).alias("table_name"), "column_name", "null_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", F.col("null_rows").cast("bigint"),
                      (F.col("null_rows") > 0).alias("rejected"))


def require_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``df``, made to fail the job that writes it if one of ``columns`` holds a NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.raise_error(F.lit(f"{table}: NULL in NOT NULL column {c}")))
                           for c in columns})


@contextmanager
def refused_nulls() -> Iterator[None]:
    """Turn the failure of a job over ``require_values`` rows into a ``DataQualityError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as err:
        refused = re.search(r"\w+: NULL in NOT NULL column \w+", str(err))
        if refused is None:
            raise
        raise DataQualityError(refused[0]) from err


def rejected_tables(counts: DataFrame) -> set[str]:
    """Names of tables with a rejected column, from a ``null_counts`` result (a few rows)."""
    return {r.table_name for r in counts.where("rejected").select("table_name").distinct().collect()}


def key_text(c: Column, dtype: str) -> Column:
    """A key as text: times as 'yyyy-MM-dd HH:mm:ss', integers in decimal, text as is."""
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Per table, each non-NULL key value held by more than one row, with its count.

    Counting is an aggregation with map-side partial counts, so a hot key is
    counted in every task before one task sums it.
    """
    parts = []
    for table, key in keys.items():
        df = tables[table]
        dtype = dict(df.dtypes)[key]
        dup = (df.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                key_text(F.col(key), dtype).alias("key_value"),
                                F.col("occurrences").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(fact: DataFrame, references: dict[str, tuple[DataFrame, str]],
                render: dict[str, Column] | None = None) -> DataFrame:
    """Distinct non-NULL fact values with no equal key in the referenced dimension.

    ``references`` maps a fact column to (dimension, key column). The fact is
    first reduced to (value, rows) per column, then anti-joined with the
    dimension's distinct keys. ``render`` may give a text form per column.
    """
    parts = []
    render = render or {}
    for col, (dim, key) in references.items():
        values = (fact.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("fact_rows")))
        keys = dim.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        missing = values.join(keys, col, "left_anti")
        text = render.get(col, F.col(col).cast("string"))
        parts.append(missing.select(F.lit(col).alias("reference"), text.alias("key_value"),
                                    F.col("fact_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class Check:
    """A configured check: the first value of ``test_sql``'s first row compared with ``value``."""

    check_id: int
    test_sql: str
    comparison: str
    value: int
    target_table: str = ""
    note: str = ""


REPORT_SCHEMA = "check_id bigint, measure bigint, status string, passed boolean"


def _evaluate(spark: SparkSession, check: Check) -> tuple:
    compare = COMPARATORS.get(check.comparison)
    if compare is None:
        return (check.check_id, None, "unsupported", False)
    first = spark.sql(check.test_sql).limit(1).collect()
    if not first:
        return (check.check_id, None, "no rows", False)
    measure = first[0][0]
    if measure is None:
        return (check.check_id, None, "null", False)
    status = "passed" if compare(measure, check.value) else "failed"
    return (check.check_id, int(measure), status, status == "passed")


def run_checks(spark: SparkSession, checks: list[Check], parallel: int = 4) -> DataFrame:
    """Run checks against the session's tables and report each outcome in ``check_id`` order.

    An unsupported comparison is reported without running its SQL. Otherwise
    the measure is the first value of the first row: no row gives 'no rows', a
    NULL gives 'null', else 'passed' or 'failed'. Each check's query is planned
    by Spark and returns one value to the driver (``limit(1)``). Checks are
    independent, so up to ``parallel`` of them run as concurrent Spark jobs.
    """
    ordered = sorted(checks, key=lambda c: c.check_id)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(lambda c: _evaluate(spark, c), ordered))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` naming every check of the report that did not pass."""
    bad = report.where(~F.col("passed")).select("check_id", "status").collect()
    if bad:
        detail = ", ".join(f"check {r.check_id}: {r.status}" for r in bad)
        raise DataQualityError(f"data quality checks did not pass: {detail}")
    return report


def require_rows(df: DataFrame, table: str) -> int:
    """Fail unless ``df`` holds at least one row; returns whether one was found (1)."""
    if not df.limit(1).collect():
        raise DataQualityError(f"{table} holds no rows")
    return 1
