"""Parquet tables under one folder, with the load modes the jobs need.

A ``TableStore`` keeps each table at ``<root>/<name>``. Reads always pass the
table's schema, so partition columns come back with their declared types
rather than re-inferred ones (a numeric-looking artist id stays text).

Load modes:

* ``append``: add rows; earlier rows stay.
* ``overwrite``: replace the whole table.
* ``replace_slices``: replace only the partitions present in the new rows
  (dynamic partition overwrite); other partitions are never rewritten.
* ``reload``: truncate and reload. The new rows are first written in full to
  a sibling folder and checked; the table is replaced only from that finished
  copy, so a failure while computing them leaves the old rows in place.

Before a partitioned write the rows are rebalanced on the partition columns:
adaptive execution sizes the write tasks by the real volume, so small partition
values share a task and a large one is split over several, with one file each.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.keys import sparse_id


def _schema(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def positional(df: DataFrame, target: T.StructType | str, spark: SparkSession | None = None) -> DataFrame:
    """Bind ``df``'s columns to the target's columns by position, cast to the target types.

    Inserts name nothing: the i-th column lands in the target's i-th column.
    """
    spark = spark or df.sparkSession
    st = _schema(spark, target)
    if len(df.columns) != len(st.fields):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(st.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, st.fields)])


class TableStore:
    """Path-based Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The table's rows in the schema's column order; an absent table reads as empty."""
        st = _schema(self.spark, schema)

        def rows(path: str) -> DataFrame:
            return self.spark.read.schema(st).parquet(path).select(*[F.col(f"`{f.name}`") for f in st.fields])

        try:
            return rows(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                aside = self._moved_aside(name)
                return rows(aside) if aside else self.spark.createDataFrame([], schema)
            raise

    def _moved_aside(self, name: str) -> str | None:
        """Where a reload that broke off between its two moves left the table's old rows, if one did."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        table = path(self.path(name))
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(table):
            return None
        found = files.globStatus(path(f"{self.root}/_staging/{name}-{'?' * 12}-replaced"))
        return max(found, key=lambda f: f.getModificationTime()).getPath().toString() if found else None

    def _writer(self, df: DataFrame, partition_by: Sequence[str] | None, sort_by: Sequence[str] = (),
                number: str | None = None, tasks: int | None = None):
        """A writer laid out for the table: rows grouped by partition value and sorted by ``sort_by``.

        Sorting within each task (not a global sort) keeps the write a single
        shuffle while giving each file tight min/max statistics on the sort key.
        The column ``number`` gets its unique ids in the task that writes the rows.
        With ``tasks``, so many tasks share the partition values whatever their volume: where there
        are thousands of small ones, the number of files costs more time than their bytes.
        No shuffle follows, so a task that runs again cannot repeat another one's ids.
        """
        if partition_by and tasks:
            df = df.repartitionByRange(tasks, *partition_by, *sort_by)
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        if partition_by or sort_by:
            df = df.sortWithinPartitions(*(partition_by or ()), *sort_by)
        if number:
            df = df.withColumn(number, sparse_id())
        writer = df.write
        return writer.partitionBy(*partition_by) if partition_by else writer

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None,
               sort_by: Sequence[str] = ()) -> None:
        aside = self._moved_aside(name)
        if aside:
            self._swap(aside, self.path(name))
        self._writer(df, partition_by, sort_by).mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None,
                  sort_by: Sequence[str] = (), number: str | None = None, tasks: int | None = None) -> None:
        (self._writer(df, partition_by, sort_by, number, tasks).mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(self.path(name)))

    def replace_slices(self, name: str, df: DataFrame, partition_by: Sequence[str],
                       sort_by: Sequence[str] = ()) -> None:
        """Replace exactly the partitions that ``df`` has rows for; leave all others untouched."""
        (self._writer(df, partition_by, sort_by).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def create_empty(self, name: str, schema: T.StructType | str) -> None:
        """Make the table exist with no rows (overwrites an existing one)."""
        self.overwrite(name, self.spark.createDataFrame([], schema))

    def reset(self, schemas: dict[str, T.StructType | str]) -> None:
        """Recreate every named table empty with its schema, dropping what each held."""
        for name, schema in schemas.items():
            self.create_empty(name, schema)

    def register(self, schemas: dict[str, T.StructType | str], suffix: str = "") -> dict[str, DataFrame]:
        """Read each table with its schema and register it as a temporary view for SQL."""
        tables = {name: self.read(name + suffix, schema) for name, schema in schemas.items()}
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return tables

    def reload(self, name: str, df: DataFrame, schema: T.StructType | str,
               check=None) -> None:
        """Truncate and reload ``name`` with ``df``, never leaving it empty or partial on failure.

        The new rows are written in full to a fresh sibling folder, optionally
        checked there (``check(staged_df)`` raises to refuse them), and only
        then moved into the table's place. If anything fails, the table keeps its
        old rows. The folder that held them stays beside the new rows' former one.
        """
        staged = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(staged)
        fresh = self.spark.read.schema(schema).parquet(staged)
        if check is not None:
            check(fresh)
        self._swap(staged, self.path(name))

    def _swap(self, fresh: str, current: str) -> None:
        """Move a finished folder to ``current``, whose old content moves aside, or back if that fails."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        new, table, old = path(fresh), path(current), path(f"{fresh}-replaced")
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        replaced = files.exists(table)
        if replaced and not files.rename(table, old):
            raise OSError(f"cannot move {current} aside")
        moved = False
        try:
            moved = files.rename(new, table)
        finally:
            if replaced and not moved:
                files.rename(old, table)
        if not moved:
            raise OSError(f"cannot move {fresh} to {current}")

    def max_value(self, name: str, column: str, schema: T.StructType | str):
        """Largest stored value of ``column`` (one aggregate), or None for an empty table."""
        return self.read(name, schema).agg(F.max(column)).first()[0]
