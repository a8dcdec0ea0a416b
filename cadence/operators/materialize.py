"""Materialize intermediate rows as a Parquet table in the shared checkpoint folder.

A job that reads the same rows more than once (check them, then write them;
build several tables from one staging pass) writes them once and reads the
written table back. This cuts the lineage, so a lost executor never forces a
recomputation from the raw files, and later reads are columnar with
column pruning and filter pushdown. Unlike ``DataFrame.checkpoint``, the rows
are computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import fresh_dir


def materialize(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write ``df`` once to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
