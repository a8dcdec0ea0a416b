"""Readers for raw files: JSON records, delimited text, key prefixes, periods and manifests.

All readers return DataFrames with the file path available for lineage where
useful; none reads rows on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import fresh_dir
from cadence.sources.jsonpaths import top_level_key


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def existing(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The paths and globs that match something, so that one without files takes no rows from the others."""
    def matches(path: str) -> bool:
        pattern = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern))

    return [path for path in _as_list(paths) if matches(path)]


def _missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None,
              *, multi_line: bool = False, recursive: bool = False, mode: str = "FAILFAST",
              empty_schema: T.StructType | str | None = None,
              file_path_column: str | None = None) -> DataFrame:
    """Read JSON records from files or globs.

    Without ``schema`` the schema is inferred from the files. ``multi_line``
    must be set for files holding one pretty-printed object; JSON Lines files
    need it off, as it would read only their first record. ``mode`` defaults
    to FAILFAST so a broken record stops the load instead of becoming NULLs.
    A path that matches nothing adds no rows. If none does, the result is an empty DataFrame with ``empty_schema``
    (or ``schema``) when one is known. ``file_path_column`` names a column to
    add holding each row's file path.
    """
    reader = spark.read.option("multiLine", multi_line).option("mode", mode)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.json(existing(spark, paths) or _as_list(paths))
        if file_path_column:
            df = df.withColumn(file_path_column, F.col("_metadata.file_path"))
        return df
    except AnalysisException as err:
        fallback = empty_schema or schema
        if fallback is not None and _missing_path(err):
            df = _empty(spark, fallback)
            if file_path_column:
                df = df.withColumn(file_path_column, F.lit(None).cast("string"))
            return df
        raise


def pack_lines(spark: SparkSession, paths: str | Sequence[str], *, recursive: bool = False) -> str:
    """Copy the lines of many small files into a few large, gzipped ones and return their folder.

    Every small file is opened once. Whatever reads the lines more than once, to infer a schema
    and then to parse them, reads the copy in the shared checkpoint folder.
    """
    folder = fresh_dir(spark, "lines")
    lines = spark.read.text(existing(spark, paths) or _as_list(paths), recursiveFileLookup=recursive)
    lines.coalesce(4 * spark.sparkContext.defaultParallelism).write.text(folder, compression="gzip")
    return folder


def string_schema(keys: Sequence[str]) -> T.StructType:
    """A schema reading each key as text, whatever its JSON type (numbers keep their digits)."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def read_json_by_name(spark: SparkSession, paths: str | Sequence[str], keys: Sequence[str], *,
                      multi_line: bool = False, recursive: bool = False) -> DataFrame:
    """Load JSON records into one text column per key, matched by exact key name.

    Extra keys are dropped and missing keys are NULL. Values are read as text
    and typed afterwards (see ``cadence.operators.conform``), so a quoted
    number is not silently lost to a typed read.
    """
    return read_json(spark, paths, string_schema(keys), multi_line=multi_line, recursive=recursive)


def read_json_by_paths(spark: SparkSession, paths: str | Sequence[str], json_paths: Sequence[str],
                       names: Sequence[str], *, recursive: bool = False) -> DataFrame:
    """Load JSON Lines through a path mapping: the i-th JSON path feeds column ``names[i]``.

    Every line is parsed once into its top-level keys (values as text). A path
    that names one of them takes the key as written or else the first that differs
    only in case; other paths (nested keys, array indexes) use ``get_json_object``. A
    path that finds nothing gives NULL. Blank lines are skipped, and a line that is
    not JSON fails the load. ``recursive`` also reads files below matching folders.
    """
    if len(json_paths) != len(names):
        raise ValueError(f"{len(json_paths)} paths for {len(names)} columns")
    try:
        lines = spark.read.text(existing(spark, paths) or _as_list(paths), recursiveFileLookup=recursive)
    except AnalysisException as err:
        if _missing_path(err):
            return _empty(spark, string_schema(names))
        raise
    record = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    parsed = lines.where(F.trim("value") != "").select("value", record.alias("record"))

    def value(path: str) -> Column:
        key = top_level_key(path)
        if key is None:
            return F.get_json_object("value", path)
        alike = F.filter(F.map_entries("record"), lambda e: F.lower(e["key"]) == key.lower())
        return F.coalesce(F.try_element_at("record", F.lit(key)), F.get(alike, 0)["value"])

    return parsed.select(*[value(path).alias(name) for path, name in zip(json_paths, names)])


def read_delimited(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], *,
                   delimiter: str = ",", header_lines: int = 1) -> DataFrame:
    """Load delimited text by column position, skipping ``header_lines`` lines at the top of every file.

    Quotes are ordinary characters and an empty field is ''. Values come back
    as text for typing afterwards. Files are read as lines; the first lines of
    each file are found by numbering lines within each file split (the split
    that starts at byte 0 holds the file's first lines), so files may span
    several splits and nothing is read on the driver.
    """
    if header_lines < 0:
        raise ValueError("header_lines must not be negative")
    try:
        lines = spark.read.text(existing(spark, paths) or _as_list(paths))
    except AnalysisException as err:
        if _missing_path(err):
            return _empty(spark, string_schema(columns))
        raise
    if header_lines:
        lines = lines.select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        first_block = F.col("_start") == 0
        w = Window.partitionBy("_file").orderBy("_pos")
        head = (lines.where(first_block)
                .withColumn("_n", F.row_number().over(w))
                .where(F.col("_n") <= header_lines)
                .select("_file", "_pos"))
        lines = lines.join(head, ["_file", "_pos"], "left_anti").select("value")
    parts = F.split(F.col("value"), _regex_literal(delimiter), -1)
    return lines.select(*[parts.getItem(i).alias(c) for i, c in enumerate(columns)])


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


def with_file_path(df: DataFrame, name: str = "file_path") -> DataFrame:
    """Add the path of the file each row came from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def prefix_glob(root: str, prefix: str) -> str:
    """A glob selecting every file whose key, relative to ``root``, starts with ``prefix``.

    Read it with recursive file lookup so files below matching directories are
    found at any depth.
    """
    return f"{root.rstrip('/')}/{prefix}*"


def read_prefix(spark: SparkSession, root: str, prefix: str, schema: T.StructType | str, *,
                multi_line: bool = False) -> DataFrame:
    """Every JSON file under a key prefix, nested directories included; no match gives no rows."""
    return read_json(spark, prefix_glob(root, prefix), schema, multi_line=multi_line, recursive=True)


def render_period(template: str, run_date: dt.date | dt.datetime) -> str:
    """Fill a path template from a run's execution date, e.g. 'log_data/{year}/{month:02d}/'.

    Available names: year, month, day, ds ('yyyy-MM-dd') and execution_date.
    """
    return template.format(year=run_date.year, month=run_date.month, day=run_date.day,
                           ds=run_date.strftime("%Y-%m-%d"), execution_date=run_date)


def landed_paths(manifest: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct ``file_path`` values of manifest rows whose ``landed_at`` lies in [start, end).

    The bounds are UTC. Returns a DataFrame, so a manifest of any size stays
    distributed; a repeated manifest row selects its file once.
    """
    lo = F.lit(start.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    hi = F.lit(end.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    return (manifest.where((F.col("landed_at") >= lo) & (F.col("landed_at") < hi))
            .select("file_path").distinct())
