"""Parquet tables of raw inputs and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw log-line keys, in the order they appear in a log record.
LOG_KEYS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
)

# Spark types of the raw log-line values.
LOG_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession bigint, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status bigint, "
    "ts bigint, userAgent string, userId string"
)

# Raw song-record keys and their Spark types.
SONG_SCHEMA = (
    "num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year bigint"
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def column_mapping(spark: SparkSession, root: str, name: str = "log_jsonpaths") -> list[str]:
    """JSON paths of a staging mapping table, in staging-column order.

    The table holds (position, path), one row per staging column. It is a small
    configuration table of fixed size, so its rows are read on the driver.
    """
    rows = read_table(spark, root, name).orderBy("position").select("position", "path").collect()
    positions = [r.position for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"mapping positions must run 1..n without gaps, got {positions}")
    return [r.path for r in rows]
