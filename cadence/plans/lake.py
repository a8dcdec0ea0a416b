"""The lake profile: tables built straight from raw records, stored as Parquet.

No cleansing: text is kept as given and types are the raw ones. Plays are log
lines whose page is exactly 'NextSong'. The fact matches plays to catalog
records on artist name and title only, so a title with two recordings gives
two rows, and it carries a sparse unique id plus year and month for
partitioning. Times are UTC instants; weekday runs Sunday = 1 to Saturday = 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.calendar import calendar_parts, iso_utc_text, millis_to_timestamp
from cadence.functions.keys import sparse_id
from cadence.functions.text import mentions
from cadence.operators.joins import equi_join
from cadence.operators.star import plays_by_time_and_gender

PLAY_PAGE = "NextSong"

SONGS_SCHEMA = "song_id string, title string, artist_id string, year bigint, duration double"
ARTISTS_SCHEMA = "artist_id string, name string, location string, latitude double, longitude double"
USERS_SCHEMA = "user_id string, first_name string, last_name string, level string, gender string"
TIME_SCHEMA = (
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday int"
)
SONGPLAYS_SCHEMA = (
    "songplay_id bigint, start_time timestamp, user_id string, level string, artist_id string, "
    "session_id bigint, location string, user_agent string, year int, month int"
)

# Partition columns of the stored lake tables.
SONGS_PARTITIONS = ("year", "artist_id")
TIME_PARTITIONS = ("year", "month")
SONGPLAYS_PARTITIONS = ("year", "month")


def plays(logs: DataFrame) -> DataFrame:
    """Log lines that are song plays: page exactly 'NextSong' (case and spaces matter)."""
    return logs.where(F.col("page") == PLAY_PAGE)


def songs(catalog: DataFrame) -> DataFrame:
    """Every raw song record projected to the songs columns; duplicates kept."""
    return catalog.select(
        "song_id", "title", "artist_id",
        F.col("year").cast("bigint").alias("year"),
        F.col("duration").cast("double").alias("duration"),
    )


def artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist records, with the artist_ prefix dropped from four columns."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("double").alias("latitude"),
        F.col("artist_longitude").cast("double").alias("longitude"),
    ).distinct()


def users(logs: DataFrame) -> DataFrame:
    """Distinct listener profiles seen in plays; a listener at two levels has two rows."""
    return plays(logs).select(
        F.col("userId").cast("string").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "level",
        "gender",
    ).distinct()


def time(logs: DataFrame) -> DataFrame:
    """One row per play with its time and calendar parts (Sunday = 1); repeated times kept."""
    ts = plays(logs).select(millis_to_timestamp(F.col("ts").cast("long")).alias("start_time"))
    parts = calendar_parts(F.col("start_time"), sunday=1)
    return ts.select("start_time", *[c.cast("int").alias(n) for n, c in parts.items()])


def songplays(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to catalog records on artist name and title; unmatched plays dropped."""
    p = plays(logs).select(
        millis_to_timestamp(F.col("ts").cast("long")).alias("start_time"),
        F.col("userId").cast("string").alias("user_id"),
        "level",
        F.col("sessionId").cast("bigint").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist",
        "song",
    )
    c = catalog.select("artist_id", "artist_name", "title")
    pairs = equi_join(p, c, [("artist", "artist_name"), ("song", "title")])
    return pairs.select(
        sparse_id().alias("songplay_id"),
        "start_time", "user_id", "level", "artist_id", "session_id", "location", "user_agent",
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
    )


def plays_by_hour_gender(fact: DataFrame, users_: DataFrame, time_: DataFrame,
                         limit: int = 10) -> DataFrame:
    """Plays by hour and gender over the lake star; ``limit`` groups in key order.

    Plain-equality joins: repeated users and time rows multiply rows, as in
    the stored tables. Each returned count is its group's full count.
    """
    counts = plays_by_time_and_gender(fact, users_, time_, ["hour"])
    return counts.orderBy(F.col("hour").asc_nulls_last(), F.col("gender").asc_nulls_last()).limit(limit)


def is_mobile(fact: DataFrame) -> DataFrame:
    """The fact with ``is_mobile``: true, false, or NULL when the user agent is NULL."""
    return fact.withColumn("is_mobile", mentions(F.col("user_agent"), "mobile"))


def plays_by_device(fact: DataFrame) -> DataFrame:
    """Fact rows (plays) counted by whether the user agent mentions mobile."""
    return is_mobile(fact).groupBy("is_mobile").agg(F.count(F.lit(1)).alias("count"))


def mobile_users(fact: DataFrame) -> DataFrame:
    """Distinct listeners (user_id, '' included) by whether their plays' agent mentions mobile.

    A listener with several agents counts in each of their groups. The
    distinct count shuffles on (is_mobile, user_id) first, so a hot listener
    is aggregated map-side before any single task sees it.
    """
    return is_mobile(fact).groupBy("is_mobile").agg(F.countDistinct("user_id").alias("users"))


def iso_time_text(logs: DataFrame) -> DataFrame:
    """Each play's epoch-millisecond time with its ISO 8601 UTC text."""
    return plays(logs).select(
        F.col("ts").cast("bigint").alias("ts"),
        iso_utc_text(F.col("ts").cast("long")).alias("iso_text"),
    )
