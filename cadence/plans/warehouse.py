"""The warehouse profile: cleansed staging, a de-duplicated star schema, one sample query.

Staging cleanses at load time (blank text becomes NULL, text is cut to its
column's byte width, times are parsed from epoch milliseconds, fractional
numbers are rounded to whole numbers). The fact holds the distinct matches of
events of any page to songs on title, artist name and rounded duration, with
the artist's location, and gets an identity key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.calendar import calendar_parts
from cadence.functions.keys import sparse_id
from cadence.operators.conform import Field, conform
from cadence.operators.joins import equi_join
from cadence.operators.keys import dense_ids
from cadence.operators.star import plays_by_time_and_gender
from cadence.sources.jsonpaths import extract_by_paths

TEXT = 256

# Staging columns for log lines, in staging order.
STAGING_EVENTS = [
    Field("artist", "text", TEXT), Field("auth", "text", TEXT),
    Field("firstname", "text", TEXT), Field("gender", "text", 1),
    Field("iteminsession", "int"), Field("lastname", "text", TEXT),
    Field("length", "decimal"), Field("level", "text", TEXT),
    Field("location", "text", TEXT), Field("method", "text", TEXT),
    Field("page", "text", TEXT), Field("registration", "double"),
    Field("sessionid", "int"), Field("song", "text", TEXT),
    Field("status", "int"), Field("ts", "millis_ntz"),
    Field("useragent", "text", TEXT), Field("userid", "int"),
]

# Staging columns for song records, in staging order.
STAGING_SONGS = [
    Field("song_id", "text", 18), Field("num_songs", "int"),
    Field("title", "text", TEXT), Field("artist_name", "text", TEXT),
    Field("artist_latitude", "decimal"), Field("year", "int"),
    Field("duration", "decimal"), Field("artist_id", "text", TEXT),
    Field("artist_longitude", "decimal"), Field("artist_location", "text", TEXT),
]

SONGPLAYS_SCHEMA = (
    "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
    "artist_id string, session_id int, location string, user_agent string"
)
USERS_SCHEMA = "user_id int, first_name string, last_name string, gender string, level string"
SONGS_SCHEMA = "song_id string, title string, artist_id string, year decimal(18,0), duration decimal(18,0)"
ARTISTS_SCHEMA = (
    "artist_id string, artist_name string, artist_location string, "
    "artist_latitude decimal(18,0), artist_longitude decimal(18,0)"
)
TIME_SCHEMA = "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"

# Columns each table declares NOT NULL; a load that would store a NULL there fails.
NOT_NULL = {
    "songplays": ["songplay_id", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}


def staging_events(raw_lines: DataFrame, paths: list[str]) -> DataFrame:
    """Log lines mapped by JSON path into cleansed, typed staging columns; repeats kept."""
    names = [f.name for f in STAGING_EVENTS]
    mapped = extract_by_paths(raw_lines, paths, names)
    return conform(mapped, STAGING_EVENTS, blanks_as_null=True, overflow="truncate")


def staging_songs(raw_songs: DataFrame) -> DataFrame:
    """Song records mapped by key name into cleansed, typed staging columns; repeats kept."""
    return conform(raw_songs, STAGING_SONGS, blanks_as_null=True, overflow="truncate")


def songplays_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct matches of staged events of any page to staged songs, without the key.

    The match is on title = song, artist_name = artist and duration = length,
    all exact after staging; NULLs never match. Distinctness treats NULLs as equal.
    """
    e = events.select("ts", "userid", "level", "sessionid", "useragent", "song", "artist", "length")
    s = songs.select("song_id", "artist_id", "artist_location", "title", "artist_name", "duration")
    pairs = equi_join(e, s, [("song", "title"), ("artist", "artist_name"), ("length", "duration")])
    return pairs.select(
        F.col("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        F.col("artist_location").alias("location"),
        F.col("useragent").alias("user_agent"),
    ).distinct()


def songplays(events: DataFrame, songs: DataFrame, id_offset: int = 0) -> DataFrame:
    """The warehouse fact with an identity key: ``songplay_id`` runs from ``id_offset`` with no gaps.

    The numbering is deterministic (it does not change with partitioning or
    recomputation) and is computed per hash bucket, never in one task.
    """
    return dense_ids(songplays_rows(events, songs), "songplay_id", start=id_offset)


def new_songplays(events: DataFrame, songs: DataFrame, id_offset: int = 0) -> DataFrame:
    """The warehouse fact to be stored: ``songplay_id`` is unique and ``id_offset`` or more, with gaps.

    The task that writes a row gives it its id, so the rows are computed and shuffled once. Numbers
    without gaps need the size of every bucket first, and with it all rows a second time.
    """
    return songplays_rows(events, songs).select(sparse_id(id_offset).alias("songplay_id"), "*")


def users(events: DataFrame) -> DataFrame:
    """Distinct listener profiles from staged events of any page that carry a user id."""
    return events.where(F.col("userid").isNotNull()).select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def songs(staged: DataFrame) -> DataFrame:
    """Distinct staged song records that have a song id."""
    return staged.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id",
        F.col("year").cast("decimal(18,0)").alias("year"),
        "duration",
    ).distinct()


def artists(staged: DataFrame) -> DataFrame:
    """Distinct staged artist records that have an artist id."""
    return staged.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()


def time(events: DataFrame) -> DataFrame:
    """One row per distinct event time of any staged event, with calendar parts (Sunday = 0)."""
    ts = events.where(F.col("ts").isNotNull()).select(F.col("ts").alias("start_time")).distinct()
    parts = calendar_parts(F.col("start_time"), sunday=0)
    return ts.select("start_time", *[c.cast("int").alias(n) for n, c in parts.items()])


def plays_by_weekday_hour_gender(fact: DataFrame, users_: DataFrame, time_: DataFrame,
                                 limit: int = 10) -> DataFrame:
    """Plays by weekday, hour and gender: the first ``limit`` groups in key order.

    The fact joins users on user_id and time on start_time by plain equality,
    so a listener with two users rows counts twice. NULL gender is a group of
    its own and sorts last.
    """
    counts = plays_by_time_and_gender(fact, users_, time_, ["weekday", "hour"])
    return counts.orderBy(
        F.col("weekday").asc_nulls_last(), F.col("hour").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
    ).limit(limit)
