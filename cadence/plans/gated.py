"""The gated profile: typed staging, every play kept with a hashed key, checks before dimensions.

Staging keeps text as given. The fact keeps every play, matched or not, to
staged songs on title, artist name and whole-second duration, with an MD5 key
of session and second. The dimensions are plain distinct projections without
NULL filters, so declared NOT NULL columns are checked before anything is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.calendar import calendar_parts, millis_to_whole_seconds
from cadence.functions.keys import session_second_key
from cadence.operators.conform import Field, conform
from cadence.operators.joins import equi_join
from cadence.sources.jsonpaths import extract_by_paths, top_level_key

PLAY_PAGE = "NextSong"
TEXT = 256

# Types of the events staging columns, by lower-cased key name.
STAGING_EVENT_KINDS = {
    "artist": "text", "auth": "text", "firstname": "text", "gender": "text",
    "iteminsession": "int", "lastname": "text", "length": "decimal", "level": "text",
    "location": "text", "method": "text", "page": "text", "registration": "decimal",
    "sessionid": "int", "song": "text", "status": "int", "ts": "bigint",
    "useragent": "text", "userid": "int",
}

# Songs staging columns, in staging order.
STAGING_SONGS = [
    Field("num_songs", "int"), Field("artist_id", "text", TEXT),
    Field("artist_name", "text", TEXT), Field("artist_latitude", "decimal"),
    Field("artist_longitude", "decimal"), Field("artist_location", "text", TEXT),
    Field("song_id", "text", TEXT), Field("title", "text", TEXT),
    Field("duration", "decimal"), Field("year", "int"),
]

SONGPLAYS_SCHEMA = (
    "playid string, start_time timestamp_ntz, userid int, level string, songid string, "
    "artistid string, sessionid int, location string, user_agent string"
)
USERS_SCHEMA = "userid int, first_name string, last_name string, gender string, level string"
SONGS_SCHEMA = "songid string, title string, artistid string, year int, duration decimal(18,0)"
ARTISTS_SCHEMA = (
    "artistid string, name string, location string, lattitude decimal(18,0), longitude decimal(18,0)"
)
TIME_SCHEMA = (
    "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string"
)

# Declared NOT NULL columns of the gated star tables, in table order.
NOT_NULL = {
    "songplays": ["playid", "start_time", "userid"],
    "users": ["userid"],
    "songs": ["songid"],
    "artists": ["artistid"],
    "time": ["start_time"],
}

# Declared primary keys.
PRIMARY_KEYS = {
    "songplays": "playid",
    "users": "userid",
    "songs": "songid",
    "artists": "artistid",
    "time": "start_time",
}


def staging_event_fields(paths: list[str]) -> list[Field]:
    """Staging fields named by the lower-cased keys the paths point at, in path order."""
    fields = []
    for i, path in enumerate(paths):
        key = top_level_key(path)
        name = (key or f"col{i + 1}").lower()
        kind = STAGING_EVENT_KINDS.get(name, "text")
        fields.append(Field(name, kind, TEXT if kind == "text" else None))
    return fields


def staging_events(raw_lines: DataFrame, paths: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Log lines mapped by JSON path into lower-cased, typed columns; text kept as given.

    ``keep`` names raw columns (such as ``log_file``) carried along unchanged.
    """
    fields = staging_event_fields(paths)
    mapped = extract_by_paths(raw_lines, paths, [f.name for f in fields], keep=keep)
    return conform(mapped, fields, blanks_as_null=False, overflow="keep", keep=keep)


def staging_songs(raw_songs: DataFrame, prefix: str | None = None) -> DataFrame:
    """Song records typed into staging columns; text kept as given.

    With ``prefix``, only records whose ``track_file`` starts with it are staged.
    """
    if prefix is not None:
        raw_songs = raw_songs.where(F.col("track_file").startswith(prefix))
    return conform(raw_songs, STAGING_SONGS, blanks_as_null=False, overflow="keep")


def play_events(events: DataFrame) -> DataFrame:
    """Staged events whose page is exactly 'NextSong'."""
    return events.where(F.col("page") == PLAY_PAGE)


def songplays(events: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every play, left-matched to staged songs on title, artist and whole-second duration.

    A play without a match gives one row with NULL song and artist ids; a play
    with several matches gives one row per match. Not de-duplicated. ``keep``
    names event columns appended after the fact's columns.
    """
    e = play_events(events).select(
        *keep,
        millis_to_whole_seconds(F.col("ts")).alias("start_time"),
        "userid", "level", "sessionid", "location",
        F.col("useragent").alias("user_agent"),
        "song", "artist", "length",
    )
    s = songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    pairs = equi_join(e, s, [("song", "title"), ("artist", "artist_name"), ("length", "duration")],
                      how="left")
    return pairs.select(
        session_second_key(F.col("sessionid"), F.col("start_time")).alias("playid"),
        "start_time", "userid", "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        "sessionid", "location", "user_agent",
        *keep,
    )


def users(events: DataFrame) -> DataFrame:
    """Distinct listener profiles from staged plays; NULL ids kept."""
    return play_events(events).select(
        "userid",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender", "level",
    ).distinct()


def songs(staged: DataFrame) -> DataFrame:
    """Distinct staged song records; NULL ids kept."""
    return staged.select(
        F.col("song_id").alias("songid"), "title",
        F.col("artist_id").alias("artistid"), "year", "duration",
    ).distinct()


def artists(staged: DataFrame) -> DataFrame:
    """Distinct staged artist records under the gated column names (``lattitude`` sic)."""
    return staged.select(
        F.col("artist_id").alias("artistid"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time(fact: DataFrame) -> DataFrame:
    """One row per fact row with calendar parts; month and weekday (Sunday = '0') as text."""
    parts = calendar_parts(F.col("start_time"), sunday=0)
    return fact.select(
        "start_time",
        parts["hour"].cast("int").alias("hour"),
        parts["day"].cast("int").alias("day"),
        parts["week"].cast("int").alias("week"),
        parts["month"].cast("string").alias("month"),
        parts["year"].cast("int").alias("year"),
        parts["weekday"].cast("string").alias("weekday"),
    )


def fact_checks(fact: DataFrame) -> DataFrame:
    """The fact's three checks in one pass: rows, NULL start times, NULL listeners, passed."""
    return fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("start_time").isNull()).alias("null_start_time"),
        F.count_if(F.col("userid").isNull()).alias("null_userid"),
    ).select(
        "row_count", "null_start_time", "null_userid",
        ((F.col("row_count") > 0) & (F.col("null_start_time") == 0)
         & (F.col("null_userid") == 0)).alias("passed"),
    )
