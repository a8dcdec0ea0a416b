"""Lake-profile tables and sample queries, built from the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import lake
from cadence.session import use_utc
from cadence.sources.tables import read_table


def _logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "play_logs")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "song_catalog")


def lake_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every raw song record as a songs row; duplicates kept."""
    return lake.songs(_catalog(spark, root))


def lake_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist records from the raw songs."""
    return lake.artists(_catalog(spark, root))


def lake_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listener profiles seen in plays."""
    return lake.users(_logs(spark, root))


def lake_time(spark: SparkSession, root: str) -> DataFrame:
    """One row per play with calendar parts."""
    return lake.time(_logs(spark, root))


def lake_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched to catalog records on artist name and title."""
    return lake.songplays(_logs(spark, root), _catalog(spark, root))


def plays_by_hour_gender(spark: SparkSession, root: str) -> DataFrame:
    """Plays by hour and gender over the lake star, ten groups."""
    logs = _logs(spark, root)
    return lake.plays_by_hour_gender(lake.songplays(logs, _catalog(spark, root)),
                                     lake.users(logs), lake.time(logs))


def plays_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays split by whether the user agent mentions mobile."""
    return lake.plays_by_device(lake_songplays(spark, root))


def mobile_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners split by whether their plays' user agent mentions mobile."""
    return lake.mobile_users(lake_songplays(spark, root))


def iso_time_text(spark: SparkSession, root: str) -> DataFrame:
    """Each play's time as ISO 8601 UTC text."""
    return lake.iso_time_text(_logs(spark, root))


# Reference SQL (DuckDB dialect) for the lake tables and sample queries. The
# fact's ids are open, so its SQL leaves them out.
LAKE_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"

LAKE_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

LAKE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, level, gender
FROM play_logs WHERE page = 'NextSong'
"""

LAKE_TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM (SELECT make_timestamp(ts * 1000) AS start_time FROM play_logs WHERE page = 'NextSong') p
"""

LAKE_SONGPLAYS_ROWS_SQL = """
SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM play_logs p JOIN song_catalog c ON p.artist = c.artist_name AND p.song = c.title
WHERE p.page = 'NextSong'
"""

PLAYS_BY_HOUR_GENDER_SQL = f"""
SELECT t.hour, u.gender, COUNT(*) AS count
FROM ({LAKE_SONGPLAYS_ROWS_SQL}) f
JOIN ({LAKE_USERS_SQL}) u ON f.user_id = u.user_id
JOIN ({LAKE_TIME_SQL}) t ON f.start_time = t.start_time
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST LIMIT 10
"""

PLAYS_BY_DEVICE_SQL = f"""
SELECT instr(lower(user_agent), 'mobile') > 0 AS is_mobile, COUNT(*) AS count
FROM ({LAKE_SONGPLAYS_ROWS_SQL}) f GROUP BY 1
"""

MOBILE_USERS_SQL = f"""
SELECT instr(lower(user_agent), 'mobile') > 0 AS is_mobile, COUNT(DISTINCT user_id) AS users
FROM ({LAKE_SONGPLAYS_ROWS_SQL}) f GROUP BY 1
"""

ISO_TIME_TEXT_SQL = """
SELECT ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ts % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(ts % 1000 AS VARCHAR), 3, '0') || '000' END
       AS iso_text
FROM play_logs WHERE page = 'NextSong'
"""
