"""Warehouse-profile tables and sample query, built from the raw tables under ``root``.

``root`` holds ``play_logs``, ``song_catalog`` and ``log_jsonpaths`` as Parquet.
Log lines are mapped to staging columns through the paths in ``log_jsonpaths``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import warehouse as wh
from cadence.session import use_utc
from cadence.sources.tables import column_mapping, read_table


def warehouse_staging_events(spark: SparkSession, root: str) -> DataFrame:
    """Log lines staged through the JSON path mapping, with load-time cleansing."""
    use_utc(spark)
    return wh.staging_events(read_table(spark, root, "play_logs"), column_mapping(spark, root))


def warehouse_staging_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song records staged by key name, with load-time cleansing."""
    use_utc(spark)
    return wh.staging_songs(read_table(spark, root, "song_catalog"))


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matches of staged events to staged songs, with an identity key."""
    return wh.songplays(warehouse_staging_events(spark, root), warehouse_staging_songs(spark, root))


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listener profiles of events that carry a user id."""
    return wh.users(warehouse_staging_events(spark, root))


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged songs with a song id."""
    return wh.songs(warehouse_staging_songs(spark, root))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged artist records with an artist id."""
    return wh.artists(warehouse_staging_songs(spark, root))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct event time, with calendar parts."""
    return wh.time(warehouse_staging_events(spark, root))


def plays_by_weekday_hour_gender(spark: SparkSession, root: str) -> DataFrame:
    """Plays by weekday, hour and gender over the warehouse star: first ten groups in key order."""
    events = warehouse_staging_events(spark, root)
    fact = wh.songplays_rows(events, warehouse_staging_songs(spark, root))
    return wh.plays_by_weekday_hour_gender(fact, wh.users(events), wh.time(events))


# Reference SQL (DuckDB dialect) for the warehouse staging and star tables. Blank
# text becomes NULL; text over its byte width keeps the longest whole-character
# prefix that fits; fractions round half away from zero.
def _clean_sql(col: str, width: int = 256) -> str:
    blank = f"CASE WHEN regexp_matches({col}, '^\\s*$') THEN NULL ELSE {col} END"
    return (
        f"CASE WHEN strlen({blank}) <= {width} THEN {blank} ELSE "
        f"list_last(list_filter(list_transform(range(0, length({blank}) + 1), lambda k: left({blank}, k)), "
        f"lambda p: strlen(p) <= {width})) END"
    )


STAGING_EVENTS_SQL = f"""
SELECT {_clean_sql('artist')} AS artist, {_clean_sql('auth')} AS auth,
       {_clean_sql('firstName')} AS firstname, {_clean_sql('gender', 1)} AS gender,
       CAST(itemInSession AS INTEGER) AS iteminsession, {_clean_sql('lastName')} AS lastname,
       CAST(round(length) AS DECIMAL(18,0)) AS length, {_clean_sql('level')} AS level,
       {_clean_sql('location')} AS location, {_clean_sql('method')} AS method,
       {_clean_sql('page')} AS page, registration,
       CAST(sessionId AS INTEGER) AS sessionid, {_clean_sql('song')} AS song,
       CAST(status AS INTEGER) AS status, make_timestamp(ts * 1000) AS ts,
       {_clean_sql('userAgent')} AS useragent,
       CAST(CASE WHEN regexp_matches(userId, '^\\s*$') THEN NULL ELSE userId END AS INTEGER) AS userid
FROM play_logs
"""

STAGING_SONGS_SQL = f"""
SELECT {_clean_sql('song_id', 18)} AS song_id, CAST(num_songs AS INTEGER) AS num_songs,
       {_clean_sql('title')} AS title, {_clean_sql('artist_name')} AS artist_name,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(year AS INTEGER) AS year, CAST(round(duration) AS DECIMAL(18,0)) AS duration,
       {_clean_sql('artist_id')} AS artist_id,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       {_clean_sql('artist_location')} AS artist_location
FROM song_catalog
"""

SONGPLAYS_ROWS_SQL = f"""
SELECT DISTINCT e.ts AS start_time, e.userid AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionid AS session_id, s.artist_location AS location, e.useragent AS user_agent
FROM ({STAGING_EVENTS_SQL}) e
JOIN ({STAGING_SONGS_SQL}) s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
"""

USERS_SQL = f"""
SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM ({STAGING_EVENTS_SQL}) e WHERE userid IS NOT NULL
"""

SONGS_SQL = f"""
SELECT DISTINCT song_id, title, artist_id, CAST(year AS DECIMAL(18,0)) AS year, duration
FROM ({STAGING_SONGS_SQL}) s WHERE song_id IS NOT NULL
"""

ARTISTS_SQL = f"""
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM ({STAGING_SONGS_SQL}) s WHERE artist_id IS NOT NULL
"""

TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts AS start_time FROM ({STAGING_EVENTS_SQL}) e WHERE ts IS NOT NULL) t
"""

PLAYS_BY_WEEKDAY_HOUR_GENDER_SQL = f"""
SELECT t.weekday, t.hour, u.gender, COUNT(*) AS count
FROM ({SONGPLAYS_ROWS_SQL}) f
JOIN ({USERS_SQL}) u ON f.user_id = u.user_id
JOIN ({TIME_SQL}) t ON f.start_time = t.start_time
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
LIMIT 10
"""
