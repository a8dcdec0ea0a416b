"""Gated-profile tables, checks and audits, built from the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import quality
from cadence.operators.conform import width_violations
from cadence.operators.materialize import materialize
from cadence.operators.releases import Releases
from cadence.plans import gated
from cadence.plans.release import ReleaseRefused, release_star
from cadence.session import fresh_dir, use_utc
from cadence.sources.tables import column_mapping, read_table

WHOLE_CATALOG = "song_data/"


def gated_staging_events(spark: SparkSession, root: str) -> DataFrame:
    """Log lines mapped by JSON path into lower-cased typed columns; text as given."""
    use_utc(spark)
    return gated.staging_events(read_table(spark, root, "play_logs"), column_mapping(spark, root))


def gated_staging_songs(spark: SparkSession, root: str, prefix: str = WHOLE_CATALOG) -> DataFrame:
    """Song records under ``prefix`` typed into staging columns; text as given."""
    use_utc(spark)
    return gated.staging_songs(read_table(spark, root, "song_catalog"), prefix)


def gated_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Every play, left-matched to staged songs, with an MD5 key of session and second."""
    return gated.songplays(gated_staging_events(spark, root), gated_staging_songs(spark, root))


def gated_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listener profiles from staged plays."""
    return gated.users(gated_staging_events(spark, root))


def gated_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged song records."""
    return gated.songs(gated_staging_songs(spark, root))


def gated_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged artist records."""
    return gated.artists(gated_staging_songs(spark, root))


def gated_time(spark: SparkSession, root: str) -> DataFrame:
    """One row per gated fact row with calendar parts."""
    return gated.time(gated_songplays(spark, root))


def gated_tables(spark: SparkSession, root: str, written: bool = False) -> dict[str, DataFrame]:
    """The five gated star tables by name.

    With ``written``, the staged inputs and the fact are written once as tables
    in the session's shared checkpoint folder, so several checks over the
    tables do not recompute them from the raw files.
    """
    events = gated_staging_events(spark, root)
    staged = gated_staging_songs(spark, root)
    if written:
        events = materialize(events)
        staged = materialize(staged)
    fact = gated.songplays(events, staged)
    if written:
        fact = materialize(fact)
    return {
        "songplays": fact,
        "users": gated.users(events),
        "songs": gated.songs(staged),
        "artists": gated.artists(staged),
        "time": gated.time(fact),
    }


def fact_checks(spark: SparkSession, root: str) -> DataFrame:
    """The gated fact's three checks in one pass."""
    return gated.fact_checks(gated_songplays(spark, root))


def not_null_guard(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in every declared NOT NULL column of the gated tables, and which are rejected."""
    return quality.null_counts(gated_tables(spark, root, written=True), gated.NOT_NULL)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values held by more than one row in each gated table."""
    return quality.duplicate_keys(gated_tables(spark, root, written=True), gated.PRIMARY_KEYS)


def read_checks(spark: SparkSession, root: str) -> list[quality.Check]:
    """The configured checks (a small configuration table) in run order."""
    rows = read_table(spark, root, "quality_checks").orderBy("check_id").collect()
    return [quality.Check(int(r.check_id), r.test_sql, r.comparison, int(r.value),
                          r.target_table, r.note) for r in rows]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the configured checks in order against the gated tables and report each outcome.

    The tables are registered as temporary views under their star names for
    the checks' SQL.
    """
    for name, df in gated_tables(spark, root, written=True).items():
        df.createOrReplaceTempView(name)
    return quality.run_checks(spark, read_checks(spark, root))


def star_release(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all gated tables and release them if every configured check passes; the report either way."""
    releases = Releases(spark, fresh_dir(spark, "released"))
    try:
        return release_star(gated_staging_events(spark, root), gated_staging_songs(spark, root),
                            read_checks(spark, root), releases)
    except ReleaseRefused as refused:
        return refused.report


def staged_width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged text columns holding values wider than 256 bytes; such values fail a gated load."""
    events = gated_staging_events(spark, root)
    fields = gated.staging_event_fields(column_mapping(spark, root))
    ev = width_violations(events, fields, "staging_events")
    sg = width_violations(gated_staging_songs(spark, root), gated.STAGING_SONGS, "staging_songs")
    return ev.unionByName(sg).where(F.col("over_width_rows") > 0)


# Reference SQL (DuckDB dialect) for the gated tables and checks.
STAGING_EVENTS_SQL = """
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method,
       page, CAST(round(registration) AS DECIMAL(18,0)) AS registration,
       CAST(sessionId AS INTEGER) AS sessionid, song, CAST(status AS INTEGER) AS status, ts,
       userAgent AS useragent, CAST(NULLIF(userId, '') AS INTEGER) AS userid
FROM play_logs
"""

STAGING_SONGS_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, song_id, title, CAST(round(duration) AS DECIMAL(18,0)) AS duration,
       CAST(year AS INTEGER) AS year
FROM song_catalog WHERE starts_with(track_file, 'song_data/')
"""

SONGPLAYS_SQL = f"""
SELECT md5(CAST(e.sessionid AS VARCHAR) || strftime(e.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       e.start_time, e.userid, e.level, s.song_id AS songid, s.artist_id AS artistid, e.sessionid,
       e.location, e.useragent AS user_agent
FROM (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
      FROM ({STAGING_EVENTS_SQL}) x WHERE page = 'NextSong') e
LEFT JOIN ({STAGING_SONGS_SQL}) s
  ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
"""

USERS_SQL = f"""
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM ({STAGING_EVENTS_SQL}) e WHERE page = 'NextSong'
"""

SONGS_SQL = f"""
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM ({STAGING_SONGS_SQL}) s
"""

ARTISTS_SQL = f"""
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM ({STAGING_SONGS_SQL}) s
"""

TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({SONGPLAYS_SQL}) f
"""

FACT_CHECKS_SQL = f"""
SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE start_time IS NULL) AS null_start_time,
       COUNT(*) FILTER (WHERE userid IS NULL) AS null_userid,
       COUNT(*) > 0 AND COUNT(*) FILTER (WHERE start_time IS NULL) = 0
         AND COUNT(*) FILTER (WHERE userid IS NULL) = 0 AS passed
FROM ({SONGPLAYS_SQL}) f
"""


def _null_rows_sql(table: str, sql: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"COUNT(*) FILTER (WHERE {col} IS NULL) AS null_rows, "
            f"COUNT(*) FILTER (WHERE {col} IS NULL) > 0 AS rejected FROM ({sql}) t")


_TABLE_SQL = {"songplays": SONGPLAYS_SQL, "users": USERS_SQL, "songs": SONGS_SQL,
              "artists": ARTISTS_SQL, "time": TIME_SQL}

NOT_NULL_GUARD_SQL = "\nUNION ALL\n".join(
    _null_rows_sql(t, _TABLE_SQL[t], c) for t, cols in gated.NOT_NULL.items() for c in cols)


def _dup_sql(table: str, key: str) -> str:
    text = (f"strftime({key}, '%Y-%m-%d %H:%M:%S')" if key == "start_time"
            else f"CAST({key} AS VARCHAR)")
    return (f"SELECT '{table}' AS table_name, {text} AS key_value, COUNT(*) AS occurrences "
            f"FROM ({_TABLE_SQL[table]}) t WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(t, k) for t, k in gated.PRIMARY_KEYS.items())

STAGED_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'staging_events' AS table_name, '{c.lower()}' AS column_name, "
     f"COUNT(*) FILTER (WHERE strlen({c}) > 256) AS over_width_rows, "
     f"CAST(max(strlen({c})) AS INTEGER) AS max_bytes FROM play_logs "
     f"HAVING COUNT(*) FILTER (WHERE strlen({c}) > 256) > 0"
     for c in ("artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
               "page", "song", "userAgent")]
    + [f"SELECT 'staging_songs' AS table_name, '{c}' AS column_name, "
       f"COUNT(*) FILTER (WHERE strlen({c}) > 256) AS over_width_rows, "
       f"CAST(max(strlen({c})) AS INTEGER) AS max_bytes FROM song_catalog "
       f"WHERE starts_with(track_file, 'song_data/') HAVING COUNT(*) FILTER (WHERE strlen({c}) > 256) > 0"
       for c in ("artist_id", "artist_name", "artist_location", "song_id", "title")]
)
