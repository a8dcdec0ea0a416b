"""Audits of the raw inputs under ``root``: repeats, lateness, the manifest, catalog matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.materialize import materialize
from cadence.operators.quality import orphan_keys as find_orphans
from cadence.plans import audits
from cadence.plans import warehouse as wh
from cadence.queries import warehouse as wh_sql
from cadence.queries.warehouse import warehouse_staging_events, warehouse_staging_songs
from cadence.session import use_utc
from cadence.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def repeated_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines delivered more than once, with copies and files."""
    return audits.repeated_log_lines(_read(spark, root, "play_logs"))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file date: rows, late rows and the largest lateness in days."""
    return audits.late_rows_report(_read(spark, root, "play_logs"))


def file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The landing manifest reconciled with the log rows."""
    return audits.file_reconciliation(_read(spark, root, "log_files"), _read(spark, root, "play_logs"))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays whose title and artist match no catalog record, by logged title and artist."""
    return audits.unmatched_plays(_read(spark, root, "play_logs"), _read(spark, root, "song_catalog"))


def catalog_match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of plays that find a catalog record on title, artist and whole seconds."""
    return audits.catalog_match_rate_by_day(_read(spark, root, "play_logs"),
                                            _read(spark, root, "song_catalog"))


def catalog_fanout_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog title and artist pairs held by more than one record."""
    return audits.catalog_fanout_titles(_read(spark, root, "song_catalog"))


def songs_never_played(spark: SparkSession, root: str) -> DataFrame:
    """Catalog songs that no play names exactly by title and artist."""
    return audits.songs_never_played(_read(spark, root, "song_catalog"), _read(spark, root, "play_logs"))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL warehouse fact keys without a row in the dimension they reference."""
    events = materialize(warehouse_staging_events(spark, root))
    staged = materialize(warehouse_staging_songs(spark, root))
    fact = materialize(wh.songplays_rows(events, staged))
    refs = {
        "user_id": (wh.users(events), "user_id"),
        "song_id": (wh.songs(staged), "song_id"),
        "artist_id": (wh.artists(staged), "artist_id"),
        "start_time": (wh.time(events), "start_time"),
    }
    render = {"start_time": F.date_format(F.col("start_time"), "yyyy-MM-dd HH:mm:ss.SSS")}
    return find_orphans(fact, refs, render)


# Reference SQL (DuckDB dialect) for the audits.
_RAW = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, "
        "page, registration, sessionId, song, status, ts, userAgent, userId")
_FILE_DATE = "TRY_CAST(NULLIF(regexp_extract({c}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE)"

REPEATED_LOG_LINES_SQL = f"""
SELECT {_RAW}, COUNT(*) AS copies, COUNT(DISTINCT log_file) AS files
FROM play_logs GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ROWS_REPORT_SQL = f"""
SELECT file_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(coalesce(max(file_date - event_date) FILTER (WHERE event_date < file_date), 0) AS INTEGER)
         AS max_days_late
FROM (SELECT {_FILE_DATE.format(c='log_file')} AS file_date,
             CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM play_logs) d
GROUP BY file_date
"""

FILE_RECONCILIATION_SQL = f"""
SELECT coalesce(m.file_path, r.file_path) AS file_path, m.file_path IS NOT NULL AS listed,
       coalesce(r.row_count, 0) AS row_count, m.landed_at,
       (epoch_us(m.landed_at) - epoch_us(CAST({_FILE_DATE.format(c='m.file_path')} + 1 AS TIMESTAMP)))
         / 3600000000.0 AS delay_hours
FROM log_files m
FULL OUTER JOIN (SELECT log_file AS file_path, COUNT(*) AS row_count FROM play_logs GROUP BY 1) r
  ON m.file_path = r.file_path
"""

UNMATCHED_PLAYS_SQL = """
SELECT song, artist, COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM play_logs p
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist
"""

CATALOG_MATCH_RATE_BY_DAY_SQL = """
SELECT day, COUNT(*) AS plays, COUNT(*) FILTER (WHERE hit) AS matched,
       (COUNT(*) FILTER (WHERE hit)) / COUNT(*) AS match_rate
FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
             EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist
                     AND round(c.duration) = round(p.length)) AS hit
      FROM play_logs p WHERE page = 'NextSong') d
GROUP BY day
"""

CATALOG_FANOUT_TITLES_SQL = """
SELECT title, artist_name, COUNT(*) AS records, COUNT(DISTINCT song_id) AS song_ids,
       COUNT(DISTINCT duration) AS durations
FROM song_catalog GROUP BY title, artist_name HAVING COUNT(*) > 1
"""

SONGS_NEVER_PLAYED_SQL = """
SELECT track_file, song_id, title, artist_name FROM song_catalog c
WHERE NOT EXISTS (SELECT 1 FROM play_logs p
                  WHERE p.page = 'NextSong' AND p.song = c.title AND p.artist = c.artist_name)
"""


def _orphan_sql(col: str, dim_sql: str, text: str) -> str:
    return (f"SELECT '{col}' AS reference, {text} AS key_value, COUNT(*) AS fact_rows "
            f"FROM ({wh_sql.SONGPLAYS_ROWS_SQL}) f WHERE {col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM ({dim_sql}) d WHERE d.{col} = f.{col}) GROUP BY {col}")


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphan_sql("user_id", wh_sql.USERS_SQL, "CAST(user_id AS VARCHAR)"),
    _orphan_sql("song_id", wh_sql.SONGS_SQL, "song_id"),
    _orphan_sql("artist_id", wh_sql.ARTISTS_SQL, "artist_id"),
    _orphan_sql("start_time", wh_sql.TIME_SQL, "strftime(start_time, '%Y-%m-%d %H:%M:%S.%g')"),
])


def title_variant_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per day: plays matching the catalog exactly, and plays matching only as spelling variants."""
    return audits.title_variant_matches(_read(spark, root, "play_logs"), _read(spark, root, "song_catalog"))


TITLE_VARIANT_MATCHES_SQL = """
WITH p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, artist,
                  lower(nfc_normalize(rtrim(song))) AS fs, lower(nfc_normalize(rtrim(artist))) AS fr
           FROM play_logs WHERE page = 'NextSong'),
exact AS (SELECT DISTINCT title, artist_name FROM song_catalog),
loose AS (SELECT DISTINCT lower(nfc_normalize(rtrim(title))) AS ft,
                          lower(nfc_normalize(rtrim(artist_name))) AS fa FROM song_catalog)
SELECT day, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM exact e WHERE e.title = p.song AND e.artist_name = p.artist)) AS exact,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM exact e WHERE e.title = p.song AND e.artist_name = p.artist)
                          AND EXISTS (SELECT 1 FROM loose l WHERE l.ft = p.fs AND l.fa = p.fr)) AS variant
FROM p GROUP BY day
"""


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Catalog artists recorded under more than one name, with each name's record count."""
    return audits.artist_name_variants(_read(spark, root, "song_catalog"))


ARTIST_NAME_VARIANTS_SQL = """
WITH per_name AS (SELECT artist_id, artist_name, COUNT(*) AS records FROM song_catalog GROUP BY ALL),
names AS (SELECT artist_id, COUNT(*) AS names FROM per_name GROUP BY artist_id HAVING COUNT(*) > 1)
SELECT artist_id, artist_name, records, names FROM per_name JOIN names USING (artist_id)
"""
