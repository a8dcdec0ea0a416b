"""Loads that run straight off the raw tables under ``root``, into a fresh table folder.

The folder is created under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so it is visible to every executor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.quality import DataQualityError
from cadence.operators.sinks import TableStore
from cadence.plans import gated, jobs
from cadence.queries import gated as gated_sql
from cadence.session import fresh_dir, use_utc
from cadence.sources.tables import column_mapping, read_table

# Default landing window: December 2018, UTC.
WINDOW_START = dt.datetime(2018, 12, 1)
WINDOW_END = dt.datetime(2019, 1, 1)


def dimension_load_checked(spark: SparkSession, root: str, dimension: str = "users",
                           append: bool = True) -> DataFrame:
    """Load one gated dimension (users by default) into an empty table and require rows.

    Returns the stored dimension. When the job refuses its rows (a NULL in the
    key, or no rows at all) it raises inside and the stored table, left as it
    was (empty), is returned.
    """
    use_utc(spark)
    events = gated.staging_events(read_table(spark, root, "play_logs"), column_mapping(spark, root))
    songs = gated.staging_songs(read_table(spark, root, "song_catalog"))
    rows = {
        "users": lambda: gated.users(events),
        "songs": lambda: gated.songs(songs),
        "artists": lambda: gated.artists(songs),
        "time": lambda: gated.time(gated.songplays(events, songs)),
    }[dimension]()
    store = TableStore(spark, fresh_dir(spark, "dimension"))
    try:
        return jobs.load_dimension(store, dimension, rows, append=append, guard_nulls=False)
    except DataQualityError:
        return store.read(dimension, jobs.GATED_SCHEMAS[dimension])


def landed_files_load(spark: SparkSession, root: str, start: dt.datetime = WINDOW_START,
                      end: dt.datetime = WINDOW_END) -> DataFrame:
    """Gated fact rows of the log files that landed in [start, end), by the landing manifest."""
    use_utc(spark)
    songs = gated.staging_songs(read_table(spark, root, "song_catalog"))
    store = TableStore(spark, fresh_dir(spark, "landed"))
    return jobs.landed_files_load(spark, read_table(spark, root, "log_files"),
                                  read_table(spark, root, "play_logs"), songs,
                                  column_mapping(spark, root), start, end, store)


def users_latest_level_merge(spark: SparkSession, root: str) -> DataFrame:
    """The one-row-per-listener users table after merging the log files folder by folder.

    Log files lie in one folder a month, and each folder is one batch. Merging does
    not depend on the order of the batches.
    """
    use_utc(spark)
    store = TableStore(spark, fresh_dir(spark, "users-merge"))
    logs = read_table(spark, root, "play_logs")
    folders = logs.select(F.regexp_extract("log_file", "^.*/", 0).alias("folder")).distinct().collect()
    users = jobs.merge_latest_users(store, logs.limit(0))
    for folder in sorted(row.folder for row in folders if row.folder is not None):
        users = jobs.merge_latest_users(store, logs.where(F.col("log_file").startswith(folder)))
    if any(row.folder is None for row in folders):
        users = jobs.merge_latest_users(store, logs.where("log_file IS NULL"))
    return users


# Reference SQL (DuckDB dialect) for the loads that run off the raw tables.
DIMENSION_LOAD_CHECKED_SQL = gated_sql.USERS_SQL

LANDED_FILES_LOAD_SQL = f"""
WITH chosen AS (SELECT DISTINCT file_path FROM log_files
                WHERE landed_at >= TIMESTAMPTZ '2018-12-01 00:00:00+00'
                  AND landed_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'),
events AS (SELECT * FROM ({gated_sql.STAGING_EVENTS_SQL.replace("SELECT artist,", "SELECT log_file, artist,", 1)}) x
           WHERE log_file IN (SELECT file_path FROM chosen))
SELECT md5(CAST(e.sessionid AS VARCHAR) || strftime(e.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       e.start_time, e.userid, e.level, s.song_id AS songid, s.artist_id AS artistid, e.sessionid,
       e.location, e.useragent AS user_agent, e.log_file
FROM (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time FROM events
      WHERE page = 'NextSong') e
LEFT JOIN ({gated_sql.STAGING_SONGS_SQL}) s
  ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
"""

USERS_LATEST_LEVEL_MERGE_SQL = """
SELECT user_id, p.first_name, p.last_name, p.gender, p.level, updated_at FROM (
  SELECT CAST(userId AS INTEGER) AS user_id,
         arg_max({'first_name': firstName, 'last_name': lastName, 'gender': gender, 'level': level},
                 (ts, sessionId, itemInSession)) AS p,
         make_timestamp(max(ts) * 1000) AS updated_at
  FROM play_logs WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId) u
"""
