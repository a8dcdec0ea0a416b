"""Listening analytics over the raw log lines under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import activity
from cadence.session import use_utc
from cadence.sources.tables import read_table


def _logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "play_logs")


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played songs by logged title and artist, with listener counts."""
    return activity.top_songs(_logs(spark, root))


def top_artists_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The five most played artists in each calendar month."""
    return activity.top_artists_by_month(_logs(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active listeners, plays and paid plays."""
    return activity.daily_active_users(_logs(spark, root))


def level_plays_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day and level: plays and listeners."""
    return activity.level_plays_by_day(_logs(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per listening session."""
    return activity.session_summary(_logs(spark, root))


def listener_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that reach a play, an upgrade or a cancellation page."""
    return activity.listener_session_funnel(_logs(spark, root))


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, the most sessions open at one moment: shared accounts and automated players."""
    return activity.concurrent_sessions(_logs(spark, root))


def user_listening_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: plays, songs, sessions, first and last activity, latest level."""
    return activity.user_listening_profile(_logs(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts by first activity and their activity in later weeks."""
    return activity.weekly_retention(_logs(spark, root))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per logged artist: plays, listeners and songs."""
    return activity.artist_reach(_logs(spark, root))


def error_pages_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day: the share of events answered with an error."""
    return activity.error_pages_by_hour(_logs(spark, root))


def cancelled_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who cancelled, when, at which level, and their plays before."""
    return activity.cancelled_users(_logs(spark, root))


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each switch of a listener between free and paid, in event order."""
    return activity.level_changes(_logs(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """A dated history of each listener's level."""
    return activity.user_level_history(_logs(spark, root))


def plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per listener state."""
    return activity.plays_by_state(_logs(spark, root))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day."""
    return activity.approx_daily_listeners(_logs(spark, root))


def approx_artist_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per logged artist."""
    return activity.approx_artist_listeners(_logs(spark, root))


def session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length in seconds."""
    return activity.session_length_quantiles(_logs(spark, root))


# Reference SQL (DuckDB dialect). Events are log lines with repeats collapsed;
# plays are events whose page is exactly 'NextSong'; times are UTC.
EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (log_file) FROM play_logs"
PLAYS_SQL = f"SELECT * FROM ({EVENTS_SQL}) e WHERE page = 'NextSong'"
_LISTENER = "CASE WHEN userId <> '' THEN userId END"

TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank,
       song, artist, plays, listeners
FROM (SELECT song, artist, COUNT(*) AS plays, COUNT(DISTINCT {_LISTENER}) AS listeners
      FROM ({PLAYS_SQL}) p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist) g
ORDER BY plays DESC, song, artist LIMIT 10
"""

TOP_ARTISTS_BY_MONTH_SQL = f"""
SELECT year, month, rank, artist, plays FROM (
  SELECT year, month, artist, plays,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, artist) AS INTEGER) AS rank
  FROM (SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
               CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, artist, COUNT(*) AS plays
        FROM ({PLAYS_SQL}) p WHERE artist IS NOT NULL GROUP BY 1, 2, 3) g) r
WHERE rank <= 5
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       COUNT(DISTINCT {_LISTENER}) AS active_users,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM ({EVENTS_SQL}) e GROUP BY 1
"""

LEVEL_PLAYS_BY_DAY_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, COUNT(*) AS plays,
       COUNT(DISTINCT {_LISTENER}) AS listeners
FROM ({PLAYS_SQL}) p GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId, max(userId) AS user_id, make_timestamp(min(ts) * 1000) AS started_at,
       make_timestamp(max(ts) * 1000) AS ended_at, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds
FROM ({EVENTS_SQL}) e GROUP BY sessionId
"""

LISTENER_SESSION_FUNNEL_SQL = """
SELECT stage, COUNT(DISTINCT sessionId) FILTER (WHERE list_contains(pages, page)) AS sessions,
       COUNT(DISTINCT sessionId) FILTER (WHERE list_contains(pages, page))
         / NULLIF(COUNT(DISTINCT sessionId), 0)::DOUBLE AS share
FROM play_logs, (VALUES ('play', ['NextSong']), ('upgrade', ['Upgrade', 'SubmitUpgrade']),
                        ('cancellation', ['Cancel', 'CancelConfirm'])) s(stage, pages)
GROUP BY stage
"""

CONCURRENT_SESSIONS_SQL = """
WITH sessions AS (
  SELECT CAST(userId AS INTEGER) AS user_id, sessionId, min(ts) AS opened, max(ts) AS closed
  FROM play_logs WHERE userId <> '' AND sessionId IS NOT NULL GROUP BY ALL),
moments AS (
  SELECT a.user_id, a.sessionId, a.opened, COUNT(*) AS open
  FROM sessions a JOIN sessions b ON a.user_id = b.user_id AND a.opened BETWEEN b.opened AND b.closed
  GROUP BY ALL)
SELECT user_id, COUNT(*) AS sessions, max(open) AS peak_sessions,
       make_timestamp(-max((open, -opened))[2] * 1000) AS peak_at
FROM moments GROUP BY user_id
"""

USER_LISTENING_PROFILE_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                      THEN (song, artist) END) AS songs,
       COUNT(DISTINCT sessionId) AS sessions,
       make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen,
       arg_max(level, (ts, sessionId, itemInSession)) AS last_level
FROM ({EVENTS_SQL}) e WHERE userId <> '' GROUP BY userId
"""

WEEKLY_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM ({EVENTS_SQL}) e WHERE userId <> ''),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS weeks_after,
       s.cohort_size, COUNT(*) AS active_users
FROM active a JOIN cohorts c USING (userId) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2, 3
"""

ARTIST_REACH_SQL = f"""
SELECT artist, COUNT(*) AS plays, COUNT(DISTINCT {_LISTENER}) AS listeners,
       COUNT(DISTINCT song) AS songs
FROM ({PLAYS_SQL}) p WHERE artist IS NOT NULL GROUP BY artist
"""

ERROR_PAGES_BY_HOUR_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE status = 404) AS errors,
       (COUNT(*) FILTER (WHERE status = 404)) / COUNT(*) AS error_rate
FROM ({EVENTS_SQL}) e GROUP BY 1
"""

CANCELLED_USERS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
c AS (SELECT userId, ts, level,
             row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId DESC, itemInSession DESC) AS rn
      FROM e WHERE auth = 'Cancelled' AND userId <> '')
SELECT CAST(c.userId AS INTEGER) AS user_id, make_timestamp(c.ts * 1000) AS cancelled_at, c.level,
       (SELECT COUNT(*) FROM e p WHERE p.page = 'NextSong' AND p.userId = c.userId AND p.ts < c.ts)
         AS plays_before
FROM c WHERE rn = 1
"""

_ORDERED_SQL = f"""
SELECT userId, ts, level,
       lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev,
       row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn
FROM ({EVENTS_SQL}) e WHERE userId <> ''
"""

LEVEL_CHANGES_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, make_timestamp(ts * 1000) AS changed_at,
       prev AS from_level, level AS to_level
FROM ({_ORDERED_SQL}) o WHERE rn > 1 AND prev IS DISTINCT FROM level
"""

USER_LEVEL_HISTORY_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL AS is_current
FROM ({_ORDERED_SQL}) o WHERE rn = 1 OR prev IS DISTINCT FROM level
"""

PLAYS_BY_STATE_SQL = f"""
SELECT state, COUNT(*) AS plays, COUNT(DISTINCT {_LISTENER}) AS listeners
FROM (SELECT unnest(string_split(CASE WHEN position(', ' IN location) > 0
                                      THEN regexp_extract(location, '^.*, (.*)$', 1)
                                      ELSE location END, '-')) AS state, userId
      FROM ({PLAYS_SQL}) p WHERE location IS NOT NULL) s
GROUP BY state
"""

EXACT_DAILY_LISTENERS_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, COUNT(DISTINCT {_LISTENER}) AS listeners
FROM play_logs GROUP BY 1
"""

EXACT_ARTIST_LISTENERS_SQL = f"""
SELECT artist, COUNT(DISTINCT {_LISTENER}) AS listeners
FROM play_logs WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist
"""

SESSION_LENGTHS_SQL = """
SELECT sessionId, (max(ts) - min(ts)) / 1000.0 AS seconds FROM play_logs GROUP BY sessionId
"""
