"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from cadence.queries import activity, audits, gated, lake, loads, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (lake.lake_songs, lake.LAKE_SONGS_SQL),
    (lake.lake_artists, lake.LAKE_ARTISTS_SQL),
    (lake.lake_users, lake.LAKE_USERS_SQL),
    (lake.lake_time, lake.LAKE_TIME_SQL),
    (lake.plays_by_hour_gender, lake.PLAYS_BY_HOUR_GENDER_SQL),
    (lake.plays_by_device, lake.PLAYS_BY_DEVICE_SQL),
    (lake.mobile_users, lake.MOBILE_USERS_SQL),
    (lake.iso_time_text, lake.ISO_TIME_TEXT_SQL),
    (gated.gated_staging_events, gated.STAGING_EVENTS_SQL),
    (gated.gated_staging_songs, gated.STAGING_SONGS_SQL),
    (gated.gated_songplays, gated.SONGPLAYS_SQL),
    (gated.gated_users, gated.USERS_SQL),
    (gated.gated_songs, gated.SONGS_SQL),
    (gated.gated_artists, gated.ARTISTS_SQL),
    (gated.gated_time, gated.TIME_SQL),
    (gated.fact_checks, gated.FACT_CHECKS_SQL),
    (gated.not_null_guard, gated.NOT_NULL_GUARD_SQL),
    (gated.duplicate_keys, gated.DUPLICATE_KEYS_SQL),
    (activity.top_songs, activity.TOP_SONGS_SQL),
    (activity.top_artists_by_month, activity.TOP_ARTISTS_BY_MONTH_SQL),
    (activity.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (activity.level_plays_by_day, activity.LEVEL_PLAYS_BY_DAY_SQL),
    (activity.session_summary, activity.SESSION_SUMMARY_SQL),
    (activity.listener_session_funnel, activity.LISTENER_SESSION_FUNNEL_SQL),
    (activity.concurrent_sessions, activity.CONCURRENT_SESSIONS_SQL),
    (activity.user_listening_profile, activity.USER_LISTENING_PROFILE_SQL),
    (activity.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    (activity.artist_reach, activity.ARTIST_REACH_SQL),
    (activity.error_pages_by_hour, activity.ERROR_PAGES_BY_HOUR_SQL),
    (activity.cancelled_users, activity.CANCELLED_USERS_SQL),
    (activity.level_changes, activity.LEVEL_CHANGES_SQL),
    (activity.user_level_history, activity.USER_LEVEL_HISTORY_SQL),
    (activity.plays_by_state, activity.PLAYS_BY_STATE_SQL),
    (audits.repeated_log_lines, audits.REPEATED_LOG_LINES_SQL),
    (audits.late_rows_report, audits.LATE_ROWS_REPORT_SQL),
    (audits.file_reconciliation, audits.FILE_RECONCILIATION_SQL),
    (audits.unmatched_plays, audits.UNMATCHED_PLAYS_SQL),
    (audits.catalog_match_rate_by_day, audits.CATALOG_MATCH_RATE_BY_DAY_SQL),
    (audits.catalog_fanout_titles, audits.CATALOG_FANOUT_TITLES_SQL),
    (audits.songs_never_played, audits.SONGS_NEVER_PLAYED_SQL),
    (audits.orphan_keys, audits.ORPHAN_KEYS_SQL),
    (audits.title_variant_matches, audits.TITLE_VARIANT_MATCHES_SQL),
    (audits.artist_name_variants, audits.ARTIST_NAME_VARIANTS_SQL),
    (warehouse.plays_by_weekday_hour_gender, warehouse.PLAYS_BY_WEEKDAY_HOUR_GENDER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


LOAD_CASES = [
    (loads.dimension_load_checked, loads.DIMENSION_LOAD_CHECKED_SQL),
    (loads.landed_files_load, loads.LANDED_FILES_LOAD_SQL),
    (loads.users_latest_level_merge, loads.USERS_LATEST_LEVEL_MERGE_SQL),
    (gated.staged_width_violations, gated.STAGED_WIDTH_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", LOAD_CASES, ids=[q.__name__ for q, _ in LOAD_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_loads_match_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_open_id_facts_match_without_ids(spark, request, folder):
    root = request.getfixturevalue(folder)
    lake_fact = lake.lake_songplays(spark, root)
    assert_same(lake_fact.drop("songplay_id"), root, lake.LAKE_SONGPLAYS_ROWS_SQL)
    assert lake_fact.select("songplay_id").distinct().count() == lake_fact.count()
    wh_fact = warehouse.warehouse_songplays(spark, root)
    assert_same(wh_fact.drop("songplay_id"), root, warehouse.SONGPLAYS_ROWS_SQL)
    assert wh_fact.where("songplay_id < 0").count() == 0
    assert wh_fact.select("songplay_id").distinct().count() == wh_fact.count()
