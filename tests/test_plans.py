"""Physical plans: no Python per row, no pair-producing joins, filters and columns reach the scan."""

from __future__ import annotations

import re

import pytest

from cadence.operators.dedupe import collapse_repeats
from cadence.plans.warehouse import new_songplays
from cadence.queries import activity, audits, gated, lake, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [
    warehouse.plays_by_weekday_hour_gender, warehouse.warehouse_songplays, audits.orphan_keys,
    lake.lake_songplays, lake.plays_by_hour_gender, lake.mobile_users,
    gated.gated_songplays, gated.not_null_guard, gated.duplicate_keys,
    activity.top_songs, activity.top_artists_by_month, activity.user_listening_profile,
    activity.weekly_retention, activity.cancelled_users, activity.level_changes,
    activity.user_level_history, activity.plays_by_state, activity.session_length_quantiles,
    audits.repeated_log_lines, audits.file_reconciliation, audits.unmatched_plays,
    audits.catalog_match_rate_by_day, audits.songs_never_played,
]


@pytest.mark.parametrize("query", ALL, ids=[q.__name__ for q in ALL])
def test_no_python_and_no_pair_joins(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_play_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(activity.top_songs(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(page,NextSong\)", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(lake.lake_users(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"firstName", "gender", "lastName", "level", "page", "userId"}


def test_per_listener_windows_are_split_by_time_bucket(spark, sf001):
    plan = plan_of(activity.level_changes(spark, sf001))
    partitions = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    # The window over events is partitioned by listener and hour; the only window
    # partitioned by listener alone runs over one summary row per (listener, hour).
    assert any("userId" in p and "_bucket" in p for p in partitions)


def test_repeats_are_collapsed_without_moving_whole_rows(spark):
    rows = spark.createDataFrame([("a", 1, None, "x", 0.0), ("b", 1, None, "x", -0.0), ("a", 1, "x", None, 0.0)],
                                 "log_file string, ts int, song string, userAgent string, length double")
    events = collapse_repeats(rows, ["ts"])
    assert [r.ts for r in events.collect()] == [1, 1]
    aggregate = next(line for line in events._jdf.queryExecution().optimizedPlan().toString().splitlines()
                     if "Aggregate" in line)
    assert "userAgent" not in aggregate


def test_songs_and_sessions_of_listeners_are_counted_without_copies_of_each_event(spark, sf001):
    assert "Expand" not in plan_of(activity.user_listening_profile(spark, sf001))


def test_plays_are_counted_where_their_repeats_are_collapsed(spark, sf001):
    # One shuffle deals the plays and one the sums of each song.
    assert plan_of(activity.top_songs(spark, sf001)).count("Exchange hashpartitioning") == 2


def test_repeats_are_recognised_by_numbers(spark, sf001):
    plan = plan_of(activity.daily_active_users(spark, sf001))
    assert "xxhash64" in plan and "to_json" not in plan.lower() and "sha2" not in plan


def test_repeated_lines_are_shuffled_once(spark, sf001):
    assert plan_of(audits.repeated_log_lines(spark, sf001)).count("Exchange ") == 1


def test_stored_fact_is_computed_once(spark, sf001):
    events, songs = warehouse.warehouse_staging_events(spark, sf001), warehouse.warehouse_staging_songs(spark, sf001)
    fact = new_songplays(events, songs, id_offset=7)
    assert len(re.findall(r"Join \[", plan_of(fact))) == 1
    ids = [r.songplay_id for r in fact.select("songplay_id").collect()]
    assert ids and min(ids) >= 7 and len(set(ids)) == len(ids)
