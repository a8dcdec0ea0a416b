"""The three profiles give their own, different answers on the hand-written edge fixture."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.plans import gated, lake, warehouse
from tests.fixture import JSON_PATHS, logs_frame, songs_frame


def test_warehouse_profile(spark):
    logs, songs = logs_frame(spark), songs_frame(spark)
    events = warehouse.staging_events(logs, JSON_PATHS)
    staged = warehouse.staging_songs(songs)
    fact = warehouse.songplays(events, staged)
    assert fact.count() == 4
    assert fact.select("songplay_id").distinct().count() == 4
    assert warehouse.users(events).count() == 4
    assert warehouse.songs(staged).count() == 3
    assert warehouse.artists(staged).count() == 4
    assert warehouse.time(events).count() == 6
    report = warehouse.plays_by_weekday_hour_gender(
        warehouse.songplays_rows(events, staged), warehouse.users(events), warehouse.time(events))
    assert [tuple(r) for r in report.collect()] == [(0, 2, "F", 4), (1, 0, "M", 1), (1, 3, "F", 1)]


def test_warehouse_staging_cleanses(spark):
    events = warehouse.staging_events(logs_frame(spark), JSON_PATHS)
    staged = warehouse.staging_songs(songs_frame(spark))
    logged_out = events.where(F.col("sessionid") == 8).first()
    assert logged_out.userid is None
    s2 = staged.where(F.col("song_id") == "S2").first()
    assert s2.artist_location is None and int(s2.artist_latitude) == 60 and int(s2.duration) == 310


def test_lake_profile(spark):
    logs, songs = logs_frame(spark), songs_frame(spark)
    fact = lake.songplays(logs, songs)
    assert fact.count() == 6 and fact.select("songplay_id").distinct().count() == 6
    assert lake.users(logs).count() == 3
    assert lake.songs(songs).count() == 5
    assert lake.artists(songs).count() == 4
    assert lake.time(logs).count() == 4
    hours = lake.plays_by_hour_gender(fact, lake.users(logs), lake.time(logs)).collect()
    assert len(hours) == 2 and sum(r["count"] for r in hours) == 10
    device = {r.is_mobile: r["count"] for r in lake.plays_by_device(fact).collect()}
    assert device == {True: 4, None: 2}


def test_gated_profile(spark):
    logs, songs = logs_frame(spark), songs_frame(spark)
    events = gated.staging_events(logs, JSON_PATHS)
    staged = gated.staging_songs(songs)
    fact = gated.songplays(events, staged)
    assert fact.count() == 5
    assert fact.where(F.col("songid").isNull()).count() == 1
    assert fact.select("playid").distinct().count() == 3
    keys = [r.playid for r in fact.where(F.col("sessionid") == 583).collect()]
    assert keys == ["77d31340d5470e86d34f32f422716bfd"] * 2
    # A NULL song id reaches the songs dimension, which its NOT NULL rule refuses.
    assert gated.songs(staged).where(F.col("songid").isNull()).count() == 1
    assert gated.time(fact).count() == 5
