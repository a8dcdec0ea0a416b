"""Warehouse profile: cleansed staging, de-duplicated star tables and the sample query."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.queries import warehouse as q
from tests.oracle import assert_same


def test_staging_events_match_reference_sql(spark, sf01):
    assert_same(q.warehouse_staging_events(spark, sf01), sf01, q.STAGING_EVENTS_SQL)


def test_staging_songs_match_reference_sql(spark, sf01):
    assert_same(q.warehouse_staging_songs(spark, sf01), sf01, q.STAGING_SONGS_SQL)


def test_star_tables_match_reference_sql(spark, sf01):
    assert_same(q.warehouse_users(spark, sf01), sf01, q.USERS_SQL)
    assert_same(q.warehouse_songs(spark, sf01), sf01, q.SONGS_SQL)
    assert_same(q.warehouse_artists(spark, sf01), sf01, q.ARTISTS_SQL)
    assert_same(q.warehouse_time(spark, sf01), sf01, q.TIME_SQL)


def test_fact_rows_and_ids(spark, sf01):
    fact = q.warehouse_songplays(spark, sf01)
    assert_same(fact.drop("songplay_id"), sf01, q.SONGPLAYS_ROWS_SQL)
    stats = fact.agg(F.count("*").alias("n"), F.countDistinct("songplay_id").alias("d"),
                     F.min("songplay_id").alias("lo")).first()
    assert stats.n == stats.d and stats.lo >= 0


def test_plays_by_weekday_hour_gender(spark, sf01, sf001):
    for root in (sf001, sf01):
        assert_same(q.plays_by_weekday_hour_gender(spark, root), root,
                    q.PLAYS_BY_WEEKDAY_HOUR_GENDER_SQL)
