"""Configured checks, NULL guards, key reports and the approximate queries' error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.operators import quality
from cadence.operators.quality import Check, DataQualityError
from cadence.queries import activity, gated
from tests.oracle import duck


@pytest.fixture()
def numbers(spark):
    spark.createDataFrame([(1,), (2,), (3,), (None,)], "n int").createOrReplaceTempView("numbers")
    return "numbers"


@pytest.mark.parametrize("comparison,value,status", [
    ("gt", 2, "passed"), ("gt", 3, "failed"),
    ("gte", 3, "passed"), ("gte", 4, "failed"),
    ("lt", 4, "passed"), ("lt", 3, "failed"),
    ("lte", 3, "passed"), ("lte", 2, "failed"),
    ("eq", 3, "passed"), ("eq", 2, "failed"),
])
def test_each_comparator_at_its_boundary(spark, numbers, comparison, value, status):
    report = quality.run_checks(spark, [Check(1, "SELECT COUNT(n) FROM numbers", comparison, value)])
    row = report.first()
    assert (row.measure, row.status, row.passed) == (3, status, status == "passed")


def test_no_rows_null_unsupported_and_order(spark, numbers):
    checks = [
        Check(3, "SELECT n FROM numbers WHERE n > 10", "eq", 0),
        Check(1, "SELECT max(n) FROM numbers WHERE n > 10", "eq", 0),
        Check(2, "SELECT definitely not sql", "ne", 0),
    ]
    report = quality.run_checks(spark, checks)
    rows = [tuple(r) for r in report.collect()]
    assert rows == [(1, None, "null", False), (2, None, "unsupported", False), (3, None, "no rows", False)]
    with pytest.raises(DataQualityError, match="check 1: null"):
        quality.enforce(report)


def test_empty_check_list_passes(spark):
    report = quality.run_checks(spark, [])
    assert report.count() == 0
    quality.enforce(report)


def test_quality_report_on_given_checks(spark, sf01):
    report = {r.check_id: (r.measure, r.status) for r in gated.quality_report(spark, sf01).collect()}
    assert report[15] == (None, "unsupported")
    assert report[13] == (None, "null")
    assert report[14] == (None, "no rows")
    assert report[1][1] == "passed" and report[1][0] > 0
    con = duck(sf01)
    fact_rows = con.execute(f"SELECT COUNT(*) FROM ({gated.SONGPLAYS_SQL}) f").fetchone()[0]
    assert report[1][0] == fact_rows


def test_not_null_counts_every_declared_column(spark, sf001):
    counts = gated.not_null_guard(spark, sf001)
    assert counts.count() == 7
    rejected = quality.rejected_tables(counts)
    assert rejected <= {"songplays", "users", "songs", "artists", "time"}


def test_staged_width_violations_name_columns(spark, sf01):
    found = {(r.table_name, r.column_name) for r in gated.staged_width_violations(spark, sf01).collect()}
    con = duck(sf01)
    agents = con.execute("SELECT COUNT(*) FROM play_logs WHERE strlen(userAgent) > 256").fetchone()[0]
    titles = con.execute("SELECT COUNT(*) FROM song_catalog WHERE strlen(title) > 256").fetchone()[0]
    assert (("staging_events", "useragent") in found) == (agents > 0)
    assert (("staging_songs", "title") in found) == (titles > 0)


def _exact(sf, sql):
    return dict(duck(sf).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_listeners_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    daily = _exact(root, activity.EXACT_DAILY_LISTENERS_SQL)
    for r in activity.approx_daily_listeners(spark, root).collect():
        exact = daily[r.day]
        assert abs(r.listeners - exact) <= 0.05 * exact
    artists = _exact(root, activity.EXACT_ARTIST_LISTENERS_SQL)
    got = {r.artist: r.listeners for r in activity.approx_artist_listeners(spark, root).collect()}
    assert set(got) == set(artists)
    for artist, exact in artists.items():
        assert abs(got[artist] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_session_length_quantiles_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    lengths = sorted(v for _, v in duck(root).execute(activity.SESSION_LENGTHS_SQL).fetchall())
    n = len(lengths)
    got = activity.session_length_quantiles(spark, root).collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        below = sum(1 for v in lengths if v < r.seconds)
        at_most = sum(1 for v in lengths if v <= r.seconds)
        target = r.quantile * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_duplicate_keys_are_counted_not_listed_when_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    out = quality.duplicate_keys({"t": df}, {"t": "k"}).collect()
    assert [(r.table_name, r.key_value, r.occurrences) for r in out] == [("t", "1", 2)]
    assert df.where(F.col("k").isNull()).count() == 2
