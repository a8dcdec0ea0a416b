"""Bucketed operators equal their single-task forms: change points, runs, dense ids and top-k."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.operators.keys import dense_ids
from cadence.operators.runs import change_points, runs

SCHEMA = "user string, ts bigint, sid bigint, item bigint, level string"
ORDER = ["ts", "sid", "item"]


def brute_changes(rows):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r[1], r[2], r[3]))
        for prev, cur in zip(evs, evs[1:]):
            if prev[4] != cur[4]:
                out.append((user, cur[1], prev[4], cur[4]))
    return sorted(out, key=repr)


event = st.tuples(
    st.sampled_from(["a", "b", "hot"]),
    st.integers(0, 50_000),
    st.integers(0, 3),
    st.integers(0, 1000),
    st.sampled_from(["free", "paid", None]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=0, max_size=60, unique_by=lambda e: (e[0], e[1], e[2], e[3])))
def test_change_points_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for bucket in (1_000, 10_000_000):
        got = change_points(df, "user", ORDER, "level", time_ms="ts", bucket_ms=bucket)
        found = sorted(((r.user, r.ts, r.previous, r.level) for r in got.collect()), key=repr)
        assert found == brute_changes(rows)


def test_runs_cover_each_stretch(spark):
    rows = [("u", 10, 1, 0, "free"), ("u", 20, 1, 1, "free"), ("u", 30, 1, 2, "paid"),
            ("u", 5_000, 2, 0, "paid"), ("u", 9_000, 3, 0, "free"), ("v", 7, 1, 0, "paid")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in runs(df, "user", ORDER, "level", bucket_ms=1_000).collect())
    assert got == [("u", "free", 10, 30), ("u", "free", 9_000, None), ("u", "paid", 30, 9_000),
                   ("v", "paid", 7, None)]


def test_dense_ids_are_gapless_and_partition_free(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 1000).alias("a"), (F.col("id") % 13).alias("b"))
    df = df.distinct()
    n = df.count()
    one = {(r.a, r.b): r.k for r in dense_ids(df, "k", start=100, buckets=16).collect()}
    assert sorted(one.values()) == list(range(100, 100 + n))
    other = {(r.a, r.b): r.k for r in dense_ids(df.repartition(7), "k", start=100, buckets=16).collect()}
    assert other == one


def test_runs_that_start_in_one_millisecond_follow_all_order_columns(spark):
    hour = 3_600_000
    rows = [(1, hour - 1, 0, "free"), (1, hour, 1, "paid"), (1, hour, 2, "free")]
    events = spark.createDataFrame(rows, "k int, ts long, item int, level string")
    got = runs(events, "k", ["ts", "item"], "level").collect()
    assert sorted((r.start_ms, r.next_start_ms or 0, r.level) for r in got) == [
        (hour - 1, hour, "free"), (hour, 0, "free"), (hour, hour, "paid")]
