"""Column expressions: cleansing, calendar parts, keys and text tests, on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cadence.functions import (
    blank_to_null,
    calendar_parts,
    iso_utc_text,
    location_states,
    mentions,
    millis_to_wallclock,
    millis_to_whole_seconds,
    round_half_away,
    session_second_key,
    truncate_utf8,
    utc_date,
)


def test_blank_to_null_keeps_other_values_untrimmed(spark):
    rows = [("",), ("   ",), ("\t \n",), (" a ",), ("b",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(blank_to_null(F.col("s"))).collect()]
    assert got == [None, None, None, " a ", "b", None]


def test_truncate_utf8_keeps_whole_characters(spark):
    rows = [("aé€",), ("abc",), ("€€",), ("日本語",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(truncate_utf8(F.col("s"), 5)).collect()]
    # 'aé€' is 1 + 2 + 3 bytes: cutting at 5 bytes would split the euro sign.
    assert got == ["aé", "abc", "€", "日", None]
    assert df.select(truncate_utf8(F.col("s"), 3)).first()[0] == "aé"


def test_truncate_utf8_never_exceeds_width(spark):
    text = "x" * 250 + "ßøπ漢字😀" * 4
    df = spark.createDataFrame([(text[:n],) for n in range(240, len(text) + 1)], "s string")
    out = df.select(F.col("s"), truncate_utf8(F.col("s"), 256).alias("t")).collect()
    for r in out:
        assert len(r.t.encode()) <= 256
        assert r.s.startswith(r.t)
        if len(r.s.encode()) <= 256:
            assert r.t == r.s
        else:
            nxt = r.s[len(r.t)]
            assert len((r.t + nxt).encode()) > 256


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49999,), (153.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"))).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(0), Decimal(154), None]


def test_calendar_parts_iso_week_and_weekday(spark):
    # 2018-12-31 is a Monday in ISO week 1 of 2019, calendar year 2018.
    # 2018-11-11 is a Sunday.
    df = spark.createDataFrame([(1546214400000,), (1541903636796,)], "ms bigint")
    ts = millis_to_wallclock(F.col("ms"))
    sunday0 = df.select(*[c.alias(n) for n, c in calendar_parts(ts, 0).items()]).collect()
    sunday1 = df.select(calendar_parts(ts, 1)["weekday"]).collect()
    assert sunday0[0].week == 1 and sunday0[0].year == 2018 and sunday0[0].weekday == 1
    assert sunday0[1].weekday == 0 and sunday1[1][0] == 1
    assert sunday0[1].hour == 2 and sunday0[1].day == 11 and sunday0[1].month == 11


def test_whole_seconds_and_dates(spark):
    df = spark.createDataFrame([(1541903636796,), (1546214399999,)], "ms bigint")
    got = df.select(millis_to_whole_seconds(F.col("ms")), utc_date(F.col("ms"))).collect()
    assert got[0][0] == dt.datetime(2018, 11, 11, 2, 33, 56)
    assert got[1][0] == dt.datetime(2018, 12, 30, 23, 59, 59)
    assert got[1][1] == dt.date(2018, 12, 30)


def test_session_second_key(spark):
    df = spark.createDataFrame([(583, 1541903636796), (None, 1541903636796)], "s int, ms bigint")
    got = df.select(session_second_key(F.col("s"), millis_to_whole_seconds(F.col("ms")))).collect()
    assert got[0][0] == "77d31340d5470e86d34f32f422716bfd"
    assert got[1][0] is None


def test_iso_utc_text(spark):
    df = spark.createDataFrame([(1541903636796,), (1541903636000,), (None,)], "ms bigint")
    got = [r[0] for r in df.select(iso_utc_text(F.col("ms"))).collect()]
    assert got == ["2018-11-11T02:33:56.796000", "2018-11-11T02:33:56", None]


def test_mentions_is_three_valued_and_script_exact(spark):
    # The third agent spells the word with a Cyrillic letter that only looks Latin.
    rows = [("X MOBILE",), ("desktop",), ("Mobіle",), (None,)]
    df = spark.createDataFrame(rows, "ua string")
    got = [r[0] for r in df.select(mentions(F.col("ua"), "mobile")).collect()]
    assert got == [True, False, False, None]


def test_location_states(spark):
    rows = [("New York-Newark, NY-NJ-PA",), ("Dornton, UT",), ("A, B, CA",), (None,)]
    df = spark.createDataFrame(rows, "loc string")
    got = [r[0] for r in df.select(location_states(F.col("loc"))).collect()]
    assert got == [["NY", "NJ", "PA"], ["UT"], ["CA"], None]
