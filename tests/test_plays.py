"""Matching, order and cancellations on hand-written and random plays, all made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cadence.plans.churn import DAY_MS, cancellation_risk
from cadence.plans.transitions import next_songs
from cadence.sources.tables import LOG_SCHEMA, SONG_SCHEMA

LOGS, SONGS = "log_file string, " + LOG_SCHEMA, "track_file string, " + SONG_SCHEMA
T = int(dt.datetime(2018, 12, 31, tzinfo=dt.timezone.utc).timestamp() * 1000)


def frame(spark, rows, schema):
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def test_next_songs_with_an_endless_session_and_ties(spark):
    dice = random.Random(2)
    rows = [{"page": dice.choice(["NextSong"] * 5 + ["Home"]), "sessionId": int(dice.random() < 0.2), "ts": dice.randrange(40) * 1_200_000,
             "itemInSession": dice.choice([None, 1, 2]), "song": dice.choice([None, "a", "b", "B", "é"]),
             "artist": dice.choice([None, "x", "y"]), "log_file": "f"} for _ in range(900)]
    events = {tuple(sorted(r.items())) for r in rows if r["page"] == "NextSong"}
    steps = Counter()
    for session in (0, 1):
        def known(value):
            return value is not None, value or ""
        ordered = sorted((r for r in map(dict, events) if r["sessionId"] == session), key=lambda r: (
            r["ts"], r["itemInSession"] or 0, known(r["song"]), known(r["artist"])))
        pairs = [(r["song"], r["artist"]) for r in ordered]
        steps.update((a, b) for a, b in zip(pairs, pairs[1:]) if a != b and None not in a + b)
    expected = set()
    for song in {a for a, _ in steps}:
        ranked = sorted((-n, b) for (a, b), n in steps.items() if a == song)
        expected |= {(*song, i, *b, -n, -n / -sum(m for m, _ in ranked)) for i, (n, b) in enumerate(ranked[:5], 1)}
    got = next_songs(frame(spark, rows, LOGS)).collect()
    assert {(*r[:6], round(r.share, 9)) for r in got} == {(*r[:6], round(r[6], 9)) for r in expected}


def listening(dice, cancel=True):
    """Listeners whose chance to cancel grows with their number of sessions."""
    rows = []
    for user in range(400):
        eager = dice.random()
        for day in range(-60, 28):
            if dice.random() < eager:
                quits = cancel and dice.random() < 0.02
                rows.append({"userId": str(user), "sessionId": user * 1000 + day, "ts": T + day * DAY_MS + 5, "page": "NextSong",
                             "status": 200, "level": "free", "auth": "Cancelled" if quits else "Logged In", "log_file": "f"})
                if quits:
                    break
    return rows


def test_later_rows_change_no_score(spark):
    rows = listening(random.Random(3))
    everything = {r.user_id: r.score for r in cancellation_risk(frame(spark, rows, LOGS)).collect()}
    before = {r.user_id: r.score for r in cancellation_risk(frame(spark, [r for r in rows if r["ts"] < T], LOGS)).collect()}
    assert everything.keys() == before.keys() and all(abs(everything[u] - before[u]) < 1e-9 for u in before)
    gone = {int(r["userId"]) for r in rows if r["ts"] < T and r["auth"] == "Cancelled"}
    assert before.keys() == {int(r["userId"]) for r in rows if r["ts"] < T} - gone
    sessions = Counter(int(r["userId"]) for r in rows if r["ts"] < T)
    leaving = {int(r["userId"]) for r in rows if r["ts"] >= T and r["auth"] == "Cancelled"} & before.keys()

    def pairs_in_order(score):
        pairs = [(score[a] > score[b]) + (score[a] == score[b]) / 2 for a in leaving for b in before.keys() - leaving]
        return sum(pairs) / len(pairs)

    assert pairs_in_order(before) >= pairs_in_order(sessions) - 0.05


def test_scores_without_any_cancellation(spark):
    got = cancellation_risk(frame(spark, listening(random.Random(4), cancel=False), LOGS)).collect()
    assert len(got) > 300 and all(0 <= r.score <= 1 for r in got)
