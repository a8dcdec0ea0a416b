"""Sets of tables are released together or not at all, whatever breaks on the way."""

from __future__ import annotations

import os

import pytest

from cadence.operators import quality
from cadence.operators.releases import Releases
from cadence.operators.sinks import TableStore
from cadence.plans import gated
from cadence.plans.release import ReleaseRefused, release_star
from tests.fixture import JSON_PATHS, logs_frame, songs_frame

TABLES = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")
HAS_ROWS = quality.Check(1, "SELECT count(*) FROM users", "gt", 0, "users")
NEVER = quality.Check(2, "SELECT count(*) FROM songs", "lt", 0, "songs")


def inputs(spark, plays=None):
    """The made-up fixture without its song that has no id, and with the first few log lines only."""
    logs = logs_frame(spark).orderBy("ts")
    songs = gated.staging_songs(songs_frame(spark)).where("song_id is not null")
    return gated.staging_events(logs.limit(plays) if plays else logs, JSON_PATHS), songs


def read(releases):
    """Row counts that a reader finds, over all tables of the current set."""
    store = releases.current()
    return store and {name: store.spark.read.parquet(store.path(name)).count() for name in TABLES}


def test_first_release_and_rerun(spark, workdir):
    releases = Releases(spark, workdir)
    assert read(releases) is None
    report = {r.table_name: tuple(r)[1:] for r in release_star(*inputs(spark), [HAS_ROWS], releases).collect()}
    assert report["users"] == (3, 0, 1, 0, True) and report["songplays"] == (5, 0, 0, 0, True) and len(report) == 7
    first = read(releases)
    release_star(*inputs(spark), [HAS_ROWS], releases)
    assert read(releases) == first and len(releases.replaced()) == 1


def test_refused_after_the_report(spark, workdir):
    releases = Releases(spark, workdir)
    release_star(*inputs(spark, 2), [HAS_ROWS], releases)
    old, files = read(releases), sorted(os.listdir(workdir))
    with pytest.raises(ReleaseRefused) as refused:
        release_star(*inputs(spark), [HAS_ROWS, NEVER], releases)
    report = {r.table_name: tuple(r)[1:] for r in refused.value.report.collect()}
    assert report["songs"] == (3, 0, 1, 1, False) and report["users"] == (3, 0, 1, 0, False)
    events, songs = inputs(spark)
    with pytest.raises(ReleaseRefused, match="songs: 0 failed checks, 1 rows with NULL"):
        release_star(events, gated.staging_songs(songs_frame(spark)), [], releases)
    assert read(releases) == old and sorted(os.listdir(workdir)) == files


@pytest.mark.parametrize("step", range(9))
def test_readers_keep_whole_sets_when_a_run_breaks_off(spark, workdir, monkeypatch, step):
    releases = Releases(spark, workdir)
    release_star(*inputs(spark, 2), [], releases)
    old, written = read(releases), []

    def breaking(original):
        def run(*args, **kwargs):
            written.append(1)
            if len(written) > step:
                raise OSError("made up: the run breaks off here")
            return original(*args, **kwargs)
        return run

    # A lost process cleans up nothing.
    monkeypatch.setattr(Releases, "withdraw", lambda self, version: None)
    monkeypatch.setattr(TableStore, "overwrite", breaking(TableStore.overwrite))
    monkeypatch.setattr(quality, "run_checks", breaking(quality.run_checks))
    monkeypatch.setattr(Releases, "release", breaking(Releases.release))
    with pytest.raises(OSError):
        release_star(*inputs(spark), [], releases)
    assert read(releases) == old
    monkeypatch.undo()
    release_star(*inputs(spark), [], releases)
    assert read(releases)["staging_events"] == 6
