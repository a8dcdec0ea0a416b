"""Erased listeners leave no trace in any file, and nobody else loses a row."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from cadence.operators.sinks import TableStore
from cadence.plans import lake
from cadence.plans.erasure import erase_listeners


def stored(spark, root):
    """Made-up users and plays: listener 1 in months 1 and 2, 2 in 2 and 3, 3 alone in 4, nobody in 5."""
    plays = [(1, "1"), (1, "9"), (2, "1"), (2, "2"), (3, "2"), (3, None), (4, "3"), (5, ""), (5, "9")]
    rows = [(n, dt.datetime(2018, m, 2), u, "free", "A1", 7, "Oslo", None, 2018, m) for n, (m, u) in enumerate(plays)]
    store = TableStore(spark, root)
    store.overwrite("songplays", spark.createDataFrame(rows, lake.SONGPLAYS_SCHEMA), lake.SONGPLAYS_PARTITIONS)
    store.overwrite("users", spark.createDataFrame([(u, "A", "B", "free", "F") for u in ("1", "2", "3", "9", "")],
                                                   lake.USERS_SCHEMA))
    return store, rows


def ids_in_files(root):
    return {value for path in glob.glob(f"{root}/**/*.parquet", recursive=True)
            for value in pq.ParquetFile(path).read(["user_id"] if "_months" not in path else []).to_pydict().get("user_id", [])}


def files(root, month):
    return sorted(os.listdir(f"{root}/songplays/year=2018/month={month}"))


def erase(spark, store, *ids):
    return sorted(map(tuple, erase_listeners(store, spark.createDataFrame([(i,) for i in ids], "user_id string")).collect()))


def test_only_months_with_erased_listeners_are_rewritten(spark, workdir):
    store, rows = stored(spark, workdir)
    before = {m: files(workdir, m) for m in range(1, 6)}
    left = [r for r in rows if r[2] not in ("1", "3")]
    assert erase(spark, store, "1", "3", "unknown") == left
    assert ids_in_files(workdir) == {"2", "9", "", None}
    after = {m: files(workdir, m) for m in range(1, 6)}
    assert {m for m in before if before[m] != after[m]} == {1, 2, 4}
    assert erase(spark, store, "1", "3") == left and {m: files(workdir, m) for m in range(1, 6)} == after


@pytest.mark.parametrize("step", range(10))
def test_a_run_that_breaks_off_loses_nobody_else(spark, workdir, monkeypatch, step):
    store, rows = stored(spark, workdir)
    steps = []

    def breaking(original):
        def run(self, name, *args, **kwargs):
            if len(steps) >= step:
                # The worst moment: the old files are gone and the new ones are not there.
                if name == "songplays":
                    for path in glob.glob(f"{workdir}/songplays/year=2018/month=[12]/*.parquet"):
                        os.remove(path)
                raise OSError("made up: the run breaks off here")
            steps.append(name)
            return original(self, name, *args, **kwargs)
        return run

    monkeypatch.setattr(TableStore, "overwrite", breaking(TableStore.overwrite))
    monkeypatch.setattr(TableStore, "replace_slices", breaking(TableStore.replace_slices))
    with pytest.raises(OSError):
        erase(spark, store, "1", "3")
    monkeypatch.undo()
    assert erase(spark, store, "1", "3") == [r for r in rows if r[2] not in ("1", "3")]
    assert ids_in_files(workdir) == {"2", "9", "", None}
