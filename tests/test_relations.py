"""Masters of catalog records and artists with similar audiences, on small rows made up for the tests."""

from __future__ import annotations

import pytest

from cadence.plans import masters


def test_masters_reach_through_chains(spark):
    rows = [("f5", "S1", "Café ", "Ann", 100.2), ("f4", "S2", "café", "ANN", 99.5), ("f3", "S2", "Other", "Bo", 50.0),
            ("f2", None, "other", "bo", 50.4), ("f1", None, "Alone", "Bo", 50.0), ("f0", None, "Alone", "Bo", 50.5)]
    catalog = spark.createDataFrame(rows, "track_file string, song_id string, title string, artist_name string, duration double")
    found = {r.track_file: (r.master_file, r.records) for r in masters.catalog_masters(catalog).collect()}
    assert found == {**{f: ("f2", 4) for f in ("f2", "f3", "f4", "f5")}, "f1": ("f1", 1), "f0": ("f0", 1)}
    assert masters.catalog_masters(catalog.limit(0)).count() == 0
