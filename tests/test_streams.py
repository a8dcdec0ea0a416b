"""Streaming jobs over landing files: restarts, late arrivals and repeated lines.

The landing files are the made-up edge fixture, with one line delivered twice.
"""

from __future__ import annotations

import json
import os

import pytest

from cadence.plans import gated
from cadence.streaming import  sessions
from tests.fixture import log_file_of, log_records


def _land(root: str, records: list[dict]) -> None:
    for rec in records:
        path = os.path.join(root, log_file_of(rec["ts"]))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps({k: v for k, v in rec.items() if v is not None}) + "\n")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_session_stream_remembers_lines_by_a_digest(spark, workdir):
    _land(f"{workdir}/land", log_records())
    sessions.gap_sessions_stream(spark, f"{workdir}/land/log_data/*/*/*.json", f"{workdir}/sink", f"{workdir}/ckpt")
    state = spark.read.format("statestore").option("operatorId", 1).load(f"{workdir}/ckpt")
    assert state.select("key.*").columns == ["line"]
