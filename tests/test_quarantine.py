"""Damaged log lines, all made up for the test: what is loaded and what is set aside."""

from __future__ import annotations

from cadence.operators.sinks import TableStore
from cadence.plans.quarantine import QUARANTINE_SCHEMA, quarantined_load
from cadence.sources.tables import LOG_SCHEMA

GOOD = ['{"ts":1,"page":"Home"}', '{"ts":1,"page":"Home"}', '  {"ts":2,"userId":null,"extra":{"a":[1]}} ', "{}",
        '{"page":"{\\"ts\\":","length":3}', '{"song":5,"ts":7}']
BROKEN = ['{"ts":1,"page":"Ho', '{"ts":1}{"ts":2}', '{"ts":1} x', '{"ts":1},{"ts":2}', "[1]", "5", "null", "text", '"{}"',
          '{"ts":"n/a","page":"Ho']
MISTYPED = ['{"ts":"n/a"}', '{"ts":1.5}', '{"length":"long","ts":1}', '{"ts":99999999999999999999}', '{"itemInSession":true}']


def test_every_line_is_accounted_for(spark, workdir):
    rows = [(f, line) for f, lines in {"a": GOOD + MISTYPED, "b": BROKEN + GOOD[:1], "c": MISTYPED[:1]}.items()
            for line in [*lines, "", " \t "]]
    store = TableStore(spark, workdir)
    report = quarantined_load(spark.createDataFrame(rows, "log_file string, value string"), store)
    assert sorted(map(tuple, report.collect())) == [("a", 11, 6, 0, 5), ("b", 11, 1, 10, 0), ("c", 1, 0, 0, 1)]
    bad = store.read("log_quarantine", QUARANTINE_SCHEMA).collect()
    assert sorted(map(tuple, bad)) == sorted(
        [("a", "mistyped", x) for x in MISTYPED] + [("b", "broken", x) for x in BROKEN] + [("c", "mistyped", MISTYPED[0])])
    good = store.read("log_lines", "log_file string, " + LOG_SCHEMA)
    assert sorted(((r.log_file, r.ts or 0, r.page, r.song) for r in good.collect()), key=str) == sorted([
        ("a", 1, "Home", None), ("a", 1, "Home", None), ("a", 2, None, None), ("a", 0, None, None), ("a", 0, '{"ts":', None),
        ("a", 7, None, "5"), ("b", 1, "Home", None)], key=str)
