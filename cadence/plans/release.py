"""Rebuild the gated star as a whole and let readers see it only if every check passed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import quality
from cadence.operators.releases import Releases
from cadence.operators.sinks import TableStore
from cadence.plans import gated

REPORT_SCHEMA = ("table_name string, row_count bigint, null_rows bigint, checks bigint, failed_checks bigint, "
                 "released boolean")


class ReleaseRefused(quality.DataQualityError):
    """The new tables did not pass; ``report`` has one row per table."""

    def __init__(self, report: DataFrame):
        super().__init__("readers keep the previous tables: " + "; ".join(
            f"{r.table_name}: {r.failed_checks} failed checks, {r.null_rows} rows with NULL keys"
            for r in report.collect() if r.failed_checks or r.null_rows))
        self.report = report


def write_star(staged_events: DataFrame, staged_songs: DataFrame, version: TableStore) -> dict[str, DataFrame]:
    """Write the two staging tables and the five star tables; each one is built from written tables."""
    written: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        version.overwrite(name, rows)
        written[name] = version.read(name, rows.schema)
        return written[name]

    events, songs = write("staging_events", staged_events), write("staging_songs", staged_songs)
    fact = write("songplays", gated.songplays(events, songs))
    write("users", gated.users(events))
    write("songs", gated.songs(songs))
    write("artists", gated.artists(songs))
    write("time", gated.time(fact))
    return written


def _counts(name: str, table: DataFrame) -> DataFrame:
    """Rows of a table, and rows with NULL in any column that is declared NOT NULL."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in gated.NOT_NULL.get(name, [])], F.lit(False))
    return table.agg(F.count("*").alias("row_count"), F.count_if(missing).alias("null_rows")).select(
        F.lit(name).alias("table_name"), "row_count", "null_rows")


def release_star(staged_events: DataFrame, staged_songs: DataFrame, checks: Sequence[quality.Check],
                 releases: Releases) -> DataFrame:
    """Build all tables anew, judge them, and release them together or not at all.

    The new tables are written beside the released ones. They are released if every
    check passed and no NOT NULL column holds a NULL. Otherwise, and after any error, readers
    keep the previous tables and the new ones are removed. Returns the report, one row per
    table; a refusal raises ``ReleaseRefused``, which carries it. A rerun replaces and never adds.
    """
    spark = staged_events.sparkSession
    version = releases.prepare()
    released = False
    try:
        tables = write_star(staged_events, staged_songs, version)
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        passed = {r.check_id: r.passed for r in quality.run_checks(spark, list(checks)).collect()}
        counts = reduce(DataFrame.unionAll, [_counts(*item) for item in tables.items()]).collect()
        fine = all(passed.values()) and not any(r.null_rows for r in counts)
        rows = []
        for r in counts:
            own = [passed[c.check_id] for c in checks if c.target_table == r.table_name]
            rows.append((*r, len(own), own.count(False), fine))
        report = spark.createDataFrame(rows, REPORT_SCHEMA)
        if not fine:
            raise ReleaseRefused(report)
        releases.release(version)
        released = True
        return report
    finally:
        if not released:
            releases.withdraw(version)
