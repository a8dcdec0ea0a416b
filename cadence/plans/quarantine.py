"""Load log files that hold damaged lines, and set those lines aside with their reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.materialize import materialize
from cadence.operators.sinks import TableStore
from cadence.sources.tables import LOG_SCHEMA

QUARANTINE_SCHEMA = "log_file string, reason string, line string"
DAMAGED = "_damaged"


def _is_one_object(line: Column) -> Column:
    """Whether the line is exactly one complete JSON object.

    Spark's parser stops after the first value it can read. Within brackets it has to read the
    line to its end, and a second value shows as a second element.
    """
    whole = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>")
    closed = F.rtrim(F.regexp_replace(line, r"\s+$", "")).endswith("}")
    return F.coalesce(closed & (F.size(whole) == 1) & F.get(whole, F.lit(0)).isNotNull(), F.lit(False))


def judged_lines(lines: DataFrame, schema: str = LOG_SCHEMA) -> DataFrame:
    """Every line that is not blank, with its typed ``record`` or the ``reason`` it has none.

    ``lines`` has ``log_file`` and ``value``. A line is 'broken' when it is not one complete JSON
    object, and 'mistyped' when it is but a value does not fit its column's type. Text columns
    take any value. A missing key is NULL, and a key without a column is ignored.
    """
    record = F.from_json("value", f"{schema}, {DAMAGED} string", {"mode": "PERMISSIVE",
                                                                  "columnNameOfCorruptRecord": DAMAGED})
    parsed = lines.where(F.col("value").rlike(r"\S")).select(
        "log_file", "value", record.alias("record"), _is_one_object(F.col("value")).alias("whole"))
    reason = F.when(~F.col("whole"), "broken").when(F.col(f"record.{DAMAGED}").isNotNull(), "mistyped")
    return parsed.select("log_file", reason.alias("reason"),
                         F.when(reason.isNull(), F.col("record").dropFields(DAMAGED)).alias("record"),
                         F.when(reason.isNotNull(), F.col("value")).alias("line"))


def quarantined_load(lines: DataFrame, store: TableStore, table: str = "log_lines",
                     quarantine: str = "log_quarantine") -> DataFrame:
    """Append good lines to ``table`` and bad ones, unchanged, to ``quarantine``; account for every file.

    The files are read and parsed once. Returns one row per file with lines: log_file, lines, loaded,
    broken and mistyped, where the last three add up to ``lines``. Repeated lines all count.
    """
    judged = materialize(judged_lines(lines), "lines")
    store.append(table, judged.where("reason is null").select("log_file", "record.*"))
    store.append(quarantine, judged.where("reason is not null").select("log_file", "reason", "line"))
    return judged.groupBy("log_file").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason") == "broken").alias("broken"),
        F.count_if(F.col("reason") == "mistyped").alias("mistyped"))
