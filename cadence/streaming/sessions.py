"""Streaming gap sessions: per listener, events at most 30 minutes apart form one session.

Sessions are Spark's session windows. Every task first merges its own events into
sessions, so of a listener with very many events only a few partial sessions are
shuffled. A session is written once, when the watermark (latest event time minus the
allowed lateness) has passed its end, as no later line can reach it then. State holds
only sessions that can still change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.plans.gated import PLAY_PAGE
from cadence.streaming.logs import read_log_stream, read_sink, read_state, run, unique_lines

GAP_MS = 30 * 60 * 1000

SESSION_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, events bigint, plays bigint"
MERGE_BEFORE_SHUFFLE = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def gap_sessions_stream(spark: SparkSession, glob: str, sink: str, checkpoint: str, *,
                        gap_ms: int = GAP_MS, lateness: str = "5 days",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Append listener sessions (``gap_ms`` of inactivity ends one) to a Parquet sink, each once.

    A pause of exactly ``gap_ms`` does not end a session. Repeated lines are dropped
    within the watermark first. The sink commits every micro-batch together with the
    checkpoint, so a restart repeats no session.
    """
    unique = unique_lines(read_log_stream(spark, glob, max_files_per_trigger), lateness, ["page", "userId"])
    sessions = (unique.where(F.col("userId") != "")
                .groupBy("userId", F.session_window("event_time", f"{gap_ms} milliseconds"))
                .agg(F.count("*").alias("events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays")))
    names = spark.createDataFrame([], SESSION_SCHEMA).columns
    writer = (sessions.select("userId", "session_window.start", "session_window.end", "events", "plays").toDF(*names)
              .writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return run(writer, available_now, state_partitions, MERGE_BEFORE_SHUFFLE)


def read_sessions(spark: SparkSession, sink: str, checkpoint: str | None = None) -> DataFrame:
    """The closed sessions; with the ``checkpoint`` of a stream that has stopped, also those still open."""
    closed = read_sink(spark, sink, SESSION_SCHEMA)
    if checkpoint is None:
        return closed
    state = read_state(spark, checkpoint, 0, "value struct<listener: string, window: struct<start: timestamp, "
                                             "end: timestamp>, events: bigint, plays: bigint>")
    return closed.unionAll(state.select("value.listener", "value.window.start", "value.window.end",
                                        "value.events", "value.plays"))
