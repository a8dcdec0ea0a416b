"""How likely every listener is to cancel within the next weeks.

A listener is described by what they did before a cut-off date. The model learns from
earlier cut-offs, whose following weeks have already passed, and then scores the
listeners as they stand at the real one. Nothing from that date on is read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.materialize import materialize

DAY_MS = 86_400_000
CUT_OFF = dt.datetime(2018, 12, 31)
WEEKS_AHEAD = 4
# Earlier cut-offs to learn from, a week apart.
LESSONS = 4
FEATURES = ("sessions", "recent_sessions", "plays", "recent_plays", "days_quiet", "days_known", "paid", "errors")


def _is_cancellation() -> Column:
    return F.col("auth") == "Cancelled"


def _daily(logs: DataFrame, until: int) -> DataFrame:
    """Activity before ``until`` (epoch ms), one row per listener, session and day."""
    return logs.where((F.col("userId") != "") & (F.col("ts") < until)).groupBy(
        F.col("userId").cast("int").alias("user_id"), "sessionId", F.floor(F.col("ts") / DAY_MS).alias("day")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid"), F.count("*").alias("events"),
        F.count_if(F.col("status") == 404).alias("errors"),
        F.min(F.when(_is_cancellation(), F.col("ts"))).alias("cancelled"))


def listener_features(daily: DataFrame, cut_off: int) -> DataFrame:
    """What each listener who had not cancelled by ``cut_off`` did before it; counts as logarithms.

    ``cut_off`` is a whole day in epoch milliseconds. Counts are taken per session first, so a listener
    with a large part of all events is reduced in many tasks.
    """
    recent = F.col("day") >= cut_off // DAY_MS - 7 * WEEKS_AHEAD
    sessions = daily.where(F.col("first") < cut_off).groupBy("user_id", "sessionId").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays"),
        F.sum(F.when(recent, F.col("plays")).otherwise(0)).alias("recent_plays"), F.max(recent).alias("recent"),
        F.sum("paid").alias("paid"), F.sum("events").alias("events"), F.sum("errors").alias("errors"),
        F.min("cancelled").alias("cancelled"))
    listeners = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"), F.count_if("recent").alias("recent_sessions"), F.sum("plays").alias("plays"),
        F.sum("recent_plays").alias("recent_plays"), F.min("first").alias("first"), F.max("last").alias("last"),
        (F.sum("paid") / F.sum("events")).alias("paid"), F.sum("errors").alias("errors"),
        F.min("cancelled").alias("cancelled"))
    counts = [F.log1p(c).alias(c) for c in ("sessions", "recent_sessions", "plays", "recent_plays", "errors")]
    return listeners.where("cancelled is null").select(
        "user_id", "paid", ((F.lit(cut_off) - F.col("last")) / DAY_MS).alias("days_quiet"),
        ((F.lit(cut_off) - F.col("first")) / DAY_MS).alias("days_known"), *counts)


def cancellation_risk(logs: DataFrame, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Each current listener's chance of cancelling in the four weeks from ``cut_off``, a UTC day, as (user_id, score).

    Current listeners have events before the cut-off and no cancellation. Without earlier
    cancellations to learn from, those with more sessions score higher.
    """
    until = int(cut_off.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    daily = materialize(_daily(logs, until), "listening")
    current = listener_features(daily, until)
    cancelled = daily.groupBy("user_id").agg(F.min("cancelled").alias("at")).where("at is not null")
    lessons = []
    for week in range(LESSONS):
        then = until - (WEEKS_AHEAD + week) * 7 * DAY_MS
        soon = (F.col("at") >= then) & (F.col("at") < then + WEEKS_AHEAD * 7 * DAY_MS)
        lessons.append(listener_features(daily, then).join(cancelled, "user_id", "left").withColumn(
            "label", F.coalesce(soon, F.lit(False)).cast("double")).drop("at"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = materialize(reduce(DataFrame.unionByName, lessons), "examples")
    if examples.select("label").distinct().count() < 2:
        return current.select("user_id", (1 - F.exp(-F.col("sessions"))).alias("score"))
    model = LogisticRegression(regParam=0.01).fit(features.transform(examples))
    return model.transform(features.transform(current)).select(
        "user_id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
