"""Listening analytics over raw log lines.

Unless a query says otherwise, events are log lines with repeats collapsed
(lines equal in every column except ``log_file`` count once) and plays are
events whose page is exactly 'NextSong'. A listener is a non-empty ``userId``.
Days, hours and weeks are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import millis_to_timestamp, utc_date
from cadence.functions.text import location_states
from cadence.operators.dedupe import collapse_repeats
from cadence.operators.ranking import top_k, top_k_per_group
from cadence.operators.runs import change_points, runs

PLAY_PAGE = "NextSong"
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def events(logs: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of the log lines with repeats collapsed."""
    return collapse_repeats(logs, columns)


def is_play() -> F.Column:
    return F.col("page") == PLAY_PAGE


def listener() -> F.Column:
    """The userId when it names a listener (non-empty), else NULL."""
    return F.when(F.col("userId") != "", F.col("userId"))


def top_songs(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (song, artist) pairs as logged, with distinct listeners."""
    pair = ["song", "artist"]
    plays = collapse_repeats(logs.where(is_play()).dropna(subset=pair), [*pair, "userId"], near=[*pair, "userId"])
    counts = plays.groupBy(*pair, "userId").agg(F.count(F.lit(1)).alias("plays")).groupBy(*pair).agg(
        F.sum("plays").alias("plays"),
        F.count(listener()).alias("listeners"),
    )
    ranked = top_k(counts, [F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc()], k)
    return ranked.select("rank", "song", "artist", "plays", "listeners")


def top_artists_by_month(logs: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC calendar month, the ``k`` most played artists."""
    plays = events(logs, "page", "artist", "ts").where(is_play() & F.col("artist").isNotNull())
    ts = millis_to_timestamp(F.col("ts"))
    counts = plays.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "artist").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, ["year", "month"],
                             [F.col("plays").desc(), F.col("artist").asc()], k)
    return ranked.select("year", "month", "rank", "artist", "plays")


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Per UTC day: distinct listeners over all events, plays, and plays at the paid level."""
    e = events(logs, "ts", "userId", "page", "level").withColumn("day", utc_date(F.col("ts")))
    return e.groupBy("day").agg(
        F.countDistinct(listener()).alias("active_users"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"),
    )


def level_plays_by_day(logs: DataFrame) -> DataFrame:
    """Per UTC day and level logged on the play: plays and distinct listeners."""
    p = events(logs, "page", "ts", "level", "userId").where(is_play()).withColumn("day", utc_date(F.col("ts")))
    return p.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener()).alias("listeners"),
    )


def session_summary(logs: DataFrame) -> DataFrame:
    """One row per session: its listener, first and last event time, events, plays, seconds played."""
    e = events(logs, "sessionId", "userId", "ts", "page", "length")
    return e.groupBy("sessionId").agg(
        F.max("userId").alias("user_id"),
        millis_to_timestamp(F.min("ts")).alias("started_at"),
        millis_to_timestamp(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
    )


# Pages that show how far a session went, by stage.
SESSION_STAGES = {
    "play": [PLAY_PAGE],
    "upgrade": ["Upgrade", "SubmitUpgrade"],
    "cancellation": ["Cancel", "CancelConfirm"],
}


def listener_session_funnel(logs: DataFrame) -> DataFrame:
    """How many sessions reach a play, an upgrade or a cancellation page, and their share of all sessions.

    Stages are independent of each other. Without any session the shares are NULL.
    """
    reached = logs.where(F.col("sessionId").isNotNull()).groupBy("sessionId").agg(
        *[F.bool_or(F.col("page").isin(pages)).alias(stage) for stage, pages in SESSION_STAGES.items()])
    totals = reached.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(stage).alias(stage) for stage in SESSION_STAGES])
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("sessions"))
                       for stage in SESSION_STAGES])
    return totals.select("total", F.inline(stages)).select(
        "stage", "sessions", F.try_divide("sessions", "total").alias("share"))


def concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Per listener: sessions, the most that were open at one moment, and the first such moment.

    A session is open from its first to its last event, both included. Openings and
    closings are summed up within each day first and the days' balances added
    afterwards, so a listener with very many sessions is spread over tasks.
    """
    sessions = (logs.where(listener().isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
                .groupBy(F.col("userId").cast("int").alias("user_id"), "sessionId")
                .agg(F.min("ts").alias("opened"), F.max("ts").alias("closed")))
    changes = (sessions.select("user_id", F.explode(F.array(
                   F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")),
                   F.struct((F.col("closed") + 1).alias("at"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("user_id", F.floor(F.col("c.at") / DAY_MS).alias("day"), F.col("c.at").alias("at"))
               .agg(F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("opened")))
    days = changes.groupBy("user_id", "day").agg(F.sum("change").alias("balance"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.coalesce(F.sum("balance").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("user_id", "day").orderBy("at")
    moments = changes.withColumn("open", F.sum("change").over(within)).join(days, ["user_id", "day"])
    peaks = moments.groupBy("user_id").agg(
        F.sum("opened").alias("sessions"),
        F.max(F.struct((F.col("open") + F.col("carried")).alias("open"), (-F.col("at")).alias("back"))).alias("peak"))
    return peaks.select("user_id", "sessions", F.col("peak.open").alias("peak_sessions"),
                        millis_to_timestamp(-F.col("peak.back")).alias("peak_at"))


def user_listening_profile(logs: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs, sessions, first and last activity, latest level.

    Events are summed up by session first, in the tasks that collapse their repeats. Songs are
    counted beside them, as repeated lines add none.
    """
    known = logs.where(F.col("userId") != "").withColumn("user_id", F.col("userId").cast("int"))
    session = ["user_id", "sessionId"]
    sessions = collapse_repeats(known, [*session, "page", "ts", "level", "itemInSession"], near=session).groupBy(
        *session).agg(
        F.count_if(is_play()).alias("plays"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.max(F.struct("ts", "sessionId", "itemInSession", "level")).alias("latest"),
    )
    songs = (known.where(is_play()).dropna(subset=["song", "artist"]).select("user_id", "song", "artist").distinct()
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("songs")))
    return sessions.unionByName(songs, allowMissingColumns=True).groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.coalesce(F.sum("songs"), F.lit(0)).cast("bigint").alias("songs"),
        F.count("sessionId").alias("sessions"),
        millis_to_timestamp(F.min("first")).alias("first_seen"),
        millis_to_timestamp(F.max("last")).alias("last_seen"),
        F.max("latest")["level"].alias("last_level"),
    )


def _monday(day: F.Column) -> F.Column:
    """The Monday that starts the ISO week of ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Cohorts by week of first activity, and how many of each are active in each later week.

    Works on distinct (listener, week) pairs, so a hot listener contributes one
    row per active week.
    """
    active = (events(logs, "userId", "ts").where(F.col("userId") != "")
              .select("userId", _monday(utc_date(F.col("ts"))).alias("week")).distinct())
    cohorts = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = active.join(cohorts, "userId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
    counts = weeks.groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_after", "cohort_size", "active_users")


def artist_reach(logs: DataFrame) -> DataFrame:
    """Per logged artist: plays, distinct listeners and distinct songs."""
    p = events(logs, "page", "artist", "userId", "song").where(is_play() & F.col("artist").isNotNull())
    return p.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener()).alias("listeners"),
        F.countDistinct("song").alias("songs"),
    )


def error_pages_by_hour(logs: DataFrame) -> DataFrame:
    """Per UTC hour of day: events, error responses (status 404) and their share."""
    e = events(logs, "ts", "status").withColumn("hour", F.pmod(F.floor(F.col("ts") / F.lit(HOUR_MS)), F.lit(24)).cast("int"))
    agg = e.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == 404).alias("errors"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("events"))


def cancelled_users(logs: DataFrame) -> DataFrame:
    """Listeners who cancelled: when first, at which level, and their plays before that."""
    e = events(logs, "auth", "userId", "ts", "level", "sessionId", "itemInSession", "page")
    cancels = e.where((F.col("auth") == "Cancelled") & (F.col("userId") != ""))
    first = cancels.groupBy("userId").agg(
        F.min_by(F.struct("ts", "level"),
                 F.struct(F.col("ts"), (-F.col("sessionId")).alias("s"),
                          (-F.col("itemInSession")).alias("i"))).alias("c")
    ).select("userId", F.col("c.ts").alias("cancel_ms"), F.col("c.level").alias("level"))
    before = (e.where(is_play()).select("userId", "ts")
              .join(first.select("userId", "cancel_ms"), "userId")
              .where(F.col("ts") < F.col("cancel_ms"))
              .groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before")))
    return first.join(before, "userId", "left").select(
        F.col("userId").cast("int").alias("user_id"),
        millis_to_timestamp(F.col("cancel_ms")).alias("cancelled_at"),
        "level",
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before"),
    )


LEVEL_ORDER = ["ts", "sessionId", "itemInSession"]


def level_changes(logs: DataFrame) -> DataFrame:
    """Each switch of a listener's level, in event order."""
    e = events(logs, "userId", *LEVEL_ORDER, "level").where(F.col("userId") != "")
    ch = change_points(e, "userId", LEVEL_ORDER, "level")
    return ch.select(
        F.col("userId").cast("int").alias("user_id"),
        millis_to_timestamp(F.col("ts")).alias("changed_at"),
        F.col("previous").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def user_level_history(logs: DataFrame) -> DataFrame:
    """A dated history of each listener's level: one row per run of equal level."""
    e = events(logs, "userId", *LEVEL_ORDER, "level").where(F.col("userId") != "")
    r = runs(e, "userId", LEVEL_ORDER, "level")
    return r.select(
        F.col("userId").cast("int").alias("user_id"),
        "level",
        millis_to_timestamp(F.col("start_ms")).alias("valid_from"),
        millis_to_timestamp(F.col("next_start_ms")).alias("valid_to"),
        F.col("next_start_ms").isNull().alias("is_current"),
    )


PROFILE_ORDER = ("ts", "session_id", "item")


def latest_profile_rows(logs: DataFrame) -> DataFrame:
    """Per listener (non-empty userId), the profile of their latest event in ``logs``.

    Columns: user_id, first_name, last_name, gender, level, updated_at, and the
    ordering fields ts, session_id and item that later merges compare.
    """
    e = logs.where(F.col("userId").isNotNull() & (F.col("userId") != "")).select(
        F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
        millis_to_timestamp(F.col("ts")).alias("updated_at"),
        F.col("ts").cast("bigint").alias("ts"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        F.col("itemInSession").cast("bigint").alias("item"),
    )
    return newest_per_listener(e)


def newest_per_listener(rows: DataFrame) -> DataFrame:
    """Keep each user_id's row with the largest (ts, session_id, item).

    ``max_by`` is an ordinary aggregate with map-side partial results, so a hot
    listener is reduced in every task before the shuffle. It is associative
    and commutative, which makes merges independent of batch order and repeats.
    """
    cols = [c for c in rows.columns if c != "user_id"]
    best = rows.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), F.struct(*PROFILE_ORDER)).alias("p"))
    return best.select("user_id", *[F.col(f"p.{c}").alias(c) for c in cols])


def latest_profiles(logs: DataFrame) -> DataFrame:
    """One row per listener with the profile of their latest event and its time."""
    return latest_profile_rows(logs).drop(*PROFILE_ORDER)


def plays_by_state(logs: DataFrame) -> DataFrame:
    """Plays and distinct listeners per state code of the listener's metro-area location."""
    p = events(logs, "page", "location", "userId").where(is_play() & F.col("location").isNotNull())
    states = p.select(F.explode(location_states(F.col("location"))).alias("state"), "userId")
    return states.groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener()).alias("listeners"),
    )


def approx_daily_listeners(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day with any listener, an estimate of how many there were (HyperLogLog++, relative std. error ``rsd``)."""
    return logs.where(F.col("userId") != "").groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct(listener(), rsd).alias("listeners"))


def approx_artist_listeners(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per logged artist of plays, an estimate of distinct listeners (0 when only logged out)."""
    p = logs.where(is_play() & F.col("artist").isNotNull())
    return p.groupBy("artist").agg(F.approx_count_distinct(listener(), rsd).alias("listeners"))


def session_length_quantiles(logs: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of session length in seconds (last minus first event time).

    ``percentile_approx`` merges per-task sketches; with ``accuracy`` 10,000
    the rank error is at most 1/10,000 of the number of sessions.
    """
    lengths = logs.groupBy("sessionId").agg(
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("seconds"))
    qs = lengths.agg(F.percentile_approx("seconds", list(quantiles), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("q").alias("seconds"))
    return qs.select(F.inline(pairs)).select(F.col("quantile").cast("double"),
                                              F.col("seconds").cast("double"))
