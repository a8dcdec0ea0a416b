"""Which song listeners play after which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.dedupe import collapse_repeats
from cadence.operators.ranking import top_k_per_group

PLAY_PAGE = "NextSong"
BUCKET_MS = 3_600_000


def song_steps(logs: DataFrame) -> DataFrame:
    """Every play with the play after it in its session, as (song, artist, next_song, next_artist).

    Plays come by ts, itemInSession, song and artist, NULL first. A session is cut into hours:
    each hour is ordered on its own, and the last play of one hour meets the first of the next
    hour that has any. So an endless session is spread over many tasks.
    """
    plays = collapse_repeats(logs.where(F.col("page") == PLAY_PAGE),
                             ["sessionId", "ts", "itemInSession", "song", "artist"]).select(
        "sessionId", F.floor(F.col("ts") / BUCKET_MS).alias("hour"),
        F.struct("ts", "itemInSession", "song", "artist").alias("play"))
    in_hour = Window.partitionBy("sessionId", "hour").orderBy("play")
    within = plays.select("play", F.lead("play").over(in_hour).alias("next"))
    hours = plays.groupBy("sessionId", "hour").agg(F.max("play").alias("play"), F.min("play").alias("first"))
    across = hours.select("play", F.lead("first").over(Window.partitionBy("sessionId").orderBy("hour")).alias("next"))
    return within.unionAll(across).where(F.col("next").isNotNull()).select(
        "play.song", "play.artist", F.col("next.song").alias("next_song"), F.col("next.artist").alias("next_artist"))


def next_songs(logs: DataFrame, k: int = 5) -> DataFrame:
    """For every song, the ``k`` songs most often played right after it, with their share of all such steps.

    A song is a (song, artist) pair as logged. Steps with a missing title or artist and steps from a
    song to itself do not count. Equal counts rank by title, then by artist.
    """
    pair = ["song", "artist"]
    steps = song_steps(logs).dropna().where("song <> next_song or artist <> next_artist")
    counts = steps.groupBy(*pair, "next_song", "next_artist").agg(F.count("*").alias("times"))
    totals = counts.groupBy(*pair).agg(F.sum("times").alias("steps"))
    ranked = top_k_per_group(counts, pair, [F.desc("times"), F.asc("next_song"), F.asc("next_artist")], k)
    return ranked.join(totals, pair).select(
        *pair, "rank", "next_song", "next_artist", "times", (F.col("times") / F.col("steps")).alias("share"))
