"""Audits of the raw inputs: repeated and late log lines, the landing manifest, catalog matching.

These read raw rows as delivered (repeats included) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.calendar import utc_date
from cadence.functions.cleansing import round_half_away
from cadence.operators.dedupe import repeated_groups
from cadence.operators.joins import equi_join

PLAY_PAGE = "NextSong"
HOUR_MS = 3_600_000
# Date embedded in a log file name, e.g. log_data/2018/11/2018-11-12-events-s00.json.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def file_date(path: F.Column) -> F.Column:
    """The date in a log file's name (its first yyyy-MM-dd), NULL if it has none."""
    text = F.regexp_extract(path, FILE_DATE_PATTERN, 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))


def _plays(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("page") == PLAY_PAGE)


def _listener() -> F.Column:
    return F.when(F.col("userId") != "", F.col("userId"))


def repeated_log_lines(logs: DataFrame) -> DataFrame:
    """Log lines delivered more than once: the line, its copies and the files holding them."""
    # Lines of one session have most of their text in common. Hours split an endless session.
    return repeated_groups(logs, "log_file", near=[F.col("sessionId"), F.floor(F.col("ts") / HOUR_MS)])


def late_rows_report(logs: DataFrame) -> DataFrame:
    """Per file date: rows, rows whose event day is earlier, and the largest lag in days."""
    d = logs.select(file_date(F.col("log_file")).alias("file_date"),
                    utc_date(F.col("ts")).alias("event_date"))
    late = F.col("event_date") < F.col("file_date")
    return d.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("file_date", "event_date"))), F.lit(0))
        .cast("int").alias("max_days_late"),
    )


def file_reconciliation(manifest: DataFrame, logs: DataFrame) -> DataFrame:
    """Every path listed in the manifest or named by log rows, with rows, landing time and delay.

    The delay is the hours from the end of the path's date (next midnight UTC)
    to ``landed_at``. Row counts are aggregated per file before the full outer
    join, so the join sees one row per file on each side.
    """
    counts = logs.groupBy(F.col("log_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("row_count"))
    listed = manifest.select("file_path", "landed_at", F.lit(True).alias("listed"))
    j = listed.join(counts, "file_path", "full_outer")
    day_end_s = (F.unix_date(file_date(F.col("file_path"))).cast("long") + 1) * 86_400
    delay = (F.unix_micros(F.col("landed_at")) - day_end_s * 1_000_000) / F.lit(3_600_000_000.0)
    return j.select(
        "file_path",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "landed_at",
        delay.cast("double").alias("delay_hours"),
    )


def unmatched_plays(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays whose (song, artist) matches no catalog (title, artist_name), grouped as logged."""
    keys = catalog.select("title", "artist_name").distinct()
    p = _plays(logs).select("song", "artist", "userId")
    missing = equi_join(p, keys, [("song", "title"), ("artist", "artist_name")], "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(_listener()).alias("listeners"),
    )


def catalog_match_rate_by_day(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays with a catalog match on title, artist and whole seconds, and the rate."""
    keys = catalog.select("title", "artist_name",
                          round_half_away(F.col("duration")).alias("seconds")).distinct()
    p = _plays(logs).select(utc_date(F.col("ts")).alias("day"), "song", "artist",
                            round_half_away(F.col("length")).alias("length_s"))
    flagged = equi_join(p, keys.withColumn("hit", F.lit(True)),
                        [("song", "title"), ("artist", "artist_name"), ("length_s", "seconds")], "left")
    agg = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("hit").isNotNull()).alias("matched"),
    )
    return agg.withColumn("match_rate", F.col("matched") / F.col("plays"))


def catalog_fanout_titles(catalog: DataFrame) -> DataFrame:
    """Catalog (title, artist_name) pairs held by more than one record."""
    return catalog.groupBy("title", "artist_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("song_id").alias("song_ids"),
        F.countDistinct("duration").alias("durations"),
    ).where(F.col("records") > 1)


def songs_never_played(catalog: DataFrame, logs: DataFrame) -> DataFrame:
    """Catalog records that no play names exactly by title and artist.

    Plays are first reduced to their distinct (song, artist) pairs, with a
    map-side combine, so the anti-join shuffles one row per pair, not per play.
    """
    played = _plays(logs).select("song", "artist").distinct()
    c = catalog.select("track_file", "song_id", "title", "artist_name")
    return equi_join(c, played, [("title", "song"), ("artist_name", "artist")], "left_anti")


# Collation under which spelling variants of a title compare equal: ICU root collation,
# case-insensitive, with canonically equivalent Unicode forms (such as decomposed accents) equal.
VARIANT_COLLATION = "UNICODE_CI"


def folded(c: F.Column) -> F.Column:
    """Text with trailing spaces removed, compared under ``VARIANT_COLLATION``."""
    return F.collate(F.rtrim(c), VARIANT_COLLATION)


def title_variant_matches(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays matching a catalog title and artist exactly, and plays that
    match only as a spelling variant (trailing spaces, letter case or Unicode form differ).

    Both catalog key sets are reduced to distinct pairs before the joins, so a
    title held by several records never multiplies plays.
    """
    exact = catalog.select("title", "artist_name").distinct().withColumn("hit", F.lit(True))
    loose = (catalog.select(folded(F.col("title")).alias("ft"), folded(F.col("artist_name")).alias("fa"))
             .distinct().withColumn("near", F.lit(True)))
    p = _plays(logs).select(utc_date(F.col("ts")).alias("day"), "song", "artist",
                            folded(F.col("song")).alias("fs"), folded(F.col("artist")).alias("fr"))
    flagged = (equi_join(p, exact, [("song", "title"), ("artist", "artist_name")], "left")
               .select("day", "fs", "fr", "hit"))
    flagged = equi_join(flagged, loose, [("fs", "ft"), ("fr", "fa")], "left")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("hit").isNotNull()).alias("exact"),
        F.count_if(F.col("hit").isNull() & F.col("near").isNotNull()).alias("variant"),
    )


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Catalog artist ids whose records carry more than one artist name, one row per name.

    Columns: artist_id, artist_name, records (records with that name) and names
    (distinct names of the artist). Counting is per (artist, name) first, so an
    artist with many records is reduced map-side.
    """
    per_name = catalog.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("records"))
    names = per_name.groupBy("artist_id").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
    return per_name.join(names, "artist_id").select("artist_id", "artist_name", "records", "names")
