"""Catalog records of one recording, found through any chain of equal ids or equal descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.components import connected_components
from cadence.operators.materialize import materialize
from cadence.plans.resolution import spelling


def _links(records: DataFrame, *keys: str) -> DataFrame:
    """Each record beside the smallest one with the same keys. A record with a NULL key has no link."""
    smallest = records.groupBy(*keys).agg(F.min("track_file").alias("a"))
    return records.join(smallest, list(keys)).select("a", F.col("track_file").alias("b"))


def catalog_masters(catalog: DataFrame) -> DataFrame:
    """For every catalog record the master record of its recording, and how many records that has.

    Records belong together if they have the same song_id, or the same title and artist whatever
    their ``spelling`` and the same duration in whole seconds, directly or through other records. The
    smallest track_file is the master. Links run to one record per key, so a key that very many
    records share makes no more links than records.
    """
    records = materialize(catalog.select(
        "track_file", "song_id", spelling(F.col("title")).alias("title"),
        spelling(F.col("artist_name")).alias("artist"), F.round("duration").alias("seconds")), "records")
    links = _links(records, "song_id").unionAll(_links(records, "title", "artist", "seconds"))
    named = records.select("track_file").join(
        connected_components(links).withColumnRenamed("node", "track_file"), "track_file", "left").select(
        "track_file", F.coalesce("component", "track_file").alias("master_file"))
    sizes = named.groupBy("master_file").agg(F.count("*").alias("records"))
    return named.join(sizes, "master_file").select("track_file", "master_file", "records")
