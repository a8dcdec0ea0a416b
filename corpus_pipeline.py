"""Turn raw documents into packed training sequences.

Each stage takes (spark, documents, folder of tables) and works on all that the stage
before it kept. ``run`` writes every stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.line_dedup import drop_shared_lines
from cadence.llm.packing import pack_documents
from cadence.llm.quality import score_quality
from cadence.llm.queries import tokenizer_path, quality_model
from cadence.llm.repeated_text import drop_repeated_text
from cadence.llm.simhash import fingerprints, linked_fingerprints
from cadence.operators.components import connected_components
from cadence.operators.materialize import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return score_quality(docs, quality_model(spark, sf_dir)).where("predicted = 1").select(*COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that three or more documents share."""
    return _documents(drop_shared_lines(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, one with the largest id.

    A line that documents share is left in the one with the largest id, so of near
    copies that had the line, the one that still has it stays. Ids may be missing or
    repeated: rows are grouped by their fingerprints alone.
    """
    # Written with the rows' numbers, as a second reading could number them differently.
    rows = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    prints = fingerprints(rows.select("row", "doc_id", "text", F.xxhash64("text").alias("version")))
    lasts = materialize(prints.groupBy("fingerprint").agg(F.max(F.struct("doc_id", "version", "row")).alias("last")),
                         "fingerprints")
    groups = connected_components(linked_fingerprints(lasts.select("fingerprint", F.col("fingerprint").alias("node"))))
    chosen = (lasts.join(groups, lasts["fingerprint"] == groups["node"], "left")
              .groupBy(F.coalesce("component", "fingerprint")).agg(F.max("last").alias("last")).select("last.row"))
    return rows.join(chosen, "row", "left_semi").select(*COLUMNS)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every passage of 200 bytes that is still repeated."""
    kept = drop_repeated_text(docs, whole_characters=True)
    return _documents(kept.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("near-copy dedup", keep_one_near_copy),
    ("repeated-passage dedup", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences' pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
