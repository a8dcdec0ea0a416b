"""Every corpus operator applied to whole tables: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import text_or_empty
from cadence.llm.exact_dedup import mark_exact_copies
from cadence.llm.html_content import extract_main_text
from cadence.llm.line_dedup import drop_shared_lines
from cadence.llm.ngram_join import similar_documents
from cadence.llm.packing import pack_documents
from cadence.llm.pieces import decode_pieces, encode_pieces
from cadence.llm.quality import QualityModel, fit_quality, score_quality
from cadence.llm.repeated_text import drop_repeated_text
from cadence.llm.simhash import near_copies
from cadence.llm.url_filter import judge_urls
from cadence.llm.vector_search import top_k

# Hosts and paths that the crawl allows or blocks.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that three or more of them share."""
    return drop_shared_lines(_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty("text"), 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    docs = _table(spark, tables, "documents").select(
        "doc_id", "text", F.sha2(text_or_empty("text"), 256).alias("text_sha256"))
    return mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the crawl's host and path rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(_table(spark, tables, "pages").select("page_id", "url", "html"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without any string of 200 bytes that occurs more than once."""
    return drop_repeated_text(_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_copies(_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of documents that share at least 85 % of their 4-word shingles."""
    return similar_documents(_table(spark, tables, "documents").select("doc_id", "text"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding")
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> Column:
    """A third of the documents, by a hash of the id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """The quality classifier, trained on the labels that are not held out."""
    return fit_quality(_table(spark, tables, "documents").select("doc_id", "text"),
                       _table(spark, tables, "labels").select("doc_id", "quality").where(~_held_out()))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's chance of being of good quality."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, tables)).select(
        "doc_id", _held_out().alias("held_out"), "score", "predicted")
