"""Prefix trie of conversations: which turns several conversations begin with.

A prefix is known by a digest of its turns. Conversations are first compared a
block of turns at a time, by the digests at the blocks' ends. Where everybody
who starts a block goes through the same turns, one conversation stands for all
of them. Only in blocks where they part is every turn compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.columns import named, text_or_empty
from cadence.operators.materialize import materialize

# Conversation ids are joined in runs of 2 ** RUN_BITS consecutive ids.
RUN_BITS = 12
# The digest of no turns.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _prefixes(turns: DataFrame, block: int) -> DataFrame:
    """One row per turn: the prefix it ends (``node``), the one before it, and those around its block.

    A prefix's digest joins 128 bits of every turn, its place included, by
    exclusive or, so a running window yields it without carrying any text.
    """
    place = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "opening", "a", "b")
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    in_block = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    rows = turns.withColumn("depth", F.row_number().over(place)).select(
        "conv", "depth", "size", F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b"),
        F.floor((F.col("depth") - 1) / block).alias("block"))
    rows = rows.select(
        "*", F.bit_xor("a").over(so_far).alias("x"), F.bit_xor("b").over(so_far).alias("y"),
        (F.sum("size").over(so_far) - F.col("size")).alias("before"))
    rows = rows.select(
        "conv", "depth", "size", "before", "block", F.struct(F.col("x").alias("a"), F.col("y").alias("b")).alias("node"),
        F.struct(F.col("x").bitwiseXOR(F.col("a")).alias("a"), F.col("y").bitwiseXOR(F.col("b")).alias("b"))
        .alias("parent"))
    return rows.select("conv", "depth", "size", "before", "node", "parent", F.first("parent").over(in_block).alias("start"),
                       F.last("node").over(in_block).alias("end"))


def _joined_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    Ids are joined in runs that hold a bounded number of them. The runs of a node
    then pass through one hash in order, batch by batch, so a node at which a large
    part of all conversations ends needs no more memory than any other.
    """
    runs = (ends.groupBy("node.a", "node.b", F.shiftright("conv", RUN_BITS).alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield _as_batch(done)
        if key is not None:
            yield _as_batch([(*key, state.hexdigest())])

    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "run")
            .mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _as_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                      names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text", block: int = 4) -> DataFrame:
    """Every distinct beginning of the conversations, as one row per node of their trie.

    A node at ``depth`` d stands for one sequence of d turns (role and text); the
    root has no turns. Returns conv_id (the smallest conversation that begins so),
    depth, parent_conv_id (null for the root), n_convs (conversations that begin
    so), n_children, n_leaves (nodes without children in the subtree, itself
    included), saved_tokens (bytes of text in the subtree that need not be stored
    or computed again for a second conversation) and ends_sha256 (a digest of the
    comma-joined ids of the conversations that end here, in numeric order).

    ``conversations`` may list further ids, whose conversations have no turns. Turns
    come in the order of ``turn``, null first; equal ones by role, then by the first
    64 characters of the text, then by a hash, and a repeated row is a turn of its
    own. Null roles and texts count as empty. Rows without an id take no part. The
    caller's other columns are not read. Without conversations there are no nodes.

    Texts never leave the task that reads them. One conversation's turns are sorted
    in one task, which may spill.
    """
    key, said = named(conv_id).cast("long").alias("conv"), text_or_empty(text)
    rows = materialize(_prefixes(turns.where(named(conv_id).isNotNull()).select(
        key, named(turn).alias("turn"), text_or_empty(role).alias("role"), F.left(said, F.lit(64)).alias("opening"),
        F.octet_length(said).cast("long").alias("size"), F.xxhash64(text_or_empty(role), said).alias("a"),
        F.xxhash64(said, text_or_empty(role)).alias("b")), block), "prefixes")

    ends = rows.groupBy("conv").agg(F.max_by(F.struct("node", (F.col("before") + F.col("size")).alias("total")), "depth")
                                    .alias("last")).select("conv", "last.node", "last.total")
    if conversations is not None:
        ids = conversations.where(named(conv_id).isNotNull()).select(key).distinct()
        ends = ids.join(ends, "conv", "full").select(
            "conv", F.coalesce("node", F.expr(ROOT)).alias("node"), F.coalesce("total", F.lit(0)).alias("total"))
    ends = materialize(ends, "conversations")

    # Blocks that all who start them leave by the same prefix.
    blocks = rows.where(F.col("node") == F.col("end")).select("conv", "start", "end")
    straight = materialize(
        blocks.groupBy("start", "end").agg(F.count("*").alias("members"), F.min("conv").alias("lead"))
        .groupBy("start").agg(F.count("*").alias("ways"), F.sum("members").alias("members"), F.min("lead").alias("lead"))
        .where("ways = 1 and members > 1").drop("ways"), "blocks")
    compared = (rows.drop("end").join(straight, "start", "left").where("lead is null or conv = lead").drop("lead")
                .unionByName(ends.select("conv", F.lit(0).alias("depth"), F.lit(0).alias("size"), F.lit(0).alias("before"),
                                         F.expr(ROOT).alias("node")), allowMissingColumns=True))
    compared = materialize(compared.withColumn("members", F.coalesce("members", F.lit(1))), "compared")
    nodes = compared.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"),
        F.min("parent").alias("parent"), F.sum("members").alias("n_convs"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    # A conversation shares its turns with smaller ids up to the first node that is its own.
    own = nodes.groupBy(F.col("conv_id").alias("conv")).agg(
        F.min_by("before", "depth").alias("shared"), F.max_by("n_children", "depth").alias("after_last"))
    known = ends.join(own, "conv", "left").select(
        "conv", F.coalesce("shared", "total").alias("shared"),
        F.coalesce((F.col("after_last") == 0).cast("long"), F.lit(0)).alias("leaf"))
    together = blocks.join(straight, "start").join(known, "conv").groupBy("start").agg(
        F.sum(F.when(F.col("conv") != F.col("lead"), F.col("shared")).otherwise(0)).alias("all_shared"),
        F.sum("leaf").alias("leaves"))
    totals = compared.join(known, "conv").join(together, "start", "left").groupBy("node").agg(
        F.sum(F.coalesce("leaves", "leaf")).alias("n_leaves"),
        F.sum(F.coalesce(F.col("all_shared") - (F.col("members") - 1) * F.col("before"),
                         F.greatest(F.col("shared") - F.col("before"), F.lit(0)))).alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(totals, "node").join(parents, "parent", "left").join(_joined_ids(ends), "node", "left"))
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
