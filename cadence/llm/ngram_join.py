"""Documents whose word n-grams largely coincide, found by an exact Jaccard join.

A document is the set of its distinct shingles. In one global order of all
shingles, rare ones first, two sets that are similar enough share a shingle within
a short prefix of both. Only prefixes are joined. A length, a positional and a suffix
filter then drop most pairs before the rest are verified, once each, on whole sets.

Two shortcuts keep the work in proportion without losing a link. A set with too
many shingles of its own can have no partner, which a quarter of all shingles
usually proves. And since groups are wanted, not pairs, the sets of a
prefix list are first compared with a few of its sets; only those then still apart are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import with_batch_columns
from cadence.llm.columns import NO_ID, id_or_none, named, text_or_empty, unused
from cadence.operators.components import connected_components
from cadence.operators.materialize import materialize

# Shingles that are divisible by this go into the search for sets without a partner.
SAMPLED = 4
# Classes by which the suffix filter compares what follows a shared shingle.
CLASSES = 8

# Rounds in which sets are compared with so many of a list's largest component.
ROUNDS = 4
DRAWN = 8


def shingles(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words as sorted 64-bit hashes.

    Words lie between ASCII white space and have A to Z in lower case. A text with
    fewer words is one shingle, one without words has none.
    """
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    # Odd factors tell the places in a shingle apart, and one more its length.
    factors = [np.uint64(xxhash.xxh64_intdigest(b"", place) | 1) for place in range(size + 1)]
    count = len(parts) - size + 1
    total = np.full(count, factors[size])
    for place in range(size):
        total += hashed[place:place + count] * factors[place]
    return np.unique(total.view(np.int64))


def set_key(found: np.ndarray) -> int | None:
    """A 64-bit digest of a set of shingles; none for the empty set."""
    return int(np.uint64(xxhash.xxh64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None


def _elements(docs: DataFrame, words: int, divisor: int) -> DataFrame:
    """One row (shingle, node, n) for every shingle of every text that ``divisor`` divides."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                chosen = found[found % divisor == 0]
                if len(chosen):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(chosen), pa.array(np.full(len(chosen), set_key(found))),
                         pa.array(np.full(len(chosen), len(found)))], names=["shingle", "node", "n"])

    return docs.mapInArrow(run, "shingle long, node long, n long")


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix of every set, with the place of each shingle and the classes of those that follow it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, n, shared in zip(*(batch.column(c) for c in ("node", "n", "shared"))):
                n, shared = n.as_py(), shared.values.to_numpy()
                # Shingles that no other set has come first and lead to no partner.
                own = n - len(shared)
                size = n - -(-percent * n // 100) + 1 - own
                classes = (shared[:, None] & (CLASSES - 1)) == np.arange(CLASSES)
                after = classes.sum(axis=0) - np.cumsum(classes[:size], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared[:size]), pa.array(np.full(size, node.as_py())), pa.array(np.full(size, n)),
                     pa.array(n - own - 1 - np.arange(size)), *map(pa.array, after.T)],
                    names=["shingle", "node", "n", "rest", *(f"after{c}" for c in range(CLASSES))])

    return sets.mapInArrow(run, "shingle long, node long, n long, rest long, " + ", ".join(
        f"after{c} long" for c in range(CLASSES)))


def _may_link(percent: int) -> Column:
    """Whether postings ``a`` and ``b`` of one shingle can belong to a pair that is similar enough."""
    enough = percent * (F.col("a.n") + F.col("b.n"))
    length = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    position = (100 + percent) * (1 + F.least("a.rest", "b.rest")) >= enough
    suffix = (100 + percent) * (1 + sum(F.least(f"a.after{c}", f"b.after{c}") for c in range(CLASSES))) >= enough
    return length & position & suffix


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) of nodes that are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"of_{name}"))

    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) for all sets that are linked to another one, directly or through others.

    In every round the sets of a list are compared with a few of its largest
    component, others in each list and round. Near copies of one text so fall
    together after a few comparisons each. The sets that are still apart in the end
    are compared with all others in their lists.
    """
    postings = materialize(_postings(sets, percent), "prefixes")
    nodes = F.col("a.node").alias("a"), F.col("b.node").alias("b")
    links = postings.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for number in range(ROUNDS + 1):
        placed = materialize(postings.join(connected_components(links), "node", "left").withColumn(
            "component", F.coalesce("component", "node")), "prefixes")
        # The largest component of every list that still holds several.
        largest = (placed.groupBy("shingle", "component").agg(F.count("*").alias("sets")).groupBy("shingle")
                   .agg(F.count("*").alias("components"), F.min_by("component", F.struct(-F.col("sets"), "component"))
                        .alias("largest")).where("components > 1").select("shingle", "largest"))
        if number == ROUNDS:
            break
        # At first every set is its own component, and the smallest one serves many lists.
        draw = F.xxhash64("node", "shingle", F.lit(number)) if number else F.col("node")
        few = (placed.join(largest, "shingle").where("component = largest")
               .groupBy("shingle", (F.pmod(draw, F.lit(DRAWN)) if number else F.lit(0)).alias("place"))
               .agg(F.min_by(F.struct(*placed.columns), draw).alias("a")).select("shingle", "a"))
        links = links.union(materialize(_verified(
            placed.alias("b").join(few, "shingle").where("a.component <> b.component").where(_may_link(percent))
            .select(*nodes), sets, percent), "links"))
    outside = placed.join(largest, "shingle").where("component <> largest")
    apart = (F.col("b.component") == F.col("a.largest")) | (F.col("a.component") < F.col("b.component"))
    between = outside.alias("a").join(placed.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & apart
                                      & _may_link(percent)).select(*nodes)
    return connected_components(links.union(_verified(between, sets, percent)))


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group documents whose sets of shingles have a Jaccard similarity of ``percent`` or more.

    Returns the caller's columns except the text, with ``n_shingles`` (the size of
    the document's set) and ``component_id``, the smallest id that links reach,
    directly or through other documents. Null and empty texts and those of white
    space have no shingles and are linked with nothing. Copies and repeated rows fall
    into one group and are compared once. All rows without an id count as one with the smallest
    id of all, shown as null. A caller's column with a result's name is replaced. An
    empty table gives no rows. Shingles are told apart by 64 bits.
    """
    docs = docs.drop(*({"n_shingles", "component_id"} - {text, doc_id}))
    key, content, node = unused(docs, "document_key", "content", "node")
    docs = docs.withColumn(key, id_or_none(doc_id)).withColumn(text, text_or_empty(text).cast("binary")).withColumn(
        content, F.xxhash64(named(text)))

    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [shingles(t, words) for t in batch.column(text).to_pylist()]
            return [pa.array([len(f) for f in found], pa.int64()), pa.array([set_key(f) for f in found], pa.int64())]
        return compute

    rows = materialize(with_batch_columns(docs, f"n_shingles long, {node} long", prepare, drop=(text,)), "documents")

    # A set is out once it has more shingles of its own than a similar pair may differ in.
    alone = (_elements(docs.select(text), words, SAMPLED).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
             .groupBy("node").agg(F.count("*").alias("alone")))
    spare = F.floor(F.col("n") * (100 - percent) / 100)
    chosen = (rows.where(named(node).isNotNull()).groupBy(named(node).alias("node"))
              .agg(F.min("n_shingles").alias("n"), F.min(F.struct(key, content)).alias("copy"))
              .join(alone, "node", "left").where(F.col("alone").isNull() | (F.col("alone") <= spare)).select("copy.*"))
    elements = materialize(_elements(docs.join(chosen, [key, content], "left_semi").select(text), words, 1), "shingles")
    shared = (elements.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("node").alias("one"), F.max("node").alias("other"))
              .where("one <> other").select("shingle", "sets"))
    sets = (elements.join(shared, "shingle").groupBy("node")
            .agg(F.min("n").alias("n"), F.sort_array(F.collect_set(F.struct("sets", "shingle"))).alias("shared"))
            .where(F.size("shared") >= F.col("n") - spare).select("node", "n", F.col("shared.shingle").alias("shared")))
    groups = _linked_sets(materialize(sets, "sets"), percent).withColumnRenamed("node", node)

    smallest = rows.where(named(node).isNotNull()).groupBy(node).agg(F.min(key).alias("least")).join(
        groups, node, "left").withColumn("component", F.coalesce("component", named(node)))
    named_groups = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    result = rows.join(smallest.join(named_groups, "component").select(node, "component_id"), node, "left")
    return result.select(*[named(c) for c in docs.columns if c not in (text, key, content)], "n_shingles",
                         F.nullif(F.coalesce("component_id", named(key)), F.lit(NO_ID)).alias("component_id"))
