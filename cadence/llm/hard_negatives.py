"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Both searches, for an anchor's positives and for negatives within a window below
each of them, are threshold joins. A batch of vectors gets an inverted index whose
postings leave out the leading dimensions of a vector as long as their norm
cannot lift a score to the threshold. Partial scores are accumulated from the last
dimensions on, and a vector is dropped once the norms of what remains cannot lift it
either. Thresholds start high and are lowered until an anchor's windows are full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.columns import named
from cadence.operators.materialize import materialize
from cadence.session import fresh_dir

# Dimensions whose postings are read between two prunings.
STEP = 16
# Thresholds for a window that is not full, as shares of the way from its floor to its top.
SHARES = (0.75, 0.6, 0.5, 0.25, 0.0)
# An index serves all thresholds down to the next of this many levels.
LEVELS = 16
# Queries that are compared with a batch of vectors at a time.
GROUP = 128
# Below this share of pairs the postings are left for the pairs themselves.
FEW = 1 / 64
# Norms are rounded, scores are not.
SLACK = 1 + 1e-9
ANY_SCORE = (-(1 << 62), 1 << 62)


class VectorIndex:
    """Finds the rows of ``vectors`` whose inner product with a query reaches a threshold."""

    def __init__(self, vectors: np.ndarray):
        squares = np.add.reduceat(vectors.astype(float) ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
        # Norms of the first 0, 1, 2, ... steps of every row.
        self.norms = np.sqrt(np.pad(np.cumsum(squares, axis=1), ((0, 0), (1, 0)))) * SLACK
        self.longest = self.norms[:, -1].max(initial=0)
        self.vectors, self.built = vectors, {}

    def _postings(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows ordered by their first indexed step, and how many rows each step lists."""
        if level not in self.built:
            first = (self.norms[:, 1:] < level * self.longest / LEVELS).sum(axis=1)
            order = np.argsort(first, kind="stable")
            listed = np.searchsorted(first[order], np.arange(self.norms.shape[1] - 1), side="right")
            self.built[level] = order, listed, self.vectors[order]
        return self.built[level]

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every query's rows with its threshold or more, as (place of the query, place of the row, score)."""
        squares = np.add.reduceat(queries.astype(float) ** 2, np.arange(0, queries.shape[1], STEP), axis=1)
        left = np.sqrt(np.pad(np.cumsum(squares, axis=1), ((0, 0), (1, 0)))) * SLACK
        reach = left[:, -1] * self.longest + 1e-300
        level = min(max(0, int((LEVELS * thresholds / reach).min()) - 1), LEVELS) if len(queries) else 0
        order, listed, vectors = self._postings(level)
        gained = np.zeros((listed[-1], len(queries)), vectors.dtype)
        alive = np.ones(gained.shape, bool)
        for step in reversed(range(len(listed))):
            rows, part = slice(listed[step]), slice(step * STEP, (step + 1) * STEP)
            gained[rows] += vectors[rows, part] @ queries[:, part].T
            rest = np.outer(self.norms[order[rows], step], left[:, step]) - (thresholds - reach * 1e-9)
            alive[rows] &= gained[rows] + rest >= 0
            if np.count_nonzero(alive) < alive.size * FEW:
                break
        # The few pairs that are left are scored in full, with the dimensions that no posting covers.
        rows, places = np.nonzero(alive)
        scores = np.einsum("ij,ij->i", vectors[rows], queries[places]).astype(np.int64)
        enough = scores >= thresholds[places]
        return places[enough], order[rows[enough]], scores[enough]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """The lists as rows, with zeros at the end of shorter ones."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def search_windows(anchors: pa.Table, windows: list[list[tuple[int, int]]], same_label: bool,
                   k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds, for every window (lowest, highest score) of every anchor, its ``k`` best rows.

    Only rows of the anchor's label count, or only those of other labels. A row
    with the anchor's id never counts.
    """
    anchors = anchors.combine_chunks()
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_pylist()
    terms = anchors["terms"].combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [[none] * len(of_anchor) for of_anchor in windows]
        for batch in batches:
            width = max(int(np.diff(part.offsets.to_numpy()).max(initial=1)) for part in (terms, batch["terms"]))
            queries, vectors = _matrix(terms, width), _matrix(batch["terms"], width)
            size = np.linalg.norm(queries.astype(float), axis=1).max(initial=0) * np.linalg.norm(
                vectors.astype(float), axis=1).max(initial=0)
            if size < 1 << 52:  # Doubles hold such sums exactly and multiply faster.
                queries, vectors = queries.astype(float), vectors.astype(float)
            index, ids = VectorIndex(vectors), batch["id"].to_numpy()
            labels, codes = np.unique(np.array(batch["label"].to_pylist(), object).astype(str), return_inverse=True)
            code_of = dict(zip(labels.tolist(), range(len(labels))))
            wanted = np.array([code_of.get(label, -1) for label in own_labels])
            tops = np.array([min(max((high for _, high in of_anchor), default=0), int(size) + 1) for of_anchor in windows])
            floors = np.array([max(min((s[-1] if len(s) == k else low for (low, _), (_, s) in zip(of_anchor, found)), default=0),
                                   -int(size) - 1) for of_anchor, found in zip(windows, best)])
            full = np.array([all(len(s) == k for _, s in found) for found in best])
            waiting = np.flatnonzero([bool(of_anchor) for of_anchor in windows])
            for share in SHARES:
                now = waiting[~full[waiting]] if share else waiting
                thresholds = floors + ((tops - floors) * share).astype(np.int64)
                now, done = now[np.argsort(thresholds[now], kind="stable")], []
                for start in range(0, len(now), GROUP):
                    group = now[start:start + GROUP]
                    places, rows, scores = index.reaching(queries[group], thresholds[group])
                    fits = ((codes[rows] == wanted[group[places]]) == same_label) & (ids[rows] != own_ids[group[places]])
                    places, rows, scores = places[fits], rows[fits], scores[fits]
                    by_anchor = np.argsort(places, kind="stable")
                    ends = np.searchsorted(places[by_anchor], np.arange(len(group) + 1))
                    for anchor, a, b in zip(group.tolist(), ends, ends[1:]):
                        i, s = ids[rows[by_anchor[a:b]]], scores[by_anchor[a:b]]
                        within = [(s >= low) & (s <= high) for low, high in windows[anchor]]
                        if share and any(np.count_nonzero(w) < k for w in within):
                            continue
                        best[anchor] = [_best(np.append(ids_, i[w]), np.append(scores_, s[w]), k)
                                        for (ids_, scores_), w in zip(best[anchor], within)]
                        done.append(anchor)
                waiting = np.setdiff1d(waiting, done)
        rows = [(a, w, i, s) for a, found in enumerate(best) for w, (ids, scores) in enumerate(found)
                for i, s in zip(ids.tolist(), scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)],
                                         names=["anchor", "window", "id", "score"])

    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, vector: str = "embedding", vector_id: str = "vec_id",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95, block: int = 4096) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the closest harder rows of other labels.

    Components become floor(scale * x) and a score is the inner product with the
    anchor. Higher scores come first, equal ones by the smaller id. An anchor's
    positives are its ``positives`` best other rows with its label. A positive's negatives
    are the first ``negatives`` rows of other labels whose score lies between
    ``lowest`` and ``highest`` percent of the positive's. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id or label, and vectors that are null or hold a null or non-finite
    component take no part; ``anchors`` has the columns of ``vectors``. A shorter vector
    counts as having zeros at its end. A repeated row is a candidate, or an anchor, of its
    own. The caller's other columns are not read. Scores must fit into 62 bits.

    Anchors are taken in blocks of about ``block`` rows. A block travels to every task, which
    reads its share of the vectors once and returns a bounded number of rows per
    anchor, so nothing but the block and its positives passes through the driver.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = named(vector)
        bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return df.where(x.isNotNull() & ~bad & named(vector_id).isNotNull() & named(label).isNotNull()).select(
            named(vector_id).cast("long").alias("id"), named(label).cast("string").alias("label"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("terms"))

    spark = vectors.sparkSession
    vectors, anchors = materialize(usable(vectors), "vectors"), materialize(usable(anchors), "anchors")
    blocks = -(-anchors.count() // block)

    def best(own: pa.Table, windows: list[list[tuple[int, int]]], same_label: bool, k: int) -> DataFrame:
        found = vectors.mapInArrow(search_windows(own, windows, same_label, k),
                                   "anchor long, window long, id long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    path = fresh_dir(spark, "negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        known: list[list[tuple[int, int]]] = [[] for _ in range(own.num_rows)]
        for row in best(own, [[ANY_SCORE]] * own.num_rows, True, positives).orderBy("anchor", "rank").collect():
            known[row.anchor].append((row.id, row.score))
        windows = [[(-(-lowest * score // 100), highest * score // 100) for _, score in of_anchor] for of_anchor in known]
        pairs = spark.createDataFrame(
            [(a, w, anchor_id, i, s) for a, anchor_id in enumerate(own["id"].to_pylist())
             for w, (i, s) in enumerate(known[a])],
            "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        best(own, windows, False, negatives).join(pairs, ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
