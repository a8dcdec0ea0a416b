"""A text-quality classifier built on learned subword embeddings.

Every word and character n-gram has a hashed vector. A document is the average of
its vectors, and a softmax over it gives the probability of each label. Vectors
and output weights are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import with_batch_columns
from cadence.llm.columns import named, text_or_empty

# Stands for "the same word again", the one word pair that means the same for every word.
AGAIN = "\x00again"
# Words that a task remembers before it starts anew.
REMEMBERED = 600_000


def ngrams(word: str, shortest: int, longest: int) -> list[str]:
    """The word with marks at its ends, and its n-grams."""
    marked = f"<{word}>"
    return [marked, *(marked[i:i + n] for n in range(shortest, longest + 1)
                      for i in range(len(marked) - n + 1))]


@dataclass(frozen=True)
class Settings:
    """``buckets`` vectors of ``size`` numbers; n-grams of ``shortest`` to ``longest`` characters."""

    buckets: int = 1 << 17
    size: int = 8
    shortest: int = 3
    longest: int = 3
    epochs: int = 5
    rate: float = 1.0
    seed: int = 7

    def features(self, word: str) -> list[int]:
        if word == AGAIN:
            return [crc32(AGAIN.encode()) % self.buckets]
        return [crc32(g.encode("utf-8", "replace")) % self.buckets
                for g in ngrams(word, self.shortest, self.longest)]


@dataclass(frozen=True)
class QualityModel:
    """The trained model, with each hashed vector already multiplied by the output weights.

    The softmax of two labels depends on the difference of their outputs only, and that
    is the average of one number per n-gram.
    """

    settings: Settings
    gains: np.ndarray
    offset: float

    @cached_property
    def scorer(self) -> Scorer:
        """One scorer per copy of the model: what it remembers serves a worker's later tasks too."""
        return Scorer(self)


class Scorer(dict):
    """Maps a word to the sum of its gains (real part) and their number (imaginary part)."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.settings, self.gains = model.settings, model.gains.tolist()
        self.offset = model.offset
        self.again = self[AGAIN]

    def __missing__(self, word: str) -> complex:
        found = self.settings.features(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = complex(sum(map(self.gains.__getitem__, found)), len(found))
        return value

    def score(self, text: str) -> float:
        words = text.split()
        total = sum(map(self.__getitem__, words), self.again * sum(map(eq, words, words[1:])))
        output = self.offset + (total.real / total.imag if words else 0.0)
        return float(1 / (1 + np.exp(-output)))


def count_features(text: str, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their shares."""
    words = text.split()
    times = Counter(words)
    times[AGAIN] = sum(map(eq, words, words[1:]))
    totals = Counter()
    for word, n in times.items():
        for feature in settings.features(word):
            totals[feature] += n
    counts = np.array(list(totals.values()), np.float64)
    return np.array(list(totals), np.int64), counts / max(1.0, counts.sum())


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: Settings) -> QualityModel:
    """Fit vectors and output weights on (features, shares, label 0 or 1), one example at a time.

    The rarer label weighs as much as the other one. Without examples of both
    labels there is nothing to learn, and every text scores one half.
    """
    random = np.random.default_rng(settings.seed)
    vectors = random.uniform(-1, 1, (settings.buckets, settings.size)) / settings.size
    weights, bias = np.zeros((2, settings.size)), np.zeros(2)
    sums = np.bincount([label for _, _, label in examples], minlength=2)
    steps = settings.epochs * len(examples) if sums.all() else 0
    order = np.concatenate([random.permutation(len(examples)) for _ in range(settings.epochs)]) if steps else []
    for step, place in enumerate(order):
        features, shares, label = examples[place]
        rate = settings.rate * (1 - step / steps) * len(examples) / (2 * sums[label])
        hidden = shares @ vectors[features]
        output = weights @ hidden + bias
        chance = np.exp(output - output.max())
        error = chance / chance.sum()
        error[label] -= 1
        vectors[features] -= np.outer(shares, rate * (weights.T @ error))
        weights -= rate * np.outer(error, hidden)
        bias -= rate * error
    return QualityModel(settings, vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                label: str = "quality", sample: int = 2000, settings: Settings = Settings()) -> QualityModel:
    """Train on the documents of at most ``sample`` labels, chosen by a hash of the id.

    ``labels`` has one label per document id; labels other than 0 and 1 are left
    out. Whole texts are turned into feature counts on the executors, and only
    those reach the driver.
    """
    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [count_features(t.as_py(), settings) for t in batch.column("text")]
            return [pa.array([f for f, _ in found], pa.list_(pa.int64())),
                    pa.array([s for _, s in found], pa.list_(pa.float64()))]
        return compute

    chosen = (labels.select(named(doc_id).alias("id"), named(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    # ``sample`` bounds the broadcast side.
    texts = docs.select(named(doc_id).alias("id"), text_or_empty(text).alias("text")).join(
        F.broadcast(chosen), "id")
    rows = with_batch_columns(texts, "features array<bigint>, shares array<double>", prepare, drop=("text",))
    examples = sorted(rows.collect(), key=lambda r: (r.id, r.label))
    return train([(np.array(r.features, np.int64), np.array(r.shares), r.label) for r in examples], settings)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 from one half on.

    Whole texts count. A null text equals an empty one, which has no n-grams and gets
    the score that the model gives on no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        scorer = shared.value.scorer

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            scores = np.array([scorer.score(t.as_py() or "") for t in batch.column(text)], np.float64)
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
        return compute

    docs = docs.drop(*({"score", "predicted"} - {text})).withColumn(text, named(text).cast("string"))
    return with_batch_columns(docs, "score double, predicted int", prepare)
