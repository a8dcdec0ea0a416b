"""Hard negatives against a brute-force version on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cadence.llm.hard_negatives import VectorIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def brute_force(rows, anchors, scale=256, positives=5, negatives=3):
    usable = [(i, np.array([math.floor(scale * float(np.float32(x))) for x in v]), label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = set()
    for a, q, own in (r for r in usable if r[0] in anchors):
        ranked = sorted((-int(q @ v), i, label) for i, v, label in usable if i != a)
        for p, i, _ in [r for r in ranked if r[2] == own][:positives]:
            fitting = [r for r in ranked if r[2] != own and 50 * -p <= 100 * -r[0] <= 95 * -p]
            result |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fitting[:negatives], 1)}
    return result


def vectors(dice, count, width=19, spread=1.0):
    return [(i, [dice.gauss(0.2, spread) for _ in range(width)], dice.choice([0, 0, 0, 1, 2])) for i in range(count)]


def check(spark, rows, anchors, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = hard_negatives(df, df.where(df.vec_id.isin(list(anchors))), **options).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(rows, anchors)


@pytest.mark.parametrize("spread", [0.1, 1.0, 1e5])
def test_random_vectors(spark, spread):
    rows = vectors(random.Random(3), 400, spread=spread)
    check(spark, rows, set(range(0, 400, 10)), block=25)


def test_ties_and_one_common_label(spark):
    rows = [(i, [0.5, 0.25 * (i % 3)], int(i % 50 == 0)) for i in range(300)]
    check(spark, rows, {0, 7, 50})


def test_odd_vectors(spark):
    rows = vectors(random.Random(4), 60) + [
        (60, None, 1), (61, [float("nan")] * 19, 1), (62, [float("inf")] * 19, 1), (63, [None] * 19, 1),
        (64, [1.0] * 19, None), (65, [0.0] * 19, 1), (66, [-1.0] * 19, 2)]
    check(spark, rows, set(range(0, 70, 3)))


def test_few_rows_and_empty_table(spark):
    check(spark, [(1, [1.0], 0), (2, [1.0], 0), (3, [0.75], 1)], {1, 2, 3})
    assert hard_negatives(*[spark.createDataFrame([], SCHEMA)] * 2).count() == 0


def test_index_finds_all_that_reach_the_threshold():
    dice = np.random.default_rng(5)
    matrix = dice.integers(-99, 99, (500, 30)) * (dice.random((500, 1)) < 0.9)
    index = VectorIndex(matrix)
    queries = dice.integers(-99, 99, (20, 30))
    scores = queries @ matrix.T
    for threshold in (-10 ** 9, -5000, 0, 1, 20_000, 60_000, 10 ** 9):
        places, rows, reached = index.reaching(queries, np.full(20, threshold))
        assert sorted(zip(places, rows)) == list(zip(*np.nonzero(scores >= threshold)))
        assert (reached == scores[places, rows]).all()
