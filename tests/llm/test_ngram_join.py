"""The n-gram join against a brute-force version on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from cadence.llm.ngram_join import similar_documents

SCHEMA = "doc_id long, text string, node string, shingle int"


def brute_force(texts, words, percent):
    sets = []
    for text in texts:
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(parts))
        sets.append({tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= percent * len(one | other):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def check(spark, texts, words=3, percent=80):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA), words=words, percent=percent)
    assert got.columns == ["doc_id", "node", "shingle", "n_shingles", "component_id"]
    got = got.select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(texts)
    assert set(map(tuple, got)) == brute_force(texts, words, percent)


def near_copies(dice, base, count):
    """Chains of texts in which each differs a little from an earlier one."""
    found = [base]
    for _ in range(count):
        words = dice.choice(found).split()
        for _ in range(dice.randint(0, 3)):
            words[dice.randrange(len(words))] = dice.choice("abcdefghij") * 2
        found.append(" ".join(words[:max(1, len(words) - dice.randint(0, 2))]))
    return found


@pytest.mark.parametrize("percent", [60, 85])
def test_random_texts(spark, percent):
    dice = random.Random(percent)
    texts = []
    for size in (5, 12, 30, 30, 80, 300):
        texts += near_copies(dice, " ".join(dice.choice("abcdefghijklmnop") for _ in range(size)), 25)
    common = " ".join(f"w{i}" for i in range(40))
    texts += [f"{common} {' '.join(str(dice.randrange(99)) for _ in range(dice.randint(0, 12)))}" for _ in range(40)]
    check(spark, texts, percent=percent)


def test_odd_texts(spark):
    check(spark, [None, "", " \t\n", "One", "one", "one two", "ONE\x0btwo", "two one", "É x y", "é x y", "É X Y",
                  "a b c", "a b c", "same " * 20_000, "same same same", "word " * 3])


def test_exactly_at_the_threshold(spark):
    words = [f"w{i}" for i in range(22)]
    check(spark, [" ".join(words), " ".join(words[:18]), " ".join(words[:17]), " ".join(words[:16])], percent=80)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "x y z"), (7, "x y z"), (None, ""), (8, "q r s")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (5, 1, None), (5, 1, None), (None, 1, None), (None, 1, None), (7, 1, None), (None, 0, None), (8, 1, 8)]))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
