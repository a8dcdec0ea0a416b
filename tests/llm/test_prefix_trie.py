"""The prefix trie against a brute-force version on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cadence.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        result.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return result


def check(spark, conversations, **options):
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(conversations)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_random_conversations(spark, block):
    dice = random.Random(block)
    conversations = {}
    for conv in dice.sample(range(-5000, 20000), 60):
        begun = list(dice.choice(list(conversations.values()) or [[]]))[:dice.randint(0, 9)]
        conversations[conv] = begun + [("user", dice.choice(["a", "é", "", "long " * 9])) for _ in range(dice.randint(0, 4))]
    check(spark, conversations, block=block)


def test_many_conversations_end_alike(spark):
    turns = [("user", "hello"), ("assistant", "good day"), ("user", "bye")]
    check(spark, {conv: turns for conv in range(9000)} | {9000: turns[:2], 9001: turns + [("user", "again")]})


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"),
            (2, 6, "", ""), (None, 0, "user", "no conversation")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves, r.saved_tokens) for r in got.collect()) == [
        (0, 1, 2, 1, 5), (1, 1, 2, 1, 5), (2, 1, 2, 1, 0), (3, 1, 1, 1, 0)]


def test_long_conversation_and_turnless_ones(spark):
    check(spark, {1: [("user", str(i % 7)) for i in range(60)], 2: [("user", str(i % 7)) for i in range(50)], 0: []})
    check(spark, {7: [], 8: []})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
