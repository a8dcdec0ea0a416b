"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import drop_common_lines, drop_repeats, keep_one_near_copy

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)


def made_up_texts(n, words=300):
    dice = random.Random(n)
    return [" ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(words)) for _ in range(n)]


def test_one_near_copy_stays_without_ids_and_with_repeated_ones(spark):
    a, b, c, d, e = made_up_texts(5)
    rows = [(None, a), (None, a), (None, b), (1, c), (1, c), (1, d), (2, d), (None, e), (3, e)]
    got = keep_one_near_copy(spark, table(spark, rows), "").collect()
    assert sorted(r.text for r in got) == sorted([a, b, c, d, e])


def test_a_shared_line_outlives_the_near_copies_that_lost_it(spark):
    # Repeated words make fingerprints that one line does not change.
    a, b, c = [" ".join([text] * 50) for text in made_up_texts(3, words=21)]
    line = "read more in our archive"
    docs = table(spark, [(1, f"{a}\n{line}"), (2, f"{b}\n{line}"), (3, f"{c}\n{line}"), (4, f"{a}\n{line}")])
    got = {r.doc_id: r.text for r in keep_one_near_copy(spark, drop_common_lines(spark, docs, ""), "").collect()}
    assert got == {2: b, 3: c, 4: f"{a}\n{line}"}


def test_only_characters_cut_by_a_repeat_go_with_it(spark):
    (passage,) = made_up_texts(1, words=40)
    # The bytes of é and ĩ end alike, those of é and è begin alike. The replacement characters are made up for the test.
    docs = table(spark, [(1, f"one \ufffd é{passage}é two"), (2, f"six ĩ{passage}è ten"), (3, "a \ufffd b")])
    got = {r.doc_id: (r.text, r.n_chars) for r in drop_repeats(spark, docs, "").collect()}
    assert got == {1: ("one \ufffd  two", 10), 2: ("six  ten", 8), 3: ("a \ufffd b", 5)}
