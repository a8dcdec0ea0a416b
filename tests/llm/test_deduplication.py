"""De-duplication operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import xxhash

from cadence.llm.exact_dedup import mark_exact_copies
from cadence.llm.line_dedup import drop_shared_lines
from cadence.llm.repeated_text import drop_repeated_text
from cadence.llm.simhash import near_copies, simhash
from cadence.operators.components import connected_components

SCHEMA = "doc_id long, text string, count long, document_key string"


def table(spark, texts, first=1):
    """Documents with other columns whose names an operator may want for itself."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts, first)], SCHEMA)


def test_exact_copies(spark):
    texts = ["a", "b", "a", None, "", "a ", "A", "long " * 5000, "long " * 5000, "long " * 4999 + "lonk "]
    got = {r.doc_id: r for r in mark_exact_copies(table(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts, 1):
        groups[text or ""].append(i)
    for i, text in enumerate(texts, 1):
        same = groups[text or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), max(same) == i)
        assert (got[i]["count"], got[i].document_key) == (7, "x")


def test_exact_copies_without_ids_and_repeated_rows(spark):
    rows = [(None, "a"), (3, "a"), (None, "b"), (5, "c"), (5, "c"), (None, "d"), (None, "d")]
    got = map(tuple, mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert sorted(got, key=str) == sorted([
        (None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True), (5, 5, 2, True), (5, 5, 2, False),
        (None, None, 2, True), (None, None, 2, False)], key=str)


def test_shared_lines(spark):
    menu = "Home | About us | Contact"
    texts = [f"{menu}\none", f"two\n  {menu.upper()}\t\n{menu}", f"{menu}\n\n{menu}", "short\nx", "short", "short", None,
             "É" * 20, "é" * 20, "É" * 20]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(table(spark, texts)).collect()}
    assert got == {1: ("one", 2, 1), 2: ("two", 3, 2), 3: (texts[2], 3, 0), 4: ("short\nx", 2, 0), 5: ("short", 1, 0),
                   6: ("short", 1, 0), 7: (None, 1, 0), 8: ("É" * 20, 1, 0), 9: ("é" * 20, 1, 0), 10: ("É" * 20, 1, 0)}


def test_a_document_can_lose_all_lines(spark):
    line = "the same line in every document"
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_shared_lines(table(spark, [line] * 3)).collect()}
    assert got == {1: ("", 1), 2: ("", 1), 3: (line, 0)}


def without_repeats(texts, length):
    starts = defaultdict(int)
    for text in texts:
        for i in range(len(text) - length + 1):
            starts[text[i:i + length]] += 1
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        yield bytes(c for c, g in zip(text, gone) if not g), len(text), sum(gone), spans


@pytest.mark.parametrize("length", [8, 20, 50])
@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_repeated_text(spark, length, crowd):
    dice = random.Random(length)
    pieces = ["".join(dice.choices("abé ", k=dice.randint(1, 3 * length))) for _ in range(12)]
    texts = ["".join(dice.choices(pieces, k=dice.randint(0, 5))) + "".join(dice.choices("abcdefg", k=dice.randint(0, 90)))
             for _ in range(60)] + [None, "", "z" * (3 * length), "y" * length, "y" * (length - 1)]
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in drop_repeated_text(table(spark, texts), length=length, crowd=crowd).collect()}
    expected = without_repeats([(t or "").encode() for t in texts], length)
    assert got == dict(enumerate(expected, 1))


def test_a_passage_that_many_documents_quote_takes_no_row_for_each_suffix(spark):
    dice = random.Random(5)
    passage, *around = ("".join(dice.choices("abcdefgh", k=300)) for _ in range(41))
    # Made-up texts that quote one passage between different words.
    texts = [a + passage + a[::-1] for a in around]
    kept = drop_repeated_text(table(spark, texts), crowd=3)
    assert "Generate" not in kept._jdf.queryExecution().toString()
    expected = without_repeats([t.encode() for t in texts], 200)
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in kept.collect()} == dict(
        enumerate(expected, 1))


def test_repeats_in_texts_longer_than_a_chunk(spark):
    dice = random.Random(3)
    passage = "".join(dice.choices("abcdefgh", k=300))
    long = ["".join(dice.choices("abcdefgh", k=400_000)) for _ in range(2)]
    # The passage lies across the place where long texts are cut.
    texts = [long[0][:262_000] + passage + long[0][262_000:], long[1] + passage]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in drop_repeated_text(table(spark, texts)).collect()}
    assert all(300 <= removed <= 304 and spans == 1 for removed, spans in got.values())


def slow_simhash(text, words=3):
    parts = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
             .translate(str.maketrans("\t\n\x0b\f\r", "     ")).split(" ") if w]
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    dice = random.Random(8)
    words = ["".join(dice.choices("abcdeé", k=5)) for _ in range(300)]
    base = [dice.choices(words, k=400) for _ in range(6)]
    texts = [None, "", " \n", "one", "One", "one two", "É a b c"]
    for text in base:
        texts.append(" ".join(text))
        for edits in (1, 1, 2, 6):
            copy = list(text)
            for _ in range(edits):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(" ".join(copy))
    prints = [slow_simhash(t or "") for t in texts]
    assert prints == [simhash((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, p in enumerate(prints):
            for b, q in enumerate(prints):
                if (p ^ q).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_copies(table(spark, texts, 0)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_shared_lines, drop_repeated_text, near_copies])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_documents_of_very_many_lines(spark):
    shared = [f"a line that many documents hold, number {i}" for i in range(50_000)]
    own = [f"a line of one document only, number {i}" for i in range(50_000)]
    mixed = "\n".join(line for pair in zip(shared, own) for line in pair)
    texts = [mixed, "\n".join(shared), "\n".join(shared)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(table(spark, texts)).collect()}
    assert got == {1: ("\n".join(own), 100_000, 50_000), 2: ("", 50_000, 50_000), 3: (texts[2], 50_000, 0)}
