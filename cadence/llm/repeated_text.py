"""Removal of long passages that occur more than once in a corpus, to the byte.

Two equal strings of ``length`` bytes agree in everything inside them. In
particular they have the same anchor: the stretch of ``length`` // 3 bytes with the
smallest hash. Neighbouring suffixes mostly share their anchor, so a document falls
into a few runs of suffixes, and a run whose anchor occurs nowhere else holds no
repeat. Runs with the same anchor and the same text throughout are repeats as a
whole. What is left are the edges of repeated passages. Their suffixes are put
into order: sampled splitters deal them into ranges by the leading bytes of their
anchor, and each range is sorted by multikey quicksort, which leaves equal suffixes
next to each other. Equal anchors never lie on both sides of a splitter.

A passage that very many documents quote has as many different surroundings, and its
anchor would fill one range. The texts around such anchors are searched in the same way
again, as documents of their own with a longer anchor. That leaves fewer suffixes at the
edges each time, until an anchor is a whole suffix and has no surroundings. So every text
takes a few runs, not a row for each suffix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import with_batch_columns
from cadence.llm.columns import named, text_or_empty, unused
from cadence.operators.materialize import materialize

# Odd multipliers of the rolling hash and of the mixing step, and the byte values' random codes.
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
# Bytes hashed at a time. Longer texts are cut with an overlap of one suffix.
CHUNK = 1 << 18
PLACE = np.uint64(20)  # bits for a place within two chunks
# What a cut leaves of a character at the start and at the end of a piece of UTF-8 text.
CUT_START = re.compile(rb"\A[\x80-\xbf]{1,3}")
CUT_END = re.compile(rb"(?:[\xc0-\xff]|[\xe0-\xff][\x80-\xbf]|[\xf0-\xff][\x80-\xbf]{2})\Z")
# Bytes of run texts sorted at a time, unless one anchor has more.
SORTED = 1 << 20


def _powers(base: int) -> np.ndarray:
    powers = np.full(1 << 20, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(MIX)
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(MIX)


def suffix_runs(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same anchor of ``anchor`` bytes, over texts laid end to end.

    Returns for each run its start, its number of suffixes, the anchor's start,
    the anchor's hash and the hash of the whole run's text. Suffixes shorter than
    ``length`` bytes are in no run.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    total, width = len(joined) - length + 1, length - anchor + 1
    if total < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(CODES[joined] * UP[:len(joined)], out=sums[1:])
    anchors = _mixed((sums[anchor:] - sums[:-anchor]) * DOWN[:len(joined) - anchor + 1])

    # Smallest hash in every window of ``width`` anchors, the first of equals: minima from both
    # ends of blocks of that width. The low bits of each value hold its place.
    ranked = (anchors >> PLACE << PLACE) | np.arange(len(anchors), dtype=np.uint64)
    blocks = np.pad(ranked, (0, -len(ranked) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:total], ahead[width - 1:width - 1 + total])
    chosen = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    for end in np.cumsum([len(t) for t in texts])[:-1]:
        chosen[max(0, end - length + 1):end] = -1  # these would reach into the next text
    starts = np.flatnonzero(np.diff(chosen, prepend=-2))
    counts = np.diff(np.append(starts, total))
    inside = chosen[starts] >= 0
    starts, counts, places = starts[inside], counts[inside], chosen[starts][inside]
    whole = (sums[starts + counts - 1 + length] - sums[starts]) * DOWN[starts]
    # The run's length and the anchor's place in it are part of its text's identity.
    whole = _mixed(whole ^ (counts.astype(np.uint64) << np.uint64(32)) ^ (places - starts).astype(np.uint64))
    return starts, counts, places, anchors[places].view(np.int64), whole.view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[tuple[int, ...]], list[bytes]]]:
    """Texts of (keys, text) batches in chunks, each text with its keys and its first byte's place in the document."""
    sources, texts, size = [], [], 0
    for batch in batches:
        *keys, values = batch.columns
        for *key, value in zip(*[k.to_pylist() for k in keys], values):
            text = value.as_py()
            for start in range(0, len(text) - length + 1, CHUNK):
                part = text[start:start + CHUNK + length - 1]
                sources.append((*key, start))
                texts.append(part)
                size += len(part)
                if size >= CHUNK:
                    yield sources, texts
                    sources, texts, size = [], [], 0
    if texts:
        yield sources, texts


def _in_filter(anchors: np.ndarray, words: np.ndarray) -> np.ndarray:
    place = anchors % (64 * len(words))
    return (words[place >> 6] >> (place & 63) & 1).astype(bool)


def _runs(docs: DataFrame, length: int, anchor: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(anchor, run, keys, start, suffixes) of the runs in the (keys, text) rows of ``docs``.

    With a filter ``wanted``, only runs whose anchor is in it.
    """
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)
    names = docs.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sources, texts in _chunks(batches, length):
            starts, counts, _, anchors, whole = suffix_runs(texts, length, anchor)
            if shared is not None:
                hits = _in_filter(anchors, shared.value)
                starts, counts, anchors, whole = starts[hits], counts[hits], anchors[hits], whole[hits]
            begins = np.cumsum([0, *map(len, texts)])
            text = np.searchsorted(begins, starts, side="right") - 1
            *keys, bases = np.array(sources, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (anchors, whole, *[k[text] for k in keys],
                                       starts - begins[text] + bases[text], counts)],
                names=["anchor", "run", *names, "start", "suffixes"])

    return docs.mapInArrow(run, ", ".join(f"`{c}` long" for c in ["anchor", "run", *names, "start", "suffixes"]))


def _anchor_filter(anchors: DataFrame, max_bits: int) -> np.ndarray:
    """A Bloom filter with one probe, in words of 64 bits: 16 bits per anchor, ``max_bits`` at most.

    Beyond that more runs pass, which costs time and changes no result.
    """
    bits = min(max_bits, max(64, 1 << (16 * anchors.count()).bit_length()))
    place = F.pmod("anchor", F.lit(bits))
    words = anchors.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return found


def _edge_texts(docs: DataFrame, length: int, anchor: int, wanted: np.ndarray) -> DataFrame:
    """(lead, anchor, run, text, copies) of the runs whose anchor is in the filter, each once per task."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for _, texts in _chunks(batches, length):
            starts, counts, places, anchors, whole = suffix_runs(texts, length, anchor)
            joined = b"".join(texts)
            for i in np.flatnonzero(_in_filter(anchors, shared.value)).tolist():
                key = int(anchors[i]), int(whole[i])
                if key in found:
                    found[key][2] += 1
                else:
                    found[key] = [joined[places[i]:places[i] + anchor],
                                  joined[starts[i]:starts[i] + counts[i] - 1 + length], 1]
        if found:
            keys, values = zip(*found), zip(*found.values())
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip((*keys, *values), kinds)],
                names=["anchor", "run", "lead", "text", "copies"])

    return docs.mapInArrow(run, "anchor long, run long, lead binary, text binary, copies long")


def equal_suffixes(words: np.ndarray) -> np.ndarray:
    """Which rows of ``words`` equal another row, by multikey quicksort.

    Rows are divided by their first word, every part by the next one, and so on.
    A row that is alone in its part needs no further words.
    """
    order, part = np.arange(len(words)), np.zeros(len(words), np.int64)
    for word in range(words.shape[1]):
        values = words[order, word]
        place = np.lexsort((values, part))
        order, part, values = order[place], part[place], values[place]
        part = np.cumsum(np.append(True, (part[1:] != part[:-1]) | (values[1:] != values[:-1]))[:len(order)])
        tied = np.bincount(part)[part] > 1 if len(part) else part > 0
        order, part = order[tied], part[tied]
    return order


def _repeats_at_edges(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, run, first, last): the repeated suffixes of every run, as ranges counted from its start."""
    def compare(rows: dict[tuple[int, int], list]) -> pa.RecordBatch:
        counts = np.array([len(text) - length + 1 for text, _ in rows.values()])
        joined = np.frombuffer(b"".join(text for text, _ in rows.values()) + bytes(8), np.uint8)
        run = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = np.repeat(np.cumsum([0, *(len(text) for text, _ in rows.values())])[:-1], counts) + within
        # Words of eight bytes from every place; the last one overlaps if the length is no multiple.
        views = np.lib.stride_tricks.sliding_window_view(joined, 8)
        every = np.ascontiguousarray(views).view(np.uint64).ravel()
        offsets = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
        repeated = np.zeros(len(run), bool)
        repeated[equal_suffixes(every[place[:, None] + np.array(offsets)])] = True
        repeated |= np.array([copies > 1 for _, copies in rows.values()])[run]
        edge = np.diff(np.where(repeated, run + 1, 0), prepend=0, append=0) != 0
        bounds = np.flatnonzero(edge)
        first, last = bounds[:-1], bounds[1:] - 1
        kept = repeated[first] if len(first) else np.zeros(0, bool)
        first, last = first[kept], last[kept]
        keys = np.array(list(rows), np.int64).reshape(-1, 2)[run[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (keys[:, 0], keys[:, 1], within[first], within[last])],
            names=["anchor", "run", "first", "last"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, lead = {}, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size >= SORTED and row["lead"] != lead:
                    yield compare(rows)
                    rows, size = {}, 0
                lead, key = row["lead"], (row["anchor"], row["run"])
                if key in rows:
                    rows[key][1] += row["copies"]
                else:
                    rows[key] = [row["text"], row["copies"]]
                    size += len(row["text"])
        if rows:
            yield compare(rows)

    return (texts.repartitionByRange("lead").sortWithinPartitions("lead")
            .mapInArrow(sort, "anchor long, run long, first long, last long"))


def _repeats_in_crowds(texts: DataFrame, length: int, anchor: int, filter_bits: int, crowd: int) -> DataFrame:
    """The same as ``_repeats_at_edges``, for anchors with more run texts than one task should hold."""
    texts = materialize(texts.groupBy("anchor", "run").agg(F.first("text").alias("text"), F.sum("copies").alias("copies")),
                        "repeated-text")
    key = [F.col("anchor").alias("around"), F.col("run").alias("inside")]
    copied = texts.where("copies > 1").select(
        *key, F.lit(0).cast("long").alias("first"), (F.octet_length("text") - length).cast("long").alias("last"))
    found = copied.union(repeated_suffixes(
        texts.select(*key, "text"), length, length - (length - anchor) // 4, filter_bits, crowd))
    # Ranges that meet or overlap become one.
    before = Window.partitionBy("around", "inside").orderBy("first", "last")
    begins = F.col("first") > F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)) + 1
    return (found.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0)))
            .withColumn("range", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("around", "inside", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(F.col("around").alias("anchor"), F.col("inside").alias("run"), "first", "last"))


def repeated_suffixes(docs: DataFrame, length: int, anchor: int, filter_bits: int = 1 << 28,
                      crowd: int = 1000) -> DataFrame:
    """(keys, first, last): ranges of places in ``docs`` where a string starts that starts anywhere else too.

    ``docs`` has columns of whole numbers that tell its rows apart, and then the ``text`` in bytes. Strings
    have ``length`` bytes and are compared by way of anchors of ``anchor`` bytes. The ranges of a text can touch.
    """
    keys = docs.columns[:-1]
    shared = materialize(
        _runs(docs, length, anchor).groupBy("anchor")
        .agg(F.count("*").alias("runs"), F.min("run").alias("run"), F.max("run").alias("other"))
        .where("runs > 1").select("anchor", "run", (F.col("run") != F.col("other")).alias("mixed")), "repeated-text")
    wanted = _anchor_filter(shared.where("mixed").select("anchor"), filter_bits)
    around = materialize(_edge_texts(docs, length, anchor, wanted), "repeated-text")
    # Written first, so that its size is known and the texts are only shuffled for a long list.
    crowded = materialize(around.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "repeated-text")
    edges = _repeats_at_edges(around.join(crowded, "anchor", "left_anti"), length)
    if anchor < length and not crowded.isEmpty():
        edges = edges.union(_repeats_in_crowds(
            around.join(crowded, "anchor", "left_semi"), length, anchor, filter_bits, crowd))
    # A run whose anchor always has the same text around it is repeated up to its last suffix.
    repeats = shared.where("not mixed").select(
        "anchor", "run", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("last")).union(edges)
    return (_runs(docs, length, anchor, _anchor_filter(shared.select("anchor"), filter_bits))
            .join(repeats, ["anchor", "run"])
            .select(*keys, (F.col("start") + F.col("first")).alias("first"),
                    (F.col("start") + F.coalesce("last", F.col("suffixes") - 1)).alias("last")))


def drop_repeated_text(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 200,
                       filter_bits: int = 1 << 28, crowd: int = 1000, whole_characters: bool = False) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that starts anywhere else in the corpus too.

    Texts are UTF-8 bytes. A repeat may lie in the same document and overlap itself,
    but never runs from one document into the next. All repeats are judged on the
    input, so no copy of a passage stays. Returns the caller's columns except the
    text, with ``kept`` (the remaining bytes, joined), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed stretches). With ``whole_characters``, what a removed stretch
    leaves of a character at its ends is removed too.

    A null text equals an empty one. Repeated rows are copies of each other. An empty
    table gives no rows. ``length`` must be at least 8. One task sorts the texts around
    an anchor if there are at most ``crowd``; the result does not depend on it.
    """
    results = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*(set(results) - {text, doc_id}))
    key, spans = unused(docs, "document_key", "spans")
    rows = docs.withColumns({key: F.xxhash64(named(doc_id), text_or_empty(text)),
                             text: text_or_empty(text).cast("binary")})
    removed = repeated_suffixes(rows.select(key, text), length, max(1, length // 3), filter_bits, crowd)
    removed = removed.groupBy(key).agg(
        F.collect_list(F.struct("first", "last")).alias(spans))

    def prepare():
        def cut(content: bytes, ranges: list | None) -> tuple[bytes, int, int, int]:
            kept, place, stretches = [], 0, 0
            for first, last in sorted((r["first"], r["last"] + length) for r in ranges or ()):
                if first > place or not stretches:
                    kept.append(content[place:first])
                    stretches += 1
                place = max(place, last)
            kept.append(content[place:])
            if whole_characters:
                kept[1:] = [CUT_START.sub(b"", piece) for piece in kept[1:]]
                kept[:-1] = [CUT_END.sub(b"", piece) for piece in kept[:-1]]
            left = b"".join(kept)
            return left, len(content), len(content) - len(left), stretches

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [cut(t.as_py(), s.as_py()) for t, s in zip(batch.column(text), batch.column(spans))]
            columns = zip(*found) if found else [()] * 4
            return [pa.array(c, k) for c, k in zip(columns, (pa.binary(), *[pa.int64()] * 3))]
        return compute

    return with_batch_columns(
        rows.join(removed, key, "left").drop(key),
        "kept binary, n_bytes long, n_removed long, n_spans long", prepare, drop=(text, spans))
