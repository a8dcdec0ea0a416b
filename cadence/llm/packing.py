"""Pack tokenized documents into training sequences of equal length.

Documents are cut at full windows. What remains of them is packed by minimum bin
slack: for every window a subset-sum over the remaining lengths, kept as a bitset,
finds the multiset of lengths that comes closest to filling it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cadence.llm.columns import named, text_or_empty

SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizer.json`` file.

    Its merges are in the order of their ids, so the ids are the ranks.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Vocabulary files write bytes as printable characters: printable ones as themselves,
    # the others as the characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
             if piece not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """The tokenizer as a function from a text to its ids.

    Its word pattern gives up on a million white-space characters in a row. The slower library
    that the file is made for encodes such texts.
    """
    encoding = load_encoding(path)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity``.

    ``counts`` holds how many there are. The longest length is always taken.
    """
    lengths = sorted(counts, reverse=True)
    taken = {lengths[0]: 1}
    room = capacity - lengths[0]
    reach, steps, within = 1, [], (1 << (room + 1)) - 1  # bit s: sum s can be reached
    for length in lengths:
        left, part = min(counts[length] - taken.get(length, 0), room // length), 1
        while left and not reach >> room & 1:
            part = min(part, left)
            steps.append((reach, length, part))
            reach |= reach << length * part & within
            left, part = left - part, part * 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    for before, length, part in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + part
            total -= length * part
    return taken


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of the documents once.

    Windows that the remaining lengths fill exactly take whole remainders. The
    others are laid end to end and cut at every ``capacity`` tokens, and the
    last of them into lengths that are powers of two. So no sequence needs padding,
    provided that ``capacity`` is a power of two.
    """
    sequences, waiting = [], defaultdict(list)
    for doc, length in enumerate(lengths):
        full = length - length % capacity
        sequences += [[(doc, start, capacity)] for start in range(0, full, capacity)]
        if length > full:
            waiting[length - full].append((doc, full, length - full))
    loose, counts = [], {length: len(pieces) for length, pieces in waiting.items()}
    while counts:
        window = fullest_window(counts, capacity)
        exact = sum(length * n for length, n in window.items()) == capacity
        for _ in range(min(counts[length] // n for length, n in window.items())):
            pieces = [waiting[length].pop() for length, n in window.items() for _ in range(n)]
            if exact:
                sequences.append(pieces)
            else:
                loose += pieces
            for length, n in window.items():
                counts[length] -= n
        counts = {length: n for length, n in counts.items() if n}

    left = sum(length for _, _, length in loose)
    room, sequence = 0, None
    for doc, start, length in loose:
        while length:
            if not room:
                room, sequence = min(capacity, 1 << (left.bit_length() - 1)), []
                left -= room
                sequences.append(sequence)
            cut = min(room, length)
            sequence.append((doc, start, cut))
            start, length, room = start + cut, length - cut, room - cut
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                   capacity: int = 1024, end_id: int = 0, pool_tokens: int = 1 << 24) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` file that every
    executor can read. Returns one row per piece of a document: doc_id, start (the
    document's ids before the piece), length, token_ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id and offset (the piece's place in its
    sequence). Each task packs its own documents, ``pool_tokens`` ids at a time, so
    nothing is shuffled and a task holds no more than that and one document.

    A null or empty text is the end id alone. Repeated rows are packed each on its
    own, and rows without an id keep a null one. An empty table gives no rows.
    """
    docs = docs.select(named(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))

    def flush(ids: list, tokens: list[np.ndarray], first: int) -> tuple[int, pa.RecordBatch]:
        sequences = pack([len(t) for t in tokens], capacity)
        rows = []
        for number, pieces in enumerate(sequences, first):
            offset = 0
            for doc, start, length in pieces:
                rows.append((ids[doc], start, length, tokens[doc][start:start + length].tobytes(),
                             len(tokens[doc]), number, offset))
                offset += length
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        return first + len(sequences), pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        end = np.array([end_id], "<u4")
        number = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc, content in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc)
                tokens.append(np.concatenate([encode(content.as_py()), end]))
                held += len(tokens[-1])
                if held >= pool_tokens:
                    number, packed = flush(ids, tokens, number)
                    ids, tokens, held = [], [], 0
                    yield packed
        if ids:
            yield flush(ids, tokens, number)[1]

    return docs.mapInArrow(run, SCHEMA)
