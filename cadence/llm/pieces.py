"""SentencePiece encoding with BPE models, and decoding.

The library's encoder merges pairs in the order of their scores. The same ids come
from backtracking: take the longest piece at each position, check that it may stand
next to the one before it, and step back where no piece fits. Two pieces may be
neighbours when merging their joined text again gives these two pieces.
"""

from __future__ import annotations

import functools
import re
import string
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cadence.llm.batches import with_batch_columns
from cadence.llm.columns import text_or_empty

SPACE = "▁"  # stands for a space in pieces
# Encoded stretches of text, and pairs of pieces, that a worker remembers before it starts anew.
REMEMBERED = 200_000


class PieceEncoder(dict):
    """Maps a stretch of normalized text to its ids (little-endian 32-bit integers) and remembers them."""

    def __init__(self, path: str):
        super().__init__()
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        ordinary = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i)
                                                   or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in ordinary}
        self.scores = {self.texts[i]: model.get_score(i) for i in ordinary}
        self.longest = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.longest.add_word(text, (len(text) - 1, i))
        self.longest.make_automaton()
        # The longest piece that begins a piece and is shorter.
        self.shorter = {i: next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1)
                                 if text[:n] in self.ids), None) for text, i in self.ids.items()}
        self.sizes = list(map(len, self.texts))
        self.neighbours: dict[tuple[int | None, int], bool] = {}
        self.stretches = self._stretches()

    def _stretches(self) -> re.Pattern:
        """Cuts text where no piece can reach across, so that its stretches can be encoded alone.

        Those places are before spaces, at line breaks, and where a word ends at a
        punctuation mark, as far as the vocabulary has no piece that joins the two.
        """
        inside = {pair for text in self.ids for pair in zip(text, text[1:])}
        if any(b == SPACE != a or "\n" in (a, b) for a, b in inside):
            return re.compile(r".+", re.DOTALL)
        marks = set(string.punctuation) - {b for a, b in inside if a.isalpha()}
        ends = "".join(map(re.escape, sorted(marks)))
        word = rf"{SPACE}*[^\W\d_]++(?=[{SPACE}\n{ends}]|\Z)"
        return re.compile(rf"{word}|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merged(self, text: str) -> list[str]:
        """Join the neighbours that make the piece with the highest score, the first of equals, until none do."""
        parts, scores = list(text), self.scores
        while True:
            best, place = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return parts
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def compatible(self, before: int | None, piece: int) -> bool:
        """Whether ``piece`` may follow ``before`` (None: begin a stretch)."""
        texts = [self.texts[i] for i in (before, piece) if i is not None]
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        self.neighbours[before, piece] = fits = self.merged("".join(texts)) == texts
        return fits

    def __missing__(self, text: str) -> bytes:
        """Encode one stretch by backtracking."""
        sizes, shorter, known = self.sizes, self.shorter, self.neighbours.get
        found = {}  # by start; ends come in order, so the longest match stays
        for end, (before_last, piece) in self.longest.iter(text):
            found[end - before_last] = piece
        if len(found) < len(text):
            packed = self._around_unknown(text)
        else:
            failed = 0  # bit p: nothing that fits leads on from position p
            pieces, place, before, piece = [], 0, None, found[0]
            while True:
                while piece is not None:
                    after = place + sizes[piece]
                    if not failed >> after & 1:
                        fits = known((before, piece))
                        if fits or fits is None and self.compatible(before, piece):
                            break
                    piece = shorter[piece]
                if piece is None:
                    failed |= 1 << place
                    piece = pieces.pop()
                    place -= sizes[piece]
                    before = pieces[-1] if pieces else None
                    piece = shorter[piece]
                    continue
                pieces.append(piece)
                if after == len(text):
                    break
                place, before, piece = after, piece, found[after]
            packed = array("i", pieces).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = packed
        return packed

    def _around_unknown(self, text: str) -> bytes:
        """Encode what lies between characters that no piece holds; these become their bytes' ids."""
        packed, start = [], 0
        for place in [*(p for p in range(len(text)) if text[p] not in self.ids), len(text)]:
            if place > start:
                packed.append(self[text[start:place]])
            if place < len(text):
                packed.append(array("i", self._bytes(text[place])).tobytes())
            start = place + 1
        return b"".join(packed)

    def _bytes(self, character: str) -> list[int]:
        if not self.byte_ids:
            return [self.model.unk_id()]
        return [self.byte_ids[b] for b in character.encode()]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.stretches.findall(self.model.normalize(text))))


@functools.cache
def load_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker: what it remembers serves the worker's later tasks too."""
    return PieceEncoder(path)


class PieceDecoder:
    """Turns ids back into text as the library does."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = ["" if model.is_control(i) else " ⁇ " if model.is_unknown(i)
                      else model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.bytes = {i: int(self.texts[i][3:5], 16) for i in range(size) if model.is_byte(i)}
        self.byte_ids = np.array(sorted(self.bytes), np.int64)

    def decode(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        if len(self.byte_ids) and ((ids >= self.byte_ids[0]) & (ids <= self.byte_ids[-1])).any():
            return self.model.decode(ids.tolist())
        text = "".join(map(self.texts.__getitem__, ids.tolist()))
        return text[1:] if text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace the text by ``token_ids``, its ids under the BPE model file ``model``.

    Without begin and end ids. Null and empty texts have none. Characters that no
    piece holds become their bytes' ids, or the unknown id if the model has no
    bytes. Every executor must be able to read the model's path.
    """
    def prepare():
        encoder = load_encoder(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [encoder.encode(t.as_py()) for t in batch.column(text)]
            ends = np.cumsum([0, *map(len, found)]) // 4
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.frombuffer(b"".join(found), "<i4")))]
        return compute

    docs = docs.drop(*({"token_ids"} - {text})).withColumn(text, text_or_empty(text))
    return with_batch_columns(docs, "token_ids array<int>", prepare, drop=(text,))


def decode_pieces(docs: DataFrame, model: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for. Null ids give an empty text."""
    def prepare():
        decoder = PieceDecoder(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array([decoder.decode(np.asarray(ids.values) if ids.is_valid else ())
                              for ids in batch.column(token_ids)], pa.string())]
        return compute

    return with_batch_columns(docs.drop("decoded"), "decoded string", prepare)
