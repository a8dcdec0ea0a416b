"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits in 8 byte positions. Two fingerprints that differ in at
most two bits share at least six positional bytes. The inverted index therefore
lists fingerprints under every choice of six byte positions and their bytes:
exactly the pairs that reach the guaranteed number of matches meet in a list. (An
index on single bytes, counted afterwards, would emit 1/256 of all pairs.)
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import with_batch_columns
from cadence.llm.columns import NO_ID, id_or_none, named, text_or_empty, unused
from cadence.operators.components import connected_components
from cadence.operators.materialize import materialize

BITS = 64
POSITIONS = 8
SEED = 42
# Shingles whose bits are counted at a time; bounds memory for very long texts.
BLOCK = 1 << 16


def simhash(text: bytes, words: int = 3) -> int:
    """The fingerprint of a UTF-8 text: a bit is 1 when over half the shingles' hashes have it.

    Words lie between ASCII white space and have A to Z in lower case. A text with
    fewer than ``words`` words is one shingle; one without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    spans = zip([0, *ends], ends[min(words, len(parts)) - 1:])
    total, counts = max(1, len(parts) - words + 1), np.zeros(BITS, np.int64)
    hashed = (xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans)
    for start in range(0, total, BLOCK):
        block = np.fromiter(hashed, np.dtype("<u8"), min(BLOCK, total - start))
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """The caller's columns except the text, with the column ``fingerprint`` (a long's 64 bits)."""
    docs = docs.drop(*({"fingerprint"} - {text})).withColumn(text, text_or_empty(text).cast("binary"))

    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [simhash(t, words) for t in batch.column(text).to_pylist()]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]
        return compute

    return with_batch_columns(docs, "fingerprint long", prepare, drop=(text,))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of ``node`` whose distinct ``fingerprint`` differ in at most ``max_bits`` bits, as (a, b).

    A list of the index holds at most 256 ** ``max_bits`` fingerprints, as all others
    of its bytes are fixed. Copies never make a list longer.
    """
    least = POSITIONS - max_bits
    keys = []
    for chosen in combinations(range(POSITIONS), least):
        mask = sum(0xFF << (8 * p) for p in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(mask).alias("positions"),
                             F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")))
    lists = (prints.select(F.struct("fingerprint", "node").alias("member"), F.explode(F.array(*keys)).alias("key"))
             .groupBy("key.positions", "key.bytes").agg(F.collect_list("member").alias("members"))
             .where(F.size("members") > 1))
    differing = F.bit_count(F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint")))
    return (lists.select("members", F.explode("members").alias("one"))
            .select("one", F.explode("members").alias("other"))
            .where((F.col("other.node") < F.col("one.node")) & (differing <= max_bits))
            .select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct())


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3,
                max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the caller's columns except the text, with ``fingerprint`` and
    ``component_id``, the smallest id in the group. Null and empty texts have
    fingerprint 0 and are linked like any other. All rows without an id count as
    one document with the smallest id of all, shown as null. Repeated rows fall
    into the same group. An empty table gives no rows.
    """
    docs = docs.drop(*({"component_id"} - {text, doc_id}))
    (key,) = unused(docs, "document_key")
    rows = materialize(fingerprints(docs.withColumn(key, id_or_none(doc_id)), text, words), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprints")
    groups = connected_components(linked_fingerprints(prints, max_bits))
    found = prints.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    result = rows.join(found.withColumnRenamed("component", "component_id"), "fingerprint")
    return result.select(*[named(c) for c in docs.columns if c not in (text, "fingerprint")], "fingerprint",
                         F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))
