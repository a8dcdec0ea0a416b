"""Exact top-k search by integer inner product, with MaxScore pruning.

Every component of a vector is a term, and the values of all candidates for it
are the term's postings. For each query, terms are ordered by how much they can
still add to a score. The essential ones are read for every candidate; once
the others together cannot lift a new candidate into the top k, they are probed
only for candidates that can still compete.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.columns import named

# Terms read between two prunings.
STEP = 8


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray,
                  candidate_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's ``k`` best candidates, itself excluded.

    Equal scores go to the smaller id. All arithmetic is on 64-bit integers.
    """
    postings = np.ascontiguousarray(candidates.T)
    low, high = candidates.min(axis=0, initial=0), candidates.max(axis=0, initial=0)
    found = []
    for query, own in zip(queries, query_ids):
        least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
        order = np.argsort(least - most, kind="stable")
        # What the terms from each place on can add at most, counted from their least values.
        left = np.append(np.cumsum((most - least)[order][::-1])[::-1], 0)
        alive = np.flatnonzero(candidate_ids != own)
        gained, threshold, all_read = np.zeros(len(alive), np.int64), -1, len(alive) == len(candidate_ids)
        for start in range(0, len(order), STEP):
            terms = order[start:start + STEP]
            lists = postings[terms] if all_read else postings[np.ix_(terms, alive)]
            gained += query[terms] @ lists - least[terms].sum()
            if len(alive) > k:
                threshold = max(threshold, np.partition(gained, -k)[-k])
                rest = left[min(start + STEP, len(order))]
                # While the rest could lift a candidate from nothing, every posting is essential.
                if rest < threshold:
                    competing = gained + rest >= threshold
                    if not competing.all():
                        alive, gained, all_read = alive[competing], gained[competing], False
        scores = gained + least.sum()
        best = np.lexsort((candidate_ids[alive], -scores))[:k]
        found += zip([int(own)] * len(best), candidate_ids[alive][best].tolist(), scores[best].tolist())
    return found


def top_k(queries: DataFrame, candidates: DataFrame, vector: str = "embedding", vector_id: str = "vec_id",
          k: int = 10, scale: int = 1024, block: int = 4096) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Components become floor(scale * x). Returns query_id, rank (from 1), vec_id and
    score; equal scores rank by the smaller id. A query is never its own candidate:
    rows with its id are left out. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id. A shorter vector
    counts as having zeros at its end. Scores must fit into 64 bits.

    Queries and candidates are cut into blocks of about ``block`` rows. Every pair
    of blocks is one group of work, whose k best per query are merged afterwards.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = named(vector)
        bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return df.where(x.isNotNull() & ~bad & named(vector_id).isNotNull()).select(
            named(vector_id).cast("long").alias("id"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("terms"))

    queries, candidates = usable(queries), usable(candidates)
    rows, columns = (max(1, -(-df.count() // block)) for df in (queries, candidates))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id", "terms"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def search(wanted: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for part in (wanted, offered) for v in part["terms"]), default=0)

        def matrix(part: pd.DataFrame) -> np.ndarray:
            out = np.zeros((len(part), width), np.int64)
            for row, v in zip(out, part["terms"]):
                row[:len(v)] = v
            return out

        best = best_in_shard(matrix(wanted), wanted["id"].to_numpy(), matrix(offered),
                             offered["id"].to_numpy(), k) if len(wanted) and len(offered) else []
        return pd.DataFrame(best, columns=["query_id", "vec_id", "score"]).astype("int64")

    cell = ["query_block", "candidate_block"]
    best = (dealt(queries, cell[0], rows, cell[1], columns).groupBy(*cell)
            .cogroup(dealt(candidates, cell[1], columns, cell[0], rows).groupBy(*cell))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
