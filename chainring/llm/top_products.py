"""Exact best inner products from an impact-ordered index.

Components are quantised to integers. Each block of the index keeps, for each
dimension, the postings of its vectors by descending size of their component,
in segments of equal size. A query visits the segments whose impact (its own
weight times that size) is above a cut, and adds them up for all their members
at once. Nothing left unseen has more impact than the cut, which bounds every
member's score from above; members whose bound stays below the best scores so
far are ruled out. The cut is lowered until few members are possible, and these
are scored exactly. The next block starts from the best scores and the cut of
the one before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.shards import BEST, best_members

SCALE = 64
#: Members that may be left for exact scores: this share of a block, or a few times the result.
POSSIBLE = 0.2
#: Members of a block: their sums stay in a processor's cache.
BLOCK = 4096
#: Share of the first block's postings that a query visits before it looks at the bounds.
FIRST_VISITED = 0.3


class Block:
    """Posting segments of some of a shard's vectors."""

    def __init__(self, vectors: np.ndarray):
        columns = np.ascontiguousarray(vectors.T)
        self.count = len(vectors)
        members = np.argsort(-np.abs(columns), axis=1, kind="stable")
        values = np.take_along_axis(columns, members, axis=1)
        sizes = np.abs(values)
        # The smallest types that hold them, since every query reads them again.
        self.members, self.values = members.astype(np.uint16), values.astype(np.min_scalar_type(-int(sizes.max()) - 1))
        self.dimension, start = np.nonzero(np.diff(sizes, axis=1, prepend=np.inf))
        self.size = sizes[self.dimension, start]
        self.postings = np.diff(np.r_[self.dimension * self.count + start, columns.size])

    def first_cut(self, query: np.ndarray) -> float:
        """The impact above which about `FIRST_VISITED` of the postings lie."""
        impact = np.abs(query)[self.dimension] * self.size
        order = np.argsort(-impact)
        return impact[order][np.searchsorted(np.cumsum(self.postings[order]), FIRST_VISITED * self.members.size)]

    def bounds(self, query: np.ndarray, cut: float) -> np.ndarray:
        """The highest score that each member can have by its postings with an impact above `cut`."""
        seen = np.abs(query)[self.dimension] * self.size > cut
        upto = np.bincount(self.dimension[seen], self.postings[seen], len(query)).astype(np.int64)
        at = np.concatenate([members[:n] for members, n in zip(self.members, upto)])
        above = np.concatenate([values[:n] for values, n in zip(self.values, upto)]) * np.repeat(query, upto) - cut
        return np.bincount(at, above, self.count) + np.count_nonzero(query) * cut


class Index:
    """The blocks of one shard."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.blocks = [Block(vectors[first:first + BLOCK]) for first in range(0, len(vectors), BLOCK)]

    def best(self, query: np.ndarray, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the shard's best members, best first, but not row `own`."""
        rows, scores, least = np.zeros(0, np.int64), np.zeros(0), -np.inf
        cut = self.blocks[0].first_cut(query)
        for number, block in enumerate(self.blocks):
            few = max(4 * BEST, POSSIBLE * block.count)
            while True:
                most = block.bounds(query, cut)
                possible = np.flatnonzero(most >= least)
                possible = possible[possible + number * BLOCK != own]
                if len(rows) < BEST < len(possible):
                    leaders = possible[np.argpartition(-most[possible], BEST)[:BEST]] + number * BLOCK
                    least = max(least, (self.vectors[leaders] @ query).min())
                    possible = possible[most[possible] >= least]
                if len(possible) <= few or not cut:
                    break
                cut = np.floor(0.8 * cut)
            rows = np.r_[rows, possible + number * BLOCK]
            scores = np.r_[scores, self.vectors[possible + number * BLOCK] @ query]
            first = np.lexsort((rows, -scores))[:BEST]
            rows, scores = rows[first], scores[first]
            if len(rows) == BEST:
                least = scores[-1]
            if len(possible) < few / 2:
                cut = np.ceil(1.1 * cut)
        return rows, scores


def top_products(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The 20 largest inner products of each of `queries` with `vectors` (both vec_id, embedding).

    Components x count as floor(64 * x); sums must stay below 2**53. A query
    does not meet its own row, but copies of it. Vectors that are null or hold
    null or non-finite components take no part. Repeated query rows are
    answered once, different queries of one vec_id each. Returns query_id, rank
    (from 1, ties to the smaller vec_id), vec_id, score; no rows for an empty
    table.
    """
    def quantised(rows: DataFrame) -> DataFrame:
        known = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        return rows.where(known).select(
            "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("embedding"))

    return best_members(quantised(vectors), quantised(queries), Index, "long")


def top_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vec_id of `embeddings`, the best of the whole table."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
