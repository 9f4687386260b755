"""Approximate nearest neighbours by counting collisions on single projections.

Each shard of the index keeps its vectors sorted along `PROJECTIONS` random
directions. A query opens a window around its own projection in each of these
arrays and widens all of them step by step (virtual rehashing), so nothing is
hashed again for a larger radius. A vector that has come into at least
`COLLISIONS` windows is scored exactly. The search ends when the windows are
so wide that a vector as near as the worst of the best found would have been
counted often enough, but for a chance of `MISSED`.

Vectors get one more component that puts all of a shard on one sphere; the
largest inner product then belongs to the smallest distance.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chainring.llm.shards import BEST, best_members
from chainring.llm.similar_vectors import usable

PROJECTIONS, COLLISIONS = 16, 12
MISSED = 0.04


@lru_cache
def _reach() -> float:
    """Half a window's width, as a multiple of a distance, at which vectors that far away are rarely missed."""
    low, high = 0.0, 8.0
    for _ in range(50):
        middle = (low + high) / 2
        inside = erf(middle / sqrt(2))
        missed = sum(comb(PROJECTIONS, k) * inside ** k * (1 - inside) ** (PROJECTIONS - k) for k in range(COLLISIONS))
        low, high = (middle, high) if missed > MISSED else (low, middle)
    return high


class Index:
    """Sorted projections of one shard."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        square = (vectors ** 2).sum(axis=1)
        self.radius = np.sqrt(square.max())
        directions = np.random.default_rng(1).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        self.directions = directions[:-1]
        lines = (vectors @ self.directions
                 + np.sqrt(np.maximum(0, square.max() - square))[:, None] * directions[-1]).T
        self.members = np.argsort(lines, axis=1)
        self.lines = np.take_along_axis(lines, self.members, axis=1)

    def best(self, query: np.ndarray, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the nearest vectors found, nearest first, but not row `own`."""
        count, scale = len(self.vectors), self.radius / np.sqrt((query ** 2).sum())
        unmet = np.ones(count, bool)
        if own is not None:
            unmet[own] = False
        wanted = min(BEST, np.count_nonzero(unmet))
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        centre = (query * scale) @ self.directions
        left = right = [line.searchsorted(c) for line, c in zip(self.lines, centre)]
        met, reach = np.zeros(count, np.int64), self.radius / 4
        while wanted:
            low = [line.searchsorted(c - reach) for line, c in zip(self.lines, centre)]
            high = [line.searchsorted(c + reach, "right") for line, c in zip(self.lines, centre)]
            entered = [m[a:b] for m, a, b in zip(self.members, low, left)] \
                + [m[a:b] for m, a, b in zip(self.members, right, high)]
            met += np.bincount(np.concatenate(entered), minlength=count)
            left, right = low, high
            near = np.flatnonzero(unmet & (met >= COLLISIONS))
            unmet[near] = False
            rows, scores = np.concatenate([rows, near]), np.concatenate([scores, self.vectors[near] @ query])
            # Equal vectors must tie, so the best are summed again in one order for all.
            if len(rows) > BEST:
                rows = rows[scores >= np.partition(scores, -BEST)[-BEST] - 1e-9 * self.radius ** 2 / scale]
            scores = (self.vectors[rows] * query).sum(axis=1)
            first = np.lexsort((rows, -scores))[:BEST]
            rows, scores = rows[first], scores[first]
            if len(rows) < wanted:
                reach *= 2
                continue
            # How far away on the sphere the last of the best is.
            needed = _reach() * sqrt(max(0.0, 2 * (self.radius ** 2 - scale * scores[-1])))
            if reach >= needed:
                break
            reach = min(2 * reach, needed)
        return rows, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The 20 vectors with the largest inner products found for each of `queries` (both vec_id, embedding).

    Every row of `vectors` is indexed and may be found, but for the query's own
    row; copies of that row may. Vectors that are null, zero or hold null or
    non-finite components take no part; shorter vectors count as filled up with
    zeros. Queries need a vec_id; a query row that is repeated is answered once,
    different vectors of one vec_id each have an answer. Returns query_id, rank
    (from 1, ties to the smaller vec_id), vec_id and score, the inner product in
    double precision; no rows for an empty table.
    """
    return best_members(vectors.where(usable()), queries.where(usable()), Index, "double")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vec_id of `embeddings`, the nearest of the whole table."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
