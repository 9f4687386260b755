"""Searches of many queries over an index that is cut into shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainring.llm.words import sorted_groups

BEST = 20
SHARD = 65_536
#: Queries are dealt to eight tasks a shard, unless these would get fewer or more than this.
FEWEST_QUERIES, MOST_QUERIES = 64, 65_536


class Index(Protocol):
    def best(self, query: np.ndarray, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of up to `BEST` members for a query, best first; `own` is left out."""


def best_members(members: DataFrame, queries: DataFrame, index: Callable[[np.ndarray], Index],
                 score: str) -> DataFrame:
    """The `BEST` of `members` for each of `queries` (both vec_id, embedding): query_id, rank, vec_id, score.

    `index` builds the index of a shard from its vectors, whose rows are in the
    order of their ids, so ties go to the smaller row. It is built once for up
    to `MOST_QUERIES` queries. A query never meets its own row, but copies of
    it. Repeated query rows are answered once; different queries of one vec_id
    are answered each.
    """
    asks = queries.where("vec_id is not null").select("vec_id", "embedding").distinct()
    shards, count = max(1, -(-members.count() // SHARD)), asks.count()
    parts = max(1, -(-count // min(MOST_QUERIES, max(FEWEST_QUERIES, count // 8))))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int, query: bool) -> DataFrame:
        """Each row in its own shard or part, for all of the others."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))) \
            .select("shard", "part", F.lit(query).alias("query"), F.xxhash64("embedding").alias("tag"),
                    "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard", "part"]):
            group = group.combine_chunks()
            asks, tag = group.column("query").to_numpy(), group.column("tag").to_numpy()
            nameless = group.column("vec_id").is_null().to_numpy()
            ids = group.column("vec_id").fill_null(-2**63).to_numpy()
            embedding = group.column("embedding").chunk(0)
            sizes = embedding.value_lengths().to_numpy()
            vectors = np.zeros((len(ids), max(1, int(sizes.max()))))
            vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = embedding.flatten().to_numpy()
            rows = np.flatnonzero(~asks)
            if not asks.any() or not len(rows):
                continue
            rows = rows[np.argsort(ids[rows], kind="stable")]
            own_ids, own_vectors = ids[rows], vectors[rows]
            shard = index(own_vectors)
            for at in np.flatnonzero(asks):
                same = np.arange(*(np.searchsorted(own_ids, ids[at], side) for side in ("left", "right")))
                same = same[(own_vectors[same] == vectors[at]).all(axis=1)]
                found, scores = shard.best(vectors[at], same[0] if len(same) else None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), ids[at])), pa.array(np.full(len(found), tag[at])),
                     pa.array(own_ids[found], mask=nameless[rows[found]]), pa.array(scores).cast(kind)],
                    names=["query_id", "tag", "vec_id", "score"])

    kind = {"long": pa.int64(), "double": pa.float64()}[score]
    found = dealt(members.select("vec_id", "embedding"), "shard", shards, "part", parts, False) \
        .unionByName(dealt(asks, "part", parts, "shard", shards, True)) \
        .repartitionById(shards * parts, (F.col("shard") * parts + F.col("part")).cast("int")) \
        .sortWithinPartitions("shard", "part") \
        .mapInArrow(search, f"query_id long, tag long, vec_id long, score {score}")
    ranked = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= BEST) \
        .select("query_id", "rank", "vec_id", "score")
