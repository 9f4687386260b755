"""Embeddings that nearly coincide, by an exact metric range join around pivots.

Each vector belongs to the cell of its nearest pivot. Two vectors within the
range may lie on either side of a border, so a vector also visits the cells
with higher numbers that the triangle inequality does not rule out; each pair
then meets in one cell, and cells are compared independently. Large cells are
compared in pairs of blocks. What leaves a task is a count of links for each
vector and a spanning star of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.graph import connected_components, star_edges
from chainring.llm.tables import stored
from chainring.llm.words import sorted_groups

MIN_COSINE = 0.95
BLOCK = 4096
#: Vectors that one pivot is chosen for, and the most pivots.
CELL, MAX_PIVOTS = 16_384, 512
_FLOAT_ERROR = 1e-5
#: Pivots closer than this to an earlier one are left out; borders are tested with room for rounding errors.
TWINS, _ROUNDING = 1e-3, 1e-9


def usable(vector: str = "embedding") -> Column:
    """Neither null nor zero, all components present and finite."""
    norm = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < size[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of both that may have links, and which pairs of them have a cosine of at least MIN_COSINE.

    Single precision finds the rows; double precision decides close calls.
    """
    cosine = a.astype(np.float32) @ b.astype(np.float32).T
    rows = np.flatnonzero(cosine.max(axis=1, initial=-1) > MIN_COSINE - _FLOAT_ERROR)
    cosine = cosine[rows]
    columns = np.flatnonzero(cosine.max(axis=0, initial=-1) > MIN_COSINE - _FLOAT_ERROR)
    cosine = cosine[:, columns]
    linked = cosine >= MIN_COSINE
    i, j = np.nonzero(np.abs(cosine - np.float32(MIN_COSINE)) < _FLOAT_ERROR)
    linked[i, j] = np.einsum("ij,ij->i", a[rows[i]], b[columns[j]]) >= MIN_COSINE
    return rows, columns, linked


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Links of `vectors` (vec_id, embedding; other columns are ignored) by cosine of 0.95 or more.

    Returns per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable) and kept (vec_id is
    component_id). Vectors that are null, zero or have null or non-finite
    components link with nothing. Equal vectors are compared once and counted
    as often as they come. Different vectors of one vec_id count as one node,
    with the links of all of them; an empty table gives no rows.
    """
    rows = vectors.select("vec_id", F.when(usable(), F.col("embedding")).alias("embedding"))
    classes = stored(rows.where("embedding is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    count, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    drawn = classes.orderBy(F.xxhash64("node")).limit(min(MAX_PIVOTS, max(1, count // CELL))).toPandas()
    pivots = _unit(pa.array(list(drawn["embedding"]), pa.list_(pa.float64())), width)
    pivots = pivots[~np.tril(np.linalg.norm(pivots[:, None] - pivots, axis=2) < TWINS, -1).any(axis=1)]
    apart = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    reach, angle = np.sqrt(2 - 2 * MIN_COSINE) + 1e-9, 2 * np.arccos(MIN_COSINE) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(batch.column("embedding"), width) @ pivots.T
            home = near.argmax(axis=1)
            best = near[np.arange(len(home)), home]
            # Distance to the border between two cells, and the difference of the angles to both pivots.
            visits = (best[:, None] - near <= reach * apart[home] + _ROUNDING) \
                & (np.arccos(np.clip(near, -1, 1)) - np.arccos(np.clip(best, -1, 1))[:, None] <= angle)
            visits &= np.arange(len(pivots)) > home[:, None]
            visits[np.arange(len(home)), home] = True
            row, cell = np.nonzero(visits)
            yield pa.RecordBatch.from_pydict(
                {"cell": pa.array(cell), "at_home": pa.array(home[row] == cell)}
                | {n: batch.column(n).take(pa.array(row)) for n in ("node", "copies", "embedding")})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cell", "low", "high"]):
            group = group.combine_chunks()
            unit = _unit(group.column("embedding").chunk(0), width)
            node, block = group.column("node").to_numpy(), group.column("block").to_numpy()
            copies = group.column("copies").to_numpy()
            low = np.flatnonzero(block == group.column("low")[0].as_py())
            high = np.flatnonzero(block == group.column("high")[0].as_py())
            rows, columns, found = _linked(unit[low], unit[high])
            some, place = np.unique(np.concatenate([low[rows], high[columns]]), return_inverse=True)
            linked = np.zeros((len(some), len(some)), bool)
            linked[np.ix_(place[:len(rows)], place[len(rows):])] = found
            linked |= linked.T
            np.fill_diagonal(linked, False)
            root = star_edges(linked)
            links = np.array([copies[some[x]].sum() for x in linked], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[some[root]]), pa.array(links)],
                                             names=["a", "b", "links"])

    placed = stored(classes.mapInArrow(
        cells, "cell long, at_home boolean, node long, copies long, embedding " + classes.schema["embedding"]
        .dataType.simpleString()), "cells")
    # Blocks of a cell's own vectors come first; those of visitors meet only these.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count_if("at_home") / BLOCK).cast("int").alias("own"),
                                        F.ceil(F.count_if(~F.col("at_home")) / BLOCK).cast("int").alias("others"))
    pairs = placed.join(F.broadcast(blocks), "cell").where("own > 0") \
        .withColumn("block", F.expr("cast(if(at_home, pmod(xxhash64(node), own), "
                                    "own + pmod(xxhash64(node), others)) as int)")) \
        .withColumn("other", F.explode(F.expr("sequence(0, if(at_home, own + others, own) - 1)"))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = stored(pairs.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
                   .mapInArrow(compare, "a long, b long, links long"), "links")
    joined = connected_components(links.select("a", "b"))
    known = classes.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left") \
        .join(joined, "node", "left") \
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.expr("vec_id <=> component_id"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `embeddings` table."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
