"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance of all distinct vectors,
found by the Jacobi-Davidson method without ever forming that matrix: Spark
only multiplies it by a few columns at a time, centring each vector first. The
driver holds the small search space. Each round takes the best vectors of that
space (Rayleigh-Ritz), locks those whose residuals have reached double
precision, and widens the space by corrections for the others, which a few
steps of MINRES solve from the projected correction equation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.tables import stored

SCALE = 256
COMPONENTS = 4
#: Largest residual of a locked component, as a share of the largest variance.
PRECISION = 1e-14
MINRES_STEPS, LARGEST_SPACE = 5, 48
#: Components with a smaller share of the largest variance have none but rounding errors.
NO_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """Components (columns of `axes`) of `count` distinct vectors whose entries add up to `sums`."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - np.array([s / self.count for s in self.sums])) @ self.axes / np.sqrt(self.variances)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right, for all columns at once, by the MINRES recurrence."""
    x = before = older = old = np.zeros_like(right)
    size = np.linalg.norm(right, axis=0)
    v, rest, beta = right / size, size, 0 * size
    cos_old, cos, sin_old, sin = 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        new = product(v)
        alpha = (v * new).sum(axis=0)
        new = new - alpha * v - beta * before
        following = np.linalg.norm(new, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        length = np.maximum(np.hypot(delta, following), 1e-300)
        older, old = old, (v - sin_old * beta * older - (sin * alpha + cos_old * cos * beta) * old) / length
        cos_old, cos, sin_old, sin = cos, delta / length, sin, following / length
        x = x + cos * rest * old
        rest = -sin * rest
        before, v, beta = v, new / np.maximum(following, 1e-300), following
    return x


def leading_eigenvectors(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues and their vectors of a symmetric matrix known by its product."""
    space = np.linalg.qr(np.random.default_rng(1).standard_normal((width, min(width, 2 * wanted))))[0]
    image = product(space)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    while len(values) < wanted:
        value, turn = np.linalg.eigh(space.T @ image / 2 + image.T @ space / 2)
        value, space, image = value[::-1], space @ turn[:, ::-1], image @ turn[:, ::-1]
        open_ = wanted - len(values)
        residuals = image[:, :open_] - space[:, :open_] * value[:open_]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(value[0], values.max(initial=0))
        # Once the space holds every direction, nothing but rounding errors is left.
        done = (np.linalg.norm(residuals, axis=0) <= PRECISION * largest) | (len(values) + space.shape[1] >= width)
        lock = open_ if done.all() else int(done.argmin())
        locked, values = np.hstack([locked, space[:, :lock]]), np.append(values, value[:lock])
        if lock == open_:
            break
        space, image = space[:, lock:], image[:, lock:]
        residuals, shifts = residuals[:, lock:][:, ~done[lock:]], value[lock:open_][~done[lock:]]

        known = np.hstack([locked, space[:, :open_ - lock]])

        def project(x: np.ndarray) -> np.ndarray:
            return x - known @ (known.T @ x)

        added = minres(lambda x: project(product(x) - shifts * x), -project(residuals), MINRES_STEPS)
        if space.shape[1] + added.shape[1] > LARGEST_SPACE:
            space, image = space[:, :2 * wanted], image[:, :2 * wanted]
        room = width - len(values) - space.shape[1]
        everything = np.hstack([locked, space])
        for _ in range(2):
            added = np.linalg.qr(added - everything @ (everything.T @ added))[0][:, :room]
        space, image = np.hstack([space, added]), np.hstack([image, product(added)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each batch as the bytes of one matrix."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column("x").flatten().to_numpy().tobytes()], pa.binary())], names=["block"])


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column("block"):
            yield np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


def _summed(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of part(matrix) over all blocks, flattened."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in _matrices(batches, width):
            total = part(rows).ravel() + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["entry", "value"])

    found = blocks.mapInArrow(parts, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)])


def _quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors whose components are all present and finite."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x"))


def _filled(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of the distinct quantised `vectors` (embedding); None if there is no vector.

    Fewer are found if the vectors vary in fewer directions.
    """
    rows = _quantised(vectors.select(F.lit(0).alias("vec_id"), "embedding"))
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    blocks = stored(_filled(rows, width).select("x").distinct().mapInArrow(_blocks, "block binary"), "blocks")
    count = blocks.agg(F.sum(F.length("block"))).first()[0] // (8 * width)
    # Halves of 32 bits can't overflow while they are added up.
    halves = _summed(blocks, width, lambda x: np.array([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "long")
    sums = [(int(high) << 32) + int(low) for high, low in halves.reshape(2, width).T]
    mean = np.array([s / count for s in sums])

    def product(columns: np.ndarray) -> np.ndarray:
        return _summed(blocks, width, lambda x: (x - mean).T @ ((x - mean) @ columns), "double") \
            .reshape(columns.shape) / count

    variances, axes = leading_eigenvectors(product, width, min(components, width))
    varied = variances > NO_VARIANCE * variances[0]
    fitted = Whitening(count, sums, axes[:, varied], variances[varied], float(
        _summed(blocks, width, lambda x: ((x - mean) ** 2).sum(keepdims=True), "double")[0]) / count, 0.0)
    found = len(fitted.variances)
    if not found:
        return fitted

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _matrices(batches, width):
            yield pa.RecordBatch.from_arrays(list(fitted.apply(x).T), names=[f"w{i}" for i in range(found)])

    pairs = [(i, j) for i in range(found) for j in range(i + 1)]
    covariance = blocks.mapInArrow(whitened, ", ".join(f"w{i} double" for i in range(found))) \
        .agg(*(F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs)).first()
    return fitted._replace(identity_error=max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs)))


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Each of `vectors` (vec_id, embedding; others are ignored) along each component.

    Entries c count as floor(256 * c); shorter vectors are filled up with
    zeros. Vectors that are null or hold null or non-finite entries are left
    out; repeated rows stay repeated, though the fit counts equal vectors once.
    Returns vec_id, component (from 1, by falling variance), deviation (the
    squared distance of count * x from the sums; null beyond 64 bits) and
    whitened. Without a component with any variance there are no rows.
    """
    width, found = (len(fitted.sums), len(fitted.variances)) if fitted else (0, 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            size = ((fitted.count * x.astype(float) - np.array(fitted.sums, float)) ** 2).sum(axis=1)
            # Exact modulo 2**64, so exact wherever the result fits.
            apart = x.view(np.uint64) * np.uint64(fitted.count) - np.array([s % 2**64 for s in fitted.sums], np.uint64)
            deviation = pa.array((apart * apart).sum(axis=1).view(np.int64), mask=size >= 2.0**63)
            row = pa.array(np.repeat(np.arange(batch.num_rows), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 deviation.take(row), pa.array(fitted.apply(x).ravel())],
                names=["vec_id", "component", "deviation", "whitened"])

    return _filled(_quantised(vectors), width).mapInArrow(
        project, "vec_id long, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whole `embeddings` table, whitened along its four leading components, with figures of the fit."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    fitted = fit_whitening(vectors)
    total = fitted.total_variance if fitted else 1.0
    shares = F.array(*(F.lit(float(v) / total) for v in (fitted.variances if fitted else [])))
    return whiten(vectors, fitted).select(
        "vec_id", "component", F.lit(fitted.count if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares.cast("array<double>"), F.col("component") - 1).alias("explained"),
        F.lit(fitted.identity_error if fitted else None).cast("double").alias("identity_error"))
