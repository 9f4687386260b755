"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are the presence of words, word pairs and pairs with one word skipped.
Every coordinate has its own learning rate, and the L1 term keeps the weights
of uninformative features at exactly zero, so the model is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.language import held_out
from chainring.llm.words import mix, slices, sorted_groups, split_words

INDEX_BITS = 20
#: Texts to learn from: about this many at most, drawn by a hash of doc_id.
SAMPLE = 24_000
#: Texts that learn together; the weights of several such parts are averaged.
PART, PART_BYTES = 8_000, 64 << 20
PASSES = 4
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 3.0, 0.1
TOXIC_SCORE = 0.7

# Words of letters, digits and anything beyond ASCII.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text; 0 is the bias, which all texts have."""
    words = split_words(texts, fold_case=True, separators=_BETWEEN)
    h = words.hashes
    pair = mix(h[:-1] + np.uint64(3) * h[1:])
    skip = mix(h[:-2] + np.uint64(5) * h[2:])
    shift = np.uint64(64 - INDEX_BITS)
    h, pair, skip = ((x >> shift).astype(np.int32) for x in (h, pair, skip))
    for a, b in zip(words.first, words.first[1:]):
        yield np.unique(np.concatenate([[0], h[a:b], pair[a:max(a, b - 1)], skip[a:max(a, b - 2)]]).astype(np.int32))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights after `PASSES` passes of FTRL-proximal updates over the rows in order."""
    z, n, w = (np.zeros(1 << INDEX_BITS) for _ in range(3))
    for _ in range(PASSES):
        for x, label in zip(rows, labels):
            g = 1 / (1 + np.exp(-np.clip(w[x].sum(), -35, 35))) - label
            grown = n[x] + g * g
            zx = z[x] + g - (np.sqrt(grown) - np.sqrt(n[x])) / RATE * w[x]
            z[x], n[x] = zx, grown
            w[x] = np.where(np.abs(zx) <= L1, 0,
                            (np.sign(zx) * L1 - zx) / ((SMOOTHING + np.sqrt(grown)) / RATE + L2))
    return w


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), batch.column("doc_id"), batch.column("toxic"),
             pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())],
            names=["part", "doc_id", "toxic", "features"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in sorted_groups(batches, ["part"]):
        weights = fit([np.frombuffer(x.as_py(), np.int32) for x in part.column("features")],
                      part.column("toxic").to_numpy())
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights from the texts of `docs` that `labels` (doc_id, toxic 0 or 1) marks.

    About `sample` labels at most are used, so they can be sent to every task;
    a document with both labels counts as toxic. Repeated rows are learned from
    as often as they come. No label gives zero weights.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic"))
    known = labels.count()
    share = min(1.0, sample / max(1, known))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, round(min(sample, known) / PART), -(-size // PART_BYTES))
    rows = texts \
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")) \
        .mapInArrow(_featured, "part int, doc_id long, toxic int, features binary")
    weights = rows.repartition(parts, "part").sortWithinPartitions("part", "doc_id", "features") \
        .mapInArrow(_fitted, "feature long, weight double") \
        .groupBy("feature").agg((F.sum("weight") / parts).alias("weight")).toPandas()
    model = np.zeros(1 << INDEX_BITS, np.float32)
    model[weights["feature"].to_numpy(np.int64)] = weights["weight"]
    return model


def score_toxicity(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """`docs` with score (0 to 1) and predicted (1 from 0.7 on); both names are replaced.

    Null and empty texts are scored by the bias alone. Repeated rows stay
    repeated; an empty table gives no rows.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in slices(batches):
            total = np.array([weights[x].sum(dtype=np.float64) for x in features(batch.column("text"))])
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                "score": pa.array(scores), "predicted": pa.array((scores >= TOXIC_SCORE).astype(np.int32))})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each text of `documents`; a third of the rows is kept from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text") \
        .withColumn("held_out", held_out(3, 1))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(3, 1))
    return score_toxicity(docs, learn_toxicity(docs.where("not held_out"), labels)) \
        .select("doc_id", "held_out", "score", "predicted")
