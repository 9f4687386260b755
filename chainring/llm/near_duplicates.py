"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each distinct shingle set gets a signature of `CHUNKS` x `SYMBOLS` MinHash
symbols of b = 16 bits. If two signatures differ in fewer than twice `CHUNKS`
symbols, some chunk differs in at most one (pigeonhole); leaving out each
symbol of each chunk in turn enumerates that error, so such pairs always share
a key. At a similarity of 0.75 a pair shares no key with probability 7e-6.

Sets that share keys form candidate groups. Groups are compared exactly on
their full shingle sets, large ones in pairs of blocks, and only a spanning
star of the links of each block leaves a task: no pairs are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.graph import connected_components, star_edges
from chainring.llm.tables import stored
from chainring.llm.words import hash_runs, mix, slices, sorted_groups, split_words

SHINGLE_WORDS = 5
MIN_PERCENT = 75
CHUNKS, SYMBOLS = 12, 5
#: Sets, and their shingles, that one block of a large group holds.
BLOCK, BLOCK_SHINGLES = 512, 2 << 20

_FACTORS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(1001, 1001 + CHUNKS * SYMBOLS, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, no words give none."""
    words = split_words(texts, fold_case=True)
    count = len(words.hashes)
    at = np.arange(max(0, count - SHINGLE_WORDS + 1))
    windows = hash_runs(words.hashes, at, at + SHINGLE_WORDS)
    wholes = hash_runs(words.hashes, words.first[:-1], words.first[1:])
    for t, (a, b) in enumerate(zip(words.first, words.first[1:])):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(windows[a:b - SHINGLE_WORDS + 1])
        else:
            yield wholes[t:t + (b > a)]


def _set_hash(shingles: np.ndarray) -> np.ndarray:
    return mix(mix(shingles).sum(dtype=np.uint64)[None] + np.uint64(len(shingles)))[0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(CHUNKS * SYMBOLS, 2**64 - 1, np.uint64)
    for a in range(0, len(shingles), 8192):
        np.minimum(lowest, (shingles[a:a + 8192, None] * _FACTORS).min(axis=0), out=lowest)
    return lowest


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = list(shingle_sets(batch.column("text")))
        lowest = np.array([_signature(s) for s in sets])
        symbols = mix((mix(lowest) >> np.uint64(48)) + _PLACES).reshape(-1, CHUNKS, SYMBOLS)
        keys = mix(symbols.sum(axis=2, dtype=np.uint64, keepdims=True) - symbols
                   + _PLACES.reshape(CHUNKS, SYMBOLS)[:, :1]).reshape(-1)
        ends = np.arange(0, len(keys) + 1, CHUNKS * SYMBOLS, dtype=np.int32)
        sizes = np.array([len(s) for s in sets], np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes),
            pa.array(_signed(np.array([_set_hash(s) for s in sets])), mask=sizes == 0),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(keys)))],
            names=["doc_id", "text_hash", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the candidates' texts."""
    for batch in slices(batches):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("node", "component", "block", "blocks")), pa.array(sets, pa.binary())],
            names=["node", "component", "block", "blocks", "shingles"])


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """The matrix of links, from exact intersection sizes."""
    size = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [a, a + width])
        member = np.zeros((len(sets), min(width, int(column[-1]) + 1 - a)), np.float32)
        member[row[lo:hi], column[lo:hi] - a] = 1
        common += member @ member.T
    common = common.astype(np.int64)
    return 100 * common >= MIN_PERCENT * (size[:, None] + size - common)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["component", "low", "high"]):
        node, first = np.unique(group.column("node").to_numpy(), return_index=True)
        shingles = group.column("shingles")
        root = star_edges(_similar([np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in first]))
        tied = root != np.arange(len(root))
        if tied.any():
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of `docs` (doc_id, text; other columns are ignored).

    Words are split at white space and A-Z lower-cased; texts whose sets of
    five-word shingles have a similarity of 0.75 or more are linked. Returns
    per input row: doc_id, text_hash (xxhash64 of the text), n_shingles,
    component_id (the smallest doc_id reachable by links) and kept (doc_id is
    component_id). Null texts and texts without words link with nothing and
    are kept; repeated rows stay separate rows with the same result.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = stored(texts.mapInArrow(
        _prints, "doc_id long, text_hash long, n_shingles long, node long, keys array<long>"), "prints")
    keys = prints.where("node is not null").select(F.explode("keys").alias("key"), "node")
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a <> most")
    candidates = keys.join(shared.select("key", "a"), "key").where("node <> a") \
        .select("a", F.col("node").alias("b")).distinct()
    # One text stands for each set, if possible one with a doc_id; structs with equal nulls are equal.
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    groups = prints.groupBy("node").agg(F.min(row).alias("row"), F.max("n_shingles").alias("n_shingles")) \
        .join(stored(connected_components(candidates), "candidates"), "node")
    sizes = groups.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = groups.join(sizes, "component") \
        .select("row", "node", "component", "blocks",
                F.expr("cast(pmod(xxhash64(node), blocks) as int)").alias("block"))
    unnamed = texts.where("doc_id is null").dropDuplicates(["text_hash"])
    sets = texts.where("doc_id is not null").union(unnamed).withColumn("row", row).join(members, "row").mapInArrow(
        _sets, "node long, component long, block int, blocks int, shingles binary")
    cells = sets.withColumn("other", F.explode(F.expr(
        "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))"))) \
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "shingles")
    edges = cells.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high") \
        .mapInArrow(_links, "a long, b long")
    linked = connected_components(edges)

    named = prints.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least")) \
        .join(linked, "node")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    copies = prints.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("copy_of"))
    return prints.join(copies, "node", "left").join(named, "node", "left") \
        .withColumn("component_id", F.coalesce("component_id", "copy_of", "doc_id")) \
        .select("doc_id", "text_hash", "n_shingles", "component_id",
                F.expr("doc_id <=> component_id").alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", "n_shingles", "component_id", "kept")
