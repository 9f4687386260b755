"""Removal of passages that repeat anywhere in a corpus, by difference-cover anchors.

A window is `WINDOW` consecutive words of one text. The positions 3, 6, 7, 12
and 14 modulo 21 form a difference cover: for any two positions there is a
shift below 21 that brings both onto the cover. Two equal windows therefore
share a shorter anchor of 15 words that starts on the cover in both texts, so
hashing a quarter of all positions finds every long match. Windows around the
anchors that repeat are then extended to their full length and compared.

Texts travel in blocks of a few MB. A block sends each distinct hash once, so
a passage that stands in a third of all texts costs one hash a block, and gets
back one bit a hash: whether another block has it too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.tables import LARGE_ROWS, small_batches, stored
from chainring.llm.words import Words, hash_runs, slices, sorted_groups, split_words

WINDOW = 35
PERIOD = 21
# A perfect difference set: each non-zero difference modulo 21 occurs once.
COVER = (3, 6, 7, 12, 14)
ANCHOR = WINDOW - PERIOD + 1
BLOCK_BYTES = 2 << 20
#: Hashes that one comparison task holds.
RANGE_HASHES = 1 << 20


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a block: its rows as a compressed Arrow stream."""
    made = TaskContext.get().partitionId() << 33
    for batch in slices(batches, limit=BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        count = len(split_words(batch.column("text")).hashes)
        yield pa.RecordBatch.from_arrays(
            [pa.array([made]), pa.array([count]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            names=["block", "n_words", "rows"])
        made += 1


def _unpack(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_next_batch()


def _whole_runs(words: Words, at: np.ndarray, length: int) -> np.ndarray:
    """Those positions whose run of `length` words stays within one text."""
    at = at[at + length <= len(words.hashes)]
    text = np.searchsorted(words.first, at, "right")
    return at[at + length <= words.first[text]]


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions, counted from each text's first word, and their hashes."""
    sizes = np.diff(words.first)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], sizes)
    at = _whole_runs(words, np.flatnonzero(np.isin(place % PERIOD, COVER)), ANCHOR)
    return at, hash_runs(words.hashes, at, at + ANCHOR)


def _windows(words: Words, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows in which one of the anchors ends early enough."""
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(edge, anchors + 1, -1)
    at = _whole_runs(words, np.flatnonzero(np.cumsum(edge[:-1]) > 0), WINDOW)
    return at, hash_runs(words.hashes, at, at + WINDOW)


def _repeated(hashes: np.ndarray, elsewhere: bytes | None) -> np.ndarray:
    """Which of a block's hashes occur twice in it, or in another block by the bits received."""
    distinct, index, times = np.unique(hashes, return_inverse=True, return_counts=True)
    bits = np.unpackbits(np.frombuffer(elsewhere or b"", np.uint8), count=len(distinct)) if len(distinct) else times
    return ((times > 1) | (bits > 0))[index]


def _sent(block: int, hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """A block's distinct hashes, cut into ranges by their highest bits."""
    distinct = np.unique(hashes)
    ranges = (distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(distinct), np.int64)
    names, first = np.unique(ranges, return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(names), pa.array(np.full(len(names), block)),
         pa.array([x.tobytes() for x in np.split(distinct, first[1:])] if len(names) else [], pa.binary())],
        names=["range", "block", "hashes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block in a range of hashes, a 0 or 1 a hash: does another block send it?"""
    for group in sorted_groups(batches, ["range"]):
        sent = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("hashes")]
        _, index, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        shared = np.split((times > 1)[index], np.cumsum([len(x) for x in sent])[:-1])
        yield pa.RecordBatch.from_arrays(
            [group.column("range").combine_chunks(), group.column("block").combine_chunks(),
             pa.array([len(x) for x in sent]), pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())],
            names=["range", "block", "n", "shared"])


def _joined_bits(parts: list[dict] | None) -> bytes:
    """The bits of all ranges of a block, in the order of its hashes."""
    parts = sorted(parts or [], key=lambda p: p["range"])
    bits = [np.unpackbits(np.frombuffer(p["shared"], np.uint8), count=p["n"]) for p in parts]
    return np.packbits(np.concatenate(bits)).tobytes() if bits else b""


def _cut(batch: pa.RecordBatch, words: Words, at: np.ndarray) -> pa.RecordBatch:
    """Texts without the words of the windows at the given positions."""
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, np.minimum(at + WINDOW, len(words.hashes)), -1)
    gone = np.cumsum(edge[:-1]) > 0
    before = np.concatenate([[0], np.cumsum(gone)])
    removed = before[words.first[1:]] - before[words.first[:-1]]
    texts = batch.column("text").to_pylist()
    data = words.data.tobytes()
    for t in np.flatnonzero(removed):
        a, b = words.first[t], words.first[t + 1]
        kept = np.concatenate([[False], ~gone[a:b], [False]])
        opens, closes = np.flatnonzero(kept[1:] & ~kept[:-1]), np.flatnonzero(kept[:-1] & ~kept[1:])
        texts[t] = b"\n".join(data[words.start[a + i]:words.end[a + j - 1]]
                              for i, j in zip(opens, closes)).decode()
    columns = {n: batch.column(n) for n in batch.schema.names} | {
        "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.first)),
        "n_removed": pa.array(removed)}
    return pa.RecordBatch.from_pydict(columns)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with every passage of 35 or more words that starts at more than one place taken out.

    Words are runs of characters other than white space, compared unchanged.
    Each word that some repeated window covers goes, from all its places,
    overlapping ones and those within one text included. Returns the columns
    of `docs` (doc_id and text at least) with the new text, and n_words (words
    before) and n_removed; columns of these two names are replaced. What is
    kept of a cut text has its own white space, with a line feed where a
    passage was. Null texts stay null and have no words. Windows are compared
    by 64-bit hashes; among n different windows, n * n / 2**65 pairs are
    expected to agree by chance. Sets the session's size of Arrow batches if
    nobody has (see `small_batches`).
    """
    docs = docs.drop("n_words", "n_removed")
    small_batches(docs.sparkSession)
    blocks = stored(docs.mapInArrow(_pack, "block long, n_words long, rows binary"), "blocks", **LARGE_ROWS)
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(0, int(total * len(COVER) / PERIOD / RANGE_HASHES)).bit_length()

    def shared(hashes: DataFrame) -> DataFrame:
        return hashes.repartition("range").sortWithinPartitions("range") \
            .mapInArrow(_compare, "range long, block long, n long, shared binary") \
            .groupBy("block").agg(F.collect_list(F.struct("range", "n", "shared")).alias("parts"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                yield _sent(block, _anchors(split_words(_unpack(rows.as_py()).column("text")))[1], bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rows in enumerate(batch.column("rows")):
                words = split_words(_unpack(rows.as_py()).column("text"))
                at, hashes = _anchors(words)
                at = at[_repeated(hashes, _joined_bits(batch.column("parts")[i].as_py()))]
                yield _sent(batch.column("block")[i].as_py(), _windows(words, at)[1], bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rows in enumerate(batch.column("rows")):
                block = _unpack(rows.as_py())
                words = split_words(block.column("text"))
                at, hashes = _anchors(words)
                at = at[_repeated(hashes, _joined_bits(batch.column("parts")[i].as_py()))]
                at, hashes = _windows(words, at)
                yield _cut(block, words, at[_repeated(hashes, _joined_bits(batch.column("more")[i].as_py()))])

    sent = "range long, block long, hashes binary"
    marked = blocks.select("block", "rows").join(shared(blocks.mapInArrow(anchors, sent)), "block", "left")
    again = shared(marked.mapInArrow(windows, sent)).withColumnRenamed("parts", "more")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return marked.join(again, "block", "left").mapInArrow(cut, f"{schema}, n_words long, n_removed long")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of each text of `documents`."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeated_passages(docs) \
        .select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))
