"""Packing of tokenised documents into fixed-length training sequences, balanced by cost.

A document's cost in a sequence is linear in its tokens plus quadratic for
attention. Full sequences are cut off first; the remaining pieces of a window
of documents are assigned in descending order, each to the cheapest sequence
that still has room, and cut where none has. Each task packs its own rows, so
nothing is shuffled, and a recomputed task gives the same sequences again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chainring.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Attention cost of a token pair, relative to the linear cost of a token.
PAIR_COST = 1 / 1024
#: Rest pieces that are packed together.
WINDOW_PIECES = 1024
#: Remembered words, and their longest length. Without spaces, a "word" may be a whole text.
_CACHED_WORDS, _LONGEST_WORD = 500_000, 40
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE_BEFORE_SPACE = re.compile(r" (?=\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class Encoder(dict):
    """Token ids of byte-level BPE texts, as little-endian 32-bit bytes.

    Takes the text of a `tokenizers` JSON file. No token of such a vocabulary
    crosses from a character into a following space and word, so texts are
    encoded word by word, and this dictionary remembers what each gave.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks,
                                          special_tokens=self.special)

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(word) <= _LONGEST_WORD:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        words = text.split(" ") if not _SPACE_BEFORE_SPACE.search(text) else _WORD_START.split(text)
        first = array("I", self.encoding.encode_ordinary(words[0])).tobytes()
        return first + b"".join(map(self.__getitem__, words[1:]))


def balanced(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places of pieces shorter than `room`: (piece, start in it, length, sequence, offset there).

    Uses as few sequences as the tokens need. Ties go to the earlier piece and
    sequence.
    """
    count = -(-sum(lengths) // room)
    used, cost = np.zeros(count, np.int64), np.zeros(count)
    out = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[piece]
        while left:
            fits = used + left <= room
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(used.argmin())
            size = min(left, room - int(used[to]))
            out.append((piece, start, size, to, int(used[to])))
            used[to] += size
            cost[to] += size + PAIR_COST * size * size
            start, left = start + size, left - size
    return out


_encoder: tuple[str, Encoder] | None = None


def _shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    global _encoder
    if _encoder is None or _encoder[0] != definition:
        _encoder = definition, Encoder(definition)
    return _encoder[1]


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Pieces of all `docs` (doc_id, text; other columns are ignored), placed in sequences.

    `tokenizer` is the path of a byte-level BPE file of the `tokenizers`
    library on the machine that calls this. Each text, a null one as an empty
    one, is encoded without special tokens and ends with id 0. Returns per
    piece: doc_id, start (the document's ids before it), length, ids_crc32,
    doc_tokens, sequence_id, offset, and `ids` (little-endian unsigned 32-bit)
    unless `with_ids` is false. Repeated rows are packed as often as they come.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = _shared_encoder(definition.value), TaskContext.get().partitionId() << 33
        rest: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, seq, offset = zip(*pieces)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                "doc_tokens": pa.array(total, pa.int64()), "sequence_id": pa.array(seq, pa.int64()),
                "offset": pa.array(offset, pa.int64())} | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

        def placed() -> list[tuple]:
            return [(rest[p][0], rest[p][1] + start, rest[p][2][4 * start:4 * (start + size)], rest[p][3],
                     sequence + to, offset)
                    for p, start, size, to, offset in balanced([len(r[2]) // 4 for r in rest])]

        for batch in slices(batches):
            whole = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                total = len(ids) // 4
                full = total - total % SEQUENCE_TOKENS
                for start in range(0, full, SEQUENCE_TOKENS):
                    whole.append((doc, start, ids[4 * start:4 * (start + SEQUENCE_TOKENS)], total, sequence, 0))
                    sequence += 1
                if total > full:
                    rest.append((doc, full, ids[4 * full:], total))
                if len(rest) == WINDOW_PIECES:
                    whole += (pieces := placed())
                    sequence, rest = 1 + max(p[4] for p in pieces), []
            if whole:
                yield rows(whole)
        if rest:
            yield rows(placed())

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, schema + (", ids binary" if with_ids else ""))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of 1024 tokens from the whole `documents` table."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
