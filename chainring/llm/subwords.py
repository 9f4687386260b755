"""Encoding and decoding with SentencePiece BPE models over a trie of distinct words.

The distinct words of a batch, each with its leading space mark, are sorted,
which lays them out as a depth-first walk through their trie. A forward pass
keeps, for every prefix, the last piece of its best segmentation; words with a
common prefix reuse that part. In BPE a prefix of an encoding is the encoding
of a prefix, so exactly one last piece continues a valid segmentation, and it
is valid if merging it with the piece before gives the same two pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.words import slices

MARK = "▁"
_CACHED_WORDS, _CACHED_PAIRS = 1_200_000, 500_000
#: Longer words are forgotten after each batch. Without spaces, a "word" may be a whole text.
_LONGEST_WORD = 40
_SPACED_WORD = re.compile(r" +[^ ]*|[^ ]+")


class Pieces:
    """Vocabulary of a BPE model, and the ids of the words seen so far.

    Takes a serialised model whose normaliser only marks spaces and adds one
    in front; its pieces may have marks at their start only.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte = [0] * 256
        self.raw: list[bytes] = []
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.raw.append(b"")
            else:
                self.ids[piece], self.score[piece] = i, vocabulary.get_score(i)
                self.raw.append(piece.replace(MARK, " ").encode())
        # Lengths of the pieces that end with the same two characters, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces after merging the best-scored neighbours, the leftmost first, until none merge."""
        parts = list(text)
        while True:
            joined = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _continues(self, before: str, piece: str) -> bool:
        if len(self.pairs) >= _CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs[before, piece] = self.merged(before + piece) == [p for p in (before, piece) if p]
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Encode words, sharing the forward pass of their common prefixes."""
        ids, sizes, pairs = self.ids, self.sizes, self.pairs
        previous, last = "", [0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best = 1
                for size in sizes.get(word[end - 2:end], ()) if end > 1 else ():
                    start = end - size
                    if start >= 0 and (piece := word[start:end]) in ids:
                        before = word[start - last[start]:start]
                        known = pairs.get((before, piece))
                        if self._continues(before, piece) if known is None else known:
                            best = size
                            break
                last.append(best)
            out, end = [], len(word)
            while end:
                piece = word[end - last[end]:end]
                out += [self.ids[piece]] if piece in self.ids else [self.byte[b] for b in reversed(piece.encode())]
                end -= last[end]
            self.words[word] = array("i", reversed(out)).tobytes()
            previous = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as native 32-bit integers."""
        split = []
        for text in texts:
            text = text.replace(MARK, " ")
            words = _SPACED_WORD.findall(" " + text) if "  " in text or text[:1] == " " else \
                [" " + w for w in text.split(" ")]
            split.append(words if text else [])
        if len(self.words) >= _CACHED_WORDS:
            self.words.clear()
        fresh = {w for words in split for w in words}
        fresh = {w.replace(" ", MARK): w for w in fresh if w not in self.words}
        self.learn(fresh)
        for marked, word in fresh.items():
            self.words[word] = self.words.pop(marked)
        encoded = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in fresh.values():
            if len(word) > _LONGEST_WORD:
                del self.words[word]
        return encoded

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")[1:]


_pieces: tuple[bytes, Pieces] | None = None


def _shared_pieces(model: bytes) -> Pieces:
    """One vocabulary for all tasks of a Python worker."""
    global _pieces
    if _pieces is None or _pieces[0] != model:
        _pieces = model, Pieces(model)
    return _pieces[1]


def _with_columns(frame: DataFrame, model: str, source: str, **steps) -> DataFrame:
    """`frame` with new columns, each named step made from the column before it, `source` first."""
    with open(model, "rb") as file:
        shared = frame.sparkSession.sparkContext.broadcast(file.read())
    frame = frame.drop(*steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source):
            columns = {n: batch.column(n) for n in batch.schema.names}
            made = columns[source]
            for name, (_, make) in steps.items():
                columns[name] = made = make(_shared_pieces(shared.value), made)
            yield pa.RecordBatch.from_pydict(columns)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema]
    return frame.mapInArrow(run, ", ".join(fields + [f"{name} {kind}" for name, (kind, _) in steps.items()]))


def _encoded(pieces: Pieces, texts: pa.Array) -> pa.Array:
    ids = pieces.encode([t or "" for t in texts.to_pylist()])
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)),
                                    mask=texts.is_null())


def _decoded(pieces: Pieces, ids: pa.Array) -> pa.Array:
    return pa.array([pieces.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in ids], pa.string())


_IDS, _TEXTS = ("array<int>", _encoded), ("string", _decoded)


def encode_texts(docs: DataFrame, model: str, read_back: bool = False) -> DataFrame:
    """`docs` with `ids`, the piece ids of `text` under the SentencePiece BPE model at path `model`.

    Equals the ids of the sentencepiece library. Null texts have null ids,
    empty ones none; the mark "▁" reads back as the space that it stands for. With `read_back`, `decoded` holds the texts that the ids
    stand for, made in the same pass. Columns of these names are replaced.
    """
    return _with_columns(docs, model, "text", ids=_IDS, **({"decoded": _TEXTS} if read_back else {}))


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """`encoded` with `decoded`, the texts that `ids` stand for; null ids give null."""
    return _with_columns(encoded, model, "ids", decoded=_TEXTS)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each text of `documents`, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model, read_back=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.expr("decoded <=> text").alias("round_trip"))
