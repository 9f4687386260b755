"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes of words and of word windows come from prefix
sums of a polynomial modulo 2**64 (an odd base has an inverse there), so any
run is hashed in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b"\t\n\v\f\r "
# Any odd base works; its inverse modulo 2**64 exists.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair of bounds."""
    up, down = _powers(1 << max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of a run of texts: text t has the words first[t] to first[t + 1] - 1."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = _IS_SEPARATOR) -> Words:
    """The words of each text (none for null); `fold_case` hashes A-Z as a-z.

    `separators` tells for each of the 256 bytes whether it ends a word.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = ~separators[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:] = ~inside[:-1]
    opens[at[:-1][at[:-1] < len(data)]] = True
    closes[:-1] = opens[1:] | ~inside[1:]
    start = np.flatnonzero(inside & opens)
    end = np.flatnonzero(inside & closes) + 1
    hashes = hash_runs((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data], start, end)
    return Words(data, start, end, np.searchsorted(start, at), hashes)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `limit` bytes of text (or list elements), or one row.

    Python workers outlive their tasks, so memory that is free at the end goes back to the system.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0)
        total, a = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while a < len(total):
            before = total[a - 1] if a else 0
            b = max(a + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(a, b - a)
            a = b
    pa.default_memory_pool().release_unused()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The complete groups of a stream that is sorted by `keys`, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
        held = []
    pa.default_memory_pool().release_unused()
