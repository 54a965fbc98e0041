"""Splitting and hashing words of Arrow text batches with NumPy.

A word is a longest run of ASCII letters, digits and characters outside
ASCII; :data:`SYMBOL` adds runs of ASCII punctuation as tokens of their own.
Words are hashed to 64 bits from their UTF-8 bytes, eight bytes at a step, so
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1024 * 1024

_K = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)

_ALNUM = np.zeros(256, np.uint8)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_ALNUM_OR_SYMBOL = _ALNUM.copy()
_ALNUM_OR_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2

WORD = _ALNUM
SYMBOL = _ALNUM_OR_SYMBOL


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * _K
    return h ^ (h >> _SHIFT)


@dataclass
class Words:
    """Words of a block of texts, in order.  ``start`` and ``end`` are byte
    offsets into ``data``; ``first[i]`` is the index of text i's first word
    (one more entry than there are texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of
    ``column``, or a single row if that row is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end and the offsets of each text
    (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, kinds: np.ndarray = WORD, lower: bool = True) -> Words:
    """Find and hash the words of ``texts``; a change of kind ends a word."""
    data, offsets = text_bytes(texts, lower)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    kind = kinds[data]
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[offsets] = True  # a text's end ends its last word
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    start, end = edges[:-1][inside], edges[1:][inside]
    return Words(data, start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    out = left.astype(np.uint64) * _K
    todo, at = np.arange(len(start)), start
    while len(todo):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        chunk = eights[at] & (~np.uint64(0) >> (np.uint64(64) - keep))
        out[todo] = mix(out[todo] ^ chunk)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text each belongs to, in
    the order of texts.  A text with fewer words has one run: all its words."""
    n, doc = len(words.hash), words.doc
    odd = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(words.first)
    runs = max(0, n - size + 1)
    total = np.zeros(runs, np.uint64)
    for j in range(size):
        total += words.hash[j:j + runs] * odd[j]
    whole = doc[:runs] == doc[size - 1:] if runs else np.zeros(0, bool)
    hashes, owner = mix(total[whole]), doc[:runs][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        at = np.arange(n) - words.first[doc]
        parts = words.hash * odd[np.minimum(at, size - 1)]
        ends = np.concatenate([[np.uint64(0)], np.cumsum(parts)])
        hashes = np.concatenate([hashes, mix(ends[words.first[short + 1]] - ends[words.first[short]])])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner
