"""Removal of passages that an earlier document already holds.

A window is a run of successive words.  Documents are dealt into groups of a
few megabytes.  Each group reports its distinct windows as hashes, which are
compared across the corpus in buckets; what comes back is one bit a window:
whether a document with a smaller id outside the group holds it too.

With these bits each group knows its recurring passages.  They are compiled
into an Aho-Corasick automaton over word numbers, and all documents of the
group are streamed through it to find every place where a passage stands.
"""

from __future__ import annotations

import itertools
import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import Words, mix, split_words

WINDOW_WORDS = 13
# Text held by a task at a time, and window hashes compared by a task at a time.
GROUP_BYTES = 4 * 1024 * 1024
BUCKET_WINDOWS = 2 * 1024 * 1024
# Passages are cut into pieces where a window's hash is divisible by this, so that copies are cut at the same places.
CUT_EVERY = 16

_SEPARATED = np.ones(256, np.uint8)
_SEPARATED[[32, *range(9, 14)]] = 0
_LAST = np.iinfo(np.int64).max
_FIRST = np.iinfo(np.int64).min


class _Windows:
    """The windows of a group of documents, in order of document id."""

    def __init__(self, docs: pa.Table, size: int):
        ids = docs.column("doc_id").combine_chunks()
        known = ids.fill_null(_LAST).to_numpy()
        order = np.argsort(known, kind="stable")
        self.ids, self.given = known[order], ids.take(pa.array(order))
        self.texts = docs.column("text").combine_chunks().take(pa.array(order))
        self.words: Words = split_words(self.texts, _SEPARATED, lower=False)
        word, doc = self.words.hash, self.words.doc
        n = max(0, len(word) - size + 1)
        total = np.zeros(n, np.uint64)
        for j, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
            total += word[j:j + n] * factor
        self.start = np.flatnonzero(doc[:n] == doc[size - 1:]) if n else np.zeros(0, np.int64)
        self.hash, self.doc = mix(total[self.start]), doc[self.start]
        self.distinct, first, self.number = np.unique(self.hash, return_index=True, return_inverse=True)
        self.smallest = self.ids[self.doc[first]]


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets take equal ranges of hashes, so they keep their order."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _report(size: int, buckets: int):
    """A group's distinct windows: per bucket their hashes (as differences,
    byte by byte, which compresses well) and the smallest id holding each."""

    def report(docs: pa.Table) -> pa.Table:
        found = _Windows(docs, size)
        held, owner = np.unique(found.smallest, return_inverse=True)
        number = _bucket_of(found.distinct, buckets)
        cuts = np.flatnonzero(np.diff(number, prepend=-1, append=-1)) if len(number) else np.zeros(1, np.int64)
        group, rows = docs.column("group")[0].as_py(), []
        for at, to in itertools.pairwise(cuts.tolist()):
            steps = np.diff(found.distinct[at:to], prepend=np.uint64(0))
            local, owners = np.unique(owner[at:to], return_inverse=True)
            owners = owners.astype(np.min_scalar_type(len(local)))
            rows.append((int(number[at]), group, to - at, steps.view(np.uint8).reshape(-1, 8).T.tobytes(),
                         held[local].tobytes(), owners.tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        ["bucket", "group", "n", "steps", "ids", "owners"])

    return report


def _compare(reports: pa.Table) -> pa.Table:
    """For each window of each report, whether another report names a smaller id."""
    hashes, ids = [], []
    sizes = reports.column("n").to_pylist()
    for n, steps, held, owners in zip(sizes, *(reports.column(c).to_pylist() for c in ("steps", "ids", "owners")), strict=True):
        hashes.append(np.cumsum(np.frombuffer(steps, np.uint8).reshape(8, n).T.copy().view(np.uint64)[:, 0], dtype=np.uint64))
        held = np.frombuffer(held, np.int64)
        ids.append(held[np.frombuffer(owners, np.min_scalar_type(len(held)))])
    hashes, ids = np.concatenate(hashes), np.concatenate(ids)
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    smallest = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(starts, append=len(order)))
    earlier = np.empty(len(order), bool)
    earlier[order] = smallest < ids[order]
    ends = np.cumsum(sizes)
    bits = [np.packbits(earlier[to - n:to]).tobytes() for n, to in zip(sizes, ends.tolist(), strict=True)]
    return reports.select(["group", "bucket", "n"]).append_column("earlier", pa.array(bits, pa.binary()))


def _pieces(found: _Windows, limit: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges [start, end) that cover all recurring passages, and the id
    that a document must exceed to lose them.  All windows of a piece recur."""
    recurs = found.ids[found.doc] > limit
    joined = recurs[1:] & recurs[:-1] & (np.diff(found.start) == 1) & (limit[1:] == limit[:-1])
    opens, closes = recurs.copy(), recurs.copy()
    opens[1:] &= ~joined
    closes[:-1] &= ~joined
    point = np.flatnonzero(recurs & (opens | closes | (found.hash % np.uint64(CUT_EVERY) == 0)))
    to = np.append(point[1:], 0)
    to[closes[point]] = point[closes[point]]
    used = ~closes[point] | opens[point]
    return found.start[point[used]], found.start[to[used]] + size, limit[point[used]]


def _remove(size: int):
    def remove(docs: pa.Table, compared: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        found = _Windows(docs, size)
        parts = compared.sort_by("bucket")
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                for b, n in zip(parts.column("earlier").to_pylist(), parts.column("n").to_pylist(), strict=True)]
        earlier = np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)
        # A document loses a window if its id is above the smallest one that holds it: any id if that one is elsewhere.
        limit = np.where(earlier, _FIRST, found.smallest)[found.number]
        starts, ends, limits = _pieces(found, limit, size)
        n_words = len(found.words.hash)
        removed = np.zeros(n_words + 1, np.int32)
        if len(starts):
            number = np.unique(found.words.hash, return_inverse=True)[1]
            # One character a word.  With more words than characters some share one, so matches are compared as words.
            letters = (number % 0x110000).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
            passages = ahocorasick.Automaton()
            for at, to, least in zip(starts.tolist(), ends.tolist(), limits.tolist(), strict=True):
                passages.add_word(letters[at:to], (at, to - at, least))
            passages.make_automaton()
            shared = len(number) and int(number.max()) >= 0x110000
            hits = []
            for i, (at, to) in enumerate(itertools.pairwise(found.words.first.tolist())):
                if to - at < size:
                    continue
                doc_id = int(found.ids[i])
                hits += [(end + 1 - n, end + 1) for end, (source, n, least) in passages.iter(letters, at, to)
                         if doc_id > least and not (shared and (number[source:source + n] != number[end + 1 - n:end + 1]).any())]
            spans = np.array(hits, np.int64).reshape(-1, 2)
            removed += np.bincount(spans[:, 0], minlength=n_words + 1).astype(np.int32)
            removed -= np.bincount(spans[:, 1], minlength=n_words + 1).astype(np.int32)
        kept = np.cumsum(removed[:-1]) == 0
        counts, gone, texts = np.diff(found.words.first), [], []
        for (at, to), text in zip(itertools.pairwise(found.words.first.tolist()), found.texts, strict=True):
            words, keep = (text.as_py() or "").encode().split(), kept[at:to]
            gone.append(int(len(keep) - keep.sum()))
            texts.append(b" ".join(itertools.compress(words, keep.tolist()) if gone[-1] else words))
        return pa.table({"doc_id": found.given, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                         "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return remove


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES,
                           bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, a whole number, and ``text``):
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined
    by one space.

    Words are separated by ASCII blanks and otherwise taken as they are.  A
    word goes if it stands in ``window`` successive words that also stand in a
    document with a smaller id.  What is removed from one document does not
    change what is removed from another.

    Null and empty texts have no words.  Texts shorter than a window stay
    whole.  Rows with the same id do not take words from each other.  A null
    id counts as the largest.  Other columns are ignored.  An empty table
    gives an empty result.  Windows are compared across groups by 64-bit
    hashes.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))
    # A word takes at least two bytes with its blank, six on average.
    buckets = max(1, math.ceil(size / 6 / bucket_windows))
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    reports = dealt.groupBy("group").applyInArrow(
        _report(window, buckets), "bucket long, group long, n long, steps binary, ids binary, owners binary")
    compared = reports.groupBy("bucket").applyInArrow(_compare, "group long, bucket long, n long, earlier binary")
    return (dealt.groupBy("group").cogroup(compared.groupBy("group"))
            .applyInArrow(_remove(window), "doc_id long, n_words long, n_removed long, text string"))
