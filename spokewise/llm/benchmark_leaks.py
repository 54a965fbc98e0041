"""Finding benchmark passages, copied or paraphrased, in a corpus.

Passages are TF-IDF vectors over hashed words.  A randomised singular value
decomposition of all corpus passages gives a latent space of a few dimensions.
Every passage of every document is projected into it and compared with the
benchmark items by cosine, long items in parts.  Where a part is close, the
longest common subsequence of the whole item's words and those about it decides: nearly all of an item in order is a copy; over half of it in
order, together with the words of its answer, is a paraphrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.joins import small_side
from spokewise.llm.tables import in_few_tasks, stored
from spokewise.llm.words import Words, split_words, text_blocks

TERMS = 1 << 15
RANK = 64
# Words of a segment; windows of two and of four segments are compared with short and long parts of items.
SEGMENT = 16
SHORT_PART = 2 * SEGMENT
LONGEST_PART = 4 * SEGMENT
# Least cosine in the latent space of a pair that is looked at closely.
CANDIDATE_COSINE = 0.4
# Least share of a part's TF-IDF weight whose words stand near a candidate passage.
CANDIDATE_WEIGHT = 0.35
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.6
# The answer is the end of an item; this share of its words must be there in a paraphrase.
ANSWER_WORDS = 5
ANSWER_SHARE = 0.8
MIN_ITEM_WORDS = 5
# Random sums of passages from which the latent space is made, and the parts in which tasks bring them together.
SUMS = 128
TERM_BLOCKS = 64
# Items compared in one pass over the corpus, which bounds what is sent to each task; also parts compared at a time.
ITEMS_PER_PASS = 1_000
_BLOCK = 512 * 1024


@dataclass
class LatentSpace:
    """``terms[t]`` is what one occurrence of hashed term t adds to a passage's
    vector, ``weights[t]`` its inverse document frequency."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass
class _Items:
    """Items, and their parts: ``item`` and ``offset`` say which item a part
    belongs to and at which of its words it begins."""

    ids: list
    words: list[np.ndarray]
    item: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    vectors: np.ndarray


def _term(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 15)).astype(np.int64)


def _segments(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, first words and texts of the segments of each text."""
    start, doc = _starts(words)
    out = np.zeros((len(start), terms.shape[1]), np.float32)
    term, size = _term(words.hash), np.minimum(words.first[doc + 1] - start, SEGMENT)
    for j in range(SEGMENT):
        long = np.flatnonzero(size > j)
        out[long] += terms[term[start[long] + j]]
    return out, start, doc


def _ordinary(words: Words, start: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which segments are full and repeat few words.  Others, such as a word
    said over and over, would bend the latent space to themselves."""
    full = np.flatnonzero(words.first[doc + 1] - start >= SEGMENT)
    terms = np.sort(_term(words.hash)[start[full][:, None] + np.arange(SEGMENT)], axis=1)
    out = np.zeros(len(start), bool)
    out[full] = (np.diff(terms, axis=1) != 0).sum(axis=1) >= SEGMENT // 2
    return out


def _starts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and texts of the segments of each text."""
    per = -(-np.diff(words.first) // SEGMENT)
    doc = np.repeat(np.arange(len(per)), per)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(per) - per, per)
    return words.first[doc] + at * SEGMENT, doc


def _window(segments: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Unit vectors of the windows of ``length`` segments from each segment on, cut at the end of a text."""
    out = segments.copy()
    for j in range(1, length):
        same = doc[j:] == doc[:-j]
        out[:len(same)] += segments[j:] * same[:, None]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _texts(docs: DataFrame) -> DataFrame:
    return in_few_tasks(docs.select(F.col("text").cast("string").alias("text")))


def _corpus_sums(docs: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many texts there are, how many have each hashed term, and the
    matrix of all passages (their terms' counts) summed into SUMS rows: each
    passage is added to one row, taken at random, or subtracted from it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        texts, seen, sums = 0, np.zeros(TERMS, np.int64), np.zeros(SUMS * TERMS, np.int32)
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"))
            term = _term(words.hash)
            if batch.num_rows <= 256:
                there = np.zeros((batch.num_rows, TERMS), bool)
                there[words.doc, term] = True
                seen += there.sum(axis=0)
            else:
                seen += np.bincount(np.unique(words.doc * TERMS + term) % TERMS, minlength=TERMS)
            texts += batch.num_rows
            start, doc = _starts(words)
            start = start[_ordinary(words, start, doc)]
            row, sign = rng.integers(0, SUMS, len(start)), rng.choice(np.array([-1, 1], np.int32), len(start))
            at = row[:, None] * TERMS + term[start[:, None] + np.arange(SEGMENT)]
            np.add.at(sums, at.ravel(), np.repeat(sign, SEGMENT))
        parts = np.split(np.vstack([seen.astype(np.int32), sums.reshape(SUMS, TERMS)]), TERM_BLOCKS, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, TERM_BLOCKS)), pa.array([np.int32(texts).tobytes(), *(x.tobytes() for x in parts)], pa.binary())], ["block", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("part"), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(part.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.astype(np.float64 if k < 0 else np.float32).tobytes() for k, x in total.items()], pa.binary())],
                                         ["block", "part"])

    kind = "block bigint, part binary"
    texts, out = 0, np.zeros((SUMS + 1, TERMS), np.float32)
    width = TERMS // TERM_BLOCKS
    for block, part in _texts(docs).mapInArrow(read, kind).repartition("block").mapInArrow(add, kind).collect():  # SUMS x TERMS numbers in all
        if block < 0:
            texts = int(np.frombuffer(part)[0])
        else:
            out[:, block * width:(block + 1) * width] = np.frombuffer(part, np.float32).reshape(-1, width)
    return texts, out[0], out[1:]


def _spread(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of a word's vector in all passages, and covariance of the passages' vectors."""
    rank = terms.shape[1]

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank + 1, rank + 1))
        for batch in text_blocks(batches, limit=_BLOCK):
            words = split_words(batch.column("text"))
            vectors, start, doc = _segments(words, terms)
            vectors = vectors[_ordinary(words, start, doc)]
            vectors = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    total = np.zeros((rank + 1, rank + 1))
    for row in _texts(docs).mapInArrow(part, "part binary").collect():
        total += np.frombuffer(row.part).reshape(rank + 1, -1)
    n = max(total[-1, -1], 1)
    mean = total[-1, :-1] / n
    return mean / SEGMENT, total[:-1, :-1] / n - np.outer(mean, mean)


def fit_latent_space(docs: DataFrame, rank: int = RANK) -> LatentSpace:
    """Randomised SVD of the TF-IDF matrix of all passages of ``docs``.

    Random sums of passages have nearly the same main directions as the
    passages themselves.  The space is scaled by how far all passages spread
    along each direction, or what the passages of one language share would
    drown the rest.
    """
    n_texts, df, sums = _corpus_sums(docs)
    weights = np.log((1 + n_texts) / (1 + df)).astype(np.float32) + np.float32(0.01)
    sums *= weights
    squares, turn = np.linalg.eigh((sums @ sums.T).astype(np.float64))
    squares, turn = squares[-rank:], turn[:, -rank:]
    turn /= np.sqrt(np.maximum(squares, 1e-6 * max(squares.max(), 1e-9)))
    terms = sums.T @ turn.astype(np.float32) * weights[:, None]
    mean, covariance = _spread(docs, terms)
    squares, turn = np.linalg.eigh(covariance)
    scale = 1 / np.sqrt(np.maximum(squares, 1e-4 * max(squares.max(), 1e-9)))
    terms -= mean.astype(np.float32)
    return LatentSpace(terms @ (turn * scale).astype(np.float32), weights)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        if x in places:
            hit = row & places[x]
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _read_items(rows: list, space: LatentSpace) -> _Items:
    words = split_words(pa.array([r.text for r in rows], pa.string()))
    own = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    kept = [i for i, w in enumerate(own) if len(w) >= MIN_ITEM_WORDS]
    parts = [(k, part) for k, i in enumerate(kept) for part in np.array_split(np.arange(len(own[i])), -(-len(own[i]) // LONGEST_PART))]
    vectors = np.stack([space.terms[_term(own[kept[k]][part])].sum(axis=0) for k, part in parts]) if kept else np.zeros((0, space.terms.shape[1]), np.float32)
    return _Items([rows[i].item_id for i in kept], [own[i] for i in kept], np.array([k for k, _ in parts], np.int64),
                  np.array([part[0] for _, part in parts], np.int64), np.array([len(part) for _, part in parts], np.int64),
                  vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def _item_weights(items: _Items, space: LatentSpace) -> np.ndarray:
    """The weight of each hashed term in each item.  Tasks build this table
    themselves, as it is far larger than what it is made from."""
    weights = np.zeros((len(items.words), TERMS), np.uint8)
    for k, words in enumerate(items.words):
        weights[k, _term(words)] = np.minimum(255, 1 + 20 * space.weights[_term(words)])
    return weights


def _search(space: LatentSpace, items: _Items, id_type: pa.DataType):
    def judged(item: np.ndarray, region: np.ndarray) -> float:
        """Share of the item found in order, or 0 if that is no leak."""
        share = common_subsequence(item, region) / len(item)
        if share >= COPY_SHARE:
            return share
        return share if share >= PARAPHRASE_SHARE and np.isin(item[-ANSWER_WORDS:], region).mean() >= ANSWER_SHARE else 0.0

    def near(weights: np.ndarray, totals: np.ndarray, words: Words, start: np.ndarray, doc: np.ndarray, part: np.ndarray, length: int) -> np.ndarray:
        """Which candidates have enough of the item's words about them."""
        item = items.item[part]
        term, found = _term(words.hash), np.zeros(len(start), np.int64)
        for j in range(-SEGMENT, (length + 1) * SEGMENT):
            at = start + j
            inside = np.flatnonzero((at >= words.first[doc]) & (at < words.first[doc + 1]))
            found[inside] += weights[item[inside], term[at[inside]]]
        return found >= CANDIDATE_WEIGHT * totals[part]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _item_weights(items, space)
        totals = np.array([weights[k, np.unique(_term(items.words[k][at:at + n]))].sum(dtype=np.int64)
                           for k, at, n in zip(items.item, items.offset, items.size, strict=True)], np.int64)
        for batch in text_blocks(batches, limit=_BLOCK):
            words = split_words(batch.column("text"))
            segments, start, doc = _segments(words, space.terms)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            seen: set[tuple[int, int, int]] = set()
            for short, length in ((True, 2), (False, 4)):
                parts = np.flatnonzero((items.size <= SHORT_PART) == short)
                if not len(parts) or not len(start):
                    continue
                windows = _window(segments, doc, length)
                for chosen in np.split(parts, range(ITEMS_PER_PASS, len(parts), ITEMS_PER_PASS)):
                    cosine = windows @ items.vectors[chosen].T
                    close, which = np.nonzero(cosine >= CANDIDATE_COSINE)
                    enough = near(weights, totals, words, start[close], doc[close], chosen[which], length)
                    for s, i in zip(close[enough], which[enough], strict=True):
                        d, item = int(doc[s]), int(items.item[chosen[i]])
                        n = len(items.words[item])
                        # Where the item would begin; its parts mostly agree on that, and one comparison is enough.
                        begin = int(start[s] - items.offset[chosen[i]])
                        place = d, item, (begin - int(words.first[d])) // max(SEGMENT, n // 8)
                        if place in seen:
                            continue
                        seen.add(place)
                        margin = max(SEGMENT, n // 4)
                        region = words.hash[max(words.first[d], begin - margin):min(words.first[d + 1], begin + max(length * SEGMENT, n) + margin)]
                        share = judged(items.words[item], region)
                        if share:
                            found[d, item] = max(found.get((d, item), (0.0, 0.0)), (share, float(cosine[s, i])))
            rows = list(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([d for d, _ in rows], pa.int64())), pa.array([items.ids[i] for _, i in rows], id_type),
                 pa.array([found[r][1] for r in rows], pa.float64()), pa.array([found[r][0] for r in rows], pa.float64())],
                ["doc_id", "item_id", "cosine", "share"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``cosine``
    in the latent space and ``share``, the part of the item's words found in
    order.  One row for each row of ``docs`` and item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Null and empty texts hold nothing,
    items of fewer than five words are not looked for, repeated items are
    found each, and without documents or items the result is empty.
    """
    space = fit_latent_space(docs)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    wanted = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    doc_kind, item_kind = (x.schema[0].dataType.simpleString() for x in (rows, wanted))
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        some = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        part = some.toArrow()  # about ITEMS_PER_PASS items
        items = _read_items(some.collect() if part.num_rows else [], space)
        leaks = rows.mapInArrow(_search(space, items, part.schema.field("item_id").type),
                                f"doc_id {doc_kind}, item_id {item_kind}, cosine double, share double")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Rows that
    share a ``doc_id`` stay or go together, and rows without one stay."""
    gone = stored(benchmark_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("__gone")).distinct(), "leaks")
    return docs.join(small_side(gone), docs["doc_id"] == F.col("__gone"), "left_anti")
