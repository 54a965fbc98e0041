"""Language identification of whole and mixed-language texts.

Every word is scored under each language by its byte trigrams.  The script of
a word's letters first narrows the languages it can belong to.  Viterbi
decoding then labels the words of a text so that their scores, less a penalty
for each change of language, are greatest; runs of one label are spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.tables import in_few_tasks
from spokewise.llm.words import WORD, text_blocks, text_bytes

UNKNOWN = "und"
# Log-likelihood that a change of language must gain, about two or three words' worth.
SWITCH_PENALTY = 12.0
# A language is a candidate for a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01
_TRIGRAMS = 1 << 16

# First and last code points of letters by script; anything else counts as the last entry.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
    "other": [],
}


def _script_table() -> np.ndarray:
    """Script by the first two UTF-8 bytes of a character beyond ASCII."""
    table = np.full(1 << 16, len(SCRIPTS) - 1, np.uint8)
    for i, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            for point in range(max(first, 0x80), last + 1):
                one = chr(point).encode()
                table[one[0] << 8 | one[1]] = i
    return table


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """``scores[trigram, language]`` holds log-probabilities (the last row is
    zero), ``candidates[script, language]`` whether a language uses a script.
    Scores are relative to the trigram's likeliest language, and ``best`` is
    how much likelier than by chance the trigram is there."""

    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray
    best: np.ndarray


@dataclass
class _Scanned:
    """Words of a block of texts with the trigram at each byte."""

    data: np.ndarray
    offsets: np.ndarray
    trigram: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    script: np.ndarray


def _scan(texts: pa.Array, scripts: np.ndarray) -> _Scanned:
    data, offsets = text_bytes(texts)
    word = WORD[data].astype(bool)
    change = np.ones(len(data) + 1, bool)
    np.not_equal(word[1:], word[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = word[edges[:-1]] if len(data) else np.zeros(0, bool)
    start, end = edges[:-1][inside], edges[1:][inside]
    low = np.where(word, _LOWER[data], 32).astype(np.uint32)
    before, after = np.concatenate([[32], low[:-1]]).astype(np.uint32), np.concatenate([low[1:], [32]]).astype(np.uint32)
    if len(data):
        before[start] = after[end - 1] = 32
    trigram = (before * np.uint32(0x9E3779B1) ^ low * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    trigram = np.where(word, trigram, _TRIGRAMS)
    script = np.zeros(len(start), np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        np.maximum.at(script, np.searchsorted(start, lead, side="right") - 1,
                      scripts[data[lead].astype(np.int64) << 8 | data[np.minimum(lead + 1, len(data) - 1)]])
    return _Scanned(data, offsets, trigram, start, end, np.searchsorted(start, offsets), script)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows of ``labelled``; rows
    where either is null are passed over."""
    scripts = _script_table()

    def counts(lang: list[str], grams: Iterable[np.ndarray], words: Iterable[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array(lang, pa.string()),
            "grams": pa.array([x.astype(np.int64).tobytes() for x in grams], pa.binary()),
            "words": pa.array([x.astype(np.int64).tobytes() for x in words], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        words: dict[str, np.ndarray] = {}
        for batch in text_blocks(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                seen = _scan(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"), scripts)
                grams[lang] = grams.get(lang, 0) + np.bincount(seen.trigram, minlength=_TRIGRAMS + 1)
                words[lang] = words.get(lang, 0) + np.bincount(seen.script, minlength=len(SCRIPTS))
        yield counts(list(grams), grams.values(), words.values())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        words: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, gram, word in zip(batch.column("lang").to_pylist(), batch.column("grams"), batch.column("words"), strict=True):
                grams[lang] = grams.get(lang, 0) + np.frombuffer(gram.as_buffer(), np.int64)
                words[lang] = words.get(lang, 0) + np.frombuffer(word.as_buffer(), np.int64)
        yield counts(list(grams), grams.values(), words.values())

    kind = "lang string, grams binary, words binary"
    rows = labelled.where("lang is not null and text is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    found = in_few_tasks(rows).mapInArrow(count, kind).repartition("lang").mapInArrow(add, kind).collect()  # one row of fixed size per language
    grams = {row.lang: np.frombuffer(row.grams, np.int64) for row in found}
    words = {row.lang: np.frombuffer(row.words, np.int64) for row in found}
    languages = sorted(grams)
    if not languages:
        return LanguageModel([], np.zeros((_TRIGRAMS + 1, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool), np.zeros(_TRIGRAMS + 1, np.float32))
    counts = np.stack([grams[x] for x in languages], axis=1).astype(np.float64)[:_TRIGRAMS] + 0.5
    scores = np.log(counts / counts.sum(axis=0))
    best = np.append(scores.max(axis=1) + np.log(_TRIGRAMS), 0).astype(np.float32)
    scores = np.vstack([scores - scores.max(axis=1, keepdims=True), np.zeros(len(languages))]).astype(np.float32)
    used = np.stack([words[x] for x in languages], axis=1).astype(np.float64)
    return LanguageModel(languages, scores, used >= SCRIPT_SHARE * np.maximum(1, used.sum(axis=0)), best)


def _word_scores(model: LanguageModel, seen: _Scanned) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each word, languages in rows, and how much likelier than by
    chance the word is in its likeliest language.  Languages that do not use
    the word's script are out of reach."""
    out = np.empty((len(model.languages), len(seen.start)), np.float32)
    can = model.candidates | ~model.candidates.any(axis=1, keepdims=True)
    for i in range(len(out)):
        out[i] = np.add.reduceat(model.scores[:, i][seen.trigram], seen.start)
        out[i] -= np.where(can[seen.script, i], 0, 100)
    top = out.max(axis=0)
    return out - top, top + np.add.reduceat(model.best[seen.trigram], seen.start)


def decode(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, penalty: float) -> list[np.ndarray]:
    """The best labels of the words of each text.  ``scores`` is labels x
    words; text i has ``lengths[i]`` words from ``first[i]``.  All texts take
    a step at once, the longest first, so that shorter ones can end early."""
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    n_labels, steps = len(scores), int(lengths[0]) if len(lengths) else 0
    going = np.searchsorted(-lengths, -np.arange(steps), side="left")
    by_word = np.ascontiguousarray(scores.T)
    came = [np.empty((k, n_labels), np.int16) for k in going]
    best, stay = np.zeros((len(first), n_labels), np.float32), np.arange(n_labels, dtype=np.int16)
    for t, k in enumerate(going.tolist()):
        now = best[:k]
        top = now.argmax(axis=1)
        reach = now[np.arange(k), top][:, None] - np.float32(penalty)
        came[t][:] = np.where(reach > now, top[:, None], stay)
        np.maximum(now, reach, out=now)
        now += by_word[first[:k] + t]
        now -= now.max(axis=1, keepdims=True)
    label = best.argmax(axis=1)
    out = [np.empty(n, np.int64) for n in lengths]
    paths = np.zeros((steps, len(first)), np.int16)
    for t in range(steps - 1, -1, -1):
        k = going[t]
        paths[t, :k] = label[:k]
        label[:k] = came[t][np.arange(k), label[:k]]
    for i, at in enumerate(order.tolist()):
        out[at] = paths[:lengths[i], i].astype(np.int64)
    return out


def _single(scores: np.ndarray, first: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The best single label of each text (which has words), and whether no
    labelling with changes can beat it: with no run of words gaining more than
    half the penalty under another label, m such runs cannot pay for the m - 1
    changes that they need at least."""
    totals = np.add.reduceat(scores, first, axis=1, dtype=np.float64)
    label = totals.argmax(axis=0)
    lengths = np.diff([*first, scores.shape[1]])
    own = scores[np.repeat(label, lengths), np.arange(scores.shape[1])]
    sure = np.ones(len(first), bool)
    for other in scores:
        # Within a text, the largest rise of the running sum over its lowest value so far.
        gain = np.cumsum((other - own).astype(np.float64))
        lift = np.repeat(1e9 * np.arange(len(first))[::-1], lengths)  # keeps one text's lows out of the next
        before = np.concatenate([[0], gain[:-1]]) + lift
        sure &= np.maximum.reduceat(gain + lift - np.minimum.accumulate(before), first) <= penalty / 2
    return label, sure


def _identify(model: LanguageModel, penalty: float):
    scripts = _script_table()
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts = batch.column("text")
            n = len(texts)
            langs, shares, spans = [UNKNOWN] * n, np.zeros(n), [[] for _ in range(n)]
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = lettered.copy()
            seen = _scan(texts, scripts)
            with_words = np.flatnonzero(np.diff(seen.first))
            if len(with_words) and model.languages:
                scores, likelier = _word_scores(model, seen)
                first = seen.first[with_words]
                known[with_words] &= np.add.reduceat(likelier, first, dtype=np.float64) >= -penalty
                label, sure = _single(scores, first, penalty)
                totals = np.add.reduceat(scores, first, axis=1, dtype=np.float64)
                belief = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
                unsure = np.flatnonzero(~sure)
                paths = dict(zip(unsure.tolist(), decode(scores, first[unsure], np.diff(seen.first)[with_words][unsure], penalty), strict=True))
                points = np.concatenate([[0], np.cumsum((seen.data & 0xC0) != 0x80)])
                for k, i in enumerate(with_words.tolist()):
                    if not lettered[i]:
                        continue
                    at, to = int(seen.first[i]), int(seen.first[i + 1])
                    if sure[k]:
                        cuts, labels, shares[i] = [at, to], [int(label[k])], belief[k]
                    else:
                        path = paths[k]
                        edges = np.flatnonzero(np.diff(path)) + 1
                        cuts, labels = [at, *(edges + at).tolist(), to], path[[0, *edges.tolist()]].tolist()
                        held = np.bincount(path, weights=seen.end[at:to] - seen.start[at:to])
                        label[k] = held.argmax()
                        shares[i] = held.max() / held.sum()
                    langs[i] = model.languages[label[k]]
                    zero = points[seen.offsets[i]]
                    spans[i] = [{"lang": model.languages[x], "start": int(points[seen.start[a]] - zero), "end": int(points[seen.end[b - 1]] - zero)}
                                for x, a, b in zip(labels, cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(langs, pa.string()), pa.array(shares), pa.array(spans, pa.list_(span)), pa.array(known)],
                [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score", "spans", "known"])

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``lang_pred``,
    ``score``, ``spans`` (language, first and last code point, end exclusive)
    and ``known``.

    ``lang_pred`` is the language of most letters.  ``score`` is the model's
    belief in it if the text is in one language, else its share of the words'
    bytes.  A text that is null or has no letter is ``und`` with score 0 and
    no spans, as is every text if the model has learned no language.  Ties go
    to the language first in order.  Repeated rows get equal results.

    ``known`` is false for a text without letters and for one whose letters
    are likelier by chance than in any learned language, by more than
    ``penalty``.  If no language was learned, every text with a letter passes.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_identify(model, penalty), f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>, known boolean")
