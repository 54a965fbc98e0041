"""Mixing a corpus to target weights when domains are soft.

A classifier learned from a labelled table gives every document a probability
for each domain.  Each document then gets a rate, how often it is to be drawn
on average, so that the expected tokens of each domain match the targets.
The rates are non-negative and as near to one as that allows; projected
gradient steps find them, and each step is one sum over all documents.
Documents that most likely belong to an unwanted domain are never drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.joins import small_side
from spokewise.llm.tables import stored
from spokewise.llm.words import SYMBOL, split_words, text_blocks

_FEATURES = 1 << 17
# A word is used if its share of texts in a domain is this many standard errors off its share elsewhere.
SIGNIFICANCE = 5.0
# Steps and penalty on squared weights of the regression.
FIT_STEPS = 50
SHRINKAGE = 1e-5
# Weight of keeping rates near one against meeting the targets.
EVENNESS = 0.003
TOLERANCE = 0.002
# A domain whose share would have to grow by more than this factor is approached in smaller steps.
LARGEST_GROWTH = 100
MAX_STEPS = 80


@dataclass
class DomainModel:
    """``weights[column[h], k]`` is what a text's having hashed word h adds
    to the log-odds of domain k; column 0 stands for words not used."""

    domains: list[str]
    column: np.ndarray
    weights: np.ndarray
    prior: np.ndarray


def _present(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hashed word) pairs without repeats, and the word count of each text."""
    words = split_words(texts, SYMBOL, lower=False)
    pairs = np.unique(words.doc * _FEATURES + (words.hash >> np.uint64(47)).astype(np.int64))
    return pairs // _FEATURES, pairs % _FEATURES, np.diff(words.first)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _telling_words(have: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashed words whose share of texts differs between domains.  ``have[h, k]``
    counts the texts of domain k that have word h, ``size[k]`` all its texts."""
    total, everywhere = size.sum(), have.sum(axis=1, keepdims=True)
    rest = np.maximum(total - size, 1)
    inside, outside = have / np.maximum(size, 1), (everywhere - have) / rest
    both = (everywhere + 1) / (total + 2)
    error = np.sqrt(both * (1 - both) * (1 / np.maximum(size, 1) + 1 / rest))
    return np.flatnonzero((np.abs(inside - outside) > SIGNIFICANCE * error).any(axis=1))


def learn_domains(docs: DataFrame, labelled: DataFrame) -> DomainModel:
    """Logistic regression on which words a text has, over all labelled texts.
    ``labelled`` has ``doc_id`` and ``domain``; rows with a null are passed over."""
    rows = labelled.where("doc_id is not null and domain is not null").select("doc_id", F.col("domain").cast("string").alias("domain"))
    some = stored(rows.dropDuplicates(["doc_id"]), "labelled")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(small_side(some), "doc_id").select("text", "domain")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            doc, word, _ = _present(batch.column("text"))
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.ListArray.from_arrays(ends, word.astype(np.int32))], ["domain", "words"])

    known = stored(texts.mapInArrow(words_of, "domain string, words array<int>"), "labelled-words")
    sizes = dict(known.groupBy("domain").count().collect())
    domains = sorted(sizes)
    size = np.array([sizes[x] for x in domains], float)
    column, weights = np.zeros(_FEATURES, np.int32), np.zeros((1, len(domains)))
    prior = np.log((size + 1) / (size.sum() + len(domains)))
    if len(domains) < 2:
        return DomainModel(domains, column, weights, prior)
    have = np.zeros((_FEATURES, len(domains)))
    counts = known.select("domain", F.explode("words").alias("word")).groupBy("domain", "word").count().toArrow()  # at most _FEATURES rows per domain
    have[counts["word"].to_numpy(), pc.index_in(counts["domain"], pa.array(domains)).to_numpy()] = counts["count"].to_numpy()
    used = _telling_words(have, size)
    if not len(used):
        return DomainModel(domains, column, weights, prior)
    column[used] = np.arange(1, len(used) + 1)
    vectors = CountVectorizerModel.from_vocabulary([str(h) for h in used.tolist()], inputCol="words", outputCol="features")
    label = F.array_position(F.lit(domains), F.col("domain")) - 1
    fitted = LogisticRegression(family="multinomial", maxIter=FIT_STEPS, regParam=SHRINKAGE, standardization=False).fit(
        vectors.transform(known.select(label.cast("double").alias("label"), F.col("words").cast("array<string>").alias("words"))))
    return DomainModel(domains, column, np.vstack([weights, fitted.coefficientMatrix.toArray().T]), fitted.interceptVector.toArray())


def with_domains(docs: DataFrame, model: DomainModel, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of ``docs``, ``n_tokens`` (words and runs of
    symbols in ``text``) and ``belief``, each domain's probability."""

    # A carried text is not sent twice.
    source = "text" if "text" in carry and docs.schema["text"].dataType.simpleString() == "string" else "__text"

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, source):
            doc, word, n = _present(batch.column(source))
            word = model.column[word]
            scores = [np.bincount(doc, weights=model.weights[word, k], minlength=len(n)) for k in range(len(model.domains))]
            belief = _softmax(np.stack(scores, axis=1) + model.prior).tolist() if scores else [[]] * len(n)
            belief = pa.array(belief, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(n), belief], [*carry, "n_tokens", "belief"])

    rows = docs.select(*carry, *([] if source == "text" else [F.col("text").cast("string").alias(source)]))
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(classify, f"{fields}, n_tokens bigint, belief array<double>")


def _rates(belief: np.ndarray, errors: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rates after one accelerated step for each of ``errors`` (expected less
    wanted share of tokens, by domain, relative to the domain's own share), and
    the point the next step starts from.  Both are 0 where the likeliest domain
    is not wanted."""
    drawn = (wanted > 0)[belief.argmax(axis=1)]
    rate = ahead = drawn.astype(float)
    for t, error in enumerate(errors):
        new = np.maximum(0, ahead - (belief @ error + EVENNESS * (ahead - 1))) * drawn
        ahead = new + t / (t + 3) * (new - rate)
        rate = new
    return rate, ahead


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (by default ``doc_id``) with
    ``n_tokens``, ``domain`` (the likeliest) and ``rate``, one row per row.

    ``targets`` has each domain's wanted share of tokens; a domain without an
    entry is wanted at 0, and documents that most likely belong to it get the
    rate 0.  The mix has as many expected tokens as ``docs``
    times the sum of the targets.  Targets that no rates can meet, such as
    for a domain that no document belongs to, are approached.

    Null and empty texts have no tokens and the rate that their domain
    probabilities give.  Repeated rows get equal rates.  Without usable
    labels every rate is 1 and ``domain`` is null.  Columns named like a
    result column cannot be carried.
    """
    carry = ["doc_id"] if carry is None else carry
    model = learn_domains(docs, labelled)
    if not model.domains:
        return with_domains(docs, model, carry).select(*carry, "n_tokens", F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"))
    rows = stored(with_domains(docs, model, carry), "domains")
    wanted = np.array([targets.get(x, 0.0) for x in model.domains])
    total = rows.agg(F.sum("n_tokens")).first()[0] or 1
    errors: list[np.ndarray] = []

    def read(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("belief").flatten().to_numpy().reshape(-1, len(wanted))

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(wanted))
        for batch in batches:
            belief = read(batch)
            sums += (_rates(belief, errors, wanted)[1] * batch.column("n_tokens").to_numpy()) @ belief
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], ["k", "tokens"])

    scale = None
    for _ in range(MAX_STEPS):
        sums = dict(rows.select("n_tokens", "belief").mapInArrow(expected, "k int, tokens double").groupBy("k").agg(F.sum("tokens")).collect())
        shares = np.array([sums.get(k, 0.0) for k in range(len(wanted))]) / total
        if scale is None:
            # Relative to its own share a rare domain counts as much as a common one.  What is left of an unwanted domain is
            # only doubt about other documents, and counts as it is.
            scale = np.where(wanted > 0, np.maximum(shares, wanted / LARGEST_GROWTH), 1.0)
        errors = [*errors, (shares - wanted) / scale]
        still = len(errors) > 3 and max(np.abs(a - errors[-1]).max() for a in errors[-4:-1]) < TOLERANCE / 2
        if np.abs(errors[-1]).max() < TOLERANCE or still:
            break

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            belief = read(batch)
            likeliest = pa.array(model.domains).take(pa.array(belief.argmax(axis=1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*carry, "n_tokens")), likeliest, pa.array(_rates(belief, errors, wanted)[0])],
                                             [*carry, "n_tokens", "domain", "rate"])

    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(rated, f"{fields}, n_tokens bigint, domain string, rate double")
