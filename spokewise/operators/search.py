"""Search over a :class:`~spokewise.sinks.search_index.SearchIndex`.

* ``match``   documents whose field holds any token of the query text
* ``term``    exact equality on a stored field value (no scoring)
* ``bm25``    Okapi BM25 scores of a match (k1 = 1.2, b = 0.75), with
  ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``; N, df and the mean field
  length cover every document of the index with a token in the field
* ``bool``    a scored must-match combined with unscored filters
* ``top_hits``, ``total``, ``pages`` and ``page_after`` for result handling

Query tokens come from the same Spark tokenizer as the postings.  They are
bounded by the query text and filter the postings as literals, so only the
index and field partitions are listed and row groups without the terms are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.text import tokens
from spokewise.operators.ordering import with_position
from spokewise.sinks.search_index import SearchIndex

K1 = 1.2
B = 0.75


def query_terms(spark: SparkSession, text: str | None) -> list[str]:
    """The distinct tokens of a query text, from the same Spark tokenizer
    as the postings.  Bounded by the query text, so they are brought back
    and used as a literal filter that reaches the postings scan."""
    q = spark.createDataFrame([(text,)], T.StructType([T.StructField("q", T.StringType())]))
    return sorted(q.select(F.array_distinct(tokens(F.col("q"))).alias("t")).first()["t"] or [])


def match(index: SearchIndex, name: str, field: str, text: str | None) -> DataFrame:
    """``_id`` and the field of every document matching any query token."""
    terms = query_terms(index.spark, text)
    # A literal term filter: pushed to the scan, where the term-sorted
    # postings files let Parquet statistics skip row groups.
    hits = index.postings(name, field).where(F.col("term").isin(terms)).select("_id").distinct()
    return index.documents(name).join(hits, "_id", "left_semi")


def term(index: SearchIndex, name: str, field: str, value) -> DataFrame:
    """Documents whose stored field equals ``value`` exactly."""
    return index.documents(name).where(F.col(field) == F.lit(value))


def bm25(index: SearchIndex, name: str, field: str, text: str | None, k1: float = K1, b: float = B) -> DataFrame:
    """``_id`` and BM25 score (rounded to 6 decimals) of every match."""
    spark = index.spark
    stats = index.lengths(name, field).agg(F.count(F.lit(1)).alias("n"), F.avg("field_len").alias("avglen")).first()
    n, avglen = int(stats["n"]), float(stats["avglen"] or 0.0)
    terms = query_terms(spark, text)
    post = index.postings(name, field).where(F.col("term").isin(terms))
    # Document frequencies: one row per query token, so broadcast.
    df = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("field_len") / F.lit(avglen))
    part = idf * F.col("tf") * F.lit(k1 + 1) / norm
    return (post.join(F.broadcast(df), "term").groupBy("_id").agg(F.sum(part).alias("score"))
            .select("_id", F.round("score", 6).alias("score")))


def bool_query(index: SearchIndex, name: str, must: tuple[str, str], filters: list[tuple[str, object]]) -> DataFrame:
    """Documents matching the scored ``must`` (field, text) and every
    unscored ``filter`` (field, value); scores come from ``must`` alone."""
    field, text = must
    scored = bm25(index, name, field, text)
    passing = index.documents(name)
    for f, v in filters:
        passing = passing.where(F.col(f) == F.lit(v))
    return scored.join(passing.select("_id"), "_id", "left_semi")


def top_hits(scored: DataFrame, docs: DataFrame, k: int = 10, fields=("name", "street", "city", "zip")) -> DataFrame:
    """The ``k`` best hits by score (ties on ``_id``) with rank and fields."""
    from pyspark.sql import Window

    order = [F.col("score").desc(), F.col("_id").asc()]
    best = scored.orderBy(*order).limit(k)
    ranked = best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "_id", "score")
    return ranked.join(docs.select("_id", *fields), "_id").select("rank", "_id", "score", *fields)


def total(hits: DataFrame) -> DataFrame:
    """Number of hits, whatever the page size."""
    return hits.agg(F.count(F.lit(1)).alias("total"))


def with_pages(hits: DataFrame, size: int = 500) -> DataFrame:
    """Number hits by ``_id`` and put them on pages of ``size``."""
    numbered = with_position(hits, [F.col("_id").asc()], "__pos")
    return numbered.withColumn("page", (F.col("__pos") / size).cast("int")).drop("__pos")


def pages(hits: DataFrame, size: int = 500) -> DataFrame:
    """One row per non-empty page of a walk ordered by ``_id``."""
    return (with_pages(hits.select("_id"), size).groupBy("page")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.min("_id").alias("first_id"), F.max("_id").alias("last_id")))


def page_after(hits: DataFrame, after_id, size: int = 500) -> DataFrame:
    """The next page of a keyset walk: up to ``size`` hits after ``after_id``."""
    h = hits if after_id is None else hits.where(F.col("_id") > F.lit(after_id))
    return h.orderBy("_id").limit(size)
