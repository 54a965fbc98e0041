"""Ready-to-run queries over ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import benchmark_leaks, fingerprints, languages, mixing, near_copies, repeated_passages, url_filter
from spokewise.session import load

# Wanted shares of a training mix's tokens by the labels' domains.
MIX = {"good": 0.95, "poor": 0.05, "toxic": 0.0}

ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.near_copy_classes(load(spark, data_dir, "documents"))


def label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain of each labelled document: toxic, else poor or good by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return load(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rate in a training mix of mostly good, non-toxic text."""
    return mixing.mixing_rates(load(spark, data_dir, "documents"), label_domains(spark, data_dir), MIX, ["doc_id", "source"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the
    documents; ``held_out`` marks the rest."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.where(~held_out))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, copied or paraphrased."""
    return benchmark_leaks.benchmark_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it changes with an edit."""
    return fingerprints.fingerprint_documents(load(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    return url_filter.judge_urls(load(spark, data_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = repeated_passages.drop_repeated_passages(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
