"""Preparing a training corpus from the ``documents`` table.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
:func:`run` writes every stage's result to the shared checkpoint folder and
reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.joins import small_side
from spokewise.llm import benchmark_leaks, languages, mixing, near_copies, queries, recurring_lines
from spokewise.llm.tables import stored
from spokewise.session import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter, and those that
    fit none of the corpus's languages."""
    found = languages.identify_languages(docs, languages.learn_languages(docs))
    gone = stored(found.where(~F.col("known")).select(F.col("doc_id").alias("__gone")).distinct(), "no-language")
    return docs.join(small_side(gone), docs["doc_id"] == F.col("__gone"), "left_anti")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take recurring lines out, and drop documents that were nothing else."""
    kept = recurring_lines.drop_recurring_lines(docs).where("dropped_lines = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.without_benchmark_leaks(docs, load(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``rate`` in the training mix, and drop documents
    that are never drawn."""
    rated = mixing.mixing_rates(docs, queries.label_domains(spark, data_dir), queries.MIX, docs.columns)
    return rated.where("rate > 0")


STAGES = [
    ("languages", keep_known_languages),
    ("recurring lines", drop_boilerplate),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
