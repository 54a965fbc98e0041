"""Jobs that generate synthetic people and hand them to sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.session import load, run_root
from spokewise.sinks import files as file_sinks
from spokewise.sinks.search_index import SearchIndex
from spokewise.sources import files as file_sources
from spokewise.sources.generate import generate_people as _generate
from spokewise.sources.generate import value_pools

SEED = 42

PEOPLE_CSV_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("age", T.LongType()),
    T.StructField("street", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("zip", T.StringType()),
    T.StructField("lng", T.DecimalType(9, 6)), T.StructField("lat", T.DecimalType(9, 6)),
])


def _people(spark, data_dir, n, seed, start=2):
    return _generate(spark, value_pools(load(spark, data_dir, "people")), n, seed, start)


def generate_people(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED, start: int = 2) -> DataFrame:
    """People with ids ``start`` .. ``start + n - 1``; by default as many as
    the people table holds, so the job grows with its input."""
    if n is None:
        n = load(spark, data_dir, "people").count()
    return _people(spark, data_dir, n, seed, start)


def people_csv_generate(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """N people written as one CSV file with a header, read back typed."""
    people = _people(spark, data_dir, n, seed, 1).orderBy("id").select(*PEOPLE_CSV_SCHEMA.names)
    path = file_sinks.write_csv(people, os.path.join(run_root(spark, "gencsv"), "people"), header=True, single_file=True)
    return file_sources.read_csv_declared(spark, path, PEOPLE_CSV_SCHEMA, header=True)


def people_json_envelope(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """N people nested under ``records`` in one JSON document, read back.

    One document holds all N records, so it is built by one task; N is a
    parameter of the job, not a table size.
    """
    people = _people(spark, data_dir, n, seed, 1)
    rec = F.struct("name", "age", "street", "city", "state", "zip",
                   F.col("lng").cast("double").alias("lng"), F.col("lat").cast("double").alias("lat"))
    doc = (people.agg(F.array_sort(F.collect_list(F.struct("id", rec.alias("r")))).alias("rs"))
           .select(F.to_json(F.struct(F.transform("rs", lambda x: x["r"]).alias("records"))).alias("content")))
    root = file_sinks.write_documents(doc, run_root(spark, "genjson"))
    schema = T.StructType([T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("age", T.LongType()),
        T.StructField("street", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()), T.StructField("zip", T.StringType()),
        T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])))])
    back = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(root)
    return back.select(F.posexplode("records").alias("position", "r")).select(F.col("position").cast("int"), "r.*")


def users_index_generate(spark: SparkSession, data_dir: str, n: int = 998, seed: int = SEED) -> DataFrame:
    """N people bulk-indexed as documents of index ``users``."""
    people = _people(spark, data_dir, n, seed, 1)
    index = SearchIndex(spark, os.path.join(run_root(spark, "genindex"), "index"))
    index.add(people.select(F.lit("users").alias("_index"), F.col("id").alias("_id"), "name", "street", "city", "zip"))
    return index.documents("users").select("_index", "name", "street", "city", "zip")
