"""Jobs that write files and read them back: CSV, JSON, copy text and
snapshots.  Each writes under a fresh folder of the shared scratch area."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schemas
from spokewise.functions.dates import day_key_text
from spokewise.jobs.common import DAY, fresh_warehouse
from spokewise.operators import warehouse as ops
from spokewise.operators.ordering import with_position
from spokewise.session import load, run_root
from spokewise.sinks import files as sinks
from spokewise.sources import files as sources

PEOPLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("age", T.LongType()),
    T.StructField("street", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("zip", T.StringType()),
    T.StructField("lng", T.DecimalType(9, 6)), T.StructField("lat", T.DecimalType(9, 6)),
])

API_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.LongType()), T.StructField("body", T.StringType()),
])


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write people as CSV with a header and read it back typed."""
    people = load(spark, data_dir, "people").select(*PEOPLE_SCHEMA.names)
    path = sinks.write_csv(people, os.path.join(run_root(spark, "csv"), "people"), header=True)
    return sources.read_csv_declared(spark, path, PEOPLE_SCHEMA, header=True)


def json_records_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write API responses as JSON records (nulls kept) and read them back."""
    path = sinks.write_json_records(load(spark, data_dir, "api_responses"), os.path.join(run_root(spark, "json"), "responses"))
    return (spark.read.schema(API_SCHEMA).option("timestampFormat", sinks.TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))


def people_envelopes(people: DataFrame, max_records: int = 1000) -> DataFrame:
    """Group people into ``{"records": [...]}`` documents of at most
    ``max_records`` rows each, records sorted by id within a document."""
    cols = ["id", "name", "age", "street", "city", "state", "zip", "lng", "lat"]
    numbered = with_position(people.select(*cols), [F.col("id").asc_nulls_first()], "pos")
    rec = F.struct(*[F.col(c).cast("double").alias(c) if c in ("lng", "lat") else F.col(c) for c in cols])
    docs = (numbered.withColumn("shard", (F.col("pos") / max_records).cast("bigint"))
            .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct(F.col("pos"), rec.alias("r")))).alias("rs")))
    records = F.transform("rs", lambda x: x["r"]).alias("records")
    return docs.select(F.to_json(F.struct(records), {"ignoreNullFields": "false"}).alias("content"))


ENVELOPE_RECORD = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("age", T.LongType()),
    T.StructField("street", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("zip", T.StringType()),
    T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType()),
])


def json_envelope_write(spark: SparkSession, data_dir: str, max_records: int = 1000) -> DataFrame:
    """Write people as envelope documents and read all records back."""
    root = os.path.join(run_root(spark, "envelope"), "people")
    sinks.write_documents(people_envelopes(load(spark, data_dir, "people"), max_records), root)
    doc = T.StructType([T.StructField("records", T.ArrayType(ENVELOPE_RECORD))])
    back = spark.read.schema(doc).option("multiLine", "true").option("mode", "FAILFAST").json(root)
    return back.select(F.explode("records").alias("r")).select("r.*")


def copy_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump stations in copy text format and read the lines back."""
    stations = load(spark, data_dir, "stations").select("station_id", "name", "region_id", "capacity")
    path = sinks.write_text(sinks.copy_text_lines(stations), os.path.join(run_root(spark, "copy"), "stations"))
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def snapshot_landing(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Snapshot the region list to ``<root>/YYYYMMDD`` and read it back."""
    root = os.path.join(run_root(spark, "landing"), "regions")
    path = sinks.snapshot(load(spark, data_dir, "regions"), root, day_key_text(day))
    return spark.read.parquet(path)


def table_export_csv(spark: SparkSession, data_dir: str, day=DAY, header: bool = False,
                     max_records: int = 100_000) -> DataFrame:
    """Stage one day of trips as a table, export it as CSV shards, read back."""
    wh = fresh_warehouse(spark, "export")
    staged = wh.query_to_table(ops.filter_day(load(spark, data_dir, "trips"), day), "staging", f"trips_{day_key_text(day)}")
    path = sinks.write_csv(spark.table(staged), os.path.join(wh.root, "export", day_key_text(day)),
                           header=header, max_records_per_file=max_records)
    return sources.read_csv_declared(spark, path, schemas.TRIPS_FIELDS, header=header,
                                     timestamp_format=sinks.TIMESTAMP_FORMAT)


def _name_age_lists(spark, data_dir):
    people = load(spark, data_dir, "people")
    order = [F.col(c).asc_nulls_first() for c in ("id", "name", "age")]
    return with_position(people.select("id", F.col("name").alias("Name"), F.col("age").alias("Age")), order)


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Name and Age lists of people, by position."""
    return _name_age_lists(spark, data_dir).select(F.col("position").cast("int"), "Name", "Age")


def inline_frame_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Name and Age lists as one CSV file with a header, read back."""
    lists = _name_age_lists(spark, data_dir).orderBy("position").select("Name", "Age")
    path = sinks.write_csv(lists, os.path.join(run_root(spark, "frame"), "frame"), header=True, single_file=True)
    back = sources.read_csv_declared(spark, path, T.StructType([T.StructField("Name", T.StringType()),
                                                                T.StructField("Age", T.LongType())]), header=True)
    # One multi-line CSV file is read by one task in file order.
    numbered = back.withColumn("__row", F.monotonically_increasing_id())
    return with_position(numbered, [F.col("__row")], "line", 1).select(F.col("line").cast("int"), "Name", "Age")


# SQL (DuckDB): a round trip gives back its source unchanged.
CSV_WRITE_SQL = "SELECT id, name, age, street, city, state, zip, lng, lat FROM people"
JSON_RECORDS_WRITE_SQL = "SELECT response_id, fetched_at, status, body FROM api_responses"
JSON_ENVELOPE_WRITE_SQL = ("SELECT id, name, age, street, city, state, zip, CAST(lng AS DOUBLE) AS lng, "
                           "CAST(lat AS DOUBLE) AS lat FROM people")
SNAPSHOT_LANDING_SQL = "SELECT region_id, name FROM regions"
TABLE_EXPORT_CSV_SQL = ("SELECT * FROM trips WHERE start_date >= TIMESTAMPTZ '2024-03-15 00:00:00+00' "
                        "AND start_date < TIMESTAMPTZ '2024-03-16 00:00:00+00'")
_COPY_VALUE = (r"coalesce(replace(replace(replace(replace(replace(CAST({c} AS VARCHAR), '\\', '\\\\'), "
               r"chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), ',', '\,'), '\N')")
COPY_TEXT_EXPORT_SQL = "SELECT concat_ws(',', {}) AS line FROM stations".format(
    ", ".join(_COPY_VALUE.format(c=c) for c in ("station_id", "name", "region_id", "capacity")))
INLINE_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, age NULLS FIRST) - 1 AS INTEGER) AS position,
       name AS "Name", age AS "Age" FROM people
"""
INLINE_FRAME_TO_CSV_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, age NULLS FIRST) AS INTEGER) AS line,
       name AS "Name", age AS "Age" FROM people
"""
