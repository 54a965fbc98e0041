"""Jobs over warehouse tables: replace, append, day partitions, retention,
stored queries and views.  Each runs in a fresh warehouse and returns the
table (or view) it leaves behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schemas
from spokewise.functions.dates import as_date, day_key_text, utc_day
from spokewise.jobs.common import DAY, fresh_warehouse
from spokewise.operators import warehouse as ops
from spokewise.session import load

STATION_COLUMNS = ["station_id", "name", "region_id", "capacity"]


def _stations(spark, data_dir):
    return load(spark, data_dir, "stations").select(*STATION_COLUMNS)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "overwrite")
    wh.overwrite(_stations(spark, data_dir), "raw", "stations")
    wh.overwrite(_stations(spark, data_dir), "raw", "stations")
    return wh.read("raw", "stations")


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "append")
    wh.append(_stations(spark, data_dir), "raw", "stations")
    wh.append(_stations(spark, data_dir), "raw", "stations")
    return wh.read("raw", "stations")


def partition_trips(wh, trips: DataFrame) -> None:
    """Write every trip with a start time into ``raw.trips`` by UTC day."""
    wh.create_day_table("raw", "trips", schemas.with_field(schemas.TRIPS_SCHEMA, "trip_date", T.DateType()), "trip_date")
    dated = trips.where(F.col("start_date").isNotNull()).withColumn("trip_date", utc_day("start_date"))
    wh.write_days(dated, "raw", "trips", "trip_date")


def partition_overwrite(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Partition all trips by day, then replace day ``day`` with its trips."""
    wh = fresh_warehouse(spark, "partitions")
    trips = load(spark, data_dir, "trips").select(*schemas.TRIPS_COLUMNS)
    partition_trips(wh, trips)
    day_rows = ops.filter_day(trips, day).withColumn("trip_date", utc_day("start_date"))
    wh.replace_days(day_rows, "raw", "trips", [day], "trip_date")
    return wh.read("raw", "trips").select("trip_date", *schemas.TRIPS_COLUMNS)


def load_dated(wh, df: DataFrame, layer: str, table: str, day, day_col: str = "partition_date") -> None:
    """Load rows that carry no date into day ``day``, replacing that day."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField(day_col, T.DateType())])
    wh.create_day_table(layer, table, schema, day_col)
    wh.replace_days(df.withColumn(day_col, F.lit(as_date(day))), layer, table, [day], day_col)


def partition_load_dated(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    wh = fresh_warehouse(spark, "dated")
    for _ in range(2):
        load_dated(wh, _stations(spark, data_dir), "raw", "stations_by_day", day)
    return wh.read("raw", "stations_by_day").select(*STATION_COLUMNS, "partition_date")


def dated_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "dated")
    people = load(spark, data_dir, "people").select("id", "name")
    for day in (dt.date(2021, 10, 21), dt.date(2021, 10, 21), dt.date(2021, 10, 22)):
        load_dated(wh, people, "raw", "people_by_day", day)
    return wh.read("raw", "people_by_day").select("id", "name", "partition_date")


def partition_retention(spark: SparkSession, data_dir: str, as_of=dt.date(2024, 4, 1), max_age_days: int = 10) -> DataFrame:
    wh = fresh_warehouse(spark, "retention")
    partition_trips(wh, load(spark, data_dir, "trips").select(*schemas.TRIPS_COLUMNS))
    wh.expire("raw", "trips", as_of, max_age_days, "trip_date")
    return wh.read("raw", "trips").groupBy("trip_date").agg(F.count(F.lit(1)).alias("rows"))


def query_to_table(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Store the day's trips as ``staging.trips_YYYYMMDD`` (run twice)."""
    wh = fresh_warehouse(spark, "staging")
    name = f"trips_{day_key_text(day)}"
    for _ in range(2):
        wh.query_to_table(ops.filter_day(load(spark, data_dir, "trips"), day), "staging", name)
    return wh.read("staging", name).select(*schemas.TRIPS_COLUMNS)


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A count view over the raw stations, read before and after an append."""
    wh = fresh_warehouse(spark, "view")
    wh.overwrite(_stations(spark, data_dir), "raw", "stations")
    sql = f"SELECT count(*) AS count FROM {wh.name('raw', 'stations')}"
    wh.create_view("raw", "stations_count", sql)
    view = wh.create_view("raw", "stations_count", sql)
    initial = spark.table(view).first()["count"]
    wh.append(_stations(spark, data_dir), "raw", "stations")
    after = spark.table(view).first()["count"]
    return spark.createDataFrame([("initial", initial), ("after_append", after)], "phase string, count bigint")


# SQL (DuckDB) for the jobs above.
_STATIONS = "SELECT station_id, name, region_id, capacity FROM stations"
TABLE_OVERWRITE_SQL = _STATIONS
TABLE_APPEND_SQL = f"{_STATIONS} UNION ALL {_STATIONS}"
PARTITION_OVERWRITE_SQL = "SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, * FROM trips WHERE start_date IS NOT NULL"
PARTITION_LOAD_DATED_SQL = f"SELECT *, DATE '2024-03-15' AS partition_date FROM ({_STATIONS})"
DATED_PARTITION_LOAD_SQL = ("SELECT id, name, DATE '2021-10-21' AS partition_date FROM people UNION ALL "
                            "SELECT id, name, DATE '2021-10-22' FROM people")
PARTITION_RETENTION_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, count(*) AS rows FROM trips
WHERE start_date IS NOT NULL GROUP BY 1 HAVING trip_date >= DATE '2024-03-22'
"""
QUERY_TO_TABLE_SQL = ("SELECT * FROM trips WHERE start_date >= TIMESTAMPTZ '2024-03-15 00:00:00+00' "
                      "AND start_date < TIMESTAMPTZ '2024-03-16 00:00:00+00'")
CREATE_VIEW_SQL = "SELECT 'initial' AS phase, count(*) AS count FROM stations UNION ALL SELECT 'after_append', 2 * count(*) FROM stations"
