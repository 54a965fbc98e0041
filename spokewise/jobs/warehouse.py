"""Jobs of the bike-share warehouse: the star, its checks and its loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.functions.dates import day_range, in_days
from spokewise.jobs.common import DAY, EMPTY_DAY, SPAN, fresh_warehouse
from spokewise.operators import checks, landing, quality
from spokewise.operators import warehouse as ops
from spokewise.plans import daily, keyed, shards
from spokewise.session import load, run_tag


def _trips(spark, data_dir):
    return load(spark, data_dir, "trips")


def fact_trips_daily(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Per start station totals of one UTC day."""
    return ops.daily_fact(_trips(spark, data_dir), day)


def filter_day(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    return ops.filter_day(_trips(spark, data_dir), day)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.date_keys(_trips(spark, data_dir))


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_alias(_trips(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_rows(_trips(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cast_columns(load(spark, data_dir, "people"))


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    people = load(spark, data_dir, "people")
    return ops.head_rows(people, n, ["id", "name", "age", "street", "city", "state", "zip", "lng", "lat"])


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register trips as a named table and read every declared column."""
    name = run_tag("trips")
    _trips(spark, data_dir).createOrReplaceTempView(name)
    return spark.table(name).select(*schemas.TRIPS_COLUMNS)


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_dim(load(spark, data_dir, "stations"), load(spark, data_dir, "regions"))


def mart_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per UTC day, for every day that has trips."""
    return ops.daily_mart(ops.daily_fact(_trips(spark, data_dir).where("start_date is not null")))


def check_non_empty(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Row-count checks of the day's fact and the station dimension; raises
    after reporting when either is empty."""
    fact = ops.daily_fact(_trips(spark, data_dir), day)
    dim = ops.station_dim(load(spark, data_dir, "stations"), load(spark, data_dir, "regions"))
    report = checks.non_empty("fact_trips_daily", fact).unionByName(checks.non_empty("dim_stations", dim))
    rows = checks.enforce(report, "check_non_empty")
    return spark.createDataFrame(rows, report.schema)


def check_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact has rows of each March day and of an empty day.

    A day that fails ends its run here: only passing days are signalled as
    ready, and later steps follow those signals.
    """
    fact = ops.daily_fact(_trips(spark, data_dir))
    report = checks.partition_counts(spark, fact, day_range(*SPAN) + [EMPTY_DAY])
    return daily.signal_passing(fresh_warehouse(spark, "partition_check"), report)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips to a fresh warehouse if no required column has a null;
    returns the nulls of each required column."""
    return daily.publish_complete(fresh_warehouse(spark, "required"), _trips(spark, data_dir),
                                  schemas.required_columns(schemas.TRIPS_FIELDS), "raw", "trips_published")


def trips_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_trips(spark, data_dir).select(*schemas.TRIPS_COLUMNS))


def trips_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_dedup(_trips(spark, data_dir).select(*schemas.TRIPS_COLUMNS))


def trips_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips, in table order, into a new table keyed by trip_id."""
    arrivals = quality.with_arrival(_trips(spark, data_dir))
    merged = daily.merge_arrivals(fresh_warehouse(spark, "upsert"), arrivals, "trip_id", "warehouse", "trips_by_id")
    return merged.select(*schemas.TRIPS_COLUMNS)


def keyed_trips_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trips, then the good landing lines, into one table keyed by
    trip_id; returns the daily fact that follows the merges."""
    table = keyed.KeyedTrips(fresh_warehouse(spark, "keyed"), schemas.TRIPS_SCHEMA)
    table.merge(quality.with_table_position(_trips(spark, data_dir)), "_arrival")
    # The merge reads its rows more than once; the lines are parsed only once.
    landed = landing.parse_records(load(spark, data_dir, "landing_lines")).where("good").checkpoint(eager=True)
    table.merge(landed.withColumn("_arrival", F.struct("path", "line_no")), "_arrival")
    return table.daily_fact()


def publish_checked_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed trip shards that miss no trip_id; returns what
    became of each."""
    return shards.publish_shards(fresh_warehouse(spark, "shards"), load(spark, data_dir, "landing_lines"))


def trips_backfill_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerunnable load of every day of March into a fresh warehouse."""
    wh = fresh_warehouse(spark, "backfill")
    daily.backfill(wh, _trips(spark, data_dir), load(spark, data_dir, "stations"), load(spark, data_dir, "regions"), *SPAN)
    return wh.read("warehouse", "fact_trips_daily").select(*schemas.FACT_SCHEMA.names)


def filter_partition(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """One day of the day-partitioned fact built by the backfill."""
    wh = fresh_warehouse(spark, "partition")
    daily.backfill(wh, _trips(spark, data_dir), load(spark, data_dir, "stations"), load(spark, data_dir, "regions"), *SPAN)
    return ops.filter_partition(wh.read("warehouse", "fact_trips_daily"), day).select(*schemas.FACT_SCHEMA.names)


def daily_trips_load(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Load one day into a fresh warehouse and return its fact partition."""
    wh = fresh_warehouse(spark, "daily")
    out = daily.daily_trips_load(wh, _trips(spark, data_dir), load(spark, data_dir, "stations"),
                                 load(spark, data_dir, "regions"), day)
    return out.select(*schemas.FACT_SCHEMA.names)


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill March, then refresh the mart from the ready signals."""
    wh = fresh_warehouse(spark, "mart")
    daily.backfill(wh, _trips(spark, data_dir), load(spark, data_dir, "stations"), load(spark, data_dir, "regions"), *SPAN)
    return daily.refresh_mart(wh).select("trip_date", "sum_total_trips")


def publish_ready_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each March day and an empty day; append signals for passing days."""
    wh = fresh_warehouse(spark, "publish")
    trips = _trips(spark, data_dir)
    fact = ops.daily_fact(trips.where(in_days("start_date", SPAN[0], EMPTY_DAY)))
    dim_rows = ops.station_dim(load(spark, data_dir, "stations"), load(spark, data_dir, "regions")).count()
    per_day = checks.partition_counts(spark, fact, day_range(*SPAN) + [EMPTY_DAY])
    daily.signal_passing(wh, per_day.withColumn("passed", F.col("passed") & F.lit(dim_rows > 0)))
    return daily.signals(wh).select("pipeline", "day", "rows")


def star_append_load(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    wh = fresh_warehouse(spark, "star")
    out = daily.star_append_load(wh, _trips(spark, data_dir), load(spark, data_dir, "stations"),
                                 load(spark, data_dir, "regions"), day)
    return out.select(*schemas.FACT_SCHEMA.names)


# SQL (DuckDB) stating what the jobs above return.  Days are UTC.
_UTC_DAY = "CAST(timezone('UTC', start_date) AS DATE)"
_ON_DAY = ("start_date >= TIMESTAMPTZ '2024-03-15 00:00:00+00' "
           "AND start_date < TIMESTAMPTZ '2024-03-16 00:00:00+00'")
_IN_SPAN = ("start_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' "
            "AND start_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'")

FACT_OF_DAY_SQL = f"""
SELECT DATE '2024-03-15' AS trip_date, start_station_id, count(*) AS total_trips,
       CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec, avg(duration_sec) AS avg_duration_sec
FROM trips WHERE {_ON_DAY} GROUP BY start_station_id
"""

FACT_OF_SPAN_SQL = f"""
SELECT {_UTC_DAY} AS trip_date, start_station_id, count(*) AS total_trips,
       CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec, avg(duration_sec) AS avg_duration_sec
FROM trips WHERE {_IN_SPAN} GROUP BY 1, 2
"""

TRIPS_OF_DAY_SQL = f"SELECT * FROM trips WHERE {_ON_DAY}"

DATE_KEY_SQL = f"SELECT trip_id, {_UTC_DAY} AS trip_date, strftime({_UTC_DAY}, '%Y%m%d') AS day_key FROM trips"

PROJECT_ALIAS_SQL = "SELECT trip_id, start_date, start_station_name AS from_name, end_station_name AS to_name FROM trips"

COUNT_ROWS_SQL = "SELECT count(*) AS count FROM trips"

CAST_COLUMNS_SQL = "SELECT id, CAST(id AS VARCHAR) AS id_text, CAST(lng AS DOUBLE) AS lng, CAST(lat AS DOUBLE) AS lat FROM people"

HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, age NULLS FIRST, street NULLS FIRST,
        city NULLS FIRST, state NULLS FIRST, zip NULLS FIRST, lng NULLS FIRST, lat NULLS FIRST) AS INTEGER) AS rank, *
FROM people
ORDER BY rank LIMIT 5
"""

TABLE_SCAN_SQL = "SELECT * FROM trips"

DIM_STATIONS_SQL = """
SELECT s.station_id, s.name AS station_name, r.name AS region_name, s.capacity
FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)
"""

MART_SQL = f"SELECT {_UTC_DAY} AS trip_date, count(*) AS sum_total_trips FROM trips WHERE start_date IS NOT NULL GROUP BY 1"
MART_OF_SPAN_SQL = f"SELECT {_UTC_DAY} AS trip_date, count(*) AS sum_total_trips FROM trips WHERE {_IN_SPAN} GROUP BY 1"

CHECK_PARTITION_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
              UNION ALL SELECT DATE '2024-04-15'),
     fact AS (SELECT {_UTC_DAY} AS trip_date, start_station_id FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT day, count(trip_date) AS observed, count(trip_date) > 0 AS passed
FROM days LEFT JOIN fact ON fact.trip_date = days.day GROUP BY day
"""

CHECK_REQUIRED_SQL = "SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS nulls, count(*) FILTER (WHERE trip_id IS NULL) = 0 AS passed FROM trips"

TRIPS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM trips"

CHECK_NON_EMPTY_SQL = f"""
SELECT 'fact_trips_daily' AS "check", count(*) AS observed, count(*) > 0 AS passed
FROM (SELECT start_station_id FROM trips WHERE {_ON_DAY} GROUP BY 1)
UNION ALL
SELECT 'dim_stations', count(*), count(*) > 0
FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)
"""

PUBLISH_READY_DAYS_SQL = f"""
SELECT 'daily_trips_load' AS pipeline, trip_date AS day, count(*) AS rows
FROM (SELECT {_UTC_DAY} AS trip_date, start_station_id FROM trips WHERE {_IN_SPAN} GROUP BY 1, 2)
GROUP BY trip_date
HAVING (SELECT count(*) FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)) > 0
"""

TRIPS_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS rows FROM trips"
    for c in schemas.TRIPS_COLUMNS)
