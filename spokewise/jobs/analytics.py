"""Jobs of trip analytics over the whole trip history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import analytics as ops
from spokewise.operators import timelines
from spokewise.operators import warehouse as wh_ops
from spokewise.session import load


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_hourly_profile(load(spark, data_dir, "trips"))


def route_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_daily_counts(load(spark, data_dir, "trips"))


def top_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return ops.top_routes(load(spark, data_dir, "trips"), k)


def daily_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_active_bikes(load(spark, data_dir, "trips"))


def subscriber_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.subscriber_daily_mix(load(spark, data_dir, "trips"))


def station_day_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_day_net_flow(load(spark, data_dir, "trips"))


def region_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = wh_ops.station_dim(load(spark, data_dir, "stations"), load(spark, data_dir, "regions"))
    return ops.region_daily_trips(load(spark, data_dir, "trips"), dim)


def bike_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bike_rebalancing_moves(load(spark, data_dir, "trips"))


def approx_distinct_bikes_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_bikes(load(spark, data_dir, "trips"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_duration_quantiles(load(spark, data_dir, "trips"))


def route_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_duration_profile(load(spark, data_dir, "trips"))


def station_dock_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's stock of bikes swings in a day."""
    return timelines.dock_swing(load(spark, data_dir, "trips"), load(spark, data_dir, "stations"))


def bike_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose bike was out on another ride at the same time."""
    return timelines.double_bookings(load(spark, data_dir, "trips"))


def fact_stations_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations that the station dimension lacks, and why."""
    return wh_ops.unmatched_stations(*(load(spark, data_dir, t) for t in ("trips", "stations", "regions")))


# SQL (DuckDB) stating what the jobs above return.  Days and hours are UTC.
_UTC = "timezone('UTC', start_date)"

STATION_HOURLY_PROFILE_SQL = f"""
SELECT start_station_id, CAST(hour({_UTC}) AS INTEGER) AS hour, count(*) AS trips, avg(duration_sec) AS avg_duration_sec
FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2
"""

ROUTE_DAILY_COUNTS_SQL = f"""
SELECT CAST({_UTC} AS DATE) AS trip_date, start_station_id, end_station_id, count(*) AS trips
FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank, *
FROM (SELECT start_station_id, end_station_id, count(*) AS trips FROM trips
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""

DAILY_ACTIVE_BIKES_SQL = f"""
SELECT CAST({_UTC} AS DATE) AS trip_date, count(DISTINCT bike_number) AS bikes, count(*) AS trips
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

SUBSCRIBER_DAILY_MIX_SQL = f"""
SELECT CAST({_UTC} AS DATE) AS trip_date, lower(regexp_replace(subscriber_type, '^\\s+|\\s+$', '', 'g')) AS rider_type,
       count(*) AS trips
FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2
"""

STATION_DAY_NET_FLOW_SQL = """
WITH dep AS (SELECT start_station_id AS station_id, CAST(timezone('UTC', start_date) AS DATE) AS trip_date, count(*) AS n
             FROM trips WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2),
     arr AS (SELECT end_station_id AS station_id, CAST(timezone('UTC', end_date) AS DATE) AS trip_date, count(*) AS n
             FROM trips WHERE end_station_id IS NOT NULL AND end_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(dep.station_id, arr.station_id) AS station_id, coalesce(dep.trip_date, arr.trip_date) AS trip_date,
       coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals, coalesce(arr.n, 0) - coalesce(dep.n, 0) AS net
FROM dep FULL OUTER JOIN arr ON dep.station_id = arr.station_id AND dep.trip_date = arr.trip_date
"""

REGION_DAILY_TRIPS_SQL = f"""
WITH pairs AS (SELECT DISTINCT s.station_id, r.name AS region_name
               FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR))
SELECT CAST({_UTC} AS DATE) AS trip_date, p.region_name, p.station_id IS NOT NULL AS region_found, count(*) AS total_trips
FROM trips t LEFT JOIN pairs p ON t.start_station_id = p.station_id
WHERE t.start_date IS NOT NULL GROUP BY 1, 2, 3
"""

BIKE_REBALANCING_MOVES_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips WHERE bike_number IS NOT NULL AND start_date IS NOT NULL),
     o AS (SELECT bike_number, start_station_id,
                  lag(end_station_id) OVER (PARTITION BY bike_number
                                            ORDER BY start_date, trip_id, end_station_id NULLS FIRST, {tie}) AS prev_end
           FROM t)
SELECT bike_number, count(*) AS trips,
       count(*) FILTER (WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL AND prev_end <> start_station_id) AS moves
FROM o GROUP BY bike_number
""".replace("{tie}", ", ".join(f"{c} NULLS FIRST" for c in ops.TIE_BREAK))

STATION_DOCK_SWING_SQL = """
WITH once AS (SELECT DISTINCT trip_id, start_date, start_station_id, end_date, end_station_id FROM trips),
     changes AS (SELECT start_station_id AS station_id, start_date AS moment, -1 AS change FROM once
                 UNION ALL SELECT end_station_id, end_date, 1 FROM once),
     instants AS (SELECT station_id, moment, CAST(timezone('UTC', moment) AS DATE) AS trip_date, sum(change) AS change
                  FROM changes WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
     balances AS (SELECT *, sum(change) OVER (PARTITION BY station_id, trip_date ORDER BY moment) AS balance FROM instants),
     swings AS (SELECT station_id, trip_date, least(0, min(balance)) AS lowest, greatest(0, max(balance)) AS highest FROM balances GROUP BY ALL),
     docks AS (SELECT station_id, max(capacity) AS capacity FROM stations GROUP BY station_id)
SELECT station_id, trip_date, CAST(lowest AS BIGINT) AS lowest, CAST(highest AS BIGINT) AS highest, capacity,
       highest - lowest > capacity AS moves_needed
FROM swings LEFT JOIN docks USING (station_id)
"""
BIKE_DOUBLE_BOOKINGS_SQL = """
WITH rides AS (SELECT DISTINCT trip_id, bike_number, start_date, end_date FROM trips WHERE bike_number IS NOT NULL AND end_date > start_date)
SELECT a.trip_id, a.bike_number, a.start_date, a.end_date, count(*) AS clashes
FROM rides a JOIN rides b ON a.bike_number = b.bike_number AND a.trip_id <> b.trip_id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
"""
FACT_STATIONS_UNMATCHED_SQL = """
WITH known AS (SELECT s.station_id, count(s.region_id) AS n_regions, count(r.region_id) AS n_found
               FROM stations s LEFT JOIN regions r ON s.region_id = r.region_id WHERE s.station_id IS NOT NULL GROUP BY s.station_id)
SELECT start_station_id,
       CASE WHEN start_station_id IS NULL THEN 'no station id' WHEN n_regions IS NULL THEN 'station missing'
            WHEN n_regions = 0 THEN 'no region id' ELSE 'region missing' END AS reason,
       count(*) AS total_trips, min(CAST(timezone('UTC', start_date) AS DATE)) AS first_day, max(CAST(timezone('UTC', start_date) AS DATE)) AS last_day
FROM trips LEFT JOIN known ON start_station_id = station_id
WHERE start_date IS NOT NULL AND coalesce(n_found, 0) = 0 GROUP BY ALL
"""
