"""The bike-share star: day filters, the daily fact, the station dimension
and the daily mart, plus the small projections and counts around them.

All are lazy DataFrame transforms.  Day filters compare ``start_date`` to
two instant literals so that Parquet row groups outside the day are skipped;
a table already partitioned by ``trip_date`` is filtered on that column so
that only one folder is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import as_date, day_key, on_day, utc_day
from spokewise.functions.joins import small_side


def filter_day(trips: DataFrame, day, ts: str = "start_date") -> DataFrame:
    """Rows whose timestamp falls on UTC ``day``; null timestamps never pass."""
    return trips.where(on_day(ts, day))


def filter_partition(table: DataFrame, day, day_col: str = "trip_date") -> DataFrame:
    """One day of a date-partitioned table (pruned to that partition)."""
    return table.where(F.col(day_col) == F.lit(as_date(day)))


def with_trip_date(trips: DataFrame, ts: str = "start_date", name: str = "trip_date") -> DataFrame:
    """Add the UTC day of ``ts`` as a date column."""
    return trips.withColumn(name, utc_day(ts))


def daily_fact(trips: DataFrame, day=None) -> DataFrame:
    """Per UTC day and start station: trips, summed and mean duration.

    ``total_trips`` counts rows (repeats included).  Sum and mean skip null
    durations and are null when none remain.  A null station is its own
    group.  With ``day`` only that day is read; without it every day with a
    non-null ``start_date`` is covered.  Partial aggregation runs before the
    shuffle, so a busy station costs one row per task, not one per trip.
    """
    src = filter_day(trips, day) if day is not None else trips.where(F.col("start_date").isNotNull())
    return (
        src.groupBy(utc_day("start_date").alias("trip_date"), F.col("start_station_id"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("duration_sec").cast("bigint").alias("sum_duration_sec"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
    )


def station_dim(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Stations joined to their regions' names on text keys.

    The region key is cast to text so that an integer-typed region list still
    compares as text ('05' never matches 5).  Null or unknown region ids drop
    out; a region listed twice repeats its stations.  The region list is
    broadcast when its estimated size is small.
    """
    r = regions.select(F.col("region_id").cast("string").alias("r_region_id"), F.col("name").alias("region_name"))
    s = stations.select("station_id", F.col("name").alias("station_name"), "region_id", "capacity")
    return s.join(small_side(r), s.region_id == r.r_region_id, "inner").select(
        "station_id", "station_name", "region_name", F.col("capacity").cast("bigint").alias("capacity")
    )


def daily_mart(fact: DataFrame) -> DataFrame:
    """Total trips per day, re-aggregated from the fact."""
    return fact.groupBy("trip_date").agg(F.sum("total_trips").cast("bigint").alias("sum_total_trips"))


def project_alias(trips: DataFrame) -> DataFrame:
    """Trip id and start time with the two station names told apart."""
    return trips.select(
        "trip_id", "start_date",
        F.col("start_station_name").alias("from_name"),
        F.col("end_station_name").alias("to_name"),
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One row holding the row count (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def date_keys(trips: DataFrame) -> DataFrame:
    """Each trip's UTC day and its ``YYYYMMDD`` text."""
    d = utc_day("start_date")
    return trips.select("trip_id", d.alias("trip_date"), day_key(d).alias("day_key"))


def cast_columns(people: DataFrame) -> DataFrame:
    """Integer key to text and fixed-point coordinates to double."""
    return people.select(
        "id",
        F.col("id").cast("string").alias("id_text"),
        F.col("lng").cast("double").alias("lng"),
        F.col("lat").cast("double").alias("lat"),
    )


def head_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls first) with rank 1..n.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``n`` rows, so nothing but ``n`` rows per task reaches the final step.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"), *df.columns)


def unmatched_stations(trips: DataFrame, stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Start stations of trips that the station dimension lacks, with the
    reason, their trips and the first and last UTC day of these."""
    day = utc_day("start_date")
    used = (trips.where("start_date is not null").groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("total_trips"), F.min(day).alias("first_day"), F.max(day).alias("last_day")))
    known = stations.where("station_id is not null").groupBy("station_id").agg(F.count("region_id").alias("n_regions"))
    found = station_dim(stations, regions).select("station_id").distinct()
    reason = (F.when(F.col("start_station_id").isNull(), "no station id").when(F.col("n_regions").isNull(), "station missing")
              .when(F.col("n_regions") == 0, "no region id").otherwise("region missing"))
    return (used.join(found, F.col("start_station_id") == found["station_id"], "left_anti")
            .join(known, F.col("start_station_id") == known["station_id"], "left")
            .select("start_station_id", reason.alias("reason"), "total_trips", "first_day", "last_day"))
