"""Trip analytics over the raw trips: routes, flows, profiles and mixes.

Every aggregate groups on bounded keys (day, station, route, hour), and
Spark's partial aggregation combines rows inside each task before the
shuffle, so a station holding a large share of all trips costs one row per
task rather than one per trip.  Joins meet only pre-aggregated or dimension
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import MICROS_PER_HOUR, utc_day, utc_hour
from spokewise.functions.joins import small_side
from spokewise.functions.text import strip_unicode


def station_hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per start station and UTC hour of day."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy("start_station_id", utc_hour("start_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_sec").alias("avg_duration_sec"))
    )


def route_daily_counts(trips: DataFrame) -> DataFrame:
    """Trips per UTC day and (start, end) station pair; nulls are values."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes with both ends known, ranked from 1.

    Ties break on start then end station id (code point order).  The
    route counts are a partial aggregate; the top-k keeps ``k`` rows per
    task before the final merge.
    """
    routes = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "start_station_id", "end_station_id", "trips",
    )


def daily_active_bikes(trips: DataFrame) -> DataFrame:
    """Distinct bikes and trips per UTC day."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"))
        .agg(F.count_distinct("bike_number").alias("bikes"), F.count(F.lit(1)).alias("trips"))
    )


def rider_type(col: str = "subscriber_type"):
    """Rider type with surrounding white space removed and lower-cased."""
    return F.lower(strip_unicode(F.col(col)))


def subscriber_daily_mix(trips: DataFrame) -> DataFrame:
    """Trips per UTC day and normalised rider type (null is a group)."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"), rider_type().alias("rider_type"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def station_day_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per station and UTC day.

    Each trip is turned into its departure and its arrival in one pass and
    both are counted by a single grouped aggregate (no self-join).
    """
    events = trips.select(
        F.explode(F.array(
            F.struct(F.col("start_station_id").alias("station_id"), utc_day("start_date").alias("trip_date"),
                     F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("end_station_id").alias("station_id"), utc_day("end_date").alias("trip_date"),
                     F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("e")
    ).select("e.*").where(F.col("station_id").isNotNull() & F.col("trip_date").isNotNull())
    return (
        events.groupBy("station_id", "trip_date")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def region_daily_trips(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips per UTC day and region of the start station.

    Trips are first counted per day and start station; only those counts
    meet the station-to-region pairs.  A station in several regions counts
    in each; a station without one counts under a null region with
    ``region_found`` false.
    """
    per_station = (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"), "start_station_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = dim.select(F.col("station_id").alias("s_id"), "region_name").distinct().withColumn("found", F.lit(True))
    joined = per_station.join(small_side(pairs), per_station.start_station_id == pairs.s_id, "left")
    return (
        joined.groupBy("trip_date", "region_name", F.coalesce("found", F.lit(False)).alias("region_found"))
        .agg(F.sum("n").cast("bigint").alias("total_trips"))
    )


# Columns that complete the trip order after (start_date, trip_id,
# end_station_id), so that distinct rows of a bike never tie.
TIE_BREAK = ("start_station_id", "duration_sec", "end_date", "start_station_name", "end_station_name",
             "zip_code", "subscriber_type", "c_subscription_type", "start_station_latitude",
             "start_station_longitude", "end_station_latitude", "end_station_longitude", "member_birth_year",
             "member_gender", "bike_share_for_all_trip", "start_station_geom", "end_station_geom")


def bike_rebalancing_moves(trips: DataFrame) -> DataFrame:
    """Per bike: distinct trips, and how often the next trip starts at a
    station other than where the previous one ended.

    A bike's trips are ordered by start time, trip id and end station
    (nulls first), then by the remaining columns so that the order is total.
    Exact repeats are removed first by an aggregate that combines copies
    inside each task, so a large group of copies never reaches one task.
    Consecutive trips are then paired in two levels so that no single bike
    lands in one task whole: within each (bike, UTC hour), and across hour
    boundaries using one summary row per (bike, hour).
    """
    order_cols = ["start_date", "trip_id", "end_station_id", *TIE_BREAK]
    t = (
        trips.where(F.col("bike_number").isNotNull() & F.col("start_date").isNotNull())
        .select("bike_number", *order_cols)
        .dropDuplicates()
        .withColumn("slot", F.floor(F.unix_micros("start_date") / F.lit(MICROS_PER_HOUR)))
    )
    within = Window.partitionBy("bike_number", "slot").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    whole = Window.partitionBy("bike_number", "slot")
    moved = F.col("prev_end").isNotNull() & F.col("start_station_id").isNotNull() & (F.col("prev_end") != F.col("start_station_id"))
    # The slot's first start and last end are read off the sorted window, and
    # the aggregate reuses its partitioning and order (no further shuffle).
    per_slot = (
        t.withColumn("prev_end", F.lag("end_station_id").over(within))
        .withColumn("rn", F.row_number().over(within))
        .withColumn("n", F.count(F.lit(1)).over(whole))
        .groupBy("bike_number", "slot")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(moved).alias("moves"),
            F.max(F.when(F.col("rn") == 1, F.col("start_station_id"))).alias("first_start"),
            F.max(F.when(F.col("rn") == F.col("n"), F.col("end_station_id"))).alias("last_end"),
        )
    )
    across = Window.partitionBy("bike_number").orderBy("slot")
    prev_last = F.lag("last_end").over(across)
    boundary = (prev_last.isNotNull() & F.col("first_start").isNotNull() & (prev_last != F.col("first_start"))).cast("bigint")
    return (
        per_slot.withColumn("edge", boundary)
        .groupBy("bike_number")
        .agg(F.sum("trips").cast("bigint").alias("trips"), (F.sum("moves") + F.sum("edge")).cast("bigint").alias("moves"))
    )


def approx_distinct_bikes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bikes per UTC day and start station (HyperLogLog++)."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"), "start_station_id")
        .agg(F.approx_count_distinct("bike_number", rsd).cast("double").alias("bikes_est"))
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile duration per
    start station; the sketches merge across tasks, so a busy station needs
    no single task to see all of its trips."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (
        trips.where(F.col("duration_sec").isNotNull())
        .groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("start_station_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


def route_duration_profile(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route with both ends known: trips with a duration, their mean,
    and approximate median and 90th percentile (mergeable sketches), to
    spot routes that run slow."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                    & F.col("duration_sec").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_sec").alias("avg_duration_sec"), q.alias("q"))
        .select("start_station_id", "end_station_id", "n", "avg_duration_sec",
                F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )
