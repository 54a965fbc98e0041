"""Model jobs: train on the first days of the trip span, score later days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import in_days
from spokewise.operators import ml
from spokewise.session import load

TRAIN = (dt.date(2024, 3, 1), dt.date(2024, 3, 24))
TEST = (dt.date(2024, 3, 25), dt.date(2024, 3, 31))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load(spark, data_dir, "trips")
    model = ml.fit_duration(trips.where(in_days("start_date", *TRAIN)))
    return ml.predict_duration(model, trips.where(in_days("start_date", *TEST)))


def subscriber_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = ml.subscriber_label(load(spark, data_dir, "trips"))
    model = ml.fit_rider_type(labelled.where(in_days("start_date", *TRAIN)))
    return ml.score_rider_type(model, labelled.where(in_days("start_date", *TEST)))


def station_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Trips per station for the week after the last day with trips, from the
    eight weeks before it."""
    daily = ml.station_daily_trips(load(spark, data_dir, "trips"))
    last = daily.agg(F.max("trip_date")).first()[0] or TEST[1]
    first = daily.where(F.col("trip_date") > F.lit(last - dt.timedelta(weeks=8))).agg(F.min("trip_date")).first()[0] or last
    return ml.forecast_demand(daily, first, last, horizon)


def station_location_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Service zones of the stations seen in trips, with their names."""
    coords = ml.station_coordinates(load(spark, data_dir, "trips"))
    zones = ml.cluster_stations(coords, k)
    names = (load(spark, data_dir, "stations").groupBy("station_id")
             .agg(F.min(F.trim("name")).alias("station_name")))
    return zones.join(names, "station_id", "left").select("station_id", "station_name", "lat", "lng", "trips", "zone")
