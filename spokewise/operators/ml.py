"""Learned estimates over trips, all trained with Spark aggregates.

* Trip duration: the median duration of the trip's route learned from the
  training days, falling back to the start station's median and then to the
  overall median.  Medians come from ``percentile_approx`` sketches, which
  merge across tasks.
* Rider type: smoothed target encodings (log-odds shifts) of the hour and
  weekday, of the start station and hour, and of the route, added up as in
  naive Bayes.  Each encoding table is bounded by its key space (stations
  and hours, not trips) and joins the scored rows behind a size check.
* Station demand: per station and weekday mean daily trips over the
  history, scaled by the station's recent level.
* Station zones: k-means over the stations' mean coordinates (Spark ML).

Training and scoring are plain DataFrame plans; no rows are collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_day, utc_hour
from spokewise.functions.joins import small_side
from spokewise.operators.analytics import rider_type


def _weekday(ts: str) -> Column:
    return F.dayofweek(utc_day(ts))


def _features(trips: DataFrame) -> DataFrame:
    return trips.withColumn("__hour", utc_hour("start_date")).withColumn("__dow", _weekday("start_date"))


# Trip duration -------------------------------------------------------------
def fit_duration(train: DataFrame, accuracy: int = 10_000) -> dict[str, DataFrame]:
    """Median durations per route, per start station and overall."""
    ok = train.where(F.col("duration_sec").between(1, 86_400))
    med = F.percentile_approx("duration_sec", 0.5, accuracy)
    return {
        "route": ok.groupBy("start_station_id", "end_station_id").agg(med.cast("double").alias("route_med")),
        "station": ok.groupBy("start_station_id").agg(med.cast("double").alias("station_med")),
        "overall": ok.agg(med.cast("double").alias("overall_med")),
    }


def predict_duration(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """``trip_id`` and ``predicted_duration_sec`` (never null) per row."""
    overall = model["overall"].first()["overall_med"] or 0.0
    route = small_side(model["route"])
    station = small_side(model["station"])
    joined = (rows.join(route, ["start_station_id", "end_station_id"], "left")
              .join(station, ["start_station_id"], "left"))
    pred = F.coalesce("route_med", "station_med", F.lit(float(overall)))
    return joined.select("trip_id", pred.alias("predicted_duration_sec"))


# Rider type ---------------------------------------------------------------
RIDER_KEYS = (("__hour", "__dow"), ("start_station_id", "__hour"), ("start_station_id", "end_station_id"))


def subscriber_label(trips: DataFrame) -> DataFrame:
    """Rows labelled subscriber (1) or customer (0); others are left out."""
    t = trips.withColumn("__type", rider_type())
    return t.where(F.col("__type").isin("subscriber", "customer")).withColumn(
        "label", (F.col("__type") == "subscriber").cast("int"))


def fit_rider_type(train: DataFrame, smoothing: float = 10.0) -> dict:
    """Prior log-odds and one smoothed encoding table per key set."""
    t = _features(train)
    prior_rate = t.agg(F.avg("label")).first()[0]
    prior_rate = min(max(prior_rate or 0.5, 1e-6), 1 - 1e-6)
    prior_logit = float(_logit_py(prior_rate))
    tables = []
    for i, keys in enumerate(RIDER_KEYS):
        rate = (F.sum("label") + F.lit(smoothing * prior_rate)) / (F.count(F.lit(1)) + F.lit(smoothing))
        enc = t.groupBy(*keys).agg((F.log(rate / (1 - rate)) - F.lit(prior_logit)).alias(f"__e{i}"))
        tables.append((keys, enc))
    return {"prior_logit": prior_logit, "tables": tables}


def _logit_py(p: float) -> float:
    import math

    return math.log(p / (1 - p))


def score_rider_type(model: dict, rows: DataFrame) -> DataFrame:
    """``trip_id`` and ``p_subscriber`` in [0, 1] per row."""
    t = _features(rows)
    score = F.lit(model["prior_logit"])
    for i, (keys, enc) in enumerate(model["tables"]):
        t = t.join(small_side(enc), list(keys), "left")
        score = score + F.coalesce(F.col(f"__e{i}"), F.lit(0.0))
    return t.select("trip_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("p_subscriber"))


# Station demand -------------------------------------------------------------
def station_daily_trips(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("start_date").isNotNull() & F.col("start_station_id").isNotNull())
            .groupBy("start_station_id", utc_day("start_date").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips")))


def forecast_demand(daily: DataFrame, first_day, last_day, horizon: int = 7) -> DataFrame:
    """Forecast trips per station for the ``horizon`` days after ``last_day``
    from its daily history ``first_day`` .. ``last_day``.

    Forecast = the station's mean trips per day over the history (days
    without trips count as 0) times a weekday factor shared by all stations
    (trips on that weekday over the mean per weekday, pooled over every
    station so that it is estimated from many days, not a handful).
    """
    first = first_day if isinstance(first_day, dt.date) else dt.date.fromisoformat(str(first_day))
    last = last_day if isinstance(last_day, dt.date) else dt.date.fromisoformat(str(last_day))
    hist = daily.where(F.col("trip_date").between(F.lit(first), F.lit(last)))
    days_total = (last - first).days + 1
    # How often each weekday (1 = Sunday .. 7 = Saturday) occurs in the history.
    counts: dict[int, int] = {}
    for i in range(days_total):
        wd = (first + dt.timedelta(days=i)).isoweekday() % 7 + 1
        counts[wd] = counts.get(wd, 0) + 1
    occurrences = F.create_map(*[x for k, v in sorted(counts.items()) for x in (F.lit(k), F.lit(v))])
    per_station = hist.groupBy("start_station_id").agg((F.sum("trips") / F.lit(days_total)).alias("mean_all"))
    overall = hist.agg(F.sum("trips")).first()[0] or 0
    overall_per_day = overall / days_total if days_total else 0.0
    weekday = hist.groupBy(F.dayofweek("trip_date").alias("dow")).agg(F.sum("trips").alias("s")).select(
        "dow", F.when(F.lit(overall_per_day) > 0, F.col("s") / occurrences[F.col("dow")] / F.lit(overall_per_day))
        .otherwise(F.lit(1.0)).alias("factor"))
    targets = per_station.select(
        "start_station_id", "mean_all",
        F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    plan = targets.join(F.broadcast(weekday), "dow", "left")  # seven rows, one per weekday
    return plan.select(F.col("start_station_id").alias("station_id"), "forecast_date",
                       (F.col("mean_all") * F.coalesce("factor", F.lit(1.0))).cast("double").alias("predicted_trips"))


def forecast_backtest(daily: DataFrame, first_day, cutoff, horizon: int = 7) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff`` from the history up to
    it, and report the mean absolute error next to that of predicting each
    station's historical mean (one row: ``mae``, ``baseline_mae``)."""
    cut = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(str(cutoff))
    first = first_day if isinstance(first_day, dt.date) else dt.date.fromisoformat(str(first_day))
    fc = forecast_demand(daily, first, cut, horizon)
    end = cut + dt.timedelta(days=horizon)
    actual = daily.where(F.col("trip_date").between(F.lit(cut + dt.timedelta(days=1)), F.lit(end))).select(
        F.col("start_station_id").alias("station_id"), F.col("trip_date").alias("forecast_date"), "trips")
    days_total = (cut - first).days + 1
    base = daily.where(F.col("trip_date").between(F.lit(first), F.lit(cut))).groupBy(
        F.col("start_station_id").alias("station_id")).agg((F.sum("trips") / F.lit(days_total)).alias("base"))
    scored = (fc.join(actual, ["station_id", "forecast_date"], "left").join(base, "station_id", "left")
              .select(F.coalesce("trips", F.lit(0)).alias("y"), "predicted_trips", F.coalesce("base", F.lit(0.0)).alias("base")))
    return scored.agg(F.avg(F.abs(F.col("y") - F.col("predicted_trips"))).alias("mae"),
                      F.avg(F.abs(F.col("y") - F.col("base"))).alias("baseline_mae"))


# Station zones --------------------------------------------------------------
def station_coordinates(trips: DataFrame) -> DataFrame:
    """Mean start coordinates of each start station as seen in trips."""
    lat = F.expr("try_cast(trim(start_station_latitude) AS DOUBLE)")
    return (trips.where(F.col("start_station_id").isNotNull())
            .select("start_station_id", lat.alias("lat"), F.col("start_station_longitude").alias("lng"))
            .where(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                   & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count(F.lit(1)).alias("trips")))


def cluster_stations(coords: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each station to one of ``k`` zones by k-means on lat/lng."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(coords)
    n = coords.count()
    if n == 0:
        return coords.withColumn("zone", F.lit(None).cast("int"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="zone").fit(vec)
    return model.transform(vec).select("station_id", "lat", "lng", "trips", F.col("zone").cast("int"))
