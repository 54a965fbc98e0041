"""Running counts over time, and what follows from them: how far a station's
stock of bikes swings, and which rides had their bike at the same time.

A running count is built in two steps.  Within slices of time it is counted
from zero, one task a slice; the slices' totals, of which there are few, are
then summed up and give each slice its start.  So one busy station or bike is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_day
from spokewise.functions.joins import small_side


def _before(keys: list[str], order: str, value: str) -> Column:
    """The sum of ``value`` over earlier rows."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def dock_swing(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and UTC day with a departure or arrival: the ``lowest`` and
    ``highest`` balance of bikes, starting from 0, the station's ``capacity``,
    and whether the swing exceeds it (``moves_needed``), so that bikes have to
    be moved whatever the stock in the morning.

    Trips equal in id, times and stations count once.  Changes at the same
    instant apply together.  Null stations and times count nowhere.
    """
    ends = [("start_station_id", "start_date", -1), ("end_station_id", "end_date", 1)]
    once = trips.select("trip_id", *(c for end in ends for c in end[:2])).distinct()
    change = F.explode(F.array(*(F.struct(F.col(s).alias("station_id"), F.col(t).alias("at"), F.lit(n).alias("change")) for s, t, n in ends)))
    day = ["station_id", "trip_date"]
    changes = (once.select(change.alias("e")).select("e.*").where("station_id is not null and at is not null")
               .groupBy("station_id", "at").agg(F.sum("change").alias("change"))
               .select("station_id", utc_day("at").alias("trip_date"), F.date_trunc("hour", "at").alias("slice"), "at", "change"))
    balance = F.sum("change").over(Window.partitionBy(*day, "slice").orderBy("at"))
    slices = (changes.withColumn("balance", balance).groupBy(*day, "slice")
              .agg(F.min("balance").alias("low"), F.max("balance").alias("high"), F.sum("change").alias("change"))
              .withColumn("start", _before(day, "slice", "change")))
    swings = slices.groupBy(*day).agg(F.least(F.lit(0), F.min(F.col("start") + F.col("low"))).alias("lowest"),
                                      F.greatest(F.lit(0), F.max(F.col("start") + F.col("high"))).alias("highest"))
    capacity = stations.where("station_id is not null").groupBy("station_id").agg(F.max("capacity").alias("capacity"))
    return (swings.join(small_side(capacity), "station_id", "left")
            .select(*day, "lowest", "highest", "capacity", (F.col("highest") - F.col("lowest") > F.col("capacity")).alias("moves_needed")))


def _at_same_time(rides: DataFrame, keys: list[str]) -> DataFrame:
    """``rides`` with ``n``: how many of those equal in ``keys`` overlap each
    one in time, itself included.

    These are the rides that started before its end, less those that had ended
    by its start.  No pairs are formed.
    """
    point = F.explode(F.array(F.struct(F.col("start_date").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                              F.struct(F.col("end_date").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    points = (rides.select(*keys, point.alias("p")).groupBy(*keys, "p.at").agg(F.sum("p.starts").alias("starts"), F.sum("p.ends").alias("ends"))
              .withColumn("slice", F.date_trunc("hour", "at")))
    totals = points.groupBy(*keys, "slice").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    offsets = totals.select(*keys, "slice", *(_before(keys, "slice", c).alias(f"{c}_before") for c in ("starts", "ends")))
    sliced = [*keys, "slice"]
    counts = points.join(offsets, sliced).select(
        *keys, "at", (F.col("starts_before") + _before(sliced, "at", "starts")).alias("started"),
        (F.col("ends_before") + _before(sliced, "at", "ends") + F.col("ends")).alias("ended"))
    return (rides.join(counts.select(*keys, F.col("at").alias("end_date"), "started"), [*keys, "end_date"])
            .join(counts.select(*keys, F.col("at").alias("start_date"), "ended"), [*keys, "start_date"])
            .withColumn("n", F.col("started") - F.col("ended")).drop("started", "ended"))


def double_bookings(trips: DataFrame) -> DataFrame:
    """Rides whose bike was out on rides with other ids at the same time, and
    how many (``clashes``).

    Rides have a bike, a start and a later end; equal ones count once.  A ride
    that starts when another ends does not clash with it.
    """
    columns = ["trip_id", "bike_number", "start_date", "end_date"]
    rides = trips.select(*columns).where("bike_number is not null and end_date > start_date").distinct()
    rides = rides.withColumn("__trip", F.coalesce(F.concat(F.lit("="), "trip_id"), F.lit("")))
    # Rides that share an id do not clash.  Few ids have several rides.
    same = ["bike_number", "__trip"]
    repeated = rides.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = _at_same_time(rides.join(repeated, same, "left_semi"), same).withColumnRenamed("n", "own")
    keys = ["bike_number", "__trip", "start_date", "end_date"]
    return (_at_same_time(rides, ["bike_number"]).join(own.select(*keys, "own"), keys, "left")
            .withColumn("clashes", F.col("n") - F.coalesce("own", F.lit(1))).where("clashes > 0").select(*columns, "clashes"))
