"""Streaming jobs over arriving trips.

* :func:`maintain_daily_fact` keeps the per day and station fact current.
  A stateful aggregate (no watermark, so no late trip is ever dropped)
  emits the new totals of every (day, station) touched by a micro-batch;
  each batch then replaces only the fact days it touched.  Totals come from
  the checkpointed state, so re-running a batch writes the same rows.
  State holds one small row per (day, station), not per trip.
* :func:`dedup_first_arrival` keeps the first row of each ``trip_id`` in
  arrival order.  Each batch keeps its earliest row per id and appends only
  ids not yet in the target, so a re-run batch appends nothing twice.  To
  find the repeats only ids are compared; whole rows stay where they are
  unless very many are repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.functions.dates import utc_day
from spokewise.functions.joins import few_rows_side
from spokewise.operators.quality import one_per_key
from spokewise.sinks.tables import Warehouse
from spokewise.streaming.common import run_available


def maintain_daily_fact(wh: Warehouse, trips_stream: DataFrame, checkpoint: str,
                        layer: str = "warehouse", table: str = "fact_trips_daily_stream"):
    """Fold the trip stream into a day-partitioned fact table."""
    wh.create_day_table(layer, table, schemas.FACT_SCHEMA, "trip_date")
    totals = (
        trips_stream.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"), "start_station_id")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("duration_sec").alias("sum_duration_sec"),
             F.count("duration_sec").alias("n_durations"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(
            "trip_date", "start_station_id", F.col("total_trips").cast("bigint"),
            F.col("sum_duration_sec").cast("bigint"),
            (F.col("sum_duration_sec") / F.when(F.col("n_durations") > 0, F.col("n_durations"))).alias("avg_duration_sec"),
        )
        # Rows of the touched days that this batch does not update; the
        # semi-join lets dynamic partition pruning read only those days.
        days = fresh.select("trip_date").distinct()
        current = wh.read(layer, table).join(days, "trip_date", "left_semi")
        keys = fresh.select(F.col("trip_date").alias("k_day"), F.col("start_station_id").alias("k_station"))
        kept = current.join(keys, (current.trip_date == keys.k_day)
                            & current.start_station_id.eqNullSafe(keys.k_station), "left_anti")
        # Materialise before overwriting the days it was read from.
        merged = kept.unionByName(fresh).checkpoint(eager=True)
        wh.write_days(merged, layer, table, "trip_date")

    run_available(totals, checkpoint, upsert, "update", None)
    return wh.read(layer, table)


def dedup_first_arrival(wh: Warehouse, trips_stream: DataFrame, checkpoint: str, order: str = "_arrival",
                        layer: str = "raw", table: str = "trips_first_seen"):
    """Append the first arrival of every ``trip_id`` to a table."""
    cols = schemas.TRIPS_COLUMNS

    def append_new(batch: DataFrame, batch_id: int) -> None:
        first = one_per_key(batch, "trip_id", order, last=False)
        if wh.exists(layer, table):
            known = batch.select("trip_id").join(wh.read(layer, table).select("trip_id"), "trip_id", "left_semi")
            first = first.join(few_rows_side(known.distinct()), "trip_id", "left_anti")
        wh.append(first.select(*cols), layer, table)

    run_available(trips_stream, checkpoint, append_new, "append")
    return wh.read(layer, table)
