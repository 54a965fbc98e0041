"""The daily bike-share warehouse load and the mart that follows it.

Layers and tables (all in one :class:`~spokewise.sinks.tables.Warehouse`):

* ``raw.trips``          trips partitioned by ``trip_date`` (UTC day)
* ``raw.stations``, ``raw.regions``  the latest extracts
* ``warehouse.fact_trips_daily``  per day and start station, by ``trip_date``
* ``warehouse.dim_stations``      stations with their region names
* ``warehouse.mart_trips_daily``  total trips per day, by ``trip_date``
* ``control.signals``    ``(pipeline, day, rows, signalled_at)`` ready marks

A load handles a batch of days at once: one partitioned write replaces the
raw days, one aggregate replaces their fact partitions, and one grouped
count checks them.  Loading the whole span in one batch therefore costs the
same number of jobs as loading one day.  Signals are appended only for days
whose checks passed, and a downstream job consumes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schemas
from spokewise.functions.dates import as_date, day_range, in_days, utc_day
from spokewise.operators import checks, quality, warehouse as wh_ops
from spokewise.sinks.tables import Warehouse

LOAD_PIPELINE = "daily_trips_load"
MART_PIPELINE = "daily_mart_refresh"


def ensure_tables(wh: Warehouse) -> None:
    """Create the day-partitioned tables and the signals table when absent."""
    raw_schema = schemas.with_field(schemas.TRIPS_SCHEMA, "trip_date", T.DateType())
    wh.create_day_table("raw", "trips", raw_schema, "trip_date")
    wh.create_day_table("warehouse", "fact_trips_daily", schemas.FACT_SCHEMA, "trip_date")
    wh.create_day_table("warehouse", "mart_trips_daily", schemas.MART_SCHEMA, "trip_date")
    wh.ensure_layer("control")
    if not wh.exists("control", "signals"):
        wh.spark.sql(
            f"CREATE TABLE {wh.name('control', 'signals')} "
            "(pipeline string, day date, rows bigint, signalled_at timestamp) USING parquet"
        )


def signal(wh: Warehouse, pipeline: str, day_rows: DataFrame) -> None:
    """Append ready signals; ``day_rows`` holds ``day`` and ``rows``, and may
    hold ``signalled_at`` (null or absent: now)."""
    at = F.col("signalled_at") if "signalled_at" in day_rows.columns else F.lit(None)
    wh.append(
        day_rows.select(
            F.lit(pipeline).alias("pipeline"), F.col("day").cast("date").alias("day"),
            F.col("rows").cast("bigint").alias("rows"), F.coalesce(at, F.current_timestamp()).alias("signalled_at"),
        ),
        "control", "signals",
    )


def signals(wh: Warehouse, pipeline: str | None = None) -> DataFrame:
    s = wh.read("control", "signals")
    return s if pipeline is None else s.where(F.col("pipeline") == pipeline)


def signal_passing(wh: Warehouse, report: DataFrame, pipeline: str = LOAD_PIPELINE) -> DataFrame:
    """Signal the days of a check report (``day``, ``observed``, ``passed``)
    that passed; a day that failed gets no signal, so nothing follows its
    run.  Returns the report, one row per checked day."""
    ensure_tables(wh)
    days = wh.spark.createDataFrame(report.collect(), report.schema)
    signal(wh, pipeline, days.where("passed").select("day", F.col("observed").alias("rows")))
    return days


def load_days(
    wh: Warehouse,
    trips: DataFrame,
    stations: DataFrame,
    regions: DataFrame,
    days: Iterable,
    pipeline: str = LOAD_PIPELINE,
) -> list:
    """Rerunnable load of a batch of days; returns the per-day check report.

    Steps: replace the days' raw partitions (a null ``trip_id`` aborts the
    write, so no table changes), rebuild their fact partitions from the raw
    partitions, rebuild the station dimension, check each day's fact and the
    dimension for rows, and signal the days that passed.  Days without trips
    have their partitions cleared and get no signal.
    """
    wanted = sorted({as_date(d) for d in days})
    ensure_tables(wh)
    batch = trips.where(in_days("start_date", wanted[0], wanted[-1])).withColumn("trip_date", utc_day("start_date"))
    batch = batch.where(F.col("trip_date").isin(wanted))
    batch = checks.assert_rows(batch, F.col("trip_id").isNotNull(), "null trip_id in a REQUIRED column")
    loaded = wh.replace_days(batch, "raw", "trips", wanted, "trip_date")

    raw_days = wh.read("raw", "trips").where(F.col("trip_date").isin(wanted))
    fact = raw_days.groupBy("trip_date", "start_station_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("duration_sec").cast("bigint").alias("sum_duration_sec"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )
    # Every raw day written has at least one fact row, and no other day has.
    wh.replace_days(fact, "warehouse", "fact_trips_daily", wanted, "trip_date", present=loaded)
    wh.overwrite(wh_ops.station_dim(stations, regions), "warehouse", "dim_stations")

    dim_rows = wh.read("warehouse", "dim_stations").count()
    per_day = checks.partition_counts(wh.spark, wh.read("warehouse", "fact_trips_daily"), wanted)
    report = per_day.select(
        "day", F.col("observed").alias("fact_rows"), F.lit(dim_rows).cast("bigint").alias("dim_rows"),
        ((F.col("observed") > 0) & F.lit(dim_rows > 0)).alias("passed"),
    ).collect()
    passing = [(r["day"], r["fact_rows"]) for r in report if r["passed"]]
    if passing:
        signal(wh, pipeline, wh.spark.createDataFrame(passing, "day date, rows bigint"))
    return report


def daily_trips_load(wh, trips, stations, regions, day, pipeline: str = LOAD_PIPELINE) -> DataFrame:
    """Load one day; raise :class:`~spokewise.operators.checks.CheckFailed`
    after the tables are written when its checks fail.  Returns the fact
    partition of the day."""
    report = load_days(wh, trips, stations, regions, [day], pipeline)
    failed = [r.asDict() for r in report if not r["passed"]]
    if failed:
        raise checks.CheckFailed(f"{pipeline} checks failed: {failed}")
    return wh_ops.filter_partition(wh.read("warehouse", "fact_trips_daily"), day)


def backfill(wh, trips, stations, regions, first, last, batch_days: int = 31,
             pipeline: str = LOAD_PIPELINE, stop_after_batches: int | None = None) -> list:
    """Load every day from ``first`` to ``last`` that has no ready signal yet.

    Days are loaded in batches of ``batch_days``; a stopped run resumes from
    the first day without a signal, and because each batch replaces its days
    a half-finished batch is simply loaded again.  ``stop_after_batches``
    stops the run early (used to exercise resumption).
    """
    ensure_tables(wh)
    done = {r["day"] for r in signals(wh, pipeline).select("day").distinct().collect()}
    pending = [d for d in day_range(first, last) if d not in done]
    report = []
    for i in range(0, len(pending), batch_days):
        if stop_after_batches is not None and i // batch_days >= stop_after_batches:
            break
        report += load_days(wh, trips, stations, regions, pending[i : i + batch_days], pipeline)
    return report


def pending_mart_days(wh: Warehouse, upstream: str = LOAD_PIPELINE, pipeline: str = MART_PIPELINE) -> list[dt.date]:
    """Days whose latest upstream signal is newer than the one that their
    latest mart signal carries on."""
    up = signals(wh, upstream).groupBy("day").agg(F.max("signalled_at").alias("ready_at"))
    mine = signals(wh, pipeline).groupBy("day").agg(F.max("signalled_at").alias("built_at"))
    todo = up.join(mine, "day", "left").where(F.col("built_at").isNull() | (F.col("ready_at") > F.col("built_at")))
    return sorted(r["day"] for r in todo.select("day").collect())


def build_mart_days(wh: Warehouse, days: Iterable, pipeline: str = MART_PIPELINE,
                    upstream: str = LOAD_PIPELINE) -> list[dt.date]:
    """Replace the mart partitions of ``days`` from the current fact and
    signal each day written.

    A mart signal carries the time of the latest upstream signal from before
    the build, so that one that arrives meanwhile leads to a rebuild.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return []
    ensure_tables(wh)
    seen = dict(signals(wh, upstream).where(F.col("day").isin(wanted)).groupBy("day").agg(F.max("signalled_at")).collect())
    fact = wh.read("warehouse", "fact_trips_daily").where(F.col("trip_date").isin(wanted))
    written = wh.replace_days(wh_ops.daily_mart(fact), "warehouse", "mart_trips_daily", wanted, "trip_date")
    if written:
        signal(wh, pipeline, wh.spark.createDataFrame([(d, 1, seen.get(d)) for d in written], "day date, rows bigint, signalled_at timestamp"))
    return written


def refresh_mart(wh: Warehouse, upstream: str = LOAD_PIPELINE, pipeline: str = MART_PIPELINE) -> DataFrame:
    """Rebuild the mart days the daily load signalled since the last refresh."""
    build_mart_days(wh, pending_mart_days(wh, upstream, pipeline), pipeline, upstream)
    return wh.read("warehouse", "mart_trips_daily")


def star_append_load(wh: Warehouse, trips, stations, regions, day) -> DataFrame:
    """The append-style star load for one day.

    Appends the day's trips to ``raw.trips_appended``, replaces the raw
    station and region extracts, then replaces the fact (over all appended
    trips of the day, so a rerun doubles its counts) and the dimension, and
    fails when either is empty.
    """
    wh.append(wh_ops.filter_day(trips, day), "raw", "trips_appended")
    wh.overwrite(stations, "raw", "stations")
    wh.overwrite(regions, "raw", "regions")
    fact = wh_ops.daily_fact(wh.read("raw", "trips_appended"), day)
    wh.overwrite(fact, "warehouse", "fact_trips_daily_append")
    wh.overwrite(wh_ops.station_dim(wh.read("raw", "stations"), wh.read("raw", "regions")), "warehouse", "dim_stations")
    report = checks.non_empty("fact_trips_daily", wh.read("warehouse", "fact_trips_daily_append")).unionByName(
        checks.non_empty("dim_stations", wh.read("warehouse", "dim_stations"))
    )
    checks.enforce(report, "star_append_load")
    return wh.read("warehouse", "fact_trips_daily_append")


def publish_complete(wh: Warehouse, batch: DataFrame, required: Iterable[str], layer: str, table: str) -> DataFrame:
    """Replace a table with ``batch``, unless a required column has a null:
    then the table stays as it is.  Returns the report of the check."""
    report = checks.required(batch, required)
    rows = report.collect()
    if all(r["passed"] for r in rows):
        wh.overwrite(batch, layer, table)
    return wh.spark.createDataFrame(rows, report.schema)


def merge_arrivals(wh: Warehouse, arrivals: DataFrame, key: str, layer: str, table: str) -> DataFrame:
    """Merge ``arrivals`` (ordered by ``_arrival``) into a table with one row
    per ``key``, created when absent; the later row wins.  Returns the table."""
    target = wh.read(layer, table) if wh.exists(layer, table) else arrivals.limit(0)
    wh.overwrite(quality.merge_latest(target, arrivals, key), layer, table)
    return wh.read(layer, table)


def reload_late_days(wh: Warehouse, trips: DataFrame, late: DataFrame, stations, regions,
                     pipeline: str = LOAD_PIPELINE) -> list:
    """Reload only the days that received late trips.

    ``late`` holds the newly arrived rows and ``trips`` every row received so
    far (late ones included).  The touched days are reloaded in one batch
    from ``trips`` and signalled again, so the mart follows on its next
    refresh; other days keep their partitions and signals.
    """
    touched = [r["d"] for r in late.where(F.col("start_date").isNotNull())
               .select(utc_day("start_date").alias("d")).distinct().collect()]
    return load_days(wh, trips, stations, regions, touched, pipeline) if touched else []
