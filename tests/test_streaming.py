"""Streaming jobs: results equal the batch answer across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frames import trips_frame
from spokewise import schemas
from spokewise.operators import warehouse as ops
from spokewise.plans import daily
from spokewise.streaming import signals, trips as trip_streams

# Made-up arrivals, including a late trip for an earlier day and a repeated id.
ARRIVALS = [
    [("a", 60, "2024-03-02 10:00:00", "s1"), ("b", None, "2024-03-02 11:00:00", None)],
    [("c", 30, "2024-03-03 10:00:00", "s1"), ("a", 99, "2024-03-02 10:00:00", "s1")],
    [("d", 10, "2024-03-02 12:00:00", "s1"), ("e", 5, None, "s2")],
]


def _deliver(spark, root, i):
    part = trips_frame(spark, ARRIVALS[i]).withColumn("_arrival", F.lit(i * 10) + F.monotonically_increasing_id())
    part.coalesce(1).write.parquet(os.path.join(root, f"chunk-{i:03d}"))
    return part.schema


def _stream(spark, root, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "chunk-*"))


def test_daily_fact_stream_survives_restart(spark, wh, scratch):
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    schema = _deliver(spark, src, 0)
    trip_streams.maintain_daily_fact(wh, _stream(spark, src, schema), ckpt)
    for i in (1, 2):
        _deliver(spark, src, i)
    trip_streams.maintain_daily_fact(wh, _stream(spark, src, schema), ckpt)
    trip_streams.maintain_daily_fact(wh, _stream(spark, src, schema), ckpt)
    everything = trips_frame(spark, [r for batch in ARRIVALS for r in batch])
    want = sorted(map(repr, ops.daily_fact(everything).collect()))
    got = sorted(map(repr, wh.read("warehouse", "fact_trips_daily_stream").select(*schemas.FACT_SCHEMA.names).collect()))
    assert got == want


def test_dedup_stream_keeps_first_arrival(spark, wh, scratch):
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    schema = _deliver(spark, src, 0)
    trip_streams.dedup_first_arrival(wh, _stream(spark, src, schema), ckpt)
    for i in (1, 2):
        _deliver(spark, src, i)
    trip_streams.dedup_first_arrival(wh, _stream(spark, src, schema), ckpt)
    got = {r.trip_id: r.duration_sec for r in wh.read("raw", "trips_first_seen").collect()}
    assert got == {"a": 60, "b": None, "c": 30, "d": 10, "e": 5}


def test_signal_stream_builds_each_signalled_day(spark, wh, scratch):
    daily.ensure_tables(wh)
    trips = trips_frame(spark, [r for batch in ARRIVALS for r in batch])
    fact = ops.daily_fact(trips)
    days = [r.trip_date for r in fact.select("trip_date").distinct().collect()]
    wh.replace_days(fact, "warehouse", "fact_trips_daily", days, "trip_date")
    ckpt = os.path.join(scratch, "ckpt")
    first = sorted(days)[0]
    daily.signal(wh, daily.LOAD_PIPELINE, spark.createDataFrame([(first, 1)], "day date, rows bigint"))
    signals.mart_from_signals(wh, ckpt)
    signals.mart_from_signals(wh, ckpt)
    mart = {r.trip_date: r.sum_total_trips for r in wh.read("warehouse", "mart_trips_daily").collect()}
    assert mart == {first: 4}
    assert daily.signals(wh, daily.MART_PIPELINE).count() == 1
    # The day's fact changes and the day is signalled again: the mart follows.
    smaller = ops.daily_fact(trips_frame(spark, ARRIVALS[0]))
    wh.replace_days(smaller, "warehouse", "fact_trips_daily", [first], "trip_date")
    daily.signal(wh, daily.LOAD_PIPELINE, spark.createDataFrame([(first, 1)], "day date, rows bigint"))
    signals.mart_from_signals(wh, ckpt)
    mart = {r.trip_date: r.sum_total_trips for r in wh.read("warehouse", "mart_trips_daily").collect()}
    assert mart == {first: 2}
    assert daily.signals(wh, daily.MART_PIPELINE).count() == 2
