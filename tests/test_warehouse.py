"""The star: day filter, fact, dimension, mart, checks and day loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import trips_frame
from spokewise.operators import checks
from spokewise.operators import warehouse as ops
from spokewise.plans import daily

DAY = dt.date(2024, 1, 15)

# Made-up edge cases around one UTC day: first and last instant, null durations,
# null station, next day and a null start time.
EDGE_TRIPS = [
    ("t1", 60, "2024-01-15 00:00:00", "s1"),
    ("t2", 121, "2024-01-15 23:59:59.999999", "s1"),
    ("t3", None, "2024-01-15 12:00:00", "s1"),
    ("t4", None, "2024-01-15 12:00:00", "s2"),
    ("t5", 30, "2024-01-15 12:00:00", None),
    ("t6", 10, "2024-01-16 00:00:00", "s1"),
    ("t7", 10, None, "s1"),
]


def fact_rows(df):
    return sorted(((r.start_station_id or "~"), r.total_trips, r.sum_duration_sec, r.avg_duration_sec)
                  for r in df.collect())


def test_daily_fact_edge_cases(spark):
    fact = ops.daily_fact(trips_frame(spark, EDGE_TRIPS), DAY)
    assert fact_rows(fact) == [("s1", 3, 181, 90.5), ("s2", 1, None, None), ("~", 1, 30, 30.0)]
    assert {r.trip_date for r in fact.collect()} == {DAY}


def test_filter_day_keeps_bounds_and_drops_nulls(spark):
    kept = {r.trip_id for r in ops.filter_day(trips_frame(spark, EDGE_TRIPS), DAY).collect()}
    assert kept == {"t1", "t2", "t3", "t4", "t5"}


def test_day_keys_ignore_session_time_zone(spark):
    trips = trips_frame(spark, EDGE_TRIPS)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        keys = {r.trip_id: (r.trip_date, r.day_key) for r in ops.date_keys(trips).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert keys["t1"] == (DAY, "20240115")
    assert keys["t2"] == (DAY, "20240115")
    assert keys["t6"] == (dt.date(2024, 1, 16), "20240116")
    assert keys["t7"] == (None, None)


def test_station_dim_compares_keys_as_text(spark):
    stations = spark.createDataFrame(
        [("s1", "A", "1", 10), ("s2", "B", "2", 11), ("s3", "C", "9", 12), ("s4", "D", None, 13), ("s5", "E", "01", 14)],
        "station_id string, name string, region_id string, capacity bigint")
    regions = spark.createDataFrame([(1, "North"), (2, "South"), (2, "South-2")], "region_id int, name string")
    got = sorted((r.station_id, r.region_name) for r in ops.station_dim(stations, regions).collect())
    assert got == [("s1", "North"), ("s2", "South"), ("s2", "South-2")]


def test_count_rows_of_empty_table(spark):
    empty = trips_frame(spark, []).limit(0)
    assert ops.count_rows(empty).collect()[0]["count"] == 0


def test_checks_report_and_enforce(spark):
    trips = trips_frame(spark, EDGE_TRIPS)
    report = checks.non_empty("fact", ops.daily_fact(trips, DAY)).unionByName(
        checks.non_empty("empty", ops.daily_fact(trips, dt.date(2024, 2, 15))))
    rows = {r["check"]: (r.observed, r.passed) for r in report.collect()}
    assert rows == {"fact": (3, True), "empty": (0, False)}
    with pytest.raises(checks.CheckFailed):
        checks.enforce(report)
    req = checks.required(trips_frame(spark, [("", 1, "2024-01-15 00:00:00", "s1")]), ["trip_id"]).first()
    assert (req.column_name, req.nulls, req.passed) == ("trip_id", 0, True)


def _stations(spark):
    stations = spark.createDataFrame([("s1", "A", "1", 10)], "station_id string, name string, region_id string, capacity bigint")
    regions = spark.createDataFrame([("1", "North")], "region_id string, name string")
    return stations, regions


def test_daily_load_is_rerunnable_and_signals(spark, wh):
    trips = trips_frame(spark, EDGE_TRIPS)
    stations, regions = _stations(spark)
    daily.daily_trips_load(wh, trips, stations, regions, DAY)
    daily.daily_trips_load(wh, trips, stations, regions, DAY)
    fact = wh.read("warehouse", "fact_trips_daily")
    assert fact_rows(fact) == [("s1", 3, 181, 90.5), ("s2", 1, None, None), ("~", 1, 30, 30.0)]
    assert wh.read("raw", "trips").count() == 5
    sig = daily.signals(wh, daily.LOAD_PIPELINE).collect()
    assert [(s.day, s.rows) for s in sig] == [(DAY, 3), (DAY, 3)]
    daily.refresh_mart(wh)
    assert wh.read("warehouse", "mart_trips_daily").collect()[0].sum_total_trips == 5


def test_reload_keeps_other_days_and_empty_reload_clears(spark, wh):
    stations, regions = _stations(spark)
    two_days = trips_frame(spark, EDGE_TRIPS + [("t8", 5, "2024-01-16 10:00:00", "s3")])
    daily.load_days(wh, two_days, stations, regions, [DAY, DAY + dt.timedelta(days=1)])
    later = trips_frame(spark, [("t9", 7, "2024-01-16 11:00:00", "s3")])
    daily.load_days(wh, later, stations, regions, [DAY + dt.timedelta(days=1)])
    raw = wh.read("raw", "trips")
    assert raw.where(F.col("trip_date") == DAY).count() == 5
    assert {r.trip_id for r in raw.where(F.col("trip_date") == DAY + dt.timedelta(days=1)).collect()} == {"t9"}
    signals_before = daily.signals(wh).count()
    with pytest.raises(checks.CheckFailed):
        daily.daily_trips_load(wh, trips_frame(spark, []).limit(0), stations, regions, DAY)
    assert wh.read("raw", "trips").where(F.col("trip_date") == DAY).count() == 0
    assert wh.read("warehouse", "fact_trips_daily").where(F.col("trip_date") == DAY).count() == 0
    assert daily.signals(wh).count() == signals_before


def test_null_trip_id_fails_load_and_changes_nothing(spark, wh):
    stations, regions = _stations(spark)
    daily.load_days(wh, trips_frame(spark, EDGE_TRIPS), stations, regions, [DAY])
    bad = trips_frame(spark, [(None, 1, "2024-01-15 01:00:00", "s9")])
    with pytest.raises(Exception):
        daily.load_days(wh, bad, stations, regions, [DAY])
    assert wh.read("raw", "trips").count() == 5


def test_row_of_another_day_is_rejected(spark, wh):
    wh.create_day_table("raw", "t", trips_frame(spark, []).schema.add("trip_date", "date"), "trip_date")
    good = ops.with_trip_date(trips_frame(spark, EDGE_TRIPS[:1]))
    wh.replace_days(good, "raw", "t", [DAY], "trip_date")
    mixed = ops.with_trip_date(trips_frame(spark, EDGE_TRIPS[:1] + [("t6", 10, "2024-01-16 00:00:00", "s1")]))
    with pytest.raises(Exception):
        wh.replace_days(mixed, "raw", "t", [DAY], "trip_date")
    assert [r.trip_id for r in wh.read("raw", "t").collect()] == ["t1"]


def test_append_star_doubles_on_rerun(spark, wh):
    stations, regions = _stations(spark)
    trips = trips_frame(spark, EDGE_TRIPS)
    daily.star_append_load(wh, trips, stations, regions, DAY)
    fact = daily.star_append_load(wh, trips, stations, regions, DAY)
    assert fact_rows(fact) == [("s1", 6, 362, 90.5), ("s2", 2, None, None), ("~", 2, 60, 30.0)]


def test_backfill_resumes_without_doubling(spark, wh):
    stations, regions = _stations(spark)
    trips = trips_frame(spark, EDGE_TRIPS + [("t8", 5, "2024-01-17 10:00:00", "s3")])
    first, last = dt.date(2024, 1, 15), dt.date(2024, 1, 17)
    daily.backfill(wh, trips, stations, regions, first, last, batch_days=1, stop_after_batches=1)
    assert [r.day for r in daily.signals(wh).collect()] == [first]
    daily.backfill(wh, trips, stations, regions, first, last, batch_days=1)
    days = sorted(r.day for r in daily.signals(wh).collect())
    assert days == [dt.date(2024, 1, 15), dt.date(2024, 1, 16), dt.date(2024, 1, 17)]
    total = wh.read("warehouse", "fact_trips_daily").agg(F.sum("total_trips")).first()[0]
    assert total == 7


def test_late_rows_reload_only_their_days(spark, wh):
    stations, regions = _stations(spark)
    early = trips_frame(spark, EDGE_TRIPS)
    late = trips_frame(spark, [("t9", 3, "2024-01-16 05:00:00", "s1")])
    daily.backfill(wh, early, stations, regions, DAY, DAY + dt.timedelta(days=1))
    daily.refresh_mart(wh)
    before = {r.day: r.signalled_at for r in daily.signals(wh, daily.LOAD_PIPELINE).collect()}
    report = daily.reload_late_days(wh, early.unionByName(late), late, stations, regions)
    assert [r.day for r in report] == [DAY + dt.timedelta(days=1)]
    daily.refresh_mart(wh)
    mart = {r.trip_date: r.sum_total_trips for r in wh.read("warehouse", "mart_trips_daily").collect()}
    assert mart == {DAY: 5, DAY + dt.timedelta(days=1): 2}
    after = daily.signals(wh, daily.LOAD_PIPELINE).where(F.col("day") == DAY).collect()
    assert [r.signalled_at for r in after] == [before[DAY]]


def test_a_day_that_fails_its_check_is_not_signalled(spark, wh):
    fact = spark.createDataFrame([(dt.date(2024, 3, 1), "s1")], "trip_date date, start_station_id string")
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    report = daily.signal_passing(wh, checks.partition_counts(spark, fact, days))
    assert {(r.day, r.observed, r.passed) for r in report.collect()} == {(days[0], 1, True), (days[1], 0, False)}
    assert [(r.day, r.rows) for r in daily.signals(wh).collect()] == [(days[0], 1)]
