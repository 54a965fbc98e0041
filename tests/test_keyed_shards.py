"""The keyed trips table with its fact, and shards published one by one."""

from __future__ import annotations

import random

import pytest
from frames import trips_frame
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.operators.warehouse import daily_fact
from spokewise.plans import keyed, shards


def arrivals(spark, rows):
    frame = trips_frame(spark, rows)
    return frame.withColumn("_at", F.monotonically_increasing_id())


def facts(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_fact_follows_every_merge(spark, wh):
    rng = random.Random(1)
    table, latest = keyed.KeyedTrips(wh, schemas.TRIPS_SCHEMA, buckets=4), {}
    for batch in range(4):
        rows = [(f"t{rng.randrange(25)}", rng.choice([None, 60, -5, 90]),
                 rng.choice([None, "2024-03-01 23:59:59", "2024-03-02 00:00:00", "2024-03-05 10:00:00"]), rng.choice([None, "1", " 1"])) for _ in range(20)]
        latest.update({r[0]: r for r in rows})
        frame = arrivals(spark, rows).coalesce(1)
        for _ in range(1 + batch % 2):
            table.merge(frame, "_at")
        assert table.rows().count() == len(latest)
        assert facts(table.daily_fact()) == facts(daily_fact(trips_frame(spark, list(latest.values()))))


def test_a_stopped_merge_is_finished(spark, wh, monkeypatch):
    table = keyed.KeyedTrips(wh, schemas.TRIPS_SCHEMA, buckets=2)
    table.merge(arrivals(spark, [("a", 10, "2024-03-01 08:00:00", "1"), ("b", 10, "2024-03-01 08:00:00", "1")]), "_at", "first")
    moved = [("a", 30, "2024-03-02 08:00:00", "2")]

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_refresh", stop)
    with pytest.raises(RuntimeError):
        table.merge(arrivals(spark, moved), "_at", "second")
    monkeypatch.undo()
    table.merge(arrivals(spark, moved), "_at", "second")
    assert facts(table.daily_fact()) == facts(daily_fact(trips_frame(spark, [("b", 10, "2024-03-01 08:00:00", "1"), *moved])))


def test_a_merge_rewrites_only_buckets_it_touches(spark, wh):
    table = keyed.KeyedTrips(wh, schemas.TRIPS_SCHEMA, buckets=8)
    table.merge(arrivals(spark, [(f"t{i}", 1, "2024-03-01 08:00:00", "1") for i in range(60)]), "_at")
    files = lambda: set(wh.read("warehouse", "trips_keyed").inputFiles())
    before = files()
    table.merge(arrivals(spark, [("t3", 2, "2024-03-01 08:00:00", "1")]), "_at")
    assert len({f.rsplit("/", 2)[1] for f in before - files()}) == 1


def line(trip_id, duration="60"):
    return ",".join([trip_id, duration, "2024-03-01 08:00:00 UTC"] + [""] * 18)


def test_a_blocked_shard_keeps_its_earlier_rows(spark, wh):
    def publish(lines):
        frame = spark.createDataFrame([(p, i, text) for i, (p, text) in enumerate(lines)], "path string, line_no bigint, line string")
        return {r.path: tuple(r)[1:] for r in shards.publish_shards(wh, frame).collect()}

    assert publish([("a", line("1")), ("a", line("1")), ("b", line("2")), ("b", line("3", "12 min")), ("c", line("")), ("c", line("4"))]) == {
        "a": (2, 0, 0, True, 2), "b": (1, 1, 0, True, 1), "c": (2, 0, 1, False, 0)}
    assert publish([("a", line("5")), ("b", line('""')), ("c", line("6")), ("d", "junk")]) == {
        "a": (1, 0, 0, True, 1), "b": (1, 0, 1, False, 1), "c": (1, 0, 0, True, 1), "d": (0, 1, 0, True, 0)}
    seen = shards.published_trips(wh).select("path", "trip_id").collect()
    assert sorted(map(tuple, seen)) == [("a", "5"), ("b", "2"), ("c", "6")]
    assert wh.read("raw", "trip_shards_malformed").count() == 2
    assert publish([]) == {}
