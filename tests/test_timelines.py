"""Running counts over time against brute force, with one very busy bike and station."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from frames import trips_frame
from pyspark.sql import functions as F

from spokewise.operators import timelines

# Made-up rides: most of one bike, many at the same instants, one over the whole month.
RNG = random.Random(9)
TIMES = [f"2024-03-{d:02d} {h:02d}:{m:02d}:00" for d in (1, 2, 3) for h in (0, 7, 8, 23) for m in (0, 15, 59)]
RIDES = [(f"t{RNG.randrange(150)}", RNG.choice([600, 900, 3600, 90000, -5, 0]), RNG.choice(TIMES), RNG.choice(["1", "1", "2", None]), RNG.choice(["1", "3", None]),
          RNG.choice([7, 7, 7, 8, None])) for _ in range(200)] + [("long", 2_500_000, "2024-03-01 00:00:00", "2", "2", 7)]


def rows_of(frame):
    return [r for r in frame.select("trip_id", "bike_number", "start_date", "end_date", "start_station_id", "end_station_id").collect()]


def test_double_bookings(spark):
    trips = trips_frame(spark, RIDES + RIDES[:20])
    rides = {tuple(r)[:4] for r in rows_of(trips) if r.bike_number is not None and r.end_date > r.start_date}
    want = {}
    for a in rides:
        n = sum(b[1] == a[1] and b[0] != a[0] and a[2] < b[3] and b[2] < a[3] for b in rides)
        if n:
            want[a] = n
    got = {tuple(r)[:4]: r.clashes for r in timelines.double_bookings(trips).collect()}
    assert got == want
    assert sum(got.values()) % 2 == 0


def test_dock_swing(spark):
    trips = trips_frame(spark, RIDES + RIDES[:20])
    changes = defaultdict(Counter)
    for r in {(*r[:1], *r[2:]) for r in map(tuple, rows_of(trips))}:
        _, start, end, left, reached = r
        for station, at, change in ((left, start, -1), (reached, end, 1)):
            if station is not None and at is not None:
                changes[station, at.date()][at] += change
    want = {}
    for key, by_time in changes.items():
        balance, seen = 0, [0]
        for at in sorted(by_time):
            balance += by_time[at]
            seen.append(balance)
        want[key] = (min(seen), max(seen))
    stations = spark.createDataFrame([("1", 3), ("1", 20), ("2", None), (None, 5)], "station_id string, capacity bigint")
    got = timelines.dock_swing(trips, stations).withColumn("trip_date", F.col("trip_date").cast("date")).collect()
    assert {(r.station_id, r.trip_date): (r.lowest, r.highest) for r in got} == want
    for r in got:
        assert r.capacity == (20 if r.station_id == "1" else None)
        assert r.moves_needed == (r.highest - r.lowest > 20 if r.station_id == "1" else None)


def test_no_trips(spark):
    none = trips_frame(spark, [])
    assert timelines.double_bookings(none).count() == 0
    assert timelines.dock_swing(none, spark.createDataFrame([], "station_id string, capacity bigint")).count() == 0
