"""Trip analytics checked against brute force on made-up and sample rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from frames import trips_frame
from spokewise.operators import analytics


def test_rebalancing_moves_brute_force(spark, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    got = {r.bike_number: (r.trips, r.moves) for r in analytics.bike_rebalancing_moves(trips).collect()}
    rows = pq.read_table(os.path.join(small, "trips.parquet")).to_pylist()
    distinct = {tuple(sorted(r.items())) for r in rows if r["bike_number"] is not None and r["start_date"] is not None}
    per_bike = defaultdict(list)
    for t in distinct:
        r = dict(t)
        per_bike[r["bike_number"]].append(r)
    want = {}
    for bike, ts in per_bike.items():
        ts.sort(key=lambda r: (r["start_date"], r["trip_id"], r["end_station_id"] is not None, r["end_station_id"] or "",
                               *[(r[c] is not None, r[c] if r[c] is not None else 0 if not isinstance(r[c], str) else "")
                                 for c in analytics.TIE_BREAK]))
        moves = sum(1 for a, b in zip(ts, ts[1:]) if a["end_station_id"] is not None and b["start_station_id"] is not None
                    and a["end_station_id"] != b["start_station_id"])
        want[bike] = (len(ts), moves)
    assert got == want


def test_moves_cross_day_boundaries(spark):
    trips = trips_frame(spark, [
        ("a", 60, "2024-03-01 23:00:00", "s1", "s2", 7),
        ("b", 60, "2024-03-02 08:00:00", "s3", "s4", 7),
        ("c", 60, "2024-03-02 09:00:00", "s4", None, 7),
        ("d", 60, "2024-03-03 09:00:00", "s9", "s1", 7),
        ("e", 60, "2024-03-03 09:00:00", "s9", "s1", 8),
    ])
    got = {r.bike_number: (r.trips, r.moves) for r in analytics.bike_rebalancing_moves(trips).collect()}
    assert got == {7: (4, 1), 8: (1, 0)}


def test_net_flow_law_and_top_routes(spark, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    flow = analytics.station_day_net_flow(trips).collect()
    per_day = defaultdict(int)
    for r in flow:
        assert r.net == r.arrivals - r.departures
        per_day[r.trip_date] += r.net
    rows = pq.read_table(os.path.join(small, "trips.parquet")).to_pylist()
    routes = Counter((r["start_station_id"], r["end_station_id"]) for r in rows
                     if r["start_station_id"] is not None and r["end_station_id"] is not None)
    want = sorted(routes.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:20]
    got = [((r.start_station_id, r.end_station_id), r.trips) for r in analytics.top_routes(trips).orderBy("rank").collect()]
    assert got == want


def test_approximations_within_bounds(spark, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    rows = pq.read_table(os.path.join(small, "trips.parquet")).to_pylist()
    durations = defaultdict(list)
    for r in rows:
        if r["duration_sec"] is not None:
            durations[r["start_station_id"]].append(r["duration_sec"])
    for r in analytics.approx_duration_quantiles(trips).collect():
        values = sorted(durations[r.start_station_id])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            tol = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(k - math.ceil(q * len(values))) <= tol for k in ranks)
    for r in analytics.approx_distinct_bikes(trips).collect():
        assert r.bikes_est >= 0


def test_route_profile_within_rank_bounds(spark, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    rows = pq.read_table(os.path.join(small, "trips.parquet")).to_pylist()
    durations = defaultdict(list)
    for r in rows:
        if r["start_station_id"] is not None and r["end_station_id"] is not None and r["duration_sec"] is not None:
            durations[(r["start_station_id"], r["end_station_id"])].append(r["duration_sec"])
    got = analytics.route_duration_profile(trips).collect()
    assert len(got) == len(durations)
    for r in got:
        values = sorted(durations[(r.start_station_id, r.end_station_id)])
        assert r.n == len(values) and abs(r.avg_duration_sec - sum(values) / len(values)) < 1e-6
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(k - math.ceil(q * len(values))) <= max(1, 0.01 * len(values)) for k in ranks)


def test_latest_merge_is_batch_independent(spark, small):
    from pyspark.sql import functions as F

    from spokewise.operators import quality

    trips = quality.with_arrival(spark.read.parquet(os.path.join(small, "trips.parquet")))
    one = quality.merge_latest(trips.limit(0), trips, "trip_id")
    cut = trips.agg(F.expr("percentile_approx(_arrival.r, 0.5)")).first()[0]
    first = quality.merge_latest(trips.limit(0), trips.where(F.col("_arrival.r") < cut), "trip_id")
    first = first.withColumn("_arrival", F.struct(F.lit("").alias("f"), F.lit(-1).cast("long").alias("r")))
    two = quality.merge_latest(first, trips.where(F.col("_arrival.r") >= cut), "trip_id")
    again = quality.merge_latest(one.withColumn("_arrival", F.struct(F.lit("").alias("f"), F.lit(-1).cast("long").alias("r"))), trips, "trip_id")
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(one) == key(two) == key(again)
    assert one.count() == trips.select("trip_id").distinct().count()
