"""PageRank, components, generation and models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from frames import trips_frame
from spokewise.operators import graph, ml
from spokewise.sources.generate import generate_people, value_pools

# Made-up trips between stations: a cycle, a dangling node, a self-loop and
# an island pair; ' 5' and '5' are different stations.
EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("a", "b"), ("e", "e"), (" 5", "5"), ("x", None)]


def edge_trips(spark):
    return trips_frame(spark, [(f"t{i}", 60, "2024-03-01 10:00:00", s, e) for i, (s, e) in enumerate(EDGES)])


def test_pagerank_solves_the_linear_system(spark):
    trips = edge_trips(spark)
    got = {r.station_id: r.rank for r in graph.pagerank(graph.station_nodes(trips), graph.station_edges(trips)).collect()}
    nodes = sorted(got)
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, e in EDGES:
        if s is not None and e is not None:
            w[idx[s], idx[e]] += 1
    p = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(n, 1.0 / n) for i in range(n)])
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert max(abs(got[s] - want[idx[s]]) for s in nodes) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_smallest_id(spark):
    trips = edge_trips(spark)
    got = {r.station_id: r.component for r in graph.connected_components(graph.station_nodes(trips), graph.station_edges(trips)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", " 5": " 5", "5": " 5", "x": "x"}


def test_generation_is_split_independent(spark, small):
    pools = value_pools(spark.read.parquet(os.path.join(small, "people.parquet"))).cache()
    whole = generate_people(spark, pools, 60, seed=7, start=2)
    halves = generate_people(spark, pools, 30, seed=7, start=2).unionByName(generate_people(spark, pools, 30, seed=7, start=32))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        again = generate_people(spark, pools, 60, seed=7, start=2).repartition(3)
        assert sorted(whole.collect()) == sorted(halves.collect()) == sorted(again.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    other = generate_people(spark, pools, 60, seed=8, start=2)
    assert sorted(other.collect()) != sorted(whole.collect())
    rows = whole.collect()
    assert sorted(r.id for r in rows) == list(range(2, 62))
    for r in rows:
        assert r.name and r.name == r.name.strip() and r.street and r.city and r.state
        assert 18 <= r.age <= 80 and len(r.zip) == 5 and r.zip.isdigit()
        assert -180 <= r.lng <= 180 and -90 <= r.lat <= 90 and r.lng.as_tuple().exponent == -6


def test_duration_model_and_classifier_run_on_made_up_rows(spark):
    rows = []
    for d in range(1, 31):
        for h, station in ((8, "s1"), (18, "s2")):
            rows.append((f"t{d}{h}", 600 if station == "s1" else 1200, f"2024-03-{d:02d} {h:02d}:00:00", station, "s9"))
    trips = trips_frame(spark, rows).withColumn(
        "subscriber_type", F.when(F.col("start_station_id") == "s1", " Subscriber").otherwise("customer "))
    train = trips.where(F.col("start_date") < F.lit(dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)))
    test = trips.where(F.col("start_date") >= F.lit(dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)))
    pred = {r.trip_id: r.predicted_duration_sec for r in ml.predict_duration(ml.fit_duration(train), test).collect()}
    assert all(pred[f"t{d}8"] == 600 and pred[f"t{d}18"] == 1200 for d in range(25, 31))
    labelled = ml.subscriber_label(trips)
    model = ml.fit_rider_type(labelled.where(F.col("start_date") < F.lit(dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc))))
    scores = {r.trip_id: r.p_subscriber for r in ml.score_rider_type(model, ml.subscriber_label(test)).collect()}
    assert all(0 <= p <= 1 for p in scores.values())
    assert all(scores[f"t{d}8"] > scores[f"t{d}18"] for d in range(25, 31))


def test_forecast_backtest_tracks_station_means(spark, data_root):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.01", "trips.parquet"))
    daily = ml.station_daily_trips(trips)
    fc = ml.forecast_demand(daily, dt.date(2024, 3, 1), dt.date(2024, 3, 31), 7)
    assert fc.select("forecast_date").distinct().count() == 7
    assert fc.where(F.col("predicted_trips") < 0).count() == 0
    r = ml.forecast_backtest(daily, dt.date(2024, 3, 1), dt.date(2024, 3, 24)).first()
    assert r.mae <= 1.1 * r.baseline_mae
