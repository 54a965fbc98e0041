"""Results must not depend on step limits, date windows, file layout or timing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import trips_frame
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.jobs import warehouse
from spokewise.operators import graph, quality
from spokewise.operators.components import component_labels
from spokewise.plans import daily

DAY = dt.date(2024, 3, 1)


def test_a_long_path_is_one_component(spark):
    names = [f"s{(i * 7) % 300:03d}" for i in range(300)]
    nodes = spark.createDataFrame([(x,) for x in [*names, "zz"]], "station_id string")
    edges = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "src string, dst string")
    assert {tuple(r) for r in graph.connected_components(nodes, edges).select("component").distinct().collect()} == {("s000",), ("zz",)}


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(2, 1), (1, 2), (2, 1), (3, 3), (None, 4), (5, None)], "src int, dst int")
    assert sorted(map(tuple, component_labels(edges).collect())) == [(1, 1), (2, 1), (3, 3)]
    assert component_labels(edges.limit(0)).count() == 0


def test_the_mart_has_the_days_of_every_month(spark, scratch):
    trips = trips_frame(spark, [("a", 5, "2024-02-10 08:00:00", "1"), ("b", 5, "2024-04-20 08:00:00", "1"), ("c", 5, None, "1")])
    trips.write.parquet(os.path.join(scratch, "trips.parquet"))
    assert sorted(r[0] for r in warehouse.mart_trips_daily(spark, scratch).collect()) == [dt.date(2024, 2, 10), dt.date(2024, 4, 20)]


@pytest.mark.parametrize("other", [dt.date(2024, 3, 2), None])
def test_a_batch_of_other_days_only_changes_nothing(spark, wh, other):
    schema = schemas.FACT_SCHEMA
    wh.create_day_table("warehouse", "fact", schema, "trip_date")

    def fact(day):
        values = {"trip_date": day, "start_station_id": "1", "total_trips": 1}
        return spark.createDataFrame([tuple(values.get(n) for n in schema.names)], schema)

    wh.replace_days(fact(DAY), "warehouse", "fact", [DAY], "trip_date")
    with pytest.raises(ValueError):
        wh.replace_days(fact(other), "warehouse", "fact", [DAY], "trip_date")
    assert [r.trip_date for r in wh.read("warehouse", "fact").collect()] == [DAY]


def test_the_latest_row_is_the_same_for_one_file_and_for_four(spark, scratch):
    rows = spark.range(40).select((F.col("id") % 3).alias("k"), "id")
    rows.coalesce(1).write.parquet(os.path.join(scratch, "one"))
    for i in (3, 1, 0, 2):
        rows.where(F.floor(F.col("id") / 10) == i).coalesce(1).write.parquet(os.path.join(scratch, "four", f"part-{i}"))
    found = []
    for path in ("one", "four/*"):
        arrivals = quality.with_arrival(spark.read.parquet(os.path.join(scratch, path)))
        found.append(sorted(map(tuple, quality.merge_latest(arrivals.limit(0), arrivals, "k").collect())))
    assert found[0] == found[1] == [(0, 39), (1, 37), (2, 38)]


def test_a_signal_that_arrives_during_a_build_leads_to_a_rebuild(spark, wh, monkeypatch):
    daily.ensure_tables(wh)
    ready = spark.createDataFrame([(DAY, 1)], "day date, rows bigint")
    values = {"trip_date": DAY, "start_station_id": "1", "total_trips": 1}
    wh.replace_days(spark.createDataFrame([tuple(values.get(n) for n in schemas.FACT_SCHEMA.names)], schemas.FACT_SCHEMA),
                    "warehouse", "fact_trips_daily", [DAY], "trip_date")
    daily.signal(wh, daily.LOAD_PIPELINE, ready)
    replace = wh.replace_days

    def replace_then_signal(*args, **options):
        out = replace(*args, **options)
        daily.signal(wh, daily.LOAD_PIPELINE, ready)
        return out

    monkeypatch.setattr(wh, "replace_days", replace_then_signal)
    daily.refresh_mart(wh)
    assert daily.pending_mart_days(wh) == [DAY]
    monkeypatch.undo()
    daily.refresh_mart(wh)
    assert daily.pending_mart_days(wh) == []
