"""Plan shape: filters reach the scan, columns are pruned, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import os

from spokewise.operators import analytics, warehouse as ops


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    text = plan_text(ops.daily_fact(trips, dt.date(2024, 3, 15)))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in text
    assert "ReadSchema: struct<duration_sec:bigint,start_date:timestamp,start_station_id:string>" in text


def test_no_python_in_core_plans(spark, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    for df in (ops.daily_fact(trips), analytics.station_day_net_flow(trips), analytics.bike_rebalancing_moves(trips),
               analytics.top_routes(trips)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_partition_filter_prunes_fact_days(spark, wh, small):
    trips = spark.read.parquet(os.path.join(small, "trips.parquet"))
    fact = ops.daily_fact(trips)
    days = [r.trip_date for r in fact.select("trip_date").distinct().collect()]
    wh.create_day_table("warehouse", "fact", fact.schema, "trip_date")
    wh.replace_days(fact, "warehouse", "fact", days, "trip_date")
    text = plan_text(ops.filter_partition(wh.read("warehouse", "fact"), days[0]))
    assert "PartitionFilters: [isnotnull(trip_date" in text


def test_term_lookup_reaches_the_postings_scan(spark, scratch):
    from spokewise.operators import search
    from spokewise.sinks.search_index import SearchIndex

    docs = spark.createDataFrame([(1, "North Riverton"), (2, "Falls")], "_id bigint, city string")
    index = SearchIndex(spark, os.path.join(scratch, "index"), fields=("city",))
    index.add(docs.selectExpr("'users' AS _index", "_id", "city"))
    one = plan_text(search.match(index, "users", "city", "riverton"))
    assert "EqualTo(term,riverton)" in one
    two = plan_text(search.match(index, "users", "city", "north riverton"))
    assert "In(term, [north,riverton])" in two
