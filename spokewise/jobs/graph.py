"""Graph jobs over the trip network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import graph
from spokewise.session import load


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load(spark, data_dir, "trips")
    return graph.pagerank(graph.station_nodes(trips), graph.station_edges(trips))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load(spark, data_dir, "trips")
    return graph.connected_components(graph.station_nodes(trips), graph.station_edges(trips))
