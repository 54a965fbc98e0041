"""Graph analytics over the station network formed by trips.

Trips are first reduced to weighted edges (one row per ordered station
pair), so the iterative parts work on a graph whose size is bounded by the
station pairs, never by the trip count.  Iterations are DataFrame joins and
aggregates; the working set is cached between steps and checkpointed to
the shared folder every few iterations to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.components import component_labels
from spokewise.session import shared_dir


def station_edges(trips: DataFrame) -> DataFrame:
    """Weighted directed edges ``(src, dst, w)``: trips from src to dst with
    both ids known, repeats counted; round trips give self-loops."""
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def station_nodes(trips: DataFrame) -> DataFrame:
    """Every distinct non-null start or end station id, as ``station_id``."""
    ends = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    return ends.where(F.col("station_id").isNotNull()).distinct()


_HUB = "\u0000hub"


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 400, check_every: int = 10) -> DataFrame:
    """PageRank with weighted edges and uniform teleport; dangling nodes
    spread their rank over all nodes.  Ranks are positive and sum to 1.

    The teleport and dangling mass is routed through one virtual hub node
    that hands it back evenly to every node (N edges, not N^2), so each
    power-iteration step is a single join and aggregate with no global
    scalar, and ``check_every`` steps run as one job whose result is
    checkpointed.  PageRank is the chain's stationary distribution
    restricted to the real nodes and renormalised.  Iteration stops when the
    L1 change over ``check_every`` steps is below ``tol`` or after
    ``max_iter`` steps.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    nodes = nodes.select("station_id").checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    follow = edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
    has_out = out_w.select(F.col("src").alias("station_id"), F.lit(True).alias("has_out"))
    to_hub = (nodes.join(has_out, "station_id", "left")
              .select(F.col("station_id").alias("src"), F.lit(_HUB).alias("dst"),
                      F.when(F.col("has_out"), F.lit(1.0 - damping)).otherwise(F.lit(1.0)).alias("p")))
    from_hub = nodes.select(F.lit(_HUB).alias("src"), F.col("station_id").alias("dst"), F.lit(1.0 / n).alias("p"))
    links = follow.unionByName(to_hub).unionByName(from_hub).checkpoint(eager=True)
    all_nodes = nodes.unionByName(spark.createDataFrame([(_HUB,)], "station_id string"))
    ranks = all_nodes.withColumn("mass", F.lit(1.0 / (n + 1))).checkpoint(eager=True)
    done = 0
    while done < max_iter:
        steps = min(check_every, max_iter - done)
        nxt = ranks
        for _ in range(steps):
            nxt = (links.join(nxt, links.src == nxt.station_id)
                   .groupBy(F.col("dst").alias("station_id")).agg(F.sum(F.col("p") * F.col("mass")).alias("mass")))
        nxt = nxt.checkpoint(eager=True)
        done += steps
        delta = (nxt.join(ranks.withColumnRenamed("mass", "old"), "station_id")
                 .agg(F.sum(F.abs(F.col("mass") - F.col("old")))).first()[0])
        ranks = nxt
        if delta < tol:
            break
    else:
        raise RuntimeError(f"the ranks still moved by {delta:.3g} after {max_iter} steps")
    real = ranks.where(F.col("station_id") != _HUB)
    total = real.agg(F.sum("mass")).first()[0]
    return nodes.join(real, "station_id", "left").select(
        "station_id", (F.coalesce(F.col("mass"), F.lit(0.0)) / F.lit(total)).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest id (code point order) of its
    undirected connected component."""
    labels = component_labels(edges.select("src", "dst")).withColumnRenamed("node", "station_id")
    return (nodes.select("station_id").join(labels, "station_id", "left")
            .select("station_id", F.coalesce("component", "station_id").alias("component")))
