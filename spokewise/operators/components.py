"""Connected components of a graph of any size.

Each step hooks every node to the smallest node next to it, follows the
resulting trees to their roots by pointer jumping (which halves the way to
the root each time, so long paths need few steps), and shrinks every tree to
its root.  Steps repeat until no edge is left; there is no step limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import shared_dir


def _roots(hooks: DataFrame) -> DataFrame:
    """Replace each node's ``to`` by the root of its tree."""
    while True:
        up = hooks.select(F.col("node").alias("__node"), F.col("to").alias("__up"))
        hooks = (hooks.join(up, F.col("to") == F.col("__node"), "left")
                 .select("node", F.coalesce("__up", "to").alias("to"), (F.col("__up") != F.col("to")).alias("moved"))
                 .checkpoint(eager=True))
        moved = hooks.where("moved").limit(1).count()
        hooks = hooks.drop("moved")
        if not moved:
            return hooks


def component_labels(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node of the component)
    for every node of the undirected ``edges`` (``src``, ``dst``).

    Edges with a null end are ignored; repeated edges and loops are allowed.
    A node whose only edges are loops is its own component.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    rest = edges.distinct().checkpoint(eager=True)
    found = rest.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("to", F.col("node"))
    rest = rest.where("src <> dst")
    while rest.limit(1).count():
        both = rest.unionByName(rest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hooks = (both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("to"))
                 .select("node", F.least("node", "to").alias("to")))
        roots = _roots(hooks)
        new = roots.select(F.col("node").alias("__node"), F.col("to").alias("__to"))
        found = (found.join(new, F.col("to") == F.col("__node"), "left")
                 .select("node", F.coalesce("__to", "to").alias("to")).checkpoint(eager=True))
        rest = (rest.join(new, F.col("src") == F.col("__node")).select(F.col("__to").alias("src"), "dst")
                .join(new, F.col("dst") == F.col("__node")).select("src", F.col("__to").alias("dst"))
                .where("src <> dst").distinct().checkpoint(eager=True))
    return found.select("node", F.col("to").alias("component"))
