"""Synthetic people, reproducible from a seed and independent of how the
work is split.

Stand-in values are drawn from pools of real values of a people table,
each pool holding the distinct values of one column that meet its law
(non-empty trimmed text, age 18 to 80, five-digit zip, coordinates in
range).  Pools are numbered with a distributed ranking, and person ``id``
takes element ``xxhash64(seed, column, id) mod |pool|`` of each pool, so a
row depends only on the seed, its id and the pools.  Generation is a single
join of (id, column, index) picks against the pools and one pivot back to
rows; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.text import strip_unicode
from spokewise.operators.ordering import with_position

TEXT_COLUMNS = ("name", "street", "city", "state")
PERSON_COLUMNS = ("name", "age", "street", "city", "state", "zip", "lng", "lat")


def value_pools(people: DataFrame) -> DataFrame:
    """``(column, idx, value)``: the distinct lawful values of each column,
    numbered 0..n-1 per column in value order."""
    parts = []
    for c in TEXT_COLUMNS:
        v = strip_unicode(F.col(c))
        parts.append(people.select(F.lit(c).alias("column"), v.alias("value")).where(F.length("value") > 0))
    age = people.select(F.lit("age").alias("column"), F.col("age").cast("string").alias("value")).where(
        F.col("age").between(18, 80))
    zips = people.select(F.lit("zip").alias("column"), strip_unicode(F.col("zip")).alias("value")).where(
        F.col("value").rlike("^[0-9]{5}$"))
    lng = people.select(F.lit("lng").alias("column"), F.col("lng").cast("decimal(9,6)").cast("string").alias("value")).where(
        F.col("lng").between(-180, 180))
    lat = people.select(F.lit("lat").alias("column"), F.col("lat").cast("decimal(9,6)").cast("string").alias("value")).where(
        F.col("lat").between(-90, 90))
    for p in (age, zips, lng, lat):
        parts.append(p)
    distinct = parts[0]
    for p in parts[1:]:
        distinct = distinct.unionByName(p)
    distinct = distinct.where(F.col("value").isNotNull()).distinct()
    numbered = with_position(distinct, [F.col("column"), F.col("value")], "__pos")
    first = numbered.groupBy("column").agg(F.min("__pos").alias("__first"))
    # One row per person column (eight).
    return numbered.join(F.broadcast(first), "column").select(
        "column", (F.col("__pos") - F.col("__first")).alias("idx"), "value")


def generate_people(spark: SparkSession, pools: DataFrame, n: int, seed: int, start: int = 2) -> DataFrame:
    """``n`` people with ids ``start`` .. ``start + n - 1``."""
    sizes = {r["column"]: r["size"] for r in pools.groupBy("column").agg(F.count(F.lit(1)).alias("size")).collect()}
    missing = [c for c in PERSON_COLUMNS if not sizes.get(c)]
    if missing:
        raise ValueError(f"no lawful stand-in values for {missing}")
    size_map = F.create_map(*[x for c in PERSON_COLUMNS for x in (F.lit(c), F.lit(sizes[c]))])
    picks = spark.range(start, start + n).select(
        "id", F.explode(F.array(*[F.lit(c) for c in PERSON_COLUMNS])).alias("column"))
    picks = picks.withColumn("idx", F.pmod(F.xxhash64(F.lit(seed), F.col("column"), F.col("id")), size_map[F.col("column")]))
    chosen = picks.join(pools, ["column", "idx"])
    wide = chosen.groupBy("id").pivot("column", list(PERSON_COLUMNS)).agg(F.first("value"))
    return wide.select(
        F.col("id").cast("bigint"), "name", F.col("age").cast("bigint"), "street", "city", "state", "zip",
        F.col("lng").cast("decimal(9,6)"), F.col("lat").cast("decimal(9,6)"),
    )
