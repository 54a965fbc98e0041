"""Publishing behind a check, and merging into a keyed table."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokewise.plans import daily


def test_a_null_in_a_required_column_blocks_publishing(spark, wh):
    good = spark.createDataFrame([("a", 1), ("", 2)], "id string, n int")
    bad = spark.createDataFrame([("b", 3), (None, 4)], "id string, n int")
    assert [tuple(r) for r in daily.publish_complete(wh, good, ["id"], "raw", "t").collect()] == [("id", 0, True)]
    assert [tuple(r) for r in daily.publish_complete(wh, bad, ["id"], "raw", "t").collect()] == [("id", 1, False)]
    assert sorted(r.n for r in wh.read("raw", "t").collect()) == [1, 2]


def test_batches_merge_into_the_keyed_table(spark, wh):
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 1), ("a", 3, 2), ("c", 4, 3), ("b", 5, 4)], "id string, n int, _arrival int")
    for batch in (F.col("_arrival") < 3, F.col("_arrival") >= 3, F.col("_arrival") >= 3):
        merged = daily.merge_arrivals(wh, rows.where(batch), "id", "raw", "keyed")
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 3), ("b", 5), ("c", 4)]
