"""One row per key and positions in table order, without moving whole rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from spokewise.operators import quality


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("last", [True, False])
def test_one_row_of_each_key_is_kept_in_place(spark, last):
    rng = random.Random(3)
    rows = [(rng.choice([None, "", "a", "A", *map(str, range(30))]), at, f"row {at}") for at in rng.sample(range(900), 80)]
    frame = spark.createDataFrame(rows, "id string, at bigint, text string").repartition(5).checkpoint()
    want = {}
    for row in sorted(rows, key=lambda r: r[1], reverse=not last):
        want[row[0]] = row
    for order in (frame, frame.withColumn("at", F.struct("at", "text"))):
        kept = quality.one_per_key(order, "id", "at", last)
        assert sorted(r.text for r in kept.collect()) == sorted(r[2] for r in want.values())
        assert "hashpartitioning" not in plan_of(kept)
    assert quality.one_per_key(frame.limit(0), "id", "at", last).count() == 0


def test_positions_count_through_the_files_of_a_table(spark, scratch):
    table = os.path.join(scratch, "things")
    spark.range(50).repartition(4).write.parquet(table)
    placed = quality.with_table_position(spark.read.parquet(table))
    by_file = quality.with_arrival(spark.read.parquet(table)).orderBy("_arrival").collect()
    assert [tuple(r) for r in placed.orderBy("_arrival").collect()] == [(r.id, i) for i, r in enumerate(by_file)]
    assert "rangepartitioning" not in plan_of(placed)
