"""Reading, storing and grouping rows for the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import run_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and
    read it back: later steps read columns of it instead of running its plan
    again, whichever executors are lost, and Spark knows its size."""
    path = run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_few_tasks(df: DataFrame) -> DataFrame:
    """All rows, in one task for each core: for tasks whose result is of one
    size however much they read."""
    return df.coalesce(max(1, df.sparkSession.sparkContext.defaultParallelism))


def in_tiles(df: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal the rows of each ``group`` into blocks of about ``size`` rows and
    repeat each block once per partner block, so that any two rows of a group
    meet in a tile.

    Expects the group's row count in ``n``; adds ``tile`` (an id), ``block``
    (the row's own block) and ``pair`` (whether the tile holds two blocks).
    A group of up to ``size`` rows is one tile and its rows are not repeated.
    """
    blocks = F.ceil(F.col("n") / F.lit(size))
    return (df.withColumn("block", F.pmod(F.xxhash64(member), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .withColumn("tile", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("pair", F.col("n") > F.lit(size)))


def grouped(df: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each ``key`` together, in order, for :func:`runs`."""
    return df.repartition(key).sortWithinPartitions(key)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with the same (long) ``key``, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for at, to in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[at] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, to - at))
            last = keys[at]
    if held:
        yield pa.Table.from_batches(held)
