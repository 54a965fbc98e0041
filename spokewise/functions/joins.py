"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import shared_dir

# Sides estimated below this many bytes are broadcast; larger ones shuffle.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Sides of a few short columns with up to this many rows are broadcast.
BROADCAST_LIMIT_ROWS = 2_500_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df`` (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is under the limit.

    Beyond the limit the plan is left alone, so Spark shuffles both sides
    (sort-merge join) and adaptive execution may still switch to a broadcast
    once the real sizes are known.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df


def few_rows_side(df: DataFrame, limit_rows: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Compute ``df``, rows of a few short columns, and mark it for broadcast
    when it has few rows.

    For sides whose size shows only once they are computed: the other side is
    then shuffled only if it must be.
    """
    shared_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    return F.broadcast(rows) if rows.count() <= limit_rows else rows
