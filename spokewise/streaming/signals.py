"""Incremental mart builds driven by the ready-signals table.

The signals table is read as a stream: each new signal row is seen once,
and its micro-batch rebuilds the mart partitions of the signalled days from
the current fact.  A restart resumes after the last processed signal; a
replayed batch rebuilds the same days from the same fact, which changes
nothing; a new signal for a day already built rebuilds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans import daily
from spokewise.sinks.tables import Warehouse
from spokewise.streaming.common import run_available


def mart_from_signals(wh: Warehouse, checkpoint: str, upstream: str = daily.LOAD_PIPELINE,
                      pipeline: str = daily.MART_PIPELINE, max_files_per_batch: int = 100) -> DataFrame:
    """Consume new upstream signals and rebuild their mart days."""
    daily.ensure_tables(wh)
    stream = (wh.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
              .table(wh.name("control", "signals")))

    def build(batch: DataFrame, batch_id: int) -> None:
        days = [r["day"] for r in batch.where(F.col("pipeline") == upstream).select("day").distinct().collect()]
        daily.build_mart_days(wh, days, pipeline)

    run_available(stream, checkpoint, build, "append")
    return wh.read("warehouse", "mart_trips_daily")
