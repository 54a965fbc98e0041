"""Running streaming queries to completion of the available input.

Jobs here use ``trigger(availableNow=True)``: the query processes every
input present when it starts, in as many micro-batches as its source
limits allow, then stops.  Progress lives in the checkpoint folder, so the
next run resumes exactly where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(stream: DataFrame, checkpoint: str, batch_fn=None, output_mode: str = "update",
                  name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Run ``stream`` through ``batch_fn(batch_df, batch_id)`` until the
    input available now is processed; return the finished query.

    ``state_partitions`` sets the number of partitions of the query's state
    (used only when the checkpoint is new; afterwards the checkpoint keeps
    it).  It defaults to the cluster's default parallelism, so state is
    spread over the executors without paying for hundreds of tiny state
    stores per micro-batch.
    """
    spark = stream.sparkSession
    parts = state_partitions or spark.sparkContext.defaultParallelism
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        query = writer.foreachBatch(batch_fn).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
