"""Streaming ingest of landing files, search actions and API responses.

Each job consumes its source with ``foreachBatch``; a micro-batch that is
run again after a failure rewrites the same output (landing batches are
keyed by batch id, documents and responses by their ids), so every input is
reflected exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schemas
from spokewise.functions import records as rec
from spokewise.operators import indexing, landing
from spokewise.plans.landing import QUARANTINE_SCHEMA
from spokewise.sinks.search_index import SearchIndex
from spokewise.sinks.tables import Warehouse
from spokewise.streaming.common import run_available

_BATCH = [T.StructField("load_day", T.DateType()), T.StructField("batch_id", T.IntegerType())]


def ingest_landing_files(wh: Warehouse, spark, landing_root: str, checkpoint: str, files_per_batch: int = 64):
    """Stream CSV shards under ``landing_root`` as they arrive (oldest
    first): good lines are appended to ``raw.landed_trips_stream`` and bad
    lines to ``raw.trips_quarantine_stream``, both keyed by batch id."""
    stream = (spark.readStream.format("text").option("wholetext", "true").option("maxFilesPerTrigger", files_per_batch)
              .load(landing_root.rstrip("/") + "/*/*.csv")
              .select(F.col("_metadata.file_path").alias("file"), "value"))
    parent = landing_root.rstrip("/").rsplit("/", 2)[0]

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_records(landing.records_of_files(batch, parent))
        parsed = parsed.withColumn("load_day", landing.load_day_of(F.col("path"))).withColumn("batch_id", F.lit(batch_id))
        parsed = parsed.checkpoint(eager=True)
        good = parsed.where("good").select(*schemas.TRIPS_COLUMNS, "load_day", "batch_id")
        bad = parsed.where(~F.col("good")).select("path", "line_no", "line", "reason", "load_day", "batch_id")
        _replace_batch(wh, good, "landed_trips_stream", batch_id)
        _replace_batch(wh, bad, "trips_quarantine_stream", batch_id)

    run_available(stream, checkpoint, ingest, "append")
    for table, schema in (("landed_trips_stream", schemas.TRIPS_SCHEMA), ("trips_quarantine_stream", QUARANTINE_SCHEMA)):
        wh.create_partitioned_table("raw", table, T.StructType([*(f for f in schema if f.name != "load_day"), *_BATCH]), "batch_id")
    good = wh.read("raw", "landed_trips_stream")
    bad = wh.read("raw", "trips_quarantine_stream")
    per_day = (good.groupBy("load_day").agg(F.count(F.lit(1)).alias("good_rows"))
               .join(bad.groupBy("load_day").agg(F.count(F.lit(1)).alias("bad_lines")), "load_day", "full"))
    return per_day.select("load_day", F.coalesce("good_rows", F.lit(0)).cast("bigint").alias("good_rows"),
                          F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"))


def _replace_batch(wh: Warehouse, rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of a table,
    replacing that partition if the batch is run again."""
    wh.create_partitioned_table("raw", table, rows.schema, "batch_id")
    wh.replace_partitions(rows, "raw", table, "batch_id", [batch_id])


def index_actions(index: SearchIndex, wh: Warehouse, actions_stream: DataFrame, checkpoint: str) -> DataFrame:
    """Index bulk actions as they arrive; rejected actions are recorded in
    ``raw.rejected_actions``.  Re-sent actions leave one document."""

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        docs, rejected = indexing.bulk_documents(batch)
        index.add(docs, keep_existing_ids=True, batch=f"stream-{batch_id}")
        _replace_batch(wh, rejected.withColumn("batch_id", F.lit(batch_id)), "rejected_actions", batch_id)

    run_available(actions_stream, checkpoint, index_batch, "append")
    return index.all_documents()


def parse_responses(wh: Warehouse, responses_stream: DataFrame, checkpoint: str,
                    layer: str = "raw", table: str = "crew_payloads") -> DataFrame:
    """Parse API responses as they arrive (fallback for unusable ones); one
    row per response id however often a response is re-sent."""

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = rec.ingest_payloads(batch)
        if wh.exists(layer, table):
            parsed = parsed.join(wh.read(layer, table).select("response_id"), "response_id", "left_anti")
        wh.append(parsed, layer, table)

    run_available(responses_stream, checkpoint, parse_batch, "append")
    return wh.read(layer, table)
