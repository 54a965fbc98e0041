"""A trips table keyed by trip id, and a daily fact that follows its changes.

The table is split into buckets by a hash of the key, so a batch rewrites only
the buckets that hold its keys.  Every batch leaves a record of what it changed
in the fact: its new rows counted up and the rows they replace counted down,
per day and station.  The fact of a day is the sum of these records, so a trip
that moves to another day or station leaves its old one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.dates import utc_day
from spokewise.functions.joins import few_rows_side
from spokewise.operators.quality import one_per_key
from spokewise.schemas import FACT_SCHEMA, with_field
from spokewise.session import run_root, shared_dir
from spokewise.sinks.tables import Warehouse

CHANGES_SCHEMA = T.StructType([
    T.StructField("trip_date", T.DateType()), T.StructField("start_station_id", T.StringType()),
    T.StructField("trips", T.LongType()), T.StructField("duration_sec", T.LongType()), T.StructField("timed_trips", T.LongType()),
    T.StructField("batch", T.StringType()),
])


class KeyedTrips:
    """``layer.table`` with one row per ``key``, and its daily fact.

    ``buckets`` is fixed when the table is made.  A batch that touches every
    bucket rewrites the table, so choose it for buckets of about a gigabyte.
    """

    def __init__(self, wh: Warehouse, schema: T.StructType, layer: str = "warehouse", table: str = "trips_keyed",
                 key: str = "trip_id", buckets: int = 16):
        self.wh, self.layer, self.table, self.key, self.buckets = wh, layer, table, key, buckets
        self.changes, self.fact = f"{table}_changes", f"{table}_fact"
        self.columns = schema.names
        shared_dir(wh.spark)
        wh.create_partitioned_table(layer, table, with_field(schema, "bucket", T.IntegerType()), "bucket")
        wh.create_partitioned_table(layer, self.changes, CHANGES_SCHEMA, "batch")
        wh.create_day_table(layer, self.fact, FACT_SCHEMA, "trip_date")

    def rows(self) -> DataFrame:
        return self.wh.read(self.layer, self.table).select(*self.columns)

    def merge(self, arrivals: DataFrame, order: str, batch: str | None = None) -> None:
        """Insert rows with new keys and replace those with known ones, then
        bring the fact's touched days up to date.

        Among ``arrivals`` the last row in ``order`` counts.  Merging a batch
        again changes nothing.  A merge that was stopped is finished by
        repeating it under the same ``batch`` id: what it changes in the fact
        is on record before any bucket is rewritten.
        """
        batch = batch or uuid.uuid4().hex
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = self._by_bucket(one_per_key(arrivals.select(*self.columns, order), self.key, order).drop(order).withColumn("bucket", bucket))
        touched = [r[0] for r in new.select("bucket").distinct().collect()]  # at most one row per bucket
        if not touched:
            return
        old = self.wh.read(self.layer, self.table).where(F.col("bucket").isin(touched))
        known = F.col(self.key).eqNullSafe(F.col("__key"))
        replaced = few_rows_side(old.select(self.key, "start_date", "start_station_id", "duration_sec")
                                 .join(new.select(F.col(self.key).alias("__key")), known, "left_semi"))
        recorded = self.wh.read(self.layer, self.changes).where(F.col("batch") == batch)
        if not recorded.limit(1).count():
            changes = signed_trips(new, 1).unionByName(signed_trips(replaced, -1))
            changes = (changes.groupBy("trip_date", "start_station_id")
                       .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("trips", "duration_sec", "timed_trips")))
                       .withColumn("batch", F.lit(batch)))
            self.wh.write_days(changes, self.layer, self.changes, "batch")
        kept = old.join(replaced.select(F.col(self.key).alias("__key")), known, "left_anti").select(*new.columns)
        self.wh.replace_partitions(kept.unionByName(new), self.layer, self.table, "bucket", touched, touched, together=True)
        self._refresh(batch)

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the table is stored, so that they fit it without
        being moved again."""
        path = run_root(self.wh.spark, "merge")
        self.wh.clustered(rows, "bucket").write.partitionBy("bucket").parquet(path)
        return self.wh.spark.read.schema(rows.schema).parquet(path)

    def _refresh(self, batch: str) -> None:
        """Store the fact of the days that ``batch`` changed."""
        changes = self.wh.read(self.layer, self.changes)
        days = [r[0] for r in changes.where(F.col("batch") == batch).select("trip_date").distinct().collect() if r[0]]
        if not days:
            return
        timed = F.sum("timed_trips")
        fact = (changes.where(F.col("trip_date").isin(days)).groupBy("trip_date", "start_station_id")
                .agg(F.sum("trips").cast("bigint").alias("total_trips"),
                     F.when(timed > 0, F.sum("duration_sec")).cast("bigint").alias("sum_duration_sec"),
                     F.when(timed > 0, F.sum("duration_sec") / timed).alias("avg_duration_sec"))
                .where("total_trips > 0"))
        self.wh.replace_days(fact, self.layer, self.fact, days, "trip_date")

    def daily_fact(self) -> DataFrame:
        """Trips and durations per UTC day and start station, as stored."""
        return self.wh.read(self.layer, self.fact).select(*FACT_SCHEMA.names)


def signed_trips(trips: DataFrame, sign: int) -> DataFrame:
    """What each trip adds to the daily fact, or takes away from it.  Trips
    without a start count on no day but stay on record under a null day."""
    return trips.select(
        utc_day("start_date").alias("trip_date"), "start_station_id", F.lit(sign).alias("trips"),
        (F.coalesce("duration_sec", F.lit(0)) * sign).alias("duration_sec"),
        F.when(F.col("duration_sec").isNotNull(), sign).otherwise(0).alias("timed_trips"))
