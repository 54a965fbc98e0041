"""Warehouse tables: replace, append, day partitions, retention and views.

A :class:`Warehouse` keeps one catalog database per layer (``raw``,
``staging``, ``warehouse``, ...), each stored under the warehouse's root
folder.  Tables are managed Parquet tables, so Spark's own DDL creates,
renames and drops their files.

* Whole-table replacement writes a staging table first and swaps it in by
  rename, so a failed write leaves the old rows in place.
* Day replacement uses dynamic partition overwrite on a table created with
  ``partitionOverwriteMode=dynamic``: only the days present in the batch are
  replaced.  Rows are validated inside the write itself (a bad row aborts
  the job before commit), and listed days that receive no rows are dropped,
  so an empty reload clears its day instead of keeping stale rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.dates import as_date
from spokewise.operators.checks import assert_rows

# Rows are written where they lie, without a shuffle, if that gives files of this many rows on average or at most two
# files for each partition.
ROWS_PER_FILE = 5_000
# Files that a task keeps open at a time.  Beyond them Spark sorts the rows that are left.
OPEN_FILES = 64


@contextmanager
def open_files(spark: SparkSession, n: int = OPEN_FILES) -> Iterator[None]:
    """Within it, tasks that write to up to ``n`` partitions do not sort their rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(n))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class Warehouse:
    """Catalog databases for the layers of one warehouse under ``root``.

    ``prefix`` keeps the database names of independent warehouses apart when
    several share one session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "wh"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_layer(self, layer: str) -> str:
        """Create the layer's database when missing; return its name."""
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
        return db

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current rows.  Its file listing is refreshed first,
        since writers in other sessions (such as streaming micro-batches)
        do not update this session's cached listing."""
        name = self.name(layer, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    # whole tables --------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, table: str) -> str:
        """Replace all rows of a table, creating it when absent.

        The new rows are written to a staging table; only after that write
        succeeds is the old table renamed away and the staging table renamed
        into place.  Views on the table follow the swap.
        """
        self.ensure_layer(layer)
        target = self.name(layer, table)
        tag = uuid.uuid4().hex[:10]
        staging = self.name(layer, f"{table}__staging_{tag}")
        df.write.format("parquet").saveAsTable(staging)
        if self.spark.catalog.tableExists(target):
            retired = self.name(layer, f"{table}__retired_{tag}")
            self.spark.sql(f"ALTER TABLE {_q(target)} RENAME TO {_q(retired)}")
            self.spark.sql(f"ALTER TABLE {_q(staging)} RENAME TO {_q(target)}")
            self.spark.sql(f"DROP TABLE {_q(retired)}")
        else:
            self.spark.sql(f"ALTER TABLE {_q(staging)} RENAME TO {_q(target)}")
        return target

    def append(self, df: DataFrame, layer: str, table: str) -> str:
        """Add rows to a table (created when absent), keeping duplicates."""
        self.ensure_layer(layer)
        target = self.name(layer, table)
        if self.spark.catalog.tableExists(target):
            cols = self.spark.table(target).columns
            df.select(*cols).write.insertInto(target)
        else:
            df.write.format("parquet").saveAsTable(target)
        return target

    # partitioned tables --------------------------------------------------
    def create_partitioned_table(self, layer: str, table: str, schema: T.StructType, part_col: str) -> str:
        """Create a table partitioned by ``part_col`` if absent.

        Dynamic partition overwrite is set on the table itself, so every
        overwriting insert replaces only the partitions it writes.
        """
        self.ensure_layer(layer)
        target = self.name(layer, table)
        if not self.spark.catalog.tableExists(target):
            part_type = next((f.dataType for f in schema.fields if f.name == part_col), T.DateType())
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != part_col)
            self.spark.sql(
                f"CREATE TABLE {_q(target)} ({cols}, `{part_col}` {part_type.simpleString()}) USING parquet "
                f"PARTITIONED BY (`{part_col}`) OPTIONS ('partitionOverwriteMode' = 'dynamic')"
            )
        return target

    def create_day_table(self, layer: str, table: str, schema: T.StructType, day_col: str) -> str:
        """Create a table partitioned by the date column ``day_col`` if absent."""
        return self.create_partitioned_table(layer, table, schema, day_col)

    def replace_partitions(self, df: DataFrame, layer: str, table: str, part_col: str, values: Iterable,
                           present: Iterable | None = None, together: bool = False) -> list:
        """Replace the listed partitions of a partitioned table with ``df``.

        Every row must belong to one of ``values``; any other row (or a null
        key) fails the write and leaves the table unchanged.  Listed
        partitions that receive no rows are dropped.  ``present``, when the
        caller already knows which listed partitions ``df`` fills, saves the
        scan that finds them.  ``together`` says that the rows of a partition
        already lie in few of ``df``'s tasks, which saves a shuffle; the scan
        finds that out too.  Returns the partition values written.
        """
        wanted = sorted(set(values))
        target = self.name(layer, table)
        cols = self.spark.table(target).columns
        belongs = F.coalesce(F.col(part_col).isin(wanted), F.lit(False))
        outside = f"row outside {part_col} {[str(v) for v in wanted]} for {target}"
        checked = assert_rows(df, belongs, outside)
        # Which listed partitions get rows, and from how many tasks: a scan of the key column only (the listed values, and
        # one null for any other row).
        if present is None:
            held = (df.groupBy(F.when(belongs, F.col(part_col)).alias("value"), F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("value").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows")).collect())
            present = {r["value"] for r in held}
            if None in present:
                raise ValueError(outside)
            files = sum(r["files"] for r in held)
            together = together or files <= 2 * len(held) or sum(r["rows"] for r in held) >= ROWS_PER_FILE * files
        else:
            present = set(present) & set(wanted)
        if present:
            rows = checked.select(*cols)
            with open_files(self.spark):
                (rows if together else self.clustered(rows, part_col)).write.insertInto(target, overwrite=True)
        self.drop_partitions(layer, table, part_col, [v for v in wanted if v not in present])
        return sorted(present)

    def replace_days(self, df: DataFrame, layer: str, table: str, days: Iterable, day_col: str,
                     present: Iterable | None = None) -> list[dt.date]:
        """Replace the listed days of a day-partitioned table with ``df``;
        a row of another day (or a null day) fails the write, and listed
        days without rows are dropped."""
        known = None if present is None else {as_date(d) for d in present}
        return self.replace_partitions(df, layer, table, day_col, {as_date(d) for d in days}, known)

    @staticmethod
    def clustered(df: DataFrame, day_col: str) -> DataFrame:
        """Cluster rows by partition key before a partitioned write so each
        key is written by few tasks (few files); adaptive execution splits a
        key that is too large for one task."""
        return df.hint("rebalance", day_col)

    def write_days(self, df: DataFrame, layer: str, table: str, day_col: str) -> None:
        """Replace every partition present in ``df`` (null keys are
        rejected); partitions absent from ``df`` are left alone."""
        target = self.name(layer, table)
        cols = self.spark.table(target).columns
        checked = assert_rows(df, F.col(day_col).isNotNull(), f"null {day_col} for {target}")
        self.clustered(checked.select(*cols), day_col).write.insertInto(target, overwrite=True)

    def drop_partitions(self, layer: str, table: str, part_col: str, values: Iterable) -> None:
        """Drop the listed partitions (those absent are ignored)."""
        def literal(v):
            if isinstance(v, dt.date):
                return f"DATE'{v.isoformat()}'"
            if isinstance(v, (int, float)):
                return str(v)
            return "'" + str(v).replace("'", "''") + "'"

        parts = ", ".join(f"PARTITION (`{part_col}` = {literal(v)})" for v in values)
        if parts:
            self.spark.sql(f"ALTER TABLE {_q(self.name(layer, table))} DROP IF EXISTS {parts}")

    def drop_days(self, layer: str, table: str, days: Iterable, day_col: str) -> None:
        """Drop the listed day partitions (those absent are ignored)."""
        self.drop_partitions(layer, table, day_col, [as_date(d) for d in days])

    def days(self, layer: str, table: str) -> list[dt.date]:
        """The days a partitioned table holds (from the catalog, no scan)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {_q(self.name(layer, table))}").collect()
        return sorted(as_date(r[0].split("=", 1)[1]) for r in rows)

    def expire(self, layer: str, table: str, as_of, max_age_days: float, day_col: str) -> list[dt.date]:
        """Drop day partitions older than ``as_of - max_age_days``.

        The cut-off is taken from an explicit ``as_of`` so that a rerun drops
        the same days.  Returns the dropped days.
        """
        cutoff = as_date(as_of) - dt.timedelta(days=max_age_days) if max_age_days < 3_650_000 else dt.date.min
        old = [d for d in self.days(layer, table) if d < cutoff]
        self.drop_days(layer, table, old, day_col)
        return old

    # queries and views ---------------------------------------------------
    def query_to_table(self, df: DataFrame, layer: str, table: str) -> str:
        """Store a query result as a table, replacing any earlier one."""
        return self.overwrite(df, layer, table)

    def create_view(self, layer: str, view: str, sql: str) -> str:
        """Define or replace a view; it is evaluated on every read."""
        self.ensure_layer(layer)
        target = self.name(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {_q(target)} AS {sql}")
        return target
