"""Data-quality operators: null profiles, exact de-duplication and keyed
merges that keep the latest arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.joins import few_rows_side


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: its null count and the table's row count (one scan)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, nulls)", "__rows AS rows").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint").alias("rows")
    )


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all values (nulls equal nulls)."""
    return df.dropDuplicates()


def with_arrival(df: DataFrame, name: str = "_arrival") -> DataFrame:
    """Add the row's position in table order, taken from the file scan.

    The position is (file path, row index in the file), which Parquet
    exposes as hidden metadata, so it is exact however the scan is split and
    the same for a copy of the files.  Must be applied directly to a file scan.
    """
    return df.withColumn(name, F.struct(
        F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")))


def with_table_position(df: DataFrame, name: str = "_arrival") -> DataFrame:
    """Add the row's position in table order as a number, counted from 0.

    It is the row's index in its file plus the rows of the files before, so
    no row is moved or sorted.  Must be applied directly to a file scan.
    """
    placed = with_arrival(df, "__place")
    sizes = placed.groupBy(F.col("__place.f").alias("__file")).agg((F.max("__place.r") + 1).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__file", F.coalesce(before, F.lit(0)).alias("__before"))
    return (placed.join(F.broadcast(offsets), F.col("__place.f") == F.col("__file"))  # one row per file
            .withColumn(name, F.col("__before") + F.col("__place.r")).drop("__place", "__file", "__before"))


def one_per_key(df: DataFrame, key: str, order: str, last: bool = True) -> DataFrame:
    """The last (or first) row of each ``key`` in ``order``, which no two rows
    share.  Null is a key too.

    Only keys and orders are shuffled, combined inside each task first.  Whole
    rows are moved only if very many keys come more than once.
    """
    kept = F.max(order) if last else F.min(order)
    repeated = few_rows_side(df.groupBy(F.col(key).alias("__key")).agg(kept.alias("__kept"), F.count(F.lit(1)).alias("__n"))
                             .where("__n > 1").drop("__n"))
    return df.join(repeated, df[key].eqNullSafe(repeated["__key"]) & (df[order] != repeated["__kept"]), "left_anti")


def merge_latest(target: DataFrame, arrivals: DataFrame, key: str, order: str = "_arrival") -> DataFrame:
    """Merge ``arrivals`` into ``target`` keyed by ``key``; the later row wins.

    Target rows rank before every arrival.  The latest order per key is a
    partial aggregate (combined inside each task, so a key with very many
    rows costs one row per task); the winning rows are then picked with a
    semi-join on (key, order), which spreads a busy key's rows over tasks.
    """
    cols = [c for c in arrivals.columns if c != order]
    order_type = arrivals.schema[order].dataType
    t = target.select(*cols, F.struct(F.lit(0).alias("src"),
                                      (F.col(order) if order in target.columns else F.lit(None).cast(order_type)).alias(order)).alias("__rank"))
    a = arrivals.select(*cols, F.struct(F.lit(1).alias("src"), F.col(order)).alias("__rank"))
    both = t.unionByName(a)
    latest = both.groupBy(F.col(key).alias("__key")).agg(F.max("__rank").alias("__latest"))
    cond = both[key].eqNullSafe(latest["__key"]) & both["__rank"].eqNullSafe(latest["__latest"])
    return both.join(latest, cond, "left_semi").select(*cols)
