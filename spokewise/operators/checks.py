"""Data checks that gate publishing.

A check is a one-row aggregate reported as ``(check, observed, passed)``.
Reports are tiny, so :func:`enforce` brings them to the driver and raises
when any check failed; the caller publishes only after it returns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.dates import as_date


class CheckFailed(RuntimeError):
    """Raised when a data check did not pass."""


def non_empty(name: str, df: DataFrame) -> DataFrame:
    """Passes when ``df`` has at least one row."""
    observed = F.count(F.lit(1))
    return df.agg(
        F.lit(name).alias("check"),
        observed.cast("bigint").alias("observed"),
        (F.coalesce(observed, F.lit(0)) != 0).alias("passed"),
    )


def partition_counts(spark: SparkSession, table: DataFrame, days: Iterable, day_col: str = "trip_date") -> DataFrame:
    """Rows of ``table`` on each listed day; ``passed`` when above zero.

    The day list is a small parameter; the counts are one grouped scan of the
    listed partitions only.
    """
    wanted = [as_date(d) for d in days]
    day_df = spark.createDataFrame([(d,) for d in wanted], T.StructType([T.StructField("day", T.DateType())]))
    counts = (
        table.where(F.col(day_col).isin(wanted))
        .groupBy(F.col(day_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("observed"))
    )
    return (
        day_df.join(F.broadcast(counts), "day", "left")  # one row per listed day
        .select("day", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"))
        .withColumn("passed", F.col("observed") > 0)
    )


def required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Null count of each required column; ``passed`` when it is zero."""
    cols = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, nulls)").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"), (F.col("nulls") == 0).alias("passed")
    )


def enforce(report: DataFrame, what: str = "check") -> list:
    """Raise :class:`CheckFailed` when any row of a small report did not pass."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"{what} failed: {[r.asDict() for r in failed]}")
    return rows


def assert_rows(df: DataFrame, ok, message: str) -> DataFrame:
    """Make any row where ``ok`` is not true fail the job that reads it.

    Used inside writes: the write job aborts and its commit protocol leaves
    the target as it was, so validation costs no extra pass over the data.
    """
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message))))
