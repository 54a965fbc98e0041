"""Small tables made from named column lists given as parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def inline_table(spark: SparkSession, columns: dict[str, list], schema: T.StructType | None = None,
                 position: str | None = "position") -> DataFrame:
    """A table with one row per list position.

    Lists of different lengths are an error.  With ``position`` a 0-based
    position column comes first.  Meant for parameter-sized lists; tables
    derived from data are built with DataFrame operations instead.
    """
    names = list(columns)
    lengths = {len(v) for v in columns.values()}
    if len(lengths) > 1:
        raise ValueError(f"column lists differ in length: { {k: len(v) for k, v in columns.items()} }")
    n = lengths.pop() if lengths else 0
    rows = [tuple(columns[c][i] for c in names) for i in range(n)]
    if schema is None:
        raise ValueError("a schema is required")
    fields = list(schema.fields)
    if position:
        rows = [(i, *r) for i, r in enumerate(rows)]
        fields = [T.StructField(position, T.IntegerType(), False)] + fields
    return spark.createDataFrame(rows, T.StructType(fields))
