"""Shared defaults of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from spokewise.session import run_root, run_tag
from spokewise.sinks.tables import Warehouse

DAY = dt.date(2024, 3, 15)
EMPTY_DAY = dt.date(2024, 4, 15)
SPAN = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder with its own database names."""
    return Warehouse(spark, run_root(spark, label), run_tag(label))
