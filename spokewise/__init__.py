"""spokewise: a Spark-native toolkit for daily data pipelines.

It lands CSV, JSON and database extracts under declared or inferred schemas,
keeps day-partitioned tables that are safe to reload, builds and checks the
fact, dimension and mart tables of a bike-share warehouse, hands completed
days to downstream jobs through a signals table, generates synthetic people,
and indexes and searches documents with BM25 -- all as DataFrame, Spark SQL
and Structured Streaming jobs.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_by_value() -> None:
    """Pickle this package's functions by value when they run on executors,
    so Python workers need not have the package installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
