"""Declared warehouse schemas and the field-list format they are written in.

A declared schema is a list of ``{"name", "type", "mode"}`` fields, given
inline or read from a JSON file.  Warehouse types map to Spark types as
INTEGER -> bigint, FLOAT -> double, TIMESTAMP -> timestamp, DATE -> date,
STRING and GEOGRAPHY (WKT text) -> string.  Mode REQUIRED marks a column
that must never be null; Spark's readers do not enforce that, so loads check
it themselves (see :mod:`spokewise.operators.checks`).
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import types as T

# Warehouse type name -> Spark type.
TYPE_MAP = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "GEOGRAPHY": T.StringType(),
}

# The declared trips extract, in the order the headerless CSV shards carry it.
TRIPS_FIELDS = [
    {"name": "trip_id", "type": "STRING", "mode": "REQUIRED"},
    {"name": "duration_sec", "type": "INTEGER", "mode": "NULLABLE"},
    {"name": "start_date", "type": "TIMESTAMP", "mode": "NULLABLE"},
    {"name": "start_station_name", "type": "STRING", "mode": "NULLABLE"},
    {"name": "start_station_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "end_date", "type": "TIMESTAMP", "mode": "NULLABLE"},
    {"name": "end_station_name", "type": "STRING", "mode": "NULLABLE"},
    {"name": "end_station_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "bike_number", "type": "INTEGER", "mode": "NULLABLE"},
    {"name": "zip_code", "type": "STRING", "mode": "NULLABLE"},
    {"name": "subscriber_type", "type": "STRING", "mode": "NULLABLE"},
    {"name": "c_subscription_type", "type": "STRING", "mode": "NULLABLE"},
    {"name": "start_station_latitude", "type": "STRING", "mode": "NULLABLE"},
    {"name": "start_station_longitude", "type": "FLOAT", "mode": "NULLABLE"},
    {"name": "end_station_latitude", "type": "FLOAT", "mode": "NULLABLE"},
    {"name": "end_station_longitude", "type": "FLOAT", "mode": "NULLABLE"},
    {"name": "member_birth_year", "type": "INTEGER", "mode": "NULLABLE"},
    {"name": "member_gender", "type": "STRING", "mode": "NULLABLE"},
    {"name": "bike_share_for_all_trip", "type": "STRING", "mode": "NULLABLE"},
    {"name": "start_station_geom", "type": "GEOGRAPHY", "mode": "NULLABLE"},
    {"name": "end_station_geom", "type": "GEOGRAPHY", "mode": "NULLABLE"},
]

# The declared station extract.
STATIONS_FIELDS = [
    {"name": "station_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "name", "type": "STRING", "mode": "NULLABLE"},
    {"name": "region_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "capacity", "type": "INTEGER", "mode": "NULLABLE"},
]

# The declared region list.
REGIONS_FIELDS = [
    {"name": "region_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "name", "type": "STRING", "mode": "NULLABLE"},
]


def to_struct(fields: Iterable[dict], enforce_required: bool = False) -> T.StructType:
    """Turn a declared field list into a Spark schema.

    File readers ignore ``nullable=False``, so by default every field is
    nullable and REQUIRED columns are checked after reading.
    """
    out = []
    for f in fields:
        required = f.get("mode", "NULLABLE").upper() == "REQUIRED"
        out.append(T.StructField(f["name"], TYPE_MAP[f["type"].upper()], not (enforce_required and required)))
    return T.StructType(out)


def required_columns(fields: Iterable[dict]) -> list[str]:
    """Names of the REQUIRED columns of a declared field list."""
    return [f["name"] for f in fields if f.get("mode", "NULLABLE").upper() == "REQUIRED"]


def read_field_list(text: str) -> list[dict]:
    """Parse a schema file's JSON text (a list of fields) into a field list."""
    fields = json.loads(text)
    if isinstance(fields, dict) and "fields" in fields:
        fields = fields["fields"]
    return [{"name": f["name"], "type": f["type"], "mode": f.get("mode", "NULLABLE")} for f in fields]


TRIPS_SCHEMA = to_struct(TRIPS_FIELDS)
STATIONS_SCHEMA = to_struct(STATIONS_FIELDS)
REGIONS_SCHEMA = to_struct(REGIONS_FIELDS)
TRIPS_COLUMNS = [f["name"] for f in TRIPS_FIELDS]

FACT_SCHEMA = T.StructType([
    T.StructField("trip_date", T.DateType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("total_trips", T.LongType()),
    T.StructField("sum_duration_sec", T.LongType()),
    T.StructField("avg_duration_sec", T.DoubleType()),
])

DIM_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("capacity", T.LongType()),
])

MART_SCHEMA = T.StructType([
    T.StructField("trip_date", T.DateType()),
    T.StructField("sum_total_trips", T.LongType()),
])

SIGNAL_SCHEMA = T.StructType([
    T.StructField("pipeline", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()),
])


def with_field(schema: T.StructType, name: str, data_type) -> T.StructType:
    """A copy of ``schema`` with one more field (``StructType.add`` would
    change the shared schema in place)."""
    dtype = T._parse_datatype_string(data_type) if isinstance(data_type, str) else data_type
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])
