"""Round trips through CSV, JSON, envelopes and copy text."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.sinks import files as sinks

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
    T.StructField("zip", T.StringType()), T.StructField("lng", T.DecimalType(9, 6)),
])
# Made-up awkward values: null, empty, blanks, quotes, commas, line breaks,
# accents, a leading-zero zip and a backslash.
AWKWARD = [
    (1, None, "00501", Decimal("-122.419400")),
    (2, "", "02134", Decimal("0.000001")),
    (3, " a ", None, None),
    (4, 'a"b,c', "99999", Decimal("179.999999")),
    (5, "line1\r\nline2", "12345", Decimal("1.5")),
    (6, "Zoë's café", "00000", Decimal("-0.5")),
    (7, "back\\slash\ttab", "10001", Decimal("2")),
]


def test_json_records_keep_nulls(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = sinks.write_json_records(df, os.path.join(scratch, "json"))
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    first = [json.loads(line) for line in text.splitlines() if '"id":1,' in line][0]
    assert first["s"] is None and "s" in first
    back = spark.read.schema(SCHEMA).json(path)
    assert sorted(back.collect()) == sorted(df.collect())


def _unescape(field: str):
    if field == "\\N":
        return None
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "r": "\r", "t": "\t"}.get(m.group(1), m.group(1)), field)


def test_copy_text_lines_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA).select("id", "s", "zip")
    for row, line in zip(df.orderBy("id").collect(), sinks.copy_text_lines(df.orderBy("id")).collect()):
        assert "\n" not in line.line and "\r" not in line.line
        fields = re.split(r"(?<!\\),", line.line)
        assert [_unescape(f) for f in fields] == [str(row.id), row.s, row.zip]


def test_write_documents_one_file_per_row(spark, scratch):
    texts = ['{"records": []}', "not json", "two\nlines", "", "\n"]
    docs = spark.createDataFrame([(t,) for t in texts], "content string").coalesce(1)
    root = sinks.write_documents(docs, os.path.join(scratch, "docs"))
    written = [open(os.path.join(root, f), newline="").read() for f in os.listdir(root) if f.endswith(".txt")]
    assert sorted(written) == sorted(t + "\n" for t in texts)


def test_json_array_documents_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    root = sinks.write_json_array(df, os.path.join(scratch, "arrays"), max_records=3, order=[F.col("id")])
    arrays = sorted((json.loads(open(os.path.join(root, f)).read()) for f in os.listdir(root) if f.endswith(".txt")), key=lambda x: x[0]["id"])
    assert [[r["id"] for r in rows] for rows in arrays] == [[1, 2, 3], [4, 5, 6], [7]]
    assert arrays[0][0]["s"] is None and "s" in arrays[0][0]
    back = spark.read.schema(SCHEMA).option("multiLine", "true").json(root)
    assert sorted(back.collect()) == sorted(df.collect())
