"""File sinks: CSV, JSON records and envelopes, copy-format text, snapshots
and one-document-per-file output.

CSV is written in the dialect :mod:`spokewise.sources.files` reads back:
null as an empty unquoted field, the empty string as ``""``, no trimming,
and timestamps as ISO text with microseconds and a UTC offset.  Writers
refuse an existing target folder unless a mode is passed; only
:func:`snapshot` replaces its dated folder, which is its purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.text import copy_escape

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, header: bool = True, max_records_per_file: int | None = None,
              mode: str = "errorifexists", single_file: bool = False) -> str:
    """Write CSV shards (or one file) with or without a header line.

    ``max_records_per_file`` caps the data rows of every shard.  With
    ``single_file`` the rows are written by one task in their current order,
    which is meant for small frames.
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode(mode).options(**WRITE_OPTIONS).option("header", str(header).lower())
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.csv(path)
    return path


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON Lines, keeping null fields and full precision."""
    (df.write.mode(mode).option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
    return path


def write_json_array(df: DataFrame, root: str, max_records: int = 100_000, order=None) -> str:
    """Write rows as JSON array documents ``[{...}, ...]`` of at most
    ``max_records`` objects each (null fields kept), one file per shard.

    Rows are numbered with a distributed ranking (in ``order`` when given)
    and cut into shards of ``max_records``; each shard is one bounded group.
    """
    from spokewise.operators.ordering import with_position

    cols = df.columns
    numbered = with_position(df, list(order or []), "__pos")
    shards = (numbered.withColumn("__shard", (F.col("__pos") / max_records).cast("bigint"))
              .groupBy("__shard").agg(F.array_sort(F.collect_list(F.struct("__pos", F.struct(*cols).alias("r")))).alias("rs")))
    array = F.to_json(F.transform("rs", lambda x: x["r"]), {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT})
    return write_documents(shards.select(array.alias("content")), root)


def copy_text_lines(df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Rows in the database copy text format: one ``line`` per row.

    Values are joined by the delimiter without quoting; text has backslash,
    newline, carriage return, tab and delimiter escaped; null is ``\\N``.
    """
    parts = [copy_escape(F.col(c).cast("string")) for c in df.columns]
    return df.select(F.concat_ws(delimiter, *parts).alias("line"))


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-column text DataFrame as text files."""
    df.write.mode(mode).option("lineSep", "\n").text(path)
    return path


def snapshot(df: DataFrame, root: str, day_key: str) -> str:
    """Write a dataset snapshot to ``root/<day_key>``, replacing that day."""
    path = f"{root.rstrip('/')}/{day_key}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write each row of a one-column text DataFrame as a file of its own,
    ended by a line break, to any storage that Spark can reach."""
    df.write.mode(mode).option("maxRecordsPerFile", 1).option("lineSep", "\n").text(path)
    return path
