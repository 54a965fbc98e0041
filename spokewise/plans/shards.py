"""Publishing landed trip shards one by one, each only if it is complete.

Rows are added to a table under the run that published them.  A list of
published shards says which run's rows of each shard readers see, so a shard
is replaced, or left as it was, in one step and whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schemas
from spokewise.functions.joins import small_side
from spokewise.operators import landing
from spokewise.session import shared_dir
from spokewise.sinks.tables import Warehouse

ROWS, PUBLISHED = "trip_shards", "trip_shards_published"
PUBLISHED_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("run", T.LongType())])


def parse_with_missing(lines: DataFrame, fields=schemas.TRIPS_FIELDS) -> DataFrame:
    """Parse CSV ``lines`` (``path``, ``line_no``, ``line``); a line that lacks
    only required text is good and has null there."""
    required = schemas.required_columns(fields)
    parsed = landing.parse_records(lines, [{**f, "mode": "NULLABLE"} for f in fields])
    return parsed.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in required if parsed.schema[c].dataType == T.StringType()})


def _tables(wh: Warehouse) -> None:
    wh.create_partitioned_table("raw", ROWS, T.StructType([*schemas.TRIPS_SCHEMA, *PUBLISHED_SCHEMA]), "run")
    wh.create_partitioned_table("raw", PUBLISHED, PUBLISHED_SCHEMA, "run")


def published_trips(wh: Warehouse) -> DataFrame:
    """The rows readers see: each published shard's latest, with its ``path``."""
    _tables(wh)
    seen = wh.read("raw", PUBLISHED).groupBy("path").agg(F.max("run").alias("run"))
    return wh.read("raw", ROWS).join(small_side(seen), ["path", "run"], "left_semi").drop("run")


def publish_shards(wh: Warehouse, lines: DataFrame, fields=schemas.TRIPS_FIELDS) -> DataFrame:
    """Publish every shard (``path``) of ``lines`` that has no null in a
    required column; a blocked shard keeps the rows it published before.

    Malformed lines, headers among them, are set aside in
    ``raw.trip_shards_malformed`` and block nothing.  A run that stops before
    its list is written has published nothing.

    Returns one row per shard: its good ``rows``, ``malformed`` lines, nulls
    of each required column, whether it was ``published``, and the
    ``published_rows`` readers now see of it.
    """
    _tables(wh)
    shared_dir(wh.spark)
    required = schemas.required_columns(fields)
    parsed = parse_with_missing(lines, fields).checkpoint(eager=True)
    nulls = {c: F.count_if(F.col("good") & F.col(c).isNull()) for c in required}
    shards = parsed.groupBy("path").agg(F.count_if("good").alias("rows"), F.count_if(~F.col("good")).alias("malformed"),
                                        *(n.alias(f"null_{c}s") for c, n in nulls.items()))
    complete = F.lit(True)
    for c in required:
        complete = complete & (F.col(f"null_{c}s") == 0)
    shards = shards.withColumn("published", complete).checkpoint(eager=True)

    last = wh.read("raw", ROWS).agg(F.max("run")).first()[0] or 0
    run = F.lit(last + 1).cast("bigint").alias("run")
    passed = shards.where("published").select("path")
    rows = parsed.where("good").join(small_side(passed), "path", "left_semi")
    wh.write_days(rows.select(*schemas.TRIPS_COLUMNS, "path", run), "raw", ROWS, "run")
    wh.append(parsed.where(~F.col("good")).select("path", "line_no", "line", "reason"), "raw", "trip_shards_malformed")
    wh.write_days(passed.select("path", run), "raw", PUBLISHED, "run")

    visible = published_trips(wh).groupBy("path").agg(F.count(F.lit(1)).alias("published_rows"))
    return (shards.join(visible, "path", "left")
            .select("path", "rows", "malformed", *(f"null_{c}s" for c in required), "published",
                    F.coalesce("published_rows", F.lit(0).cast("bigint")).alias("published_rows")))
