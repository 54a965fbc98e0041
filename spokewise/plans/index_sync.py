"""Keeping a search index in line with the table it was made from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators import indexing
from spokewise.session import shared_dir
from spokewise.sinks.search_index import SearchIndex


def sync_index(index: SearchIndex, name: str, rows: DataFrame, key: str, fields: Iterable[str]) -> DataFrame:
    """Make index ``name`` hold exactly one document per distinct row of
    ``rows`` in ``key`` and ``fields``; null equals null and text compares
    exactly.

    Documents equal to a row stay, surplus copies and all others are deleted
    with their postings, and missing ones are added.  What is there already is
    not written again, so a second run changes nothing.  Missing documents are
    added before outdated ones go: a run that stops in between leaves none
    out, and the next one finishes it.

    Returns one row per value of ``key``: how many documents were ``kept``,
    ``added`` and ``removed``.
    """
    shared_dir(index.spark)
    columns = [key, *fields]
    wanted = rows.select(*columns, F.lit(None).cast("bigint").alias("_id"), F.lit(True).alias("wanted"))
    held = index.documents(name).select(*columns, F.col("_id").cast("bigint").alias("_id"), F.lit(False).alias("wanted"))
    # Copies are counted, not gathered: a row with very many documents costs one row per task.
    plan = (wanted.unionByName(held).groupBy(*columns)
            .agg(F.max("wanted").alias("wanted"), F.min("_id").alias("_id"), F.count("_id").alias("n")).checkpoint(eager=True))
    kept = F.col("wanted") & (F.col("n") > 0)

    missing = plan.where("wanted and n = 0").select(*columns)
    if missing.limit(1).count():
        index.add(indexing.row_documents(missing, name, index.next_id()))
    before = held.select("_id").join(plan.where(kept).select("_id"), "_id", "left_anti")
    if before.limit(1).count():
        index.delete(name, before)

    return plan.groupBy(key).agg(
        F.count_if(kept).alias("kept"), F.count_if(F.col("wanted") & (F.col("n") == 0)).alias("added"),
        F.sum(F.col("n") - kept.cast("bigint")).alias("removed"))
