"""Turning rows and bulk actions into search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_FIELDS = ("name", "street", "city", "zip")


def bulk_documents(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bulk actions into documents and rejected actions.

    An action is accepted when its index name is present and entirely lower
    case and it carries a source document.  Accepted actions become
    documents with ``_id = action_id``; actions equal in ``action_id`` are
    copies and give one document.
    """
    a = actions.dropDuplicates(["action_id"])
    ok = F.coalesce(
        F.col("index_name").isNotNull() & (F.col("index_name") == F.lower("index_name")) & F.col("source").isNotNull(),
        F.lit(False),
    )
    docs = a.where(ok).select(
        F.col("index_name").alias("_index"), F.col("action_id").alias("_id"),
        F.col("source.id").alias("source_id"), *[F.col(f"source.{f}").alias(f) for f in SOURCE_FIELDS],
    )
    reason = (F.when(F.col("index_name").isNull(), "missing index name")
              .when(F.col("index_name") != F.lower("index_name"), "index name not lower case")
              .otherwise("missing source"))
    rejected = a.where(~ok).select("action_id", "index_name", reason.alias("reason"))
    return docs, rejected


def row_documents(rows: DataFrame, index_name: str, first_id: int = 1) -> DataFrame:
    """Rows as documents of one index.  Rows carry no document id, so each
    gets a new id: ``first_id`` plus its position in a distributed
    numbering (repeats and reruns give new documents)."""
    from spokewise.operators.ordering import with_position

    # Numbered in scan order: the scan's row id keeps identical rows apart,
    # so a large group of copies is still split across ranges.
    numbered = with_position(rows, [], "__pos")
    return numbered.select(F.lit(index_name).alias("_index"), (F.col("__pos") + F.lit(first_id)).alias("_id"),
                           *rows.columns)
