"""A search index kept as Parquet tables under one root folder.

* ``documents``  one row per document: ``_index``, ``_id``, ``_batch`` and
  the source fields; partitioned by ``_index``.
* ``postings``   one row per (``_index``, ``field``, ``term``, ``_id``) with
  the term frequency ``tf`` and the field's token count ``field_len``;
  partitioned by ``_index`` and ``field`` and sorted by ``term`` inside each
  file, so that Parquet statistics skip row groups for a term lookup.
* ``lengths``    one row per document and field with at least one token
  (``_index``, ``field``, ``_id``, ``field_len``), for collection statistics.

* ``deleted``    one row per deleted document (``_index``, ``_id`` and the
  batch it came with), which every read leaves out until a compaction.
* ``fields``     no rows, only the columns that documents have had, so that
  an index without documents can be read too.

Indexing appends: documents are written first, then their postings are
built from the written batch, so generated document ids are fixed before
anything refers to them.  A batch is identified by ``_batch``, and each of
its three writes is skipped if that table already holds the batch, so a
repeated batch finishes what is missing and doubles nothing.

Every addition and deletion raises the index's version (``_version``), and
:meth:`SearchIndex.at` reads the index as it was at a version.

Folder names hold index names behind a ``-``, so that no name is read as
missing or as a number.
"""

from __future__ import annotations

import copy
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.joins import small_side
from spokewise.functions.text import tokens
from spokewise.session import path_exists, run_root

TEXT_FIELDS = ("name", "street", "city", "zip")
# What tells a document from all others, also from an earlier one of the same id.
DOCUMENT_KEY = ("_index", "_id", "_batch")

_FIELD_LEN = "field string, field_len int"
_COLUMNS = {"postings": f"{_FIELD_LEN}, term string, tf long", "lengths": _FIELD_LEN}
_PARTITIONS = {"documents": ["_index"], "postings": ["_index", "field"], "lengths": ["_index", "field"], "deleted": ["_index"]}


def field_tokens(docs: DataFrame, fields: Iterable[str]) -> DataFrame:
    """One row per document and field that has tokens."""
    per_field = docs.select(
        *DOCUMENT_KEY, "_version",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f).cast("string")).alias("toks"))
                            for f in fields])).alias("e"),
    ).select(*DOCUMENT_KEY, "_version", "e.field", "e.toks", F.size("e.toks").alias("field_len"))
    return per_field.where(F.col("field_len") > 0)


def postings_of(docs: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Postings of documents: one row per field, term and document."""
    return (
        field_tokens(docs, fields)
        .select(*DOCUMENT_KEY, "_version", "field", "field_len", F.explode("toks").alias("term"))
        .groupBy(*DOCUMENT_KEY, "_version", "field", "field_len", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


class SearchIndex:
    """Documents and postings of any number of named indexes under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fields: Iterable[str] = TEXT_FIELDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fields = tuple(fields)
        self.last_version: int | None = None

    def _path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _schema(self, table: str) -> T.StructType:
        path = self._path("fields")
        if path_exists(self.spark, path):
            fields = self.spark.read.option("mergeSchema", "true").parquet(path).schema
        else:
            fields = T.StructType([T.StructField("_id", T.LongType()), *(T.StructField(f, T.StringType()) for f in self.fields)])
        if table != "documents":
            fields = T.StructType([fields["_id"], *(T.StructType.fromDDL(_COLUMNS[table]) if table in _COLUMNS else [])])
        return T.StructType([*fields, T.StructField("_batch", T.StringType()), T.StructField("_version", T.LongType()),
                             T.StructField("_index", T.StringType())])

    def _stored(self, table: str) -> DataFrame:
        """All rows of a table, deleted ones included."""
        schema, path = self._schema(table), self._path(table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).withColumn("_index", F.substring("_index", 2, 1 << 30))

    def _read(self, table: str, index: str | None = None) -> DataFrame:
        """The rows of documents that are not deleted."""
        rows, gone = self._stored(table), self._stored("deleted")
        if index is not None:
            rows, gone = (t.where(F.col("_index") == index) for t in (rows, gone))
        if self.last_version is not None:
            rows, gone = (t.where(F.col("_version") <= self.last_version) for t in (rows, gone))
        if path_exists(self.spark, self._path("deleted")):
            rows = rows.join(small_side(gone.select(*DOCUMENT_KEY)), list(DOCUMENT_KEY), "left_anti")
        return rows

    def _write(self, rows: DataFrame, table: str, **options: str) -> None:
        (rows.withColumn("_index", F.concat(F.lit("-"), "_index")).write.options(**options)
         .mode("overwrite" if options else "append").partitionBy(*_PARTITIONS[table]).parquet(self._path(table)))

    def version(self) -> int:
        """The number of the last change (0 for an index never written to)."""
        tops = [self._stored(t).agg(F.max("_version").alias("v")) for t in ("documents", "deleted")]
        return tops[0].unionByName(tops[1]).agg(F.max("v")).first()[0] or 0

    def at(self, version: int) -> SearchIndex:
        """This index as it was at ``version``: later additions and deletions
        do not show.  Reading it fails to find documents that a compaction has
        taken away since."""
        past = copy.copy(self)
        past.last_version = version
        return past

    def add(self, docs: DataFrame, keep_existing_ids: bool = False, batch: str | None = None) -> str:
        """Append documents (``_index``, ``_id`` and source fields).

        With ``keep_existing_ids`` a document whose ``_id`` is already in its
        index is skipped, so re-sending an action leaves one copy.  Passing a
        stable ``batch`` id makes the call safe to repeat: documents already
        written under that id are not written again, and their postings are
        built only if they are missing.  Returns the batch id.
        """
        batch = batch or uuid.uuid4().hex
        if not self._holds("documents", batch):
            given = docs.drop("_index")
            if not set(given.columns) <= set(self._schema("documents").names) or not path_exists(self.spark, self._path("fields")):
                given.limit(0).write.mode("append").parquet(self._path("fields"))
            new = docs.withColumn("_batch", F.lit(batch)).withColumn("_version", F.lit(self.version() + 1).cast("bigint"))
            if keep_existing_ids:
                new = new.join(self._read("documents").select("_index", "_id").distinct(), ["_index", "_id"], "left_anti")
            self._write(new, "documents")
        written = self._stored("documents").where(F.col("_batch") == batch)
        fields = [f for f in self.fields if f in written.columns]
        if not self._holds("postings", batch):
            # Range partitioning on the term and id spreads every (index,
            # field), and a very common term too, over many tasks, each
            # writing files that cover a disjoint, sorted term range, so a
            # term lookup skips most row groups.
            self._write(_by_term(postings_of(written, fields)), "postings")
        if not self._holds("lengths", batch):
            self._write(field_tokens(written, fields).drop("toks"), "lengths")
        return batch

    def delete(self, index: str, ids: DataFrame) -> None:
        """Take the documents whose ``_id`` is in ``ids`` out of an index.
        Deleting a document again, or one that is not there, does nothing."""
        gone = self._read("documents", index).select(*DOCUMENT_KEY).join(ids.select("_id").distinct(), "_id", "left_semi")
        self._write(gone.withColumn("_version", F.lit(self.version() + 1).cast("bigint")), "deleted")

    def compact(self, index: str) -> None:
        """Rewrite an index without its deleted documents and their postings.

        Deletion marks go last, and only for documents that are nowhere left,
        so a stopped compaction changes no result and can be repeated.
        """
        for table in ("postings", "lengths", "documents"):
            staged = run_root(self.spark, f"compact-{table}")
            self._read(table, index).write.parquet(staged)
            rows = self.spark.read.schema(self._stored(table).schema).parquet(staged)
            self._write(_by_term(rows) if table == "postings" else rows, table, partitionOverwriteMode="dynamic")
        left = [self._stored(t).where(F.col("_index") == index).select(*DOCUMENT_KEY) for t in ("postings", "lengths", "documents")]
        marks = self._stored("deleted").where(F.col("_index") == index)
        marks = marks.join(left[0].union(left[1]).union(left[2]).distinct(), list(DOCUMENT_KEY), "left_semi")
        staged = run_root(self.spark, "compact-deleted")
        marks.write.parquet(staged)
        marks = self.spark.read.schema(marks.schema).parquet(staged)
        # A write without rows would leave the old marks, so one that fits no document is always among them.
        nothing = self.spark.createDataFrame([{"_index": index, "_version": 0}], marks.schema)
        self._write(marks.unionByName(nothing), "deleted", partitionOverwriteMode="dynamic")

    def _holds(self, table: str, batch: str) -> bool:
        return self._stored(table).where(F.col("_batch") == batch).limit(1).count() > 0

    def next_id(self) -> int:
        """One more than the largest document id any index has had (1 when
        empty), so that no id is given twice."""
        top = self._stored("documents").agg(F.max("_id")).first()[0]
        return 1 if top is None else int(top) + 1

    def all_documents(self) -> DataFrame:
        """The documents of all indexes."""
        return self._read("documents").drop("_batch", "_version")

    def documents(self, index: str) -> DataFrame:
        return self._read("documents", index).drop("_batch", "_version")

    def postings(self, index: str, field: str) -> DataFrame:
        return self._read("postings", index).where(F.col("field") == field)

    def lengths(self, index: str, field: str) -> DataFrame:
        return self._read("lengths", index).where(F.col("field") == field)

    def term_stats(self) -> DataFrame:
        """Per index, field and term: documents holding it and total count."""
        return self._read("postings").groupBy("_index", "field", "term").agg(
            F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("ttf"))


def _by_term(postings: DataFrame) -> DataFrame:
    return postings.repartitionByRange("_index", "field", "term", "_id").sortWithinPartitions("term", "_id")
