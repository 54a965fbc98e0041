"""Quartile digests of texts, as in locality-sensitive hashes such as TLSH.

Hashed triplets of nearby bytes are counted in 128 buckets.  The digest holds
for each bucket the quartile that its count falls in, and the length on a
logarithmic scale.  Small edits move few buckets across a quartile, so the
digests of similar texts differ little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import text_bytes

BUCKETS = 128
# Texts digested together.
_BLOCK_BYTES = 1024 * 1024
# A difference of this much or more counts as nothing in common; unrelated digests differ by about 1.25 a bucket.
FAR = 160
_LENGTH_STEP = 1.2


def digests(texts: list[str]) -> np.ndarray:
    """A row of bytes for each text: a length code, then four buckets a byte."""
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32) * BUCKETS, size)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    wide = data.astype(np.uint32)
    for far in (2, 3):
        if len(data) > far:
            value = (wide[far:] * np.uint32(0x9E3779B1)) ^ (wide[1:1 - far] * np.uint32(0x85EBCA77)) ^ (wide[:-far] * np.uint32(0xC2B2AE3D)) ^ np.uint32(far)
            bucket = ((value * np.uint32(0x27D4EB2F)) >> np.uint32(25)).astype(np.int32)
            same = owner[far:] == owner[:-far]
            counts += np.bincount((owner[far:] + bucket)[same], minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quartile = sum((counts > ordered[:, [k * BUCKETS // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
    packed = (quartile.reshape(-1, BUCKETS // 4, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(axis=2, dtype=np.uint8)
    length = np.minimum(255, np.ceil(np.log1p(size) / np.log(_LENGTH_STEP))).astype(np.uint8)
    return np.hstack([length[:, None], packed])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 (nothing in common) to 1 (equal digests), row by row."""
    shifts = np.array([6, 4, 2, 0], np.uint8)
    level = [((x[:, 1:, None] >> shifts) & 3).astype(np.int16) for x in (a, b)]
    apart = np.abs(level[0] - level[1]).sum(axis=(1, 2)) + np.abs(a[:, 0].astype(np.int16) - b[:, 0])
    return 1 - np.minimum(apart, FAR) / FAR


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row's id and text with the text of the row after it in its bucket.
    The row after a bucket's last one is its ``tail`` row."""
    held = None
    for batch in batches:
        for bucket, tail, key, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "tail", "doc_id", "text")), strict=True):
            if held and held[0] == bucket:
                yield held[1], held[2], text
            held = None if tail else (bucket, key, text)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type = None

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            yield batch

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        edited = [own[:len(own) - len(own) // 2] + after[:len(own) // 2] for _, own, after in rows]
        own, changed, after = digests([r[1] for r in rows]), digests(edited), digests([r[2] for r in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], id_type), pa.array([len(r[1]) for r in rows], pa.int64()),
             pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]), pa.array([x.tobytes().hex() for x in own]),
             pa.array([x.tobytes().hex() for x in changed]), pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    rows, size = [], 0
    for row in _pairs(seen(batches)):
        rows.append(row)
        size += len(row[1]) + len(row[2])
        if size > _BLOCK_BYTES:
            yield finish(rows)
            rows, size = [], 0
    if rows:
        yield finish(rows)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Digest every text and an edited version of it, and compare them.

    In the edited version the second half of the text is replaced by as many
    characters from the start of the next document, by descending ``doc_id``;
    the last document is followed by the first.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text's and the
    next document's fingerprint).

    ``doc_id`` is numeric.  Null texts count as empty; equal texts have equal
    fingerprints.  Rows that share a ``doc_id`` follow each other in the order
    of their texts, rows without one come last.  A single document is its own
    next one.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Consecutive ids go to one bucket; only the bounds and first ids of the buckets come to the driver.
    bounds = sorted(set(rows.stat.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)), reverse=True)
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x > F.col("doc_id"))) if bounds else F.lit(0)
    rows = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), F.lit(len(bounds))).otherwise(bucket))
    tops = rows.groupBy("bucket").agg(F.max(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("top")).orderBy("bucket").collect()
    follows = [F.when(F.col("doc_id").eqNullSafe(F.lit(x.top.doc_id)) & (F.col("bucket") == x.bucket), F.lit(tops[i - 1].bucket)) for i, x in enumerate(tops)]
    places = F.array(F.struct(F.col("bucket"), F.lit(False).alias("tail")), F.struct(F.coalesce(*follows, F.lit(None).cast("int")).alias("bucket"), F.lit(True).alias("tail")))
    dealt = (rows.select("doc_id", "text", F.explode(places).alias("place")).where("place.bucket is not null")
             .select("place.bucket", "place.tail", "doc_id", "text"))
    ordered = dealt.repartitionById(len(bounds) + 1, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "tail", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(_digest_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double")
