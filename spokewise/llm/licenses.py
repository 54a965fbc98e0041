"""Licences of files, from their text and from the directories above them.

Every line of a file is compared with short licence notices by the cosine of
their TF-IDF vectors.  A file without a notice of its own takes the licence of
the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.joins import small_side
from spokewise.llm.tables import stored
from spokewise.llm.words import split_words, text_blocks

# Notices that name a licence, by SPDX identifier.
NOTICES = {
    "MIT": ["MIT License", "Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Apache License Version 2.0", "Licensed under the Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License version 3", "This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "proprietary": ["All rights reserved"],
}
LEAST_COSINE = 0.75
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)([.-][^/]*)?$"


class _Templates:
    """Notices as sets of words: ``member[word, notice]``."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        pairs = [(name, text) for name, texts in notices.items() for text in texts]
        words = split_words(pa.array([t for _, t in pairs]))
        self.names = [n for n, _ in pairs]
        self.words = np.unique(words.hash)
        self.member = np.zeros((len(self.words), len(pairs)), bool)
        self.member[np.searchsorted(self.words, words.hash), words.doc] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's row in ``member``, or -1."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def file_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """Per row of ``files`` (``path``, ``text``): ``path``, ``license`` and
    ``cosine`` of the line closest to a notice; null and 0 if none is close.

    Words are weighted by how few of the files have them.  A word within a
    line counts once if a notice has it, and a word no notice has weighs as
    much as one that no file has.  Of equally close notices the first counts.
    """
    templates = _Templates(notices or NOTICES)
    rows = files.select("path", F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(templates.words), np.int64), 0
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"))
            word = templates.find(words.hash)
            pairs = np.unique(words.doc[word >= 0] * len(seen) + word[word >= 0])
            seen += np.bincount(pairs % len(seen), minlength=len(seen))
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(seen))), pa.array([n, *seen])], ["word", "n"])

    # One row for each word of the notices.
    counts = dict(rows.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect())
    total = counts.pop(-1, 0)
    squares = np.log((2 + total) / (1 + np.array([counts.get(i, 0) for i in range(len(templates.words))]))) ** 2
    strange = np.log(2 + total) ** 2
    notice_norm = np.sqrt(squares @ templates.member)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"))
            breaks = np.flatnonzero(words.data == 10)
            starts = np.searchsorted(breaks, words.start) + words.doc  # a new number for each line and each text
            word = templates.find(words.hash)
            known = word >= 0
            best, which = np.zeros(batch.num_rows), np.full(batch.num_rows, -1)
            if known.any():
                lines = int(starts[-1]) + 1
                pairs = np.unique(starts[known] * len(squares) + word[known])
                line, held = pairs // len(squares), pairs % len(squares)
                norm = np.sqrt(np.bincount(line, weights=squares[held], minlength=lines) + strange * np.bincount(starts[~known], minlength=lines))
                doc_of = np.zeros(lines, np.int64)
                doc_of[starts] = words.doc
                for t in range(len(templates.names)):
                    cosine = np.bincount(line, weights=squares[held] * templates.member[held, t], minlength=lines) / np.maximum(norm * notice_norm[t], 1e-9)
                    top = np.zeros(batch.num_rows)
                    np.maximum.at(top, doc_of, cosine)
                    better = (top > best + 1e-9) & (top >= least)
                    best[better], which[better] = top[better], t
            names = [templates.names[t] if t >= 0 else None for t in which.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(names, pa.string()), pa.array(best)], ["path", "license", "cosine"])

    return rows.mapInArrow(score, "path string, license string, cosine double")


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """Per row of ``files``: ``path``, ``license``, ``cosine`` and
    ``inherited_from``, the directory that gave the licence, if one did.

    A directory's licence is that of its licence file (``LICENSE``,
    ``COPYING`` and the like); of several, the closest to its notice, then
    the first by path.  The root directory is the empty path.  Null paths and
    null or empty texts have no notice, and a null path inherits nothing.
    Repeated rows get equal results.  Other columns are ignored.
    """
    own = stored(file_licenses(files, notices, least).withColumn("directory", F.regexp_replace("path", "/?[^/]*$", "")), "licenses")
    given = (own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(F.col("directory").alias("above"))
             .agg(F.max_by(F.col("license"), F.struct("cosine", "path")).alias("given")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (own.where("license is null").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(given, "above").groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("found")))
    joined = own.join(small_side(stored(nearest, "inherited")), "directory", "left")
    needs = F.col("license").isNull()
    return joined.select("path", F.coalesce("license", "found.given").alias("license"), "cosine", F.when(needs, F.col("found.above")).alias("inherited_from"))
