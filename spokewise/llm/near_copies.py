"""Near-copy detection: a Jaccard join on sets of word 5-grams.

Candidates come from a chosen-path join (Christiani, Pagh and Sivertsen).
Each text's set of word runs is sketched by min-hashes.  A run of the join
starts with all texts in one node and splits a node by a few sampled sketch
positions: texts that share the value at a sampled position go to the same
child.  Similar texts stay together on some path while others part, so nodes
shrink fast.  Small nodes are compared by brute force; the run is repeated
with other samples until the target recall is met.

Texts whose sketches look alike form families, and inside a family the exact
Jaccard similarity of the full sets decides every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.joins import few_rows_side, small_side
from spokewise.llm.tables import grouped, in_tiles, runs, stored
from spokewise.llm.words import mix, shingle_hashes, split_words, text_blocks
from spokewise.operators.components import component_labels

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 64
# A sketch of 64 values misjudges a similarity of 0.8 by more than 0.2 about once in 20,000 pairs.
SKETCH_SLACK = 0.2
TARGET_RECALL = 0.995
# Nodes of up to this many texts are compared by brute force; larger ones are split again, up to MAX_DEPTH splits,
# and what is still larger then is compared in tiles of this size.
NODE_TEXTS = 512
MAX_DEPTH = 3
# About this many texts of a node that stays large are compared with all others of it first.
PIVOTS = 16
# Shared shingles are counted by matrix products over this many shingles at a time.
MATRIX_COLUMNS = 4096

_SEEDS = mix(np.arange(1, 2 * SKETCH + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:SKETCH] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (_SEEDS[SKETCH:] >> np.uint64(32)).astype(np.uint32)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        hashes, owner = shingle_hashes(split_words(batch.column("text")), SHINGLE_WORDS)
        n = batch.num_rows
        keys, sketches, sets = [None] * n, [None] * n, [None] * n
        if len(hashes):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            content = np.stack([_sums(mix(hashes ^ s), starts) for s in _SEEDS[:2]], axis=1)
            distinct = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
            member, value = (distinct >> np.uint64(32)).astype(np.int64), distinct.astype(np.uint32)
            first = np.flatnonzero(np.diff(member, prepend=-1))
            sketch = np.stack([np.minimum.reduceat((value ^ m) * f, first) for f, m in zip(_FACTORS, _MASKS, strict=True)], axis=1)
            ends = [*first[1:].tolist(), len(value)]
            for i, (doc, at, to) in enumerate(zip(member[first].tolist(), first.tolist(), ends, strict=True)):
                keys[doc], sketches[doc], sets[doc] = content[i].tobytes(), sketch[i].tobytes(), value[at:to].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in (keys, sketches, sets))],
            ["doc_id", "key", "sketch", "shingles"])


def sketched(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``key`` (equal for texts with the same
    word runs; null without words), ``sketch`` and the set ``shingles``."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_sketch_batches, f"doc_id {kind}, key binary, sketch binary, shingles binary")


def runs_needed(recall: float, depth: int, similarity: float = SIMILARITY, sketch: int = SKETCH) -> int:
    """Runs that bring a pair at the similarity threshold together with
    probability ``recall`` even where nodes are split ``depth`` times.

    Each position is sampled with probability 1 / (similarity * sketch), so
    a pair shares one child of a node on average.
    """
    rate = 1 / (similarity * sketch)
    stays = 1.0
    for _ in range(depth):
        stays = 1 - (1 - rate * similarity * stays) ** sketch
    return math.ceil(math.log(1 - recall) / math.log(1 - stays))


def _sampled(nodes: np.ndarray, similarity: float) -> np.ndarray:
    """For each node, which sketch positions split it."""
    draws = mix(nodes[:, None] ^ _SEEDS[None, :SKETCH])
    return draws < np.uint64(2**64 / (similarity * SKETCH))


def _children(nodes: np.ndarray, position: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mix(nodes ^ mix((position.astype(np.uint64) << np.uint64(32)) | values)).view(np.int64)


def _split_batches(n_runs: int, similarity: float):
    """Rows (key, sketch[, paths]) to one row (key, path) per child node of all nodes named."""
    roots = mix(np.arange(1000, 1000 + n_runs, dtype=np.uint64))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            if "paths" in batch.schema.names:
                paths = batch.column("paths")
                nodes, held = paths.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sketch)), paths.value_lengths().to_numpy())
                node, position = np.nonzero(_sampled(nodes, similarity))
                row, nodes = held[node], nodes[node]
            else:
                run, position = np.nonzero(_sampled(roots, similarity))
                row = np.tile(np.arange(len(sketch)), len(run))
                nodes, position = np.repeat(roots[run], len(sketch)), np.repeat(position, len(sketch))
            paths = _children(nodes, position, sketch[row, position])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(paths)], ["key", "path"])

    return split


def _local_components(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a symmetric matrix."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        low = low[low]
        if np.array_equal(low, label):
            return label
        label = low


def _alike_batches(least: float):
    """Compare the sketches of each tile; links to the first text of each group of texts that look alike."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src: list[bytes] = []
        dst: list[bytes] = []
        for tile in runs(batches, "tile"):
            if tile.num_rows < 2:
                continue
            keys = tile.column("key").to_pylist()
            sketch = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            linked = np.concatenate([(sketch[i:i + 32, None, :] == sketch[None, :, :]).sum(axis=2) for i in range(0, len(sketch), 32)]) >= least * SKETCH
            for i, root in enumerate(_local_components(linked).tolist()):
                if root != i:
                    src.append(keys[i])
                    dst.append(keys[root])
            if len(src) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])
                src, dst = [], []
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])

    return alike


def _alike(rows: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between texts that look alike and share a ``tile`` in ``rows``."""
    return (grouped(rows.select("key", "tile").join(texts, "key"), "tile")
            .mapInArrow(_alike_batches(least), "src binary, dst binary"))


def _with_large_nodes(links: DataFrame, large: DataFrame, texts: DataFrame, least: float, node_texts: int) -> DataFrame:
    """``links`` and those within nodes of more than ``node_texts`` texts.

    A node stays large mostly because it holds many copies of one text.  So
    its texts are first compared with a few of them, the pivots.  Those joined
    by links then need not meet again: only texts outside a node's largest
    group are compared with one another and with that group.
    """

    def block(n: Column) -> Column:
        return F.pmod(F.xxhash64("key"), F.ceil(n / F.lit(node_texts)))

    def all_blocks(n: Column) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(node_texts)) - 1)

    n = F.col("n")
    nodes = stored(large.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "path")), asc=False).alias("nodes")), "join-large")
    # One node of each text is enough here, as every pair that this leaves apart is compared below.
    pivot = F.pmod(F.xxhash64("key", F.lit(1)), n) < PIVOTS
    first = (nodes.select("key", F.posexplode("nodes").alias("at", "node")).select("key", "at", "node.*").where((F.col("at") == 0) | pivot)
             .withColumn("block", F.explode(F.when(pivot, all_blocks(n)).otherwise(F.array(block(n)))))
             .withColumn("tile", F.xxhash64("path", "block")))
    links = stored(links.unionByName(_alike(first, texts, least)), "join-links")

    groups = component_labels(links).select(F.col("node").alias("key"), F.col("component").alias("group"))
    held = stored(nodes.join(groups, "key", "left").select("key", F.coalesce("group", "key").alias("group"), F.explode("nodes").alias("node"))
                  .select("key", "group", "node.*"), "join-groups")
    largest = (held.groupBy("path", "n", "group").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("path", "n").agg(F.max(F.struct("size", "group")).alias("largest"))
               .select("path", F.col("largest.group").alias("largest"), (n - F.col("largest.size")).alias("outside"))
               .where("outside > 0"))
    apart = stored(held.join(few_rows_side(largest), "path").withColumn("inside", F.col("group") == F.col("largest")), "join-apart")
    # Large nodes share most of their texts, so each text meets a group once, not once for each node.
    meet = apart.select("largest", "key", "inside").distinct()
    sizes = meet.groupBy("largest").agg(F.count_if("inside").alias("n_in"), F.count_if(~F.col("inside")).alias("n_out"))
    across = (meet.join(few_rows_side(sizes), "largest")
              .withColumn("in", F.explode(F.when(F.col("inside"), F.array(block(F.col("n_in")))).otherwise(all_blocks(F.col("n_in")))))
              .withColumn("out", F.explode(F.when(F.col("inside"), all_blocks(F.col("n_out"))).otherwise(F.array(block(F.col("n_out"))))))
              .select("key", F.xxhash64("largest", "in", "out").alias("tile")))
    outside = apart.where(~F.col("inside")).select("key", "path", F.col("outside").alias("n"))
    return links.unionByName(_alike(across.unionByName(in_tiles(outside, "path", "key", node_texts).select("key", "tile")), texts, least))


def candidate_links(texts: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL,
                    node_texts: int = NODE_TEXTS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Links (``src``, ``dst``: keys) between ``texts`` (``key``, ``sketch``)
    that look alike.  They connect all such texts but do not list all pairs."""
    n_runs = runs_needed(recall, max_depth, similarity)
    split = _split_batches(n_runs, similarity)
    nodes = texts.mapInArrow(split, "key binary, path bigint")
    compared = None
    for depth in range(1, max_depth + 1):
        nodes = stored(nodes, "join-nodes")
        sizes = (nodes.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"))
                 .where("n > 1"))
        # Different paths often hold the same texts: one of them is enough to compare, and to carry the texts that are
        # split again along every path.
        sizes = sizes.groupBy("n", "members").agg(F.min("path").alias("path"), F.sort_array(F.collect_list("path")).alias("paths")).drop("members")
        sized = stored(nodes.join(sizes, "path"), "join-sized")
        small = sized.where(F.col("n") <= node_texts)
        compared = small if compared is None else compared.unionByName(small)
        large = sized.where(F.col("n") > node_texts)
        more = large.limit(1).count()
        if depth == max_depth or not more:
            break
        held = large.groupBy("key").agg(F.flatten(F.collect_list("paths")).alias("paths"))
        nodes = held.join(texts, "key").mapInArrow(split, "key binary, path bigint")
    least = similarity - SKETCH_SLACK
    links = _alike(compared.withColumnRenamed("path", "tile"), texts, least)
    return _with_large_nodes(links, large, texts, least, node_texts) if more else links


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` has in common with each of ``right``."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]], np.float32)
    values, code = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    wanted = np.bincount(code, minlength=len(values)) > 1
    column = (np.cumsum(wanted) - 1)[code]
    keep = wanted[code]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(wanted.sum()), MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [at, at + MATRIX_COLUMNS]))
        held = np.zeros((len(left) + len(right), MATRIX_COLUMNS), np.float32)
        held[owner[part], column[part] - at] = 1
        out += held[:len(left)] @ held[len(left):].T
    return out


def _link_batches(similarity: float):
    """Exact links in each tile: how many texts each text links to, and the first text of its connected group."""
    kind = pa.schema([("key", pa.binary()), ("links", pa.int64()), ("root", pa.binary())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for tile in runs(batches, "tile"):
            keys, copies = tile.column("key").to_pylist(), tile.column("copies").to_numpy()
            sets = [np.frombuffer(x, np.uint32) for x in tile.column("shingles").to_pylist()]
            block, size = tile.column("block").to_numpy(), np.array([len(x) for x in sets], np.float32)
            n, low = len(keys), block.min()
            linked = np.zeros((n, n), bool)
            # In a tile of two blocks only pairs across them are new.
            across = low != block.max()
            rows = np.flatnonzero(block == low)
            cols = np.flatnonzero(block != low) if across else rows
            common = _shared([sets[i] for i in rows], [sets[i] for i in cols])
            linked[np.ix_(rows, cols)] = common >= similarity * (size[rows][:, None] + size[cols][None, :] - common) - 1e-3
            if across:
                linked |= linked.T
            np.fill_diagonal(linked, False)
            root = _local_components(linked)
            out += zip(keys, (linked * copies[None, :]).sum(axis=1).tolist(), (keys[i] for i in root.tolist()), strict=True)
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True), kind, strict=True)], schema=kind)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True), kind, strict=True)], schema=kind)

    return link


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL,
                      node_texts: int = NODE_TEXTS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of five
    successive words is at least ``similarity``; case and punctuation do not
    count.  ``n_links`` counts a document's links, copies included.
    Documents joined by links form a class, named by its smallest ``doc_id``.

    Null, empty and wordless texts link to nothing and are classes of their
    own.  A text of fewer than five words is one run.  Repeated rows count as
    copies.  A class whose ids are all null has a null ``class_id``.  Other
    columns of ``docs`` are ignored.  An empty table gives an empty result.
    """
    sketches = stored(sketched(docs), "sketches")
    worded = sketches.where("key is not null")
    texts = stored(worded.groupBy("key").agg(F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"),
                                             F.min("doc_id").alias("first_id")), "texts")
    looks = component_labels(candidate_links(texts.select("key", "sketch"), similarity, recall, node_texts))
    families = stored(looks.withColumnRenamed("component", "family"), "families").withColumnRenamed("node", "key")
    members = (worded.select("key", "shingles").join(small_side(families), "key")
               .groupBy("key", "family").agg(F.first("shingles").alias("shingles"), F.count(F.lit(1)).alias("copies")))
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    tiles = in_tiles(members.join(sizes, "family"), "family", "key", node_texts)
    links = stored(grouped(tiles.select("tile", "block", "key", "copies", "shingles"), "tile")
                   .mapInArrow(_link_batches(similarity), "key binary, links bigint, root binary"), "links")
    classes = component_labels(links.where("key <> root").select(F.col("key").alias("src"), F.col("root").alias("dst")))
    labelled = (texts.select("key", "copies", "first_id")
                .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
                .join(classes.withColumnRenamed("node", "key"), "key", "left")
                .select("key", "first_id", F.coalesce("component", "key").alias("component"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    names = labelled.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = labelled.join(names, "component").select("key", "class_id", "n_links")
    return (sketches.select("doc_id", "key").join(named, "key", "left")
            .select("doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links")))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with
    the smallest ``doc_id``.  Rows that share a ``doc_id`` stay or go
    together, and rows without one stay."""
    classes = near_copy_classes(docs, **options)
    gone = stored(classes.where("class_id <> doc_id").select(F.col("doc_id").alias("__gone")).distinct(), "near-copies")
    return docs.join(small_side(gone), docs["doc_id"] == F.col("__gone"), "left_anti")
