"""The prefix trie of all conversations: which turns they share at the start.

Each turn gets a number, so a conversation is a row of numbers.  Spark sorts
the rows by range, which brings conversations with the same beginning
together.  A block of rows is padded to a matrix.  A node of the trie starts
wherever a row differs from the row above in its own column or one further
left, and every node is a run of rows, so sums over runs give all figures of a
depth at once.

Nodes at the edge of a block may go on in the next one.  Of these a block
reports only what it saw, and one pass over the reports, in order, puts them
together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.joins import small_side
from spokewise.llm.tables import stored

# Cells of the padded matrix worked on at a time (a single longer conversation is a block of its own).
BLOCK_CELLS = 500_000

_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
         ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
_NODE_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
             "ends_sha256 string")
# What a block reports of its first and its last path: one row a node, from the root down.
_EDGE = [("first_turns", pa.list_(pa.int64())), ("first_conv", pa.int64()), ("side", pa.int64()), ("size", pa.int64()), ("ends", pa.list_(pa.int64()))]
_EDGE_SQL = "first_turns array<long>, first_conv long, side long, size long, ends array<long>"
_BOTH = pa.schema([*_NODE, ("parent", pa.binary()), ("node", pa.binary()), *_EDGE])
_BOTH_SQL = f"{_NODE_SQL}, parent binary, node binary, {_EDGE_SQL}"


def _ids(ends: np.ndarray) -> bytes:
    return ",".join(map(str, ends.tolist())).encode()


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each node on a path, from the root."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    keys.append(digest.digest())
    for turn in turns.tolist():
        digest.update(turn.to_bytes(8, "big", signed=True))
        keys.append(digest.digest())
    return keys


def _block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations, complete ones and those at the edges."""
    conv = rows.column("conv_id").to_numpy()
    lists = rows.column("turns").combine_chunks()
    length = np.diff(lists.offsets.to_numpy())
    n, width = len(conv), int(length.max())
    inside = np.arange(width) < length[:, None]
    turns, size = np.zeros((n, width), np.int64), np.zeros((n, width), np.int64)
    turns[inside] = lists.flatten().to_numpy()
    size[inside] = rows.column("sizes").combine_chunks().flatten().to_numpy()
    if n > 1:
        # Padding sorts before every turn, so a conversation precedes those that go on from it.
        order = np.lexsort((conv, *(column for j in reversed(range(width)) for column in (turns[:, j], inside[:, j]))))
        turns, size, inside, length, conv = turns[order], size[order], inside[order], length[order], conv[order]

    changed = np.ones((n, width + 1), bool)
    changed[1:, 0] = False
    changed[1:, 1:] = (turns[1:] != turns[:-1]) | (inside[1:] != inside[:-1])
    changed = np.logical_or.accumulate(changed, axis=1)

    first_path, last_path = _path_keys(turns[0, :length[0]]), _path_keys(turns[-1, :length[-1]])
    nodes, edges = [None] * (width + 1), {}
    # From the deepest nodes up: figures of complete children stand at their first row and are summed over the parent's.
    leaves, saved, children = (np.zeros(n, np.int64) for _ in range(3))
    for depth in range(width, -1, -1):
        runs = np.flatnonzero(changed[:, depth])
        real = length[runs] >= depth
        at, to = runs[real], np.append(runs[1:], n)[real]
        n_convs, ends = to - at, np.add.reduceat(length == depth, runs, dtype=np.int64)[real]
        smallest = np.minimum.reduceat(conv, runs)[real]
        n_children, below_leaves, below_saved = (np.add.reduceat(v, runs)[real] for v in (children, leaves, saved))
        text = size[at, depth - 1] if depth else np.zeros(len(at), np.int64)
        n_leaves, total = np.where(n_children > 0, below_leaves, 1), below_saved + (n_convs - 1) * text
        edge = (at == 0) | (to == n)
        nodes[depth] = at, smallest, edge, n_convs, n_children, n_leaves, total, ends
        for i in np.flatnonzero(edge).tolist():
            edges[int(at[i] > 0), depth] = {
                "conv_id": int(smallest[i]), "n_convs": int(n_convs[i]), "n_children": int(n_children[i]), "n_leaves": int(below_leaves[i]),
                "saved_tokens": int(below_saved[i]), "size": int(text[i]), "ends": conv[at[i]:at[i] + ends[i]].tolist()}
        leaves, saved, children = (np.zeros(n, np.int64) for _ in range(3))
        done = at[~edge]
        leaves[done], saved[done], children[done] = n_leaves[~edge], total[~edge], 1

    for depth in range(1, width + 1):
        at, smallest, edge, n_convs, n_children, n_leaves, total, ends = nodes[depth]
        done = np.flatnonzero(~edge)
        if not len(done):
            continue
        above_at, above_id, above_edge = nodes[depth - 1][:3]
        parent = np.searchsorted(above_at, at[done], side="right") - 1
        open_parent = above_edge[parent]
        keys = [(first_path if start == 0 else last_path)[depth - 1] if is_open else None
                for start, is_open in zip(above_at[parent].tolist(), open_parent.tolist(), strict=True)]
        digests = [hashlib.sha256(_ids(conv[a:a + e])).hexdigest() for a, e in zip(at[done].tolist(), ends[done].tolist(), strict=True)]
        yield _rows({"conv_id": smallest[done], "depth": np.full(len(done), depth), "parent_conv_id": pa.array(above_id[parent], mask=open_parent),
                     "n_convs": n_convs[done], "n_children": n_children[done], "n_leaves": n_leaves[done], "saved_tokens": total[done],
                     "ends_sha256": digests, "parent": keys}, len(done))

    start = turns[0, :length[0]].tolist()
    found = [{"side": side, "depth": depth, "node": (last_path if side else first_path)[depth], "first_turns": start, "first_conv": int(conv[0]), **figures}
             for (side, depth), figures in sorted(edges.items())]
    yield _rows({name: [row[name] for row in found] for name in found[0]}, len(found))


def _rows(columns: dict, n: int) -> pa.RecordBatch:
    """A batch of nodes and edge reports; columns not given are null."""

    def column(f: pa.Field) -> pa.Array:
        values = columns.get(f.name)
        if values is None:
            return pa.nulls(n, f.type)
        return values if isinstance(values, pa.Array) else pa.array(values, f.type)

    return pa.RecordBatch.from_arrays([column(f) for f in _BOTH], schema=_BOTH)


def _blocks(cells: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        n = width = 0
        for batch in batches:
            at = 0
            for i, length in enumerate(np.diff(batch.column("turns").offsets.to_numpy()).tolist()):
                if n and (n + 1) * max(width, length) > cells:
                    yield from _block(pa.Table.from_batches([*held, batch.slice(at, i - at)]))
                    held, at, n, width = [], i, 0, 0
                n, width = n + 1, max(width, length)
            held.append(batch.slice(at))
        if n:
            yield from _block(pa.Table.from_batches(held))

    return blocks


@dataclass
class _Open:
    """A node that may go on in the next block."""

    node: bytes
    parent: bytes | None
    depth: int
    size: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = field(default_factory=hashlib.sha256)
    any_end: bool = False

    def take(self, row: dict) -> None:
        self.conv_id = min(self.conv_id, row["conv_id"])
        self.n_convs += row["n_convs"]
        self.n_children += row["n_children"]
        self.n_leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]
        if row["ends"]:
            self.ends.update((b"," if self.any_end else b"") + _ids(np.array(row["ends"])))
            self.any_end = True


def _close(path: list[_Open], depth: int, out: list[tuple]) -> None:
    """End all nodes of ``path`` from ``depth`` down and add them to their parents."""
    while len(path) > depth:
        node = path.pop()
        leaves = node.n_leaves if node.n_children else 1
        saved = node.saved + (node.n_convs - 1) * node.size
        if path:
            path[-1].n_children += 1
            path[-1].n_leaves += leaves
            path[-1].saved += saved
        out.append((node.conv_id, node.depth, None, node.n_convs, node.n_children, leaves, saved, node.ends.hexdigest(), node.parent, node.node))


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put together the edge nodes of all blocks, which arrive in order."""
    kinds = [*(t for _, t in _NODE), pa.binary(), pa.binary()]
    names = [*(c for c, _ in _NODE), "parent", "node"]
    path: list[_Open] = []
    for batch in batches:
        out: list[tuple] = []
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth >= len(path) or path[depth].node != row["node"]:
                _close(path, depth, out)
                path.append(_Open(row["node"], path[-1].node if path else None, depth, row["size"], row["conv_id"]))
            path[depth].take(row)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
    out = []
    _close(path, 0, out)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def conversation_trie(turns: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """One row per distinct beginning of the conversations of ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    ``conv_id`` is the smallest id of its conversations and ``depth`` its
    number of turns; ``parent_conv_id`` is that of the beginning one turn
    shorter (null for the empty one).  ``n_convs`` counts conversations,
    ``n_children`` beginnings one turn longer, and ``n_leaves`` those below
    that nothing goes on from.  ``saved_tokens`` is what storing each
    beginning once would save, in characters, here and below.
    ``ends_sha256`` is the SHA-256 of the ids, in order and joined by commas,
    of the conversations that have no further turn.

    Turns are read in order of ``turn``, then role and text.  A null role or
    text counts as empty.  A row with a null ``turn`` stands for a conversation
    without turns unless others have its ``conv_id``.  Rows without
    ``conv_id`` and other columns are ignored.  Turns are told apart by 64-bit
    hashes.  An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text, F.length(text)).alias("id"), F.length(text).alias("size"))
    packed = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
              .agg(F.array_sort(F.collect_list(F.when(F.col("turn").isNotNull(), turn))).alias("t")))

    rows = packed.select("conv_id", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes"))
    sorted_rows = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    blocks = stored(sorted_rows.mapInArrow(_blocks(block_cells), _BOTH_SQL), "trie-blocks")
    edges = (blocks.where("first_turns is not null").repartition(1).sortWithinPartitions("first_turns", "first_conv", "side", "depth")
             .mapInArrow(_join_edges, f"{_NODE_SQL}, parent binary, node binary"))
    edges = stored(edges, "trie-edges")
    above = small_side(edges.select(F.col("node").alias("__node"), F.col("conv_id").alias("__conv_id")))
    names = [c for c, _ in _NODE]
    nodes = blocks.where("first_turns is null").select(*names, "parent").unionByName(edges.select(*names, "parent"))
    return (nodes.join(above, F.col("parent") == F.col("__node"), "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__conv_id")).select(*names))
