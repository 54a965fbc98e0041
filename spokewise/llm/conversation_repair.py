"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns are read in order, and for each role
that may come last the cheapest edits so far are kept.  Edit sequences share
their beginnings: each edit is a node linked to the one before it.  Equally
cheap sequences are compared by their letters.  Nodes carry a rolling hash of
the letters up to them and links to the 1st, 2nd, 4th ... node before, so the
longest common beginning of two sequences is found in a few steps.

A conversation is streamed through its task.  Edits that all kept sequences
agree on are passed on early, so its length does not matter for memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What a repaired conversation may end with so far, and which initial may follow.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_ROLE = {USER: "user", ASSISTANT: "assistant"}

_MODULUS = (1 << 61) - 1
_BASE = 911_382_323
# Agreed edits are passed on after this many turns.
_SETTLE_EVERY = 4096
_ROWS = 20_000

_BLANKS = " \t\n\x0b\x0c\r"

EDITS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string()), ("turn", pa.int64()),
                   ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
_EDITS_SQL = "conv_id long, edit string, cost long, fault string, turn long, old_role string, role string, text string"


class Audits:
    """Edit sequences as linked nodes.  Node 0 is the empty sequence."""

    def __init__(self, modulus: int = _MODULUS):
        self.modulus = modulus
        self.letter, self.depth, self.hash, self.what = [""], [0], [0], [None]
        self.up: list[list[int]] = [[]]  # up[n][k] lies 2**k edits before n

    def add(self, before: int, letter: str, what) -> int:
        up = [before]
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.up.append(up)
        self.letter.append(letter)
        self.what.append(what)
        self.depth.append(self.depth[before] + 1)
        self.hash.append((self.hash[before] * _BASE + ord(letter)) % self.modulus)
        return len(self.letter) - 1

    def at_depth(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def path(self, node: int, root: int = 0) -> list[int]:
        """The nodes after ``root`` up to ``node``."""
        out = []
        while node != root:
            out.append(node)
            node = self.up[node][0]
        return out[::-1]

    def _common(self, a: int, b: int) -> int | None:
        """How many edits ``a`` and ``b`` have in common at the start, or None
        if two different beginnings share a hash."""
        depth = min(self.depth[a], self.depth[b])
        a, b = self.at_depth(a, depth), self.at_depth(b, depth)
        if self.hash[a] != self.hash[b]:
            for k in reversed(range(len(self.up[a]))):
                if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                    a, b = self.up[a][k], self.up[b][k]
            a, b = self.up[a][0], self.up[b][0]
        common = self.depth[a]
        while a != b:
            if self.letter[a] != self.letter[b]:
                return None
            a, b = self.up[a][0], self.up[b][0]
        return common

    def precedes(self, a: int, last_a: str, b: int, last_b: str) -> bool:
        """Whether the letters of ``a`` and then ``last_a`` sort before those
        of ``b`` and then ``last_b``."""
        if a == b:
            return last_a < last_b
        common = self._common(a, b)
        if common is None:
            return [self.letter[n] for n in self.path(a)] + [last_a] < [self.letter[n] for n in self.path(b)] + [last_b]

        def following(node: int, last: str) -> str:
            return last if self.depth[node] == common else self.letter[self.at_depth(node, common + 1)]

        return following(a, last_a) < following(b, last_b)


class _Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.audits = Audits()
        self.best: dict[int, tuple[int, int]] = {EMPTY: (0, 0)}
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, before: int, letter: str, what) -> bool:
        """Note a way to reach ``state`` if it beats the one known."""
        known = best.get(state)
        if known and (known[0] < cost or known[0] == cost and not self.audits.precedes(before, letter, *known[1:3])):
            return False
        best[state] = (cost, before, letter, what)
        return True

    def _settle(self, offers: dict) -> None:
        self.best = {s: (cost, self.audits.add(before, letter, what)) for s, (cost, before, letter, what) in offers.items()}

    def _insert(self) -> None:
        """Add missing turns after what is there, where that is cheapest."""
        todo = list(self.best)
        while todo:
            state = todo.pop(0)
            cost, node = self.best[state]
            after = _NEXT[state]
            known = self.best.get(after)
            if known and known[0] < cost + INSERT_COST:
                continue
            if known and known[0] == cost + INSERT_COST:
                last = self.audits.letter[known[1]]
                if not last or not self.audits.precedes(node, INSERT, self.audits.up[known[1]][0], last):
                    continue
            self.best[after] = (cost + INSERT_COST, self.audits.add(node, INSERT, (INSERT_COST, None, _ROLE[after])))
            todo.append(after)

    def read(self, row: tuple) -> None:
        """``row``: (fault, turn, role, text)."""
        fault, _, role, _ = row
        offers: dict[int, tuple] = {}
        for state, (cost, node) in self.best.items():
            self._offer(offers, state, cost + DELETE_COST, node, DELETE, (DELETE_COST, row, None))
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED_COST if fault == "truncated" else 0
            kept = _KEPT.get((state, role[:1]))
            if kept is not None:
                self._offer(offers, kept, cost + extra, node, KEEP, (extra, row, role))
            after = _NEXT[state]
            self._offer(offers, after, cost + extra + REROLE_COST, node, REROLE, (extra + REROLE_COST, row, _ROLE[after]))
        self._settle(offers)
        self._insert()
        # Whatever follows can also follow an assistant's turn, at most for the price of deleting a system turn.
        paired = self.best[ASSISTANT][0]
        for state, more in ((EMPTY, DELETE_COST), (SYSTEM, 0)):
            if state in self.best and self.best[state][0] > paired + more:
                del self.best[state]

    def _edits(self, nodes: list[int]) -> Iterator[tuple]:
        """(edit, cost, fault, turn, old role, new role, text)"""
        for node in nodes:
            cost, row, role = self.audits.what[node]
            fault, turn, old, text = row or (None, None, None, "")
            yield self.audits.letter[node], cost, fault, turn, old, role, None if role is None else text

    def agreed(self) -> list[tuple]:
        """Take out the edits that all kept sequences begin with."""
        audits, nodes = self.audits, {node for _, node in self.best.values()}
        low = min(audits.depth[n] for n in nodes)
        while len(at := {audits.at_depth(n, low) for n in nodes}) > 1:
            low -= 1
        root = at.pop()
        edits = list(self._edits(audits.path(root)))
        self.audits, moved = Audits(), {root: 0}
        for end in nodes:
            for node in audits.path(end, root):
                if node not in moved:
                    moved[node] = self.audits.add(moved[audits.up[node][0]], audits.letter[node], audits.what[node])
        self.best = {state: (cost, moved[node]) for state, (cost, node) in self.best.items()}
        return edits

    def finish(self) -> list[tuple]:
        ends = [self.best[s] for s in (EMPTY, ASSISTANT) if s in self.best]
        best = ends[0]
        for cost, node in ends[1:]:
            if cost < best[0] or cost == best[0] and self.audits.precedes(node, "", best[1], ""):
                best = cost, node
        return list(self._edits(self.audits.path(best[1])))


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, held, out = None, None, 0, []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), EDITS, strict=True)], schema=EDITS)

    for rows in batches:
        for conv_id, *row in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "fault", "turn", "role", "text")), strict=True):
            if repair is None or conv_id != current:
                if repair:
                    out += [(current, *edit) for edit in repair.finish()]
                current, repair, held = conv_id, _Repair(), 0
            repair.read(tuple(row))
            held += 1
            if held % _SETTLE_EVERY == 0:
                out += [(current, *edit) for edit in repair.agreed()]
            if len(out) >= _ROWS:
                yield batch()
                out = []
    if repair:
        out += [(current, *edit) for edit in repair.finish()]
    if out:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``) sound, one row per edit, with a
    conversation's edits in order in one partition.

    ``edit`` is K (turn kept), R (given another role), D (deleted) or I (an
    empty turn inserted), and ``cost`` what it costs.  ``fault`` is the first
    that holds of blank, duplicate (role and text seen earlier in the
    conversation) and truncated (no closing mark at the end).  Blank and
    duplicate turns are deleted.  ``turn`` and ``old_role`` are those of the
    row edited, and ``role`` and ``text`` those after the edit, null if it is
    deleted.  Of equally cheap edits those whose letters sort first are taken.

    Turns are read in order of ``turn``, nulls first; equal ones by role and
    text.  A null role or text counts as one space.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["turn", "role", "text"]
    seen = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    core = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(core == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *order, F.col("fault").eqNullSafe("duplicate"))
            .select("conv_id", "fault", *order).mapInArrow(_repair_batches, _EDITS_SQL))


_SUMMARY = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                     + [("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Summary:
    def __init__(self, conv_id):
        self.conv_id, self.cost, self.illegal, self.distinct = conv_id, 0, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.audit, self.text, self.any = [], hashlib.sha256(), False

    def read(self, edit, cost, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.distinct += 1
        if role is not None:
            self.text.update((("\n" if self.any else "") + role + ":" + text).encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def _summary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for edits in batches:
        out = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in edits.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    out.append(current.row())
                current = _Summary(conv_id)
            current.read(*edit)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _SUMMARY, strict=True)], schema=_SUMMARY)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), _SUMMARY, strict=True)], schema=_SUMMARY)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of the result of :func:`repair_conversations`:
    ``gaps`` in the turn numbers, the number of each fault, ``illegal``
    successions of roles, the total ``cost``, the edits' letters (``audit``)
    and the SHA-256 of the repaired turns."""
    return edits.mapInArrow(_summary_batches, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                            "audit string, repaired_sha256 string")
