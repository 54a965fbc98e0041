"""Judging URLs by allow and block rules with a trie.

A rule is a host and the start of a path, such as ``example.org/en/``.  The
trie holds host labels from the right (``org``, ``example``) and below each
host the segments of the paths.  It is sent to every task, so a URL is judged
where it is read, by walking down once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The trie travels to every task; this many characters of rules take some hundred megabytes there.
MAX_RULE_CHARACTERS = 50_000_000
_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")
_LOWER = {i: i + 32 for i in range(65, 91)}


class _Node:
    """``below`` has the next labels or segments; ``ends`` the rules that end
    here, by the start that the next segment must have."""

    __slots__ = ("below", "ends", "paths")

    def __init__(self) -> None:
        self.below: dict[str, _Node] = {}
        self.ends: dict[str, tuple] = {}
        self.paths: _Node | None = None


def build_trie(allow: Iterable[str], block: Iterable[str]) -> _Node:
    """The trie of all rules.  A rule in both lists blocks."""
    root, total = _Node(), 0
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            total += len(rule)
            host, slash, path = rule.partition("/")
            node = root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            # An empty first segment stands for the slash that a path begins with.
            *whole, start = (slash + path).split("/")
            node = node.paths
            for segment in whole:
                node = node.below.setdefault(segment, _Node())
            node.ends[start] = (len(rule), len(host), verdict, rule)
    if total > MAX_RULE_CHARACTERS:
        raise ValueError(f"{total} characters of rules are too many to send to every task")
    return root


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    at = end.start() if end else len(rest)
    return rest[:at].translate(_LOWER), _PATH_END.split(rest[at:], maxsplit=1)[0]


def longest_rule(trie: _Node, host: str, path: str) -> tuple | None:
    """The longest rule that fits: its length, host length, verdict and text."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            for n in range(len(segment) + 1) if len(segment) < len(at.ends) else (len(x) for x in at.ends):
                rule = at.ends.get(segment[:n])
                if rule and (best is None or rule > best):
                    best = rule
            at = at.below.get(segment)
    return best


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  The longest rule decides; of two equally long ones the one with
    the longer host, and a rule in both lists blocks.  A URL that no rule
    fits gets a null ``rule`` and the verdict ``otherwise``; so does a URL
    that is null or has no ``://``, with an empty host and path.  Rows that
    repeat are judged alike; other columns are ignored.
    """
    trie = build_trie(allow, block)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(x) for x in batch.column("url").to_pylist()]
            rules = [longest_rule(trie, *x) for x in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(x, pa.string()) for x in (
                    [h for h, _ in parts], [p for _, p in parts], [r and r[3] for r in rules], [r[2] if r else otherwise for r in rules]))],
                ["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"))
    return rows.mapInArrow(judge, f"page_id {rows.schema[0].dataType.simpleString()}, host string, path string, rule string, verdict string")
