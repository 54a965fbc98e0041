"""Token counts that follow edits without encoding a text anew.

A text is cut into leaves of some hundred characters, at places where the
tokenizer's pattern always starts a new piece whatever stands around.  A tree
over the leaves holds sums of characters and tokens.  An edit encodes only the
leaves that it touches, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import text_blocks

# The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARACTERS = 512
# A single blank before a letter starts a piece, unless blanks come before it.
_CUT = regex.compile(r"(?<=\S) (?=\p{L})")


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.leaves = len(chars)
        self.size = 1 << max(0, self.leaves - 1).bit_length()
        pad = [0] * (self.size - self.leaves)
        self.chars, self.tokens = [0] * self.size + chars + pad, [0] * self.size + tokens + pad
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place``, and where it starts."""
        i, start = 1, 0
        while i < self.size:
            i *= 2
            if place - start >= self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        i = leaf + self.size
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._add_up(i)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tree(text: str, encode, leaf_characters: int = LEAF_CHARACTERS) -> TokenTree:
    chars, tokens, at = [], [], 0
    while at < len(text):
        cut = _CUT.search(text, at + leaf_characters)
        to = cut.start() if cut else len(text)
        chars.append(to - at)
        tokens.append(len(encode(text[at:to])))
        at = to
    return TokenTree(chars or [0], tokens or [0])


def edit(text: str, tree: TokenTree, start: int, end: int, new: str, encode) -> tuple[str, int]:
    """Replace characters [start, end) of ``text``; the new text, and how many
    characters were encoded.  Bounds beyond the text are moved to its end."""
    end = min(max(start, end), len(text))
    start = min(start, end)
    # A cut depends on one character before and two from it on, so these must lie outside the edit.
    first, at = tree.leaf_at(max(0, start - 2))
    last, to = tree.leaf_at(min(len(text), end))
    to += tree.chars[last + tree.size]
    region = text[at:start] + new + text[end:to]
    tree.put(first, len(region), len(encode(region)))
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    return text[:start] + new + text[end:], len(region)


def count_edited_tokens(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Token counts of texts before and after edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of (``start``,
    ``end``, ``new``) applied in order, each to the text that the ones before
    it left.  Returns ``doc_id``, ``n_tokens``, ``n_tokens_edited`` and
    ``encoded_chars``, how many characters the edits had encoded.

    ``ranks`` is the vocabulary, by default that of :data:`RANK_FILE` in the
    folder that ``TOKENIZER_DIR`` names.  A null or empty text has no tokens
    and can be edited; null edits are none; in an edit a null ``new`` is
    empty and a null bound is the text's end.  Repeated rows get equal results.
    """
    ranks = ranks or read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        for batch in text_blocks(batches):
            before, after, encoded = [], [], []
            for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist(), strict=True):
                text = text or ""
                tree = build_tree(text, encode)
                before.append(tree.total)
                work = 0
                for change in edits or []:
                    if change is not None:
                        start, end = (len(text) if change[x] is None else max(0, change[x]) for x in ("start", "end"))
                        text, n = edit(text, tree, start, end, change["new"] or "", encode)
                        work += n
                after.append(tree.total)
                encoded.append(work)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (before, after, encoded))],
                                             ["doc_id", "n_tokens", "n_tokens_edited", "encoded_chars"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("edits").cast("array<struct<start:int,end:int,new:string>>").alias("edits"))
    return rows.mapInArrow(count, f"doc_id {rows.schema[0].dataType.simpleString()}, n_tokens bigint, n_tokens_edited bigint, encoded_chars bigint")
