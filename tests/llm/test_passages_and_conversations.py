"""Repeated passages, conversation repair and the conversation trie against
brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from spokewise.llm import conversation_repair, conversation_trie, repeated_passages

DOCS = "doc_id bigint, text string, group string, n int, bucket int, earlier int"
TURNS = "conv_id bigint, turn bigint, role string, text string, fault int, t int, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_removal(docs, size):
    """Kept words by the rule itself."""
    first = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    keys = [float("inf") if i is None else i for i, _ in docs]
    for key, words in zip(keys, split, strict=True):
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            first[window] = min(first.get(window, key), key)
    out = []
    for (doc_id, _), key, words in zip(docs, keys, split, strict=True):
        gone = {j for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < key for j in range(at, at + size)}
        out.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=repr)


def passage_docs():
    rng = random.Random(5)
    word = lambda: rng.choice(["ab", "c,", "Ünder", "x y", "\U0001F600", "d", "\x1ce", "f.", "G", "0"])
    common = [word() for _ in range(60)]
    docs = []
    for i in range(120):
        words = [word() for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            at, to = sorted(rng.sample(range(61), 2))
            words += common[at:to]
        docs.append((rng.randrange(400), rng.choice([" ", "\n", "\t  "]).join(words)))
    return docs + docs[:5] + [(None, docs[3][1]), (None, docs[7][1]), (500, None), (501, ""), (502, " \n"), (503, " ".join(common * 400))]


@pytest.mark.parametrize("options", [{}, {"group_bytes": 900, "bucket_windows": 50}])
@pytest.mark.parametrize("window", [5, 13])
def test_repeated_passages_go_as_by_brute_force(spark, window, options):
    docs = passage_docs()
    frame = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in docs], DOCS)
    got = repeated_passages.drop_repeated_passages(frame, window, **options).collect()
    assert sorted(map(tuple, got), key=repr) == plain_removal(docs, window)


def test_passages_are_told_apart_when_words_outnumber_characters(monkeypatch):
    import numpy as np
    import pyarrow as pa

    text = [" ".join(f"w{i}" for i in range(1_200_000)), " ".join(f"w{i}" for i in range(700_000, 700_030))]
    table = pa.table({"doc_id": [1, 2], "text": text, "group": [0, 0]})
    bits = repeated_passages._compare(repeated_passages._report(13, 1)(table))
    out = repeated_passages._remove(13)(table, bits)
    assert out.column("n_removed").to_pylist() == [0, 30]
    assert np.all(out.column("n_words").to_numpy() == [1_200_000, 30])


def test_no_documents(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def plain_repair(rows):
    """(cost, letters, repaired turns) of the best of all edits of a few rows (fault, role, text)."""
    best = None

    def go(at, cost, letters, turns, inserts):
        nonlocal best
        if at == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in turns)):
                found = cost, letters, turns
                best = found if best is None else min(best, found)
        else:
            fault, role, text = rows[at]
            go(at + 1, cost + 4, letters + "D", turns, 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(at + 1, cost + extra, letters + "K", [*turns, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(at + 1, cost + extra + 3, letters + "R", [*turns, (new, text)], 0)
        if inserts < 2:
            for new in ("user", "assistant"):
                go(at, cost + 3, letters + "I", [*turns, (new, "")], inserts + 1)

    go(0, 0, "", [], 0)
    return best


def faults_of(turns):
    out, seen = [], set()
    for role, text in turns:
        core = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(2)
    convs = {0: [("user", "a."), ("assistant", "b.")], 1: [("system", "s.")], 2: [("tool", "x.")], 3: [(None, "y.")], 4: [("user", None)]}
    for i in range(5, 90):
        convs[i] = [(rng.choice(["user", "assistant", "system", "user", "assistant", ""]), rng.choice(["a.", "b!", "c", " ", "d?\n", "e "]))
                    for _ in range(rng.randrange(1, 4))]
    rows = [(i, t, role, text, 1, 2, "x") for i, turns in convs.items() for t, (role, text) in enumerate(turns)]
    got = conversation_repair.repair_summary(conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS)))
    got = {r.conv_id: r for r in got.collect()}
    assert len(got) == len(convs)
    for i, turns in convs.items():
        turns = [(r if r is not None else " ", t if t is not None else " ") for r, t in turns]
        faults = faults_of(turns)
        cost, letters, repaired = plain_repair([(f, *t) for f, t in zip(faults, turns, strict=True)])
        assert (got[i].cost, got[i].audit) == (cost, letters), turns
        assert got[i].repaired_sha256 == sha("\n".join(f"{r}:{t}" for r, t in repaired))
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))


def test_gaps_ignore_null_and_repeated_turn_numbers(spark):
    rows = [(1, None), (1, 2), (1, 2), (1, 7), (2, None), (2, None)]
    frame = spark.createDataFrame([(c, t, "user", f"{i}.", 0, 0, "") for i, (c, t) in enumerate(rows)], TURNS)
    got = conversation_repair.repair_summary(conversation_repair.repair_conversations(frame))
    assert {r.conv_id: r.gaps for r in got.collect()} == {1: 4, 2: 0}


def random_rows(rng, n):
    return [(rng.choice([None, None, None, "blank", "truncated"]), i, rng.choice(["user", "assistant", "system"]), f"{i}") for i in range(n)]


def outcome(rows, settle):
    repair, out = conversation_repair._Repair(), []
    for i, row in enumerate(rows):
        repair.read(row)
        if settle and i % settle == 0:
            out += repair.agreed()
            assert len(repair.audits.letter) < 40
    return out + repair.finish()


def test_long_conversations_are_settled_on_the_way():
    rows = random_rows(random.Random(3), 3000)
    assert outcome(rows, 7) == outcome(rows, 0)


def test_sequences_with_equal_hashes_are_compared_by_letter(monkeypatch):
    rows = random_rows(random.Random(4), 300)
    want = outcome(rows, 0)
    plain = conversation_repair.Audits
    monkeypatch.setattr(conversation_repair, "Audits", lambda: plain(modulus=3))
    assert outcome(rows, 0) == want


def plain_trie(convs):
    """The trie of {conv_id: turns} by the definition of its columns."""
    members = {}
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            up = node[:-1]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
    return sorted((m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
                   sha(",".join(str(c) for c in m if len(convs[c]) == len(node)))) for node, m in members.items())


@pytest.mark.parametrize("cells", [500_000, 60, 1])
def test_trie_is_that_of_brute_force(spark, cells):
    rng = random.Random(6)
    convs = {i: [(rng.choice(["user", ""]), rng.choice(["aé", "b", ""])) for _ in range(rng.randrange(6))] for i in range(150)}
    convs |= {i: convs[3] for i in range(200, 260)} | {300: [("user", "x" * 9)] * 70, -4: []}
    rows = [(i, t, role or None, text or None, 1, 2, "x") for i, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rows += [(i, None, None, None, 1, 2, "x") for i, turns in convs.items() if not turns] + [(None, 1, "user", "no id", 1, 2, "x")]
    got = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS), cells).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == plain_trie(convs)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.conversation_trie(none).count() == 0
    assert conversation_repair.repair_summary(conversation_repair.repair_conversations(none)).count() == 0
