"""Indexing, matching, BM25 scoring, filters and paging."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokewise.operators import indexing, search
from spokewise.sinks.search_index import SearchIndex

# Made-up users documents.
CITIES = ["Riverton", "North Riverton", "Rivertonville", "riverton riverton", None, "Élan", "North Falls"]


def build(spark, scratch, cities=CITIES):
    rows = [(i + 1, f"name {i}", f"{i} Main St", c, f"{i:05d}") for i, c in enumerate(cities)]
    docs = spark.createDataFrame(rows, "_id bigint, name string, street string, city string, zip string")
    index = SearchIndex(spark, os.path.join(scratch, "index"))
    index.add(docs.withColumn("_index", F.lit("users")))
    return index


def test_match_any_token_ignoring_case(spark, scratch):
    index = build(spark, scratch)
    hits = sorted(r._id for r in search.match(index, "users", "city", "RIVERTON").collect())
    assert hits == [1, 2, 4]
    assert sorted(r._id for r in search.match(index, "users", "city", "north falls").collect()) == [2, 7]
    assert search.match(index, "users", "city", " ,; ").count() == 0
    assert [r._id for r in search.match(index, "users", "city", "élan").collect()] == [6]


def brute_bm25(cities, query, k1=1.2, b=0.75):
    toks = {i + 1: re.findall(r"[^\W_]+", (c or "").lower()) for i, c in enumerate(cities)}
    toks = {k: v for k, v in toks.items() if v}
    n = len(toks)
    avg = sum(len(v) for v in toks.values()) / n
    q = set(re.findall(r"[^\W_]+", query.lower()))
    df = Counter(t for v in toks.values() for t in set(v))
    out = {}
    for d, v in toks.items():
        tf = Counter(v)
        s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * (k1 + 1)
                / (tf[t] + k1 * (1 - b + b * len(v) / avg)) for t in q if t in tf)
        if any(t in tf for t in q):
            out[d] = round(s, 6)
    return out


def test_bm25_matches_brute_force(spark, scratch):
    index = build(spark, scratch)
    got = {r._id: r.score for r in search.bm25(index, "users", "city", "north riverton").collect()}
    want = brute_bm25(CITIES, "north riverton")
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6


def test_bool_filter_and_top_hits(spark, scratch):
    index = build(spark, scratch)
    hits = search.bool_query(index, "users", ("city", "riverton"), [("zip", "00001")])
    assert [r._id for r in hits.collect()] == [2]
    top = search.top_hits(search.bm25(index, "users", "city", "riverton"), index.documents("users"), k=2).collect()
    assert [r["rank"] for r in top] == [1, 2]
    assert top[0].score >= top[1].score
    assert search.total(search.match(index, "users", "city", "zzz")).first().total == 0


def test_scroll_pages_cover_every_document_once(spark, scratch):
    cities = [f"city {i}" for i in range(998)]
    index = build(spark, scratch, cities)
    pages = sorted((r.page, r.n_docs, r.first_id, r.last_id) for r in search.pages(index.documents("users"), 500).collect())
    assert pages == [(0, 500, 1, 500), (1, 498, 501, 998)]
    nxt = search.page_after(index.documents("users"), 500, 500).collect()
    assert len(nxt) == 498 and nxt[0]._id == 501


def test_bulk_actions_reject_and_dedupe(spark, scratch):
    src = "struct<id:bigint,name:string,street:string,city:string,zip:string>"
    actions = spark.createDataFrame(
        [(1, "users", (None, "a", "s", "Riverton", "00001")), (1, "users", (None, "a", "s", "Riverton", "00001")),
         (2, "Users", (None, "b", "s", "X", "2")), (3, None, (None, "c", "s", "Y", "3")), (4, "frompostgres", None)],
        f"action_id bigint, index_name string, source {src}")
    docs, rejected = indexing.bulk_documents(actions)
    assert [r._id for r in docs.collect()] == [1]
    assert sorted(r.action_id for r in rejected.collect()) == [2, 3, 4]
    index = SearchIndex(spark, os.path.join(scratch, "bulk"))
    index.add(docs, keep_existing_ids=True, batch="b1")
    index.add(docs, keep_existing_ids=True, batch="b1")
    index.add(docs, keep_existing_ids=True, batch="b2")
    assert index.documents("users").count() == 1
    assert index.postings("users", "city").count() == 1


@pytest.mark.parametrize("stop_at", ["postings", "lengths"])
def test_a_stopped_batch_is_finished_without_doubling(spark, scratch, monkeypatch, stop_at):
    index = SearchIndex(spark, os.path.join(scratch, "stopped"))
    docs = spark.createDataFrame([("users", 1, "a b"), ("users", 2, "a")], "_index string, _id bigint, name string")
    path = index._path

    def stop(table):
        if table == stop_at:
            raise RuntimeError("stopped")
        return path(table)

    holds = index._holds
    monkeypatch.setattr(index, "_holds", lambda table, batch: stop(table) and holds(table, batch))
    with pytest.raises(RuntimeError):
        index.add(docs, batch="b")
    monkeypatch.undo()
    index.add(docs, batch="b")
    index.add(docs, batch="b")
    assert sorted((r.term, r.df) for r in index.term_stats().collect()) == [("a", 2), ("b", 1)]
    assert sorted((r._id, r.field_len) for r in index.lengths("users", "name").collect()) == [(1, 2), (2, 1)]


def test_a_first_batch_without_documents(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "none"))
    docs = spark.createDataFrame([("users", 1, "a")], "_index string, _id bigint, name string")
    index.add(docs.limit(0))
    index.add(docs)
    assert index.documents("users").count() == 1


def test_row_documents_get_new_unique_ids(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "rows"))
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "name string")
    for _ in range(2):
        index.add(indexing.row_documents(rows, "frompostgres", index.next_id()))
    ids = [r._id for r in index.documents("frompostgres").collect()]
    assert len(ids) == 6 and len(set(ids)) == 6
