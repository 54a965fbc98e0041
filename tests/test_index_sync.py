"""Deleting from a search index, its versions, and keeping it in line with a table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spokewise.operators import search
from spokewise.plans.index_sync import sync_index
from spokewise.sinks.search_index import SearchIndex

FIELDS = ["name", "city"]
ROWS = "id bigint, name string, city string"


def table_of(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def add(index, spark, first_id, rows, name="people"):
    docs = spark.createDataFrame([(name, first_id + i, *r) for i, r in enumerate(rows)], f"_index string, _id bigint, {ROWS}")
    index.add(docs)


def contents(index, name="people"):
    return sorted(map(tuple, index.documents(name).select("id", *FIELDS).collect()), key=repr)


def test_sync_keeps_adds_and_removes(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "index"), FIELDS)
    add(index, spark, 1, [(1, "Ann", "Rome"), (1, "Ann", "Rome"), (2, "Bo", None), (3, "old", "Oslo"), (None, None, None), (7, "gone", "Oslo")])
    add(index, spark, 50, [(7, "gone", "Oslo")], "other")
    people = table_of(spark, [(1, "Ann", "Rome"), (2, "Bo", None), (2, "Bo", "x"), (3, "new", "Oslo"), (3, "new", "Oslo"), (None, None, None), (4, "ann", " Rome")])
    got = {r[0]: tuple(r[1:]) for r in sync_index(index, "people", people, "id", FIELDS).collect()}
    assert got == {1: (1, 0, 1), 2: (1, 1, 0), 3: (0, 1, 1), None: (1, 0, 0), 4: (0, 1, 0), 7: (0, 0, 1)}
    want = sorted(map(tuple, people.distinct().collect()), key=repr)
    for _ in range(2):
        assert contents(index) == want
        assert search.match(index, "people", "city", "oslo").select("id").collect() == [(3,)]
        assert search.match(index, "people", "name", "old gone").count() == 0
        assert search.bm25(index, "people", "name", "ann").count() == 2
        again = sync_index(index, "people", people, "id", FIELDS).agg(F.sum("added"), F.sum("removed")).first()
        assert tuple(again) == (0, 0)
        index.compact("people")
    stored = index._stored("postings").where("_index = 'people' and field = 'city'")
    assert stored.where("term = 'oslo'").count() == 1
    assert contents(index, "other") == [(7, "gone", "Oslo")]


def test_an_index_can_lose_all_documents_and_an_id_can_come_back(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "index"), FIELDS)
    add(index, spark, 1, [(1, "Ann", "Rome"), (2, "Bo", "Oslo")])
    sync_index(index, "people", table_of(spark, []), "id", FIELDS)
    index.compact("people")
    assert contents(index) == [] and index.lengths("people", "name").count() == 0
    add(index, spark, 1, [(1, "Ann", "Rome")])
    assert contents(index) == [(1, "Ann", "Rome")]
    assert search.match(index, "people", "name", "bo").count() == 0


def test_a_walk_over_a_version_ignores_later_changes(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "index"), FIELDS)
    add(index, spark, 1, [(i, "Ann", "Rome") for i in range(5)])
    past = index.at(index.version())
    first = [r._id for r in search.page_after(past.documents("people"), None, 3).collect()]
    add(index, spark, 6, [(9, "Ann", "Rome")])
    index.delete("people", spark.createDataFrame([(4,)], "_id bigint"))
    rest = [r._id for r in search.page_after(past.documents("people"), first[-1], 3).collect()]
    assert first + rest == [1, 2, 3, 4, 5]
    assert search.total(search.match(past, "people", "name", "ann")).first().total == 5
    assert search.total(search.match(index, "people", "name", "ann")).first().total == 5
    assert [r._id for r in index.documents("people").orderBy("_id").collect()] == [1, 2, 3, 5, 6]


def test_an_index_without_documents_gives_no_hits(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "never"), FIELDS)
    for _ in range(2):
        assert search.match(index, "people", "city", "rome").count() == 0
        assert search.bm25(index, "people", "city", "rome").count() == 0
        assert search.total(search.term(index, "people", "city", "Rome")).first().total == 0
        assert index.term_stats().count() == 0
        add(index, spark, 1, [])


def test_index_names_are_kept(spark, scratch):
    index = SearchIndex(spark, os.path.join(scratch, "names"), FIELDS)
    names = ["", "007", "a/b c", "null", "2024-03-01"]
    for i, name in enumerate(names):
        add(index, spark, i, [(i, "Ann", "Rome")], name)
    assert {r._index for r in index.all_documents().collect()} == set(names)
    assert [search.match(index, name, "name", "ann").count() for name in names] == [1] * 5
