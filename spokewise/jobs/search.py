"""Search jobs: indexes built from bulk actions or table rows, and queries
over them.  Query parameters the jobs pick from the data (such as the city
of the first document) are single values read with ``first()``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import indexing, search
from spokewise.session import load, run_root
from spokewise.sinks.search_index import SearchIndex

FIELDS = ["name", "street", "city", "zip"]


def build_bulk_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """A fresh index holding the accepted documents of ``index_actions``; the
    rejected actions and their reasons are listed in ``rejected`` beside it."""
    root = run_root(spark, "search")
    index = SearchIndex(spark, os.path.join(root, "index"))
    docs, rejected = indexing.bulk_documents(load(spark, data_dir, "index_actions"))
    rejected.write.parquet(os.path.join(root, "rejected"))
    index.add(docs)
    return index


def _first_value(docs: DataFrame, *cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    row = docs.where(cond).orderBy("_id").select(*cols).first()
    return None if row is None else tuple(row)


def index_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    index = build_bulk_index(spark, data_dir)
    return index.all_documents().select("_index", "_id", "source_id", *FIELDS)


def index_bulk_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk actions refused by the index, with the reason."""
    _docs, rejected = indexing.bulk_documents(load(spark, data_dir, "index_actions"))
    return rejected


def search_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bulk_index(spark, data_dir).documents("users").select("_id", *FIELDS)


def _city_query(spark, data_dir):
    index = build_bulk_index(spark, data_dir)
    (q,) = _first_value(index.documents("users"), "city") or (None,)
    return index, q


def search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    index, q = _city_query(spark, data_dir)
    return search.match(index, "users", "city", q).select("_id", "city")


def search_total(spark: SparkSession, data_dir: str) -> DataFrame:
    index, q = _city_query(spark, data_dir)
    return search.total(search.match(index, "users", "city", q))


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    index = build_bulk_index(spark, data_dir)
    (z,) = _first_value(index.documents("users"), "zip") or (None,)
    return search.term(index, "users", "zip", z).select("_id", "zip")


def search_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    index = build_bulk_index(spark, data_dir)
    docs = index.documents("users")
    (q,) = _first_value(docs, "city") or (None,)
    (z,) = _first_value(docs, "zip") or (None,)
    return search.bool_query(index, "users", ("city", q), [("zip", z)])


def field_query(index: SearchIndex, name: str, query: str) -> DataFrame:
    """A ``field:value`` query string: full-text match of value on field."""
    field, _, value = query.partition(":")
    return search.match(index, name, field, value).select("_id", F.col(field).alias("value"))


def search_field_query(spark: SparkSession, data_dir: str) -> DataFrame:
    index = build_bulk_index(spark, data_dir)
    (name,) = _first_value(index.documents("users"), "name") or ("",)
    return field_query(index, "users", f"name:{name}")


def search_top_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    index = build_bulk_index(spark, data_dir)
    docs = index.documents("frompostgres")
    (q,) = _first_value(docs, "street") or (None,)
    return search.top_hits(search.bm25(index, "frompostgres", "street", q), docs, k)


def users_search_city_zip(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    index = build_bulk_index(spark, data_dir)
    docs = index.documents("users")
    q, z = _first_value(docs, "city", "zip") or (None, None)
    scored = search.bool_query(index, "users", ("city", q), [("zip", z)])
    return search.top_hits(scored, docs, k)


def search_scroll(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    docs = build_bulk_index(spark, data_dir).documents("users")
    return search.pages(docs, size)


def users_scroll_export(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    docs = build_bulk_index(spark, data_dir).documents("users").select("_id", *FIELDS)
    paged = search.with_pages(docs, size)
    n = paged.agg(F.count(F.lit(1)).alias("total"))
    (total,) = n.first()
    return paged.select("_id", "page", F.lit(total).cast("bigint").alias("total"), *FIELDS)


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index people as documents of ``frompostgres``; report term statistics."""
    index = SearchIndex(spark, os.path.join(run_root(spark, "rows"), "index"))
    people = load(spark, data_dir, "people").select("id", *FIELDS)
    index.add(indexing.row_documents(people, "frompostgres", index.next_id()))
    return index.term_stats().where(F.col("_index") == "frompostgres").select("field", "term", "df", "ttf")


# SQL (DuckDB) for the search jobs.
USERS_SQL = """
SELECT DISTINCT action_id AS _id, index_name AS _index, source.id AS source_id, source.name AS name,
       source.street AS street, source.city AS city, source.zip AS zip
FROM index_actions
WHERE index_name IS NOT NULL AND index_name = lower(index_name) AND source IS NOT NULL
"""
_TOK = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}]+')"

INDEX_BULK_SQL = f"SELECT _index, _id, source_id, name, street, city, zip FROM ({USERS_SQL})"
SEARCH_MATCH_ALL_SQL = f"SELECT _id, name, street, city, zip FROM ({USERS_SQL}) WHERE _index = 'users'"
_Q_CITY = f"(SELECT city FROM ({USERS_SQL}) WHERE _index = 'users' AND city IS NOT NULL ORDER BY _id LIMIT 1)"
_Q_ZIP = f"(SELECT zip FROM ({USERS_SQL}) WHERE _index = 'users' AND zip IS NOT NULL ORDER BY _id LIMIT 1)"
SEARCH_MATCH_SQL = f"""
SELECT _id, city FROM ({USERS_SQL})
WHERE _index = 'users' AND len(list_intersect({_TOK.format('city')}, {_TOK.format(_Q_CITY)})) > 0
"""
SEARCH_TOTAL_SQL = f"SELECT count(*) AS total FROM ({SEARCH_MATCH_SQL})"
SEARCH_TERM_SQL = f"SELECT _id, zip FROM ({USERS_SQL}) WHERE _index = 'users' AND zip = {_Q_ZIP}"


def _bm25_sql(index: str, field: str, q: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({USERS_SQL}) WHERE _index = '{index}'),
     toks AS (SELECT _id, unnest({_TOK.format(field)}) AS term FROM d),
     lens AS (SELECT _id, count(*) AS len FROM toks GROUP BY _id),
     stats AS (SELECT count(*) AS n, avg(len) AS avglen FROM lens),
     q AS (SELECT DISTINCT unnest({_TOK.format(q)}) AS term),
     tf AS (SELECT _id, term, count(*) AS tf FROM toks WHERE term IN (SELECT term FROM q) GROUP BY 1, 2),
     df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT _id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                      / (tf + 1.2 * (0.25 + 0.75 * len / avglen))), 6) AS score
FROM tf JOIN df USING (term) JOIN lens USING (_id) CROSS JOIN stats GROUP BY _id
"""


SEARCH_BOOL_SQL = f"""
SELECT s._id, s.score FROM ({_bm25_sql('users', 'city', _Q_CITY)}) s
JOIN ({USERS_SQL}) u ON u._id = s._id WHERE u.zip = {_Q_ZIP}
"""
_Q_STREET = (f"(SELECT street FROM ({USERS_SQL}) WHERE _index = 'frompostgres' AND street IS NOT NULL "
             "ORDER BY _id LIMIT 1)")
SEARCH_TOP_HITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s._id) AS INTEGER) AS rank, s._id, s.score,
       u.name, u.street, u.city, u.zip
FROM ({_bm25_sql('frompostgres', 'street', _Q_STREET)}) s JOIN ({USERS_SQL}) u ON u._id = s._id
ORDER BY rank LIMIT 10
"""
_Q_CZ = (f"(SELECT {{c}} FROM ({USERS_SQL}) WHERE _index = 'users' AND city IS NOT NULL AND zip IS NOT NULL "
         "ORDER BY _id LIMIT 1)")
USERS_SEARCH_CITY_ZIP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s._id) AS INTEGER) AS rank, s._id, s.score,
       u.name, u.street, u.city, u.zip
FROM ({_bm25_sql('users', 'city', _Q_CZ.format(c='city'))}) s JOIN ({USERS_SQL}) u ON u._id = s._id
WHERE u.zip = {_Q_CZ.format(c='zip')}
ORDER BY rank LIMIT 10
"""
SEARCH_SCROLL_SQL = f"""
SELECT CAST((rn - 1) // 500 AS INTEGER) AS page, count(*) AS n_docs, min(_id) AS first_id, max(_id) AS last_id
FROM (SELECT _id, row_number() OVER (ORDER BY _id) AS rn FROM ({USERS_SQL}) WHERE _index = 'users') GROUP BY 1
"""
USERS_SCROLL_EXPORT_SQL = f"""
SELECT _id, CAST((row_number() OVER (ORDER BY _id) - 1) // 500 AS INTEGER) AS page, count(*) OVER () AS total,
       name, street, city, zip
FROM ({USERS_SQL}) WHERE _index = 'users'
"""
INDEX_ROWS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS _id, * FROM people),
     t AS (SELECT 'name' AS field, _id, unnest({_TOK.format('name')}) AS term FROM d
           UNION ALL SELECT 'street', _id, unnest({_TOK.format('street')}) FROM d
           UNION ALL SELECT 'city', _id, unnest({_TOK.format('city')}) FROM d
           UNION ALL SELECT 'zip', _id, unnest({_TOK.format('zip')}) FROM d)
SELECT field, term, count(DISTINCT _id) AS df, count(*) AS ttf FROM t GROUP BY 1, 2
"""
_Q_NAME = f"(SELECT name FROM ({USERS_SQL}) WHERE _index = 'users' AND name IS NOT NULL ORDER BY _id LIMIT 1)"
SEARCH_FIELD_QUERY_SQL = f"""
SELECT _id, name AS value FROM ({USERS_SQL})
WHERE _index = 'users' AND len(list_intersect({_TOK.format('name')}, {_TOK.format(_Q_NAME)})) > 0
"""
INDEX_BULK_REJECTED_SQL = """
SELECT DISTINCT action_id, index_name,
       CASE WHEN index_name IS NULL THEN 'missing index name'
            WHEN index_name <> lower(index_name) THEN 'index name not lower case'
            ELSE 'missing source' END AS reason
FROM index_actions
WHERE index_name IS NULL OR index_name <> lower(index_name) OR source IS NULL
"""
