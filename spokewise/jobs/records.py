"""Jobs over fetched API responses and exported JSON record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions import records as rec
from spokewise.session import load, run_root


def payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.ingest_payloads(load(spark, data_dir, "api_responses"))


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.normalize_people(load(spark, data_dir, "api_responses"))


def format_records(spark: SparkSession, data_dir: str, greeting: str = rec.GREETING) -> DataFrame:
    e = rec.normalize_people(load(spark, data_dir, "api_responses"))
    return e.select("response_id", "position", rec.greeting_sentence(e["name"], e["craft"], greeting).alias("sentence"))


def crew_greetings(spark: SparkSession, data_dir: str, greeting: str = rec.GREETING) -> DataFrame:
    return rec.greet(rec.ingest_payloads(load(spark, data_dir, "api_responses")), greeting)


def json_element(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.first_record_field(load(spark, data_dir, "record_files"), "name")


def records_json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of all files; files that are not valid JSON or hold
    no records array are listed with the reason in a fresh folder."""
    rows, rejected = rec.normalize_records(load(spark, data_dir, "record_files"))
    rejected.write.parquet(run_root(spark, "rejected-records"))
    return rows


def records_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record files that are not valid JSON or hold no records array."""
    _rows, rejected = rec.normalize_records(load(spark, data_dir, "record_files"))
    return rejected


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.row_to_json(load(spark, data_dir, "people"))


# SQL (DuckDB) for the payload jobs.
_PEOPLE_TYPE = """'[{"craft":"VARCHAR","name":"VARCHAR"}]'"""
_USABLE = ("(json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.number') "
           "AND json_type(body, '$.people') = 'ARRAY')")
_FALLBACK = "[" + ", ".join(f"{{'craft': '{c}', 'name': '{n}'}}" for c, n in rec.FALLBACK_PEOPLE) + "]"

PAYLOAD_INGEST_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_responses),
     p AS (SELECT response_id, body, coalesce(status BETWEEN 200 AND 399 AND {_USABLE}, false) AS ok FROM r)
SELECT response_id,
       CASE WHEN ok THEN CAST(json_extract(body, '$.number') AS BIGINT) ELSE 12 END AS number,
       CASE WHEN ok THEN from_json(json_extract(body, '$.people'), {_PEOPLE_TYPE}) ELSE {_FALLBACK} END AS people,
       NOT ok AS used_fallback
FROM p
"""

JSON_NORMALIZE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_responses),
     a AS (SELECT response_id, from_json(json_extract(body, '$.people'), {_PEOPLE_TYPE}) AS people
           FROM r WHERE coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                                 AND json_type(body, '$.people') = 'ARRAY', false)),
     e AS (SELECT response_id, CAST(generate_subscripts(people, 1) - 1 AS INTEGER) AS position, unnest(people) AS p FROM a)
SELECT response_id, position, p.craft AS craft, p.name AS name FROM e
"""

FORMAT_RECORDS_SQL = f"""
SELECT response_id, position, name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS sentence
FROM ({JSON_NORMALIZE_SQL})
"""

CREW_GREETINGS_SQL = f"""
WITH i AS ({PAYLOAD_INGEST_SQL}),
     e AS (SELECT response_id, number, used_fallback, CAST(generate_subscripts(people, 1) - 1 AS INTEGER) AS position,
                  unnest(people) AS p FROM i)
SELECT response_id, position, p.name AS name, p.craft AS craft, number, used_fallback,
       p.name || ' is currently in space flying on the ' || p.craft || '! Hello! :)' AS sentence
FROM e
"""

JSON_ELEMENT_SQL = """
SELECT path, CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
                   AND json_type(content, '$.records') = 'ARRAY'
                  THEN json_extract_string(content, '$.records[0].name') END AS first_name
FROM record_files
"""
RECORDS_REJECTED_FILES_SQL = """
SELECT path, CASE WHEN NOT coalesce(json_valid(content) AND json_type(content) = 'OBJECT', false) THEN 'invalid JSON'
                  ELSE 'no records array' END AS reason
FROM record_files
WHERE NOT coalesce(json_valid(content) AND json_type(content) = 'OBJECT'
                   AND json_type(content, '$.records') = 'ARRAY', false)
"""
