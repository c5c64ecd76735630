"""Lineage documents: eras hold houses, houses hold monarchs, as nested JSON.

Bodies are parsed once into VARIANT; each level is a ``posexplode`` (a narrow
generator, no shuffle), carrying 0-based positions so every monarch has a
stable identity (doc_id, era_index, house_index, monarch_index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_iso_date
from larkspur.operators.common import global_row_number, write_table
from larkspur.session import new_run_dir
from larkspur.sources.documents import array_at, invalid_documents, json_type, parse_documents, text_at
from larkspur.sources.tables import read_table

TABLE = "monarch_docs"


def houses(spark: SparkSession, root: str) -> DataFrame:
    """One row per house element: doc_id, era_index, house_index, era and house values."""
    docs = parse_documents(read_table(spark, root, TABLE), keep=["doc_id"])
    eras = docs.select("doc_id", F.posexplode(array_at(F.col("doc"))).alias("era_index", "era_v"))
    return eras.select(
        "doc_id", "era_index", "era_v", F.posexplode(array_at(F.col("era_v"), "Houses")).alias("house_index", "house_v")
    )


def monarchs(spark: SparkSession, root: str, outer: bool = False) -> DataFrame:
    """One row per monarch element (plus one per empty house when ``outer``)."""
    explode = F.posexplode_outer if outer else F.posexplode
    return houses(spark, root).select(
        "doc_id", "era_index", "house_index", "era_v", "house_v",
        explode(array_at(F.col("house_v"), "Monarchs")).alias("monarch_index", "m"),
    ).select(
        "doc_id",
        F.col("era_index").cast("int").alias("era_index"),
        F.col("house_index").cast("int").alias("house_index"),
        F.col("monarch_index").cast("int").alias("monarch_index"),
        text_at(F.col("era_v"), "Era").alias("era"),
        text_at(F.col("house_v"), "House").alias("house"),
        "m",
    )


def _date(key: str):
    return parse_iso_date(text_at(F.col("m"), key)).alias(key)


MONARCH_DOC_ERRORS_SQL = "SELECT doc_id, file_name FROM monarch_docs WHERE NOT json_valid(body)"


def monarch_doc_errors(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose body is not valid JSON."""
    return invalid_documents(read_table(spark, root, TABLE), keep=["doc_id", "file_name"])


# DuckDB: the monarch elements with their positions, from valid bodies only.
_ELEMENTS_SQL = """
WITH d AS (SELECT doc_id, body::JSON AS j FROM monarch_docs WHERE json_valid(body)),
e0 AS (SELECT doc_id, from_json(j, '["JSON"]') AS l FROM d),
eras AS (SELECT doc_id, generate_subscripts(l, 1) - 1 AS era_index, unnest(l) AS era_v FROM e0),
h0 AS (SELECT *, from_json(json_extract(era_v, '$.Houses'), '["JSON"]') AS l FROM eras),
hs AS (SELECT doc_id, era_index, era_v, generate_subscripts(l, 1) - 1 AS house_index, unnest(l) AS house_v FROM h0),
m0 AS (SELECT *, from_json(json_extract(house_v, '$.Monarchs'), '["JSON"]') AS l FROM hs),
ms AS (SELECT doc_id, era_index, house_index, era_v, house_v, generate_subscripts(l, 1) - 1 AS monarch_index,
              unnest(l) AS m FROM m0)
"""


def _dsql(key: str) -> str:
    text = f"""json_extract_string(m, '$."{key}"')"""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END"


def _tsql(key: str, suffix: str = "") -> str:
    return f"""json_extract_string(m, '$."{key}"{suffix}')"""


MONARCH_FLATTEN_SQL = _ELEMENTS_SQL + f"""
SELECT row_number() OVER (ORDER BY {_dsql('Birth')} ASC NULLS LAST, doc_id, era_index, house_index, monarch_index)
         AS id,
       CAST(monarch_index + 1 AS BIGINT) AS inter_house_id,
       json_extract_string(era_v, '$.Era') AS era,
       json_extract_string(house_v, '$.House') AS house,
       {_tsql('Name')} AS name,
       {_tsql('Nickname', '[0]')} AS nickname_1,
       {_tsql('Nickname', '[1]')} AS nickname_2,
       {_tsql('Nickname', '[2]')} AS nickname_3,
       {_dsql('Birth')} AS birth,
       {_tsql('Place of Birth')} AS place_of_birth,
       {_dsql('Start of Reign')} AS start_of_reign,
       {_tsql('Consort/Queen Consort', '[0]')} AS queen_or_queen_consort_1,
       {_tsql('Consort/Queen Consort', '[1]')} AS queen_or_queen_consort_2,
       {_tsql('Consort/Queen Consort', '[2]')} AS queen_or_queen_consort_3,
       {_dsql('End of Reign')} AS end_of_reign,
       {_tsql('Duration')} AS duration,
       {_dsql('Death')} AS death,
       {_tsql('Age at Time of Death')} AS age_at_time_of_death_years,
       {_tsql('Place of Death')} AS place_of_death,
       {_tsql('Burial Place')} AS burial_place
FROM ms
"""


def _list_item(key: str, i: int):
    """Element ``i`` of the array under ``key``; a bare string or absent key gives NULL."""
    return text_at(F.col("m"), key, f"[{i}]")


def monarch_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One 20-column row per monarch with a gap-free global id by birth date.

    Invalid bodies go to a quarantine table; the flat table is written once
    so later reports read it instead of re-parsing the documents.
    """
    run = new_run_dir(spark, "monarch_flatten")
    write_table(monarch_doc_errors(spark, root), f"{run}/quarantine")
    rows = monarchs(spark, root).select(
        "doc_id", "era_index", "house_index", "monarch_index",
        (F.col("monarch_index") + 1).cast("bigint").alias("inter_house_id"),
        "era", "house",
        text_at(F.col("m"), "Name").alias("name"),
        _list_item("Nickname", 0).alias("nickname_1"),
        _list_item("Nickname", 1).alias("nickname_2"),
        _list_item("Nickname", 2).alias("nickname_3"),
        _date("Birth").alias("birth"),
        text_at(F.col("m"), "Place of Birth").alias("place_of_birth"),
        _date("Start of Reign").alias("start_of_reign"),
        _list_item("Consort/Queen Consort", 0).alias("queen_or_queen_consort_1"),
        _list_item("Consort/Queen Consort", 1).alias("queen_or_queen_consort_2"),
        _list_item("Consort/Queen Consort", 2).alias("queen_or_queen_consort_3"),
        _date("End of Reign").alias("end_of_reign"),
        text_at(F.col("m"), "Duration").alias("duration"),
        _date("Death").alias("death"),
        text_at(F.col("m"), "Age at Time of Death").alias("age_at_time_of_death_years"),
        text_at(F.col("m"), "Place of Death").alias("place_of_death"),
        text_at(F.col("m"), "Burial Place").alias("burial_place"),
    )
    order = [F.col("birth").asc_nulls_last(), F.col("doc_id"), F.col("era_index"), F.col("house_index"),
             F.col("monarch_index")]
    numbered = global_row_number(rows, order, "id", "monarch_flatten")
    flat = numbered.select(
        "id", "inter_house_id", "era", "house", "name", "nickname_1", "nickname_2", "nickname_3", "birth",
        "place_of_birth", "start_of_reign", "queen_or_queen_consort_1", "queen_or_queen_consort_2",
        "queen_or_queen_consort_3", "end_of_reign", "duration", "death", "age_at_time_of_death_years",
        "place_of_death", "burial_place",
    )
    return write_table(flat, f"{run}/flat")


MONARCH_FLATTEN_OUTER_SQL = """
WITH d AS (SELECT doc_id, body::JSON AS j FROM monarch_docs WHERE json_valid(body)),
e0 AS (SELECT doc_id, from_json(j, '["JSON"]') AS l FROM d),
eras AS (SELECT doc_id, generate_subscripts(l, 1) - 1 AS era_index, unnest(l) AS era_v FROM e0),
h0 AS (SELECT *, from_json(json_extract(era_v, '$.Houses'), '["JSON"]') AS l FROM eras),
hs AS (SELECT doc_id, era_index, era_v, generate_subscripts(l, 1) - 1 AS house_index, unnest(l) AS house_v FROM h0),
m0 AS (SELECT *, from_json(json_extract(house_v, '$.Monarchs'), '["JSON"]') AS l FROM hs),
inner_rows AS (SELECT doc_id, era_index, house_index, era_v, house_v, generate_subscripts(l, 1) - 1 AS monarch_index,
                      unnest(l) AS m FROM m0),
all_rows AS (SELECT doc_id, era_index, house_index, monarch_index, era_v, house_v, m FROM inner_rows
             UNION ALL
             SELECT doc_id, era_index, house_index, NULL, era_v, house_v, NULL FROM m0
             WHERE l IS NULL OR len(l) = 0)
SELECT doc_id, CAST(era_index AS INTEGER) AS era_index, CAST(house_index AS INTEGER) AS house_index,
       CAST(monarch_index AS INTEGER) AS monarch_index,
       json_extract_string(era_v, '$.Era') AS era, json_extract_string(house_v, '$.House') AS house,
       json_extract_string(m, '$.Name') AS name
FROM all_rows
"""


def monarch_flatten_outer(spark: SparkSession, root: str) -> DataFrame:
    """One row per monarch, plus one row with NULL monarch fields per house without monarchs."""
    rows = monarchs(spark, root, outer=True)
    return rows.select(
        "doc_id", "era_index", "house_index", "monarch_index", "era", "house", text_at(F.col("m"), "Name").alias("name")
    )


MONARCH_HOUSE_REIGNS_SQL = _ELEMENTS_SQL + f"""
SELECT json_extract_string(house_v, '$.House') AS house, COUNT(*) AS monarchs,
       MIN({_dsql('Start of Reign')}) AS first_reign_start, MAX({_dsql('End of Reign')}) AS last_reign_end
FROM ms GROUP BY 1
"""


def monarch_house_reigns(spark: SparkSession, root: str) -> DataFrame:
    """Per house (exact name, across documents): monarchs and the span of their reigns."""
    return monarchs(spark, root).groupBy("house").agg(
        F.count(F.lit(1)).alias("monarchs"),
        F.min(_date("Start of Reign")).alias("first_reign_start"),
        F.max(_date("End of Reign")).alias("last_reign_end"),
    )


MONARCH_KEY_INVENTORY_SQL = _ELEMENTS_SQL + """,
k AS (SELECT m, unnest(json_keys(m)) AS key_name FROM ms WHERE json_type(m) = 'OBJECT'),
t AS (SELECT key_name, json_type(json_extract(m, '$."' || key_name || '"')) AS jt FROM k)
SELECT key_name,
       CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'NULL' THEN 'null'
            WHEN jt = 'ARRAY' THEN 'array' WHEN jt = 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       COUNT(*) AS monarchs
FROM t GROUP BY 1, 2
"""


def monarch_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Keys of monarch objects with their JSON type and how many monarchs carry them.

    The per-(key, type) count is combined map-side, so the shuffle carries one
    row per key and type and partition.
    """
    entries = monarchs(spark, root).select(
        F.explode(F.try_variant_get(F.col("m"), "$", "map<string,variant>")).alias("key_name", "value")
    )
    return entries.groupBy("key_name", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("monarchs")
    )


MONARCH_NICKNAMES_SQL = _ELEMENTS_SQL + """,
n0 AS (SELECT doc_id, era_index, house_index, monarch_index,
              CASE WHEN json_type(json_extract(m, '$.Nickname')) = 'ARRAY'
                   THEN from_json(json_extract(m, '$.Nickname'), '["JSON"]') END AS l FROM ms),
n1 AS (SELECT doc_id, era_index, house_index, monarch_index, generate_subscripts(l, 1) - 1 AS nick_index,
              unnest(l) AS v FROM n0)
SELECT doc_id, CAST(era_index AS INTEGER) AS era_index, CAST(house_index AS INTEGER) AS house_index,
       CAST(monarch_index AS INTEGER) AS monarch_index, CAST(nick_index AS INTEGER) AS nick_index,
       CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS nickname
FROM n1
"""


def monarch_nicknames(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each monarch's Nickname array, with its position."""
    return monarchs(spark, root).select(
        "doc_id", "era_index", "house_index", "monarch_index",
        F.posexplode(array_at(F.col("m"), "Nickname")).alias("nick_index", "v"),
    ).select(
        "doc_id", "era_index", "house_index", "monarch_index",
        F.col("nick_index").cast("int").alias("nick_index"),
        F.try_variant_get(F.col("v"), "$", "string").alias("nickname"),
    )
