"""Governance jobs: tag resolution, tagged-access audits and masked views.

Tags, grants and logs are input tables; a role is a parameter.  The tag side
of every join is a small table (one row per tagged object) that is broadcast
after a row-count check, so the large access log is never shuffled on the hot
table ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import copy_sources, copy_target
from larkspur.operators.access import distinct_queries, flatten_accessed_objects, table_reads
from larkspur.operators.common import literal_table
from larkspur.operators.masking import (
    GRANT_MATRIX,
    LEVEL_LADDER,
    PARSED_LEVEL,
    column_policies,
    mask_by_policies,
)
from larkspur.operators.running import latest_value
from larkspur.operators.spread import earliest_arrivals
from larkspur.operators.tags import (
    current_tags,
    normalised_class,
    role_clearances,
    table_tag_values,
    tag_value_violations as find_violations,
)
from larkspur.sources.tables import read_table

# Roles the masked views are produced for.
DEFAULT_ROLES = ["FOO1", "FOO2", "AUDITOR", "ANALYST", "INTERN", "REPORTING", "DATA_ENG", "PUBLIC"]
HEROES_TABLE = "MART.PUBLIC.HEROES"
SECRET_CLASS = "top secret tier a+++"

_CURRENT_TAGS_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain, object_name, column_name, tag_name
                               ORDER BY event_time DESC, tag_event_id DESC) AS rn
  FROM tag_events {where}),
cur AS (SELECT domain, object_name, column_name, tag_name, object_id, tag_value
        FROM ranked WHERE rn = 1 AND action <> 'UNSET')
"""


# ---------------------------------------------------------------- tag values

CURRENT_TAG_VALUES_SQL = "WITH " + _CURRENT_TAGS_CTE.format(where="") + "SELECT * FROM cur"


def current_tag_values(spark: SparkSession, root: str) -> DataFrame:
    """Current tag value of every table, column and role target."""
    return current_tags(read_table(spark, root, "tag_events")).select(
        "domain", "object_name", "column_name", "tag_name", "object_id", "tag_value"
    )


TAG_VALUE_VIOLATIONS_SQL = "WITH " + _CURRENT_TAGS_CTE.format(where="") + """
SELECT domain, object_name, column_name, tag_name, tag_value FROM cur
WHERE (tag_name = 'SECURITY_CLASS' AND (tag_value IS NULL OR tag_value NOT IN
        ('Top Secret Tier A+++', 'Tier B', 'Internal', 'Public', 'Restricted')))
   OR (tag_name = 'SECURITY_LEVEL' AND (tag_value IS NULL OR tag_value NOT IN
        ('LEVEL_0', 'LEVEL_1', 'LEVEL_2', 'LEVEL_3')))
"""


def tag_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current values of SECURITY_CLASS / SECURITY_LEVEL outside the allowed lists."""
    return find_violations(current_tags(read_table(spark, root, "tag_events")))


_ROLES_CTE = "roles(role_name) AS (VALUES " + ", ".join(f"('{r}')" for r in DEFAULT_ROLES) + ")"

ROLE_CLEARANCE_SQL = "WITH " + _ROLES_CTE + """,
r AS (SELECT upper(object_name) AS k, action, tag_value,
             row_number() OVER (PARTITION BY upper(object_name) ORDER BY event_time DESC, tag_event_id DESC) AS rn
      FROM tag_events WHERE domain = 'ROLE' AND tag_name = 'SECURITY_LEVEL'),
v AS (SELECT k, CASE WHEN action <> 'UNSET' THEN tag_value END AS tag_value FROM r WHERE rn = 1)
SELECT roles.role_name, v.tag_value,
       CAST(CASE WHEN v.tag_value = 'LEVEL_2' THEN 2 WHEN v.tag_value = 'LEVEL_1' THEN 1 ELSE 0 END AS INTEGER)
         AS ladder_level,
       CAST(COALESCE(TRY_CAST(split_part(v.tag_value, '_', 2) AS INTEGER), 0) AS INTEGER) AS parsed_level
FROM roles LEFT JOIN v ON v.k = upper(roles.role_name)
"""


def role_clearance(spark: SparkSession, root: str, roles: list[str] | None = None) -> DataFrame:
    """Each role's current clearance tag and the level each masking variant reads from it."""
    role_table = literal_table(spark, "role_name", roles or DEFAULT_ROLES)
    return role_clearances(read_table(spark, root, "tag_events"), role_table)


# ---------------------------------------------------------------- audits

SECRET_TABLE_READERS_SQL = "WITH " + _CURRENT_TAGS_CTE.format(where="") + f""",
sec AS (SELECT DISTINCT object_id FROM cur WHERE domain = 'TABLE' AND tag_name = 'SECURITY_CLASS'
        AND lower(trim(tag_value)) = '{SECRET_CLASS}'),
e AS (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_log),
r AS (SELECT DISTINCT query_id, o.objectId AS oid FROM e WHERE o.objectId IN (SELECT object_id FROM sec)),
q AS (SELECT DISTINCT query_id, user_name, role_name FROM query_log)
SELECT q.user_name, q.role_name, COUNT(DISTINCT r.query_id) AS queries, COUNT(DISTINCT r.oid) AS tables
FROM r JOIN q USING (query_id) GROUP BY 1, 2
"""


def secret_tables(tag_events: DataFrame) -> DataFrame:
    """Ids of tables whose current security class is top secret, in any case or padding."""
    classes = table_tag_values(current_tags(tag_events), "SECURITY_CLASS")
    return classes.filter(normalised_class(F.col("tag_value")) == SECRET_CLASS).select("object_id").distinct()


def secret_table_readers(spark: SparkSession, root: str) -> DataFrame:
    """Per user and role: queries that read a top-secret table, and how many such tables."""
    secret = secret_tables(read_table(spark, root, "tag_events"))
    flat = flatten_accessed_objects(read_table(spark, root, "access_log"), keep=["query_id"])
    reads = flat.join(secret, "object_id", "left_semi").select("query_id", "object_id").distinct()
    queries = distinct_queries(read_table(spark, root, "query_log"), ["user_name", "role_name"])
    return reads.join(queries, "query_id").groupBy("user_name", "role_name").agg(
        F.count_distinct("query_id").alias("queries"), F.count_distinct("object_id").alias("tables")
    )


ROLE_CLASS_ACCESS_MATRIX_SQL = "WITH " + _CURRENT_TAGS_CTE.format(where="") + """,
cls AS (SELECT DISTINCT object_id, lower(trim(tag_value)) AS class FROM cur
        WHERE domain = 'TABLE' AND tag_name = 'SECURITY_CLASS'),
e AS (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_log),
t AS (SELECT DISTINCT query_id, o.objectId AS oid FROM e WHERE o.objectDomain = 'Table' AND o.objectId IS NOT NULL),
q AS (SELECT DISTINCT query_id, role_name FROM query_log)
SELECT q.role_name, cls.class, COUNT(*) AS reads
FROM t JOIN q USING (query_id) LEFT JOIN cls ON t.oid = cls.object_id
GROUP BY 1, 2
"""


def role_class_access_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Reads per (role, security class): distinct (query_id, table) pairs."""
    classes = table_tag_values(current_tags(read_table(spark, root, "tag_events")), "SECURITY_CLASS").select(
        "object_id", normalised_class(F.col("tag_value")).alias("class")
    ).distinct()  # a renamed table has one row for each name
    reads = table_reads(read_table(spark, root, "access_log"))
    queries = distinct_queries(read_table(spark, root, "query_log"), ["role_name"])
    return (
        reads.join(queries, "query_id")
        .join(classes, "object_id", "left")
        .groupBy("role_name", "class")
        .agg(F.count(F.lit(1)).alias("reads"))
    )


AUDIT_VALUE = "Top Secret Tier A+++"
AUDIT_AS_OF = "2026-06-29 00:00:00"
AUDIT_LOOKBACK_HOURS = 4

TAGGED_ACCESS_AUDIT_SQL = "WITH " + _CURRENT_TAGS_CTE.format(
    where=f"WHERE event_time <= TIMESTAMP '{AUDIT_AS_OF}'"
) + f""",
tagged AS (SELECT tag_name, tag_value, object_id FROM cur WHERE domain = 'TABLE' AND tag_value = '{AUDIT_VALUE}'),
e AS (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_log)
SELECT t.tag_name, t.tag_value, e.query_id, e.o.objectName AS table_name, q.role_name, q.start_time
FROM e JOIN tagged t ON e.o.objectId = t.object_id
JOIN query_log q ON q.query_id = e.query_id
WHERE q.start_time > TIMESTAMP '{AUDIT_AS_OF}' - INTERVAL {AUDIT_LOOKBACK_HOURS} HOUR
  AND q.start_time <= TIMESTAMP '{AUDIT_AS_OF}'
ORDER BY q.start_time DESC
"""


def tagged_access_audit(
    spark: SparkSession,
    root: str,
    value: str = AUDIT_VALUE,
    as_of: str | dt.datetime = AUDIT_AS_OF,
    lookback_hours: int = AUDIT_LOOKBACK_HOURS,
    tag_name: str | None = None,
) -> DataFrame:
    """Recent queries that read tables tagged with ``value``, newest first.

    One row per (access element, query row) combination -- not de-duplicated.
    The time window is a range filter on ``start_time`` that reaches the
    Parquet scan of the query log.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    tags = current_tags(read_table(spark, root, "tag_events"), as_of=as_of)
    tagged = tags.filter((F.col("domain") == "TABLE") & (F.col("tag_value") == value))
    if tag_name is not None:
        tagged = tagged.filter(F.col("tag_name") == tag_name)
    tagged = tagged.select("object_id", "tag_name", "tag_value")
    flat = flatten_accessed_objects(read_table(spark, root, "access_log"), keep=["query_id"])
    recent = read_table(spark, root, "query_log").filter(
        (F.col("start_time") > F.timestamp_add("HOUR", F.lit(-lookback_hours), as_of_ts))
        & (F.col("start_time") <= as_of_ts)
    ).select("query_id", "role_name", "start_time")
    return (
        flat.join(tagged, "object_id")
        .join(recent, "query_id")
        .select("tag_name", "tag_value", "query_id", F.col("object_name").alias("table_name"), "role_name", "start_time")
        .orderBy(F.col("start_time").desc())
    )


# ---------------------------------------------------------------- masking

def _mask_sql(show_rule: str, keep_null: bool) -> str:
    """Reference SQL for a masked heroes view; ``show_rule`` decides per column."""
    cols = ["first_name", "last_name", "hero_name", "email", "home_city"]
    lines = []
    for c in cols:
        lvl = f"(SELECT tag_value FROM col_tags WHERE k = '{c.upper()}')"
        tagged = f"EXISTS (SELECT 1 FROM col_tags WHERE k = '{c.upper()}')"
        rule = show_rule.format(value=lvl)
        null_keep = f"h.{c} IS NULL OR " if keep_null else ""
        lines.append(f"CASE WHEN NOT {tagged} OR {null_keep}({rule}) THEN h.{c} ELSE '*********' END AS {c}")
    return "WITH " + _ROLES_CTE + ", " + _CURRENT_TAGS_CTE.format(where="") + f""",
col_tags AS (SELECT upper(column_name) AS k, tag_value FROM cur
             WHERE domain = 'COLUMN' AND object_name = '{HEROES_TABLE}' AND tag_name = 'SECURITY_LEVEL'),
rt AS (SELECT upper(object_name) AS k, action, tag_value,
              row_number() OVER (PARTITION BY upper(object_name) ORDER BY event_time DESC, tag_event_id DESC) AS rn
       FROM tag_events WHERE domain = 'ROLE' AND tag_name = 'SECURITY_LEVEL'),
rv AS (SELECT k, CASE WHEN action <> 'UNSET' THEN tag_value END AS tag_value FROM rt WHERE rn = 1),
r AS (SELECT roles.role_name, rv.tag_value AS role_value FROM roles LEFT JOIN rv ON rv.k = upper(roles.role_name))
SELECT r.role_name, h.hero_id, {", ".join(lines)}
FROM heroes h CROSS JOIN r
"""


_LADDER_ROLE = "(CASE WHEN r.role_value = 'LEVEL_2' THEN 2 WHEN r.role_value = 'LEVEL_1' THEN 1 ELSE 0 END)"
_LADDER_COL = "(CASE WHEN {value} = 'LEVEL_2' THEN 2 WHEN {value} = 'LEVEL_1' THEN 1 ELSE 999 END)"
_PARSED_ROLE = "COALESCE(TRY_CAST(split_part(r.role_value, '_', 2) AS INTEGER), 0)"
_PARSED_COL = "COALESCE(TRY_CAST(split_part({value}, '_', 2) AS INTEGER), 999)"

MASK_HEROES_BY_LEVEL_SQL = _mask_sql(_LADDER_ROLE + " >= " + _LADDER_COL, keep_null=True)
MASK_HEROES_BY_PARSED_LEVEL_SQL = _mask_sql(_PARSED_ROLE + " >= " + _PARSED_COL, keep_null=True)
MASK_HEROES_BY_MATRIX_SQL = _mask_sql(
    "EXISTS (SELECT 1 FROM tag_grants g WHERE upper(g.role_name) = upper(r.role_name)"
    " AND g.allowed_tag_value = {value})",
    keep_null=False,
)
APPLY_TAG_POLICIES_SQL = MASK_HEROES_BY_LEVEL_SQL


def _masked_heroes(
    spark: SparkSession, root: str, policy: str, roles: list[str] | None, with_grants: bool, heroes: DataFrame | None = None
) -> DataFrame:
    tag_events = read_table(spark, root, "tag_events")
    policies = column_policies(tag_events, HEROES_TABLE, {"SECURITY_LEVEL": policy})
    grants = read_table(spark, root, "tag_grants") if with_grants else None
    heroes = read_table(spark, root, "heroes") if heroes is None else heroes
    return mask_by_policies(heroes, roles or DEFAULT_ROLES, policies, tag_events, grants, key_columns=["hero_id"])


def mask_heroes_by_matrix(spark: SparkSession, root: str, roles: list[str] | None = None) -> DataFrame:
    """Heroes as each role sees them when a grant table decides per tag value (NULLs masked too)."""
    return _masked_heroes(spark, root, GRANT_MATRIX, roles, with_grants=True)


def mask_heroes_by_level(spark: SparkSession, root: str, roles: list[str] | None = None) -> DataFrame:
    """Heroes as each role sees them under the fixed LEVEL_1 / LEVEL_2 ladder (NULLs kept)."""
    return _masked_heroes(spark, root, LEVEL_LADDER, roles, with_grants=False)


def mask_heroes_by_parsed_level(spark: SparkSession, root: str, roles: list[str] | None = None) -> DataFrame:
    """Heroes as each role sees them when levels are parsed from LEVEL_<n> (NULLs kept)."""
    return _masked_heroes(spark, root, PARSED_LEVEL, roles, with_grants=False)


def apply_tag_policies(
    spark: SparkSession,
    root: str,
    bindings: dict[str, str] | None = None,
    roles: list[str] | None = None,
) -> DataFrame:
    """Bind policies to tags and mask every heroes column carrying a bound tag.

    The default binds SECURITY_LEVEL to the level ladder.  Binding a second tag
    that also sits on a column (say PII_CLASS on EMAIL) raises
    :class:`larkspur.operators.masking.PolicyConflict`.
    """
    tag_events = read_table(spark, root, "tag_events")
    policies = column_policies(tag_events, HEROES_TABLE, bindings or {"SECURITY_LEVEL": LEVEL_LADDER})
    grants = read_table(spark, root, "tag_grants")
    return mask_by_policies(
        read_table(spark, root, "heroes"), roles or DEFAULT_ROLES, policies, tag_events, grants, key_columns=["hero_id"]
    )


MASKED_HEROES_REIDENTIFICATION_SQL = f"""
WITH seen AS (SELECT DISTINCT * FROM ({MASK_HEROES_BY_LEVEL_SQL})),
alike AS (SELECT role_name, COUNT(*) OVER (PARTITION BY role_name, first_name, last_name, hero_name, email, home_city) AS n FROM seen),
roles AS (SELECT unnest({DEFAULT_ROLES}) AS role_name)
SELECT role_name, COUNT(n) AS heroes, COUNT(*) FILTER (WHERE n = 1) AS unique_heroes, COUNT(*) FILTER (WHERE n < 5) AS exposed_heroes,
       COUNT(*) FILTER (WHERE n < 5) / nullif(COUNT(n), 0) AS exposed_share
FROM roles LEFT JOIN alike USING (role_name) GROUP BY 1
"""


def masked_heroes_reidentification(spark: SparkSession, root: str, roles: list[str] | None = None, k: int = 5) -> DataFrame:
    """Per role: how many heroes look like fewer than ``k`` heroes, themselves included, in what masking leaves visible.

    Heroes that look alike are only counted, so a role that sees nothing, to
    whom all heroes are one group, costs no more than any other.
    """
    heroes = read_table(spark, root, "heroes").distinct()
    seen = _masked_heroes(spark, root, LEVEL_LADDER, roles, with_grants=False, heroes=heroes)
    visible = [name for name in seen.columns if name != "hero_id"]
    alike = seen.groupBy(*visible).agg(F.count(F.lit(1)).alias("n"))
    exposed = F.coalesce(F.sum(F.when(F.col("n") < k, F.col("n"))), F.lit(0))
    total = F.coalesce(F.sum("n"), F.lit(0))
    return literal_table(spark, "role_name", roles or DEFAULT_ROLES).join(alike, "role_name", "left").groupBy("role_name").agg(
        total.alias("heroes"), F.count_if(F.col("n") == 1).alias("unique_heroes"), exposed.alias("exposed_heroes"),
        F.try_divide(exposed, total).alias("exposed_share"),
    )


SECRET_READS_BY_ROLE_WEEKLY_SQL = "WITH " + _CURRENT_TAGS_CTE.format(where="") + f""",
sec AS (SELECT DISTINCT object_id FROM cur WHERE domain = 'TABLE' AND tag_name = 'SECURITY_CLASS'
        AND lower(trim(tag_value)) = '{SECRET_CLASS}'),
e AS (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_log),
r AS (SELECT DISTINCT query_id FROM e WHERE o.objectId IN (SELECT object_id FROM sec)),
q AS (SELECT DISTINCT query_id, role_name, start_time FROM query_log)
SELECT CAST(date_trunc('week', q.start_time) AS DATE) AS week, q.role_name, COUNT(*) AS secret_queries
FROM r JOIN q USING (query_id) GROUP BY 1, 2
"""


def secret_reads_by_role_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per week (Monday) and role: distinct queries that read at least one top-secret table."""
    secret = secret_tables(read_table(spark, root, "tag_events"))
    flat = flatten_accessed_objects(read_table(spark, root, "access_log"), keep=["query_id"])
    readers = flat.join(secret, "object_id", "left_semi").select("query_id").distinct()
    queries = distinct_queries(read_table(spark, root, "query_log"), ["role_name", "start_time"])
    return readers.join(queries, "query_id").groupBy(
        F.trunc(F.to_date("start_time"), "week").alias("week"), "role_name"
    ).agg(F.count(F.lit(1)).alias("secret_queries"))


FIRST_SECRET_READS_SQL = "WITH " + _CURRENT_TAGS_CTE.format(where="") + f""",
sec AS (SELECT DISTINCT object_id FROM cur WHERE domain = 'TABLE' AND tag_name = 'SECURITY_CLASS'
        AND lower(trim(tag_value)) = '{SECRET_CLASS}'),
e AS (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_log),
r AS (SELECT DISTINCT query_id, o.objectId AS object_id FROM e WHERE o.objectId IN (SELECT object_id FROM sec)),
q AS (SELECT DISTINCT query_id, role_name, start_time FROM query_log)
SELECT q.role_name, r.object_id, MIN(q.start_time) AS first_read, COUNT(DISTINCT r.query_id) AS queries
FROM r JOIN q USING (query_id) GROUP BY 1, 2
"""


def first_secret_reads(spark: SparkSession, root: str) -> DataFrame:
    """Per role and top-secret table: when the role first read it, and in how many queries."""
    secret = secret_tables(read_table(spark, root, "tag_events"))
    flat = flatten_accessed_objects(read_table(spark, root, "access_log"), keep=["query_id"])
    reads = flat.join(secret, "object_id", "left_semi").select("query_id", "object_id").distinct()
    queries = distinct_queries(read_table(spark, root, "query_log"), ["role_name", "start_time"])
    return reads.join(queries, "query_id").groupBy("role_name", "object_id").agg(
        F.min("start_time").alias("first_read"), F.count(F.lit(1)).alias("queries")
    )


# ---------------------------------------------------------------- classes over time

SECRET_READS_POINT_IN_TIME_SQL = f"""
WITH e AS (SELECT DISTINCT query_id, user_name, query_start_time, unnest(base_objects_accessed).objectId AS object_id
           FROM access_log),
t AS (SELECT DISTINCT * FROM tag_events WHERE domain = 'TABLE' AND tag_name = 'SECURITY_CLASS'),
h AS (SELECT e.*, t.action, t.tag_value,
             row_number() OVER (PARTITION BY e.query_id, e.object_id ORDER BY t.event_time DESC, t.tag_event_id DESC) AS rn
      FROM e JOIN t ON t.object_id = e.object_id AND t.event_time <= e.query_start_time),
q AS (SELECT DISTINCT query_id, role_name FROM query_log)
SELECT h.query_id, h.object_id, h.tag_value AS security_class, h.user_name, q.role_name, h.query_start_time
FROM h LEFT JOIN q USING (query_id)
WHERE rn = 1 AND action <> 'UNSET' AND lower(trim(tag_value)) = '{SECRET_CLASS}'
"""


def secret_reads_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Every read of a table that was top secret at the moment of the query, with the class it had then.

    Only reads of tables that were top secret at some time are put in order
    with the tag events.
    """
    events = read_table(spark, root, "tag_events").filter("domain = 'TABLE' and tag_name = 'SECURITY_CLASS' and object_id is not null")
    ever_secret = events.filter(normalised_class(F.col("tag_value")) == SECRET_CLASS).select("object_id").distinct()
    flat = flatten_accessed_objects(read_table(spark, root, "access_log"))
    reads = flat.select("object_id", "query_id", "user_name", "query_start_time").join(ever_secret, "object_id", "left_semi").distinct()
    history = events.join(ever_secret, "object_id", "left_semi").select(
        "object_id", F.col("event_time").alias("at"), "tag_event_id", F.struct("action", "tag_value").alias("event")
    )
    # At equal times events come before reads, which have no event id.
    asked = reads.select("object_id", F.col("query_start_time").alias("at"), "query_id", "user_name", F.lit(1).alias("is_read"))
    together = history.withColumn("is_read", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    order = ["at", "is_read", "tag_event_id", "query_id"]
    held = latest_value(together, "object_id", order, "event", "held", "secret_reads_point_in_time").filter(
        (F.col("is_read") == 1) & (F.col("held.action") != "UNSET") & (normalised_class(F.col("held.tag_value")) == SECRET_CLASS)
    )
    roles = distinct_queries(read_table(spark, root, "query_log"), ["role_name"])
    return held.join(roles, "query_id", "left").select(
        "query_id", "object_id", F.col("held.tag_value").alias("security_class"), "user_name", "role_name", F.col("at").alias("query_start_time")
    )


COPYING_TYPES = ["INSERT", "MERGE", "CREATE_TABLE_AS_SELECT"]

SECRET_DATA_SPREAD_SQL = "WITH RECURSIVE " + _CURRENT_TAGS_CTE.format(where="") + f""",
sec AS (SELECT DISTINCT upper(object_name) AS name FROM cur WHERE domain = 'TABLE' AND tag_name = 'SECURITY_CLASS'
        AND lower(trim(tag_value)) = '{SECRET_CLASS}'),
w AS (SELECT DISTINCT start_time AS moment, string_split_regex(upper(query_text), '\\s+') AS words FROM query_log
      WHERE execution_status = 'SUCCESS' AND query_type IN ('INSERT', 'MERGE', 'CREATE_TABLE_AS_SELECT')),
p AS (SELECT moment, [words[i + 1] FOR i IN range(1, len(words)) IF words[i] IN ('INTO', 'TABLE')][1] AS dst,
             [words[i + 1] FOR i IN range(1, len(words)) IF words[i] IN ('FROM', 'JOIN', 'USING')] AS sources FROM w),
step AS (SELECT DISTINCT unnest(sources) AS src, dst, moment FROM p WHERE dst IS NOT NULL),
reach(name, moment) AS (SELECT name, TIMESTAMP '0001-01-01' FROM sec
                    UNION SELECT step.dst, step.moment FROM reach JOIN step ON step.src = reach.name AND step.moment >= reach.moment)
SELECT name AS table_name, MIN(moment) AS reached_at FROM reach WHERE name NOT IN (SELECT name FROM sec) GROUP BY 1
"""


def table_copies(query_log: DataFrame) -> DataFrame:
    """(src, dst, at) for every table that a successful copying statement read, with the table it wrote."""
    copies = query_log.filter((F.col("execution_status") == "SUCCESS") & F.col("query_type").isin(COPYING_TYPES))
    return copies.select(
        F.explode(copy_sources(F.col("query_text"))).alias("src"), copy_target(F.col("query_text")).alias("dst"), F.col("start_time").alias("at")
    ).filter("dst is not null")


def secret_data_spread(spark: SparkSession, root: str) -> DataFrame:
    """Tables that top-secret data may have reached through any chain of copying statements, and since when."""
    current = current_tags(read_table(spark, root, "tag_events")).filter("domain = 'TABLE' and tag_name = 'SECURITY_CLASS'")
    secret = current.filter(normalised_class(F.col("tag_value")) == SECRET_CLASS).select(F.upper("object_name").alias("node"))
    reached = earliest_arrivals(secret, table_copies(read_table(spark, root, "query_log")), "secret_data_spread")
    return reached.select(F.col("node").alias("table_name"), "reached_at")
