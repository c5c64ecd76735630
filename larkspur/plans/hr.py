"""HR snapshot jobs: staged Parquet extracts, change capture, merge and history.

``employee_snapshots`` holds several full extracts of the employee table,
told apart by ``snapshot_no``.  The change jobs treat extract ``a`` as a table
state and extract ``b`` as its state after updates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larkspur.operators.changes import (
    SnapshotChangeStream,
    StaleOffset,
    consecutive_snapshot_changes,
    describe_schema,
    duplicate_keys,
    load_by_name,
    merge_changes,
    multiset_changes,
    retained_snapshots,
    scd2_history,
    schema_from_description,
    snapshot_pairs,
    update_where,
)
from larkspur.operators.common import materialize, write_table
from larkspur.operators.components import connected_components
from larkspur.operators.versions import VersionedTable
from larkspur.session import new_run_dir
from larkspur.sources.tables import read_table

TABLE = "employee_snapshots"
KEY = "employee_id"
SNAPSHOT = "snapshot_no"
COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "city", "country", "title", "dept", "job_title", "education",
]
WATCHED = ["employee_id", "dept", "job_title"]

_COLS = ", ".join(COLUMNS)


def _snapshot(spark: SparkSession, root: str, n: int) -> DataFrame:
    return read_table(spark, root, TABLE).filter(F.col(SNAPSHOT) == n)


# ---------------------------------------------------------------- staged files

EMPLOYEE_SCHEMA_INFERENCE_SQL = """
SELECT column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type,
       TRUE AS nullable,
       CAST(row_number() OVER () AS INTEGER) AS position
FROM (DESCRIBE employee_snapshots)
"""


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """Columns and types of the Parquet files under ``path`` as a relation.

    Footers of all files are merged, so files written with extra columns are
    described too.
    """
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    return spark.createDataFrame(
        describe_schema(schema), "column_name string, data_type string, nullable boolean, position int"
    )


def employee_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Describe the staged HR files, ready to create the target table from."""
    return infer_schema(spark, f"{root.rstrip('/')}/{TABLE}.parquet")


EMPLOYEE_FIELD_PREVIEW_SQL = """
SELECT CAST(NULL AS BIGINT) AS id, first_name, last_name, email, dept, job_title FROM employee_snapshots
"""

PREVIEW_FIELDS = [("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
                  ("dept", "string"), ("job_title", "string")]


def employee_field_preview(spark: SparkSession, root: str) -> DataFrame:
    """Named, typed fields of the staged files; a field the files lack reads as NULL."""
    target = StructType.fromDDL(", ".join(f"{n} {t}" for n, t in PREVIEW_FIELDS))
    return load_by_name(read_table(spark, root, TABLE), target)


# ---------------------------------------------------------------- change capture

def _changes_sql(a: int, b: int, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""
WITH u AS (SELECT {cols}, -1 AS d FROM employee_snapshots WHERE snapshot_no = {a}
           UNION ALL SELECT {cols}, 1 AS d FROM employee_snapshots WHERE snapshot_no = {b}),
g AS (SELECT {cols}, SUM(d) AS net FROM u GROUP BY ALL),
p AS (SELECT employee_id, bool_or(d < 0) AND bool_or(d > 0) AS is_update FROM u GROUP BY 1),
x AS (SELECT g.*, p.is_update, unnest(range(CAST(abs(g.net) AS BIGINT))) AS _r
      FROM g JOIN p USING (employee_id) WHERE g.net <> 0)
SELECT {cols}, CASE WHEN net > 0 THEN 'INSERT' ELSE 'DELETE' END AS action, is_update FROM x
"""


EMPLOYEE_CHANGE_CAPTURE_SQL = _changes_sql(0, 1, WATCHED)
EMPLOYEE_TABLE_CHANGES_SQL = _changes_sql(2, 3, COLUMNS)


def employee_change_capture(spark: SparkSession, root: str, a: int = 0, b: int = 1) -> DataFrame:
    """Load snapshot ``a`` by name, then capture dept / job_title changes up to ``b``.

    Steps: infer the schema of the staged files, create the target table from
    it, load snapshot ``a`` into it by column name (case-insensitive), diff
    the watched columns against snapshot ``b`` through a change stream, which
    appends the changes to a delta table and then moves its saved offset to
    ``b`` so the next read is empty.
    """
    run = new_run_dir(spark, "employee_change_capture")
    description = employee_schema_inference(spark, root).collect()
    target_schema = schema_from_description(description, exclude=[SNAPSHOT])
    spark.createDataFrame([], target_schema).write.mode("overwrite").parquet(f"{run}/target")
    staged = read_table(spark, root, TABLE)
    load_by_name(staged.filter(F.col(SNAPSHOT) == a), target_schema).write.mode("append").parquet(f"{run}/target")
    table = spark.read.parquet(f"{run}/target")

    def snapshot_at(n: int) -> DataFrame:
        return table if n == a else load_by_name(staged.filter(F.col(SNAPSHOT) == n), target_schema)

    stream = SnapshotChangeStream(spark, f"{run}/stream", KEY, WATCHED, start=a)
    return stream.consume(snapshot_at, b)


def employee_table_changes(spark: SparkSession, root: str, a: int = 2, b: int = 3) -> DataFrame:
    """Every insert, delete and update between snapshots ``a`` and ``b`` over all columns."""
    return multiset_changes(_snapshot(spark, root, a), _snapshot(spark, root, b), KEY, COLUMNS)


EMPLOYEE_HAS_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT snapshot_no FROM employee_snapshots),
pairs AS (SELECT snapshot_no - 1 AS f, snapshot_no AS t FROM s WHERE snapshot_no > (SELECT min(snapshot_no) FROM s)),
u AS (SELECT pairs.t AS pt, employee_id, dept, job_title, 1 AS d
      FROM employee_snapshots e JOIN pairs ON e.snapshot_no = pairs.t
      UNION ALL
      SELECT pairs.t, employee_id, dept, job_title, -1
      FROM employee_snapshots e JOIN pairs ON e.snapshot_no = pairs.f),
g AS (SELECT pt, employee_id, dept, job_title, SUM(d) AS net FROM u GROUP BY ALL)
SELECT CAST(f AS INTEGER) AS snapshot_from, CAST(t AS INTEGER) AS snapshot_to,
       EXISTS (SELECT 1 FROM g WHERE g.pt = pairs.t AND g.net <> 0) AS has_changes
FROM pairs
"""


def employee_has_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whether dept / job_title changes are pending for each consecutive snapshot pair."""
    staged = read_table(spark, root, TABLE)
    changes = consecutive_snapshot_changes(staged, SNAPSHOT, KEY, WATCHED)
    pending = changes.select("snapshot_to").distinct().withColumn("has_changes", F.lit(True))
    return snapshot_pairs(staged, SNAPSHOT).join(pending, "snapshot_to", "left").select(
        "snapshot_from", "snapshot_to", F.coalesce("has_changes", F.lit(False)).alias("has_changes")
    )


EMPLOYEE_MERGE_APPLY_SQL = f"SELECT {_COLS} FROM employee_snapshots WHERE snapshot_no = 3"


def employee_merge_apply(spark: SparkSession, root: str, a: int = 0, b: int = 3) -> DataFrame:
    """Merge the full-row changes (a -> b) into snapshot ``a`` by employee_id and write it."""
    old = _snapshot(spark, root, a).select(*COLUMNS)
    changes = multiset_changes(old, _snapshot(spark, root, b), KEY, COLUMNS)
    merged = merge_changes(old, changes, KEY, COLUMNS)
    return write_table(merged, new_run_dir(spark, "employee_merge_apply"))


EMPLOYEE_SCD2_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {_COLS}, snapshot_no FROM employee_snapshots),
s AS (SELECT snapshot_no, row_number() OVER (ORDER BY snapshot_no) AS idx
      FROM (SELECT DISTINCT snapshot_no FROM employee_snapshots)),
x AS (SELECT v.*, s.idx - row_number() OVER (PARTITION BY {_COLS} ORDER BY s.idx) AS grp
      FROM v JOIN s USING (snapshot_no))
SELECT {_COLS}, CAST(MIN(snapshot_no) AS INTEGER) AS valid_from, CAST(MAX(snapshot_no) AS INTEGER) AS valid_to,
       MAX(snapshot_no) = (SELECT MAX(snapshot_no) FROM employee_snapshots) AS is_current
FROM x GROUP BY {_COLS}, grp
"""


def employee_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of every employee across all snapshots."""
    return scd2_history(read_table(spark, root, TABLE), SNAPSHOT, KEY, COLUMNS[1:])


EMPLOYEE_DUPLICATE_KEYS_SQL = f"""
WITH g AS (SELECT employee_id, snapshot_no, {", ".join(COLUMNS[1:])}, COUNT(*) AS c
           FROM employee_snapshots GROUP BY ALL)
SELECT employee_id, snapshot_no, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows
FROM g GROUP BY 1, 2 HAVING SUM(c) >= 2
"""


def employee_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Employee ids occurring more than once within one snapshot."""
    return duplicate_keys(read_table(spark, root, TABLE), [KEY, SNAPSHOT], COLUMNS[1:])


# ---------------------------------------------------------------- consumers of changes

CHANGE_OFFSET_HEALTH_SQL = """
WITH s AS (SELECT snapshot_no, row_number() OVER (ORDER BY snapshot_no DESC) AS age
           FROM (SELECT DISTINCT snapshot_no FROM employee_snapshots)),
c AS (SELECT snapshot_no, employee_id, dept, job_title, COUNT(*) AS n FROM employee_snapshots GROUP BY ALL),
v AS (SELECT DISTINCT employee_id, dept, job_title FROM c),
newest AS (SELECT * FROM c WHERE snapshot_no = (SELECT MAX(snapshot_no) FROM s)),
d AS (SELECT s.snapshot_no, SUM(abs(COALESCE(a.n, 0) - COALESCE(b.n, 0))) AS pending
      FROM s CROSS JOIN v
      LEFT JOIN c a ON a.snapshot_no = s.snapshot_no AND (a.employee_id, a.dept, a.job_title) IS NOT DISTINCT FROM
                                                         (v.employee_id, v.dept, v.job_title)
      LEFT JOIN newest b ON (b.employee_id, b.dept, b.job_title) IS NOT DISTINCT FROM (v.employee_id, v.dept, v.job_title)
      WHERE age <= 2 GROUP BY 1)
SELECT s.snapshot_no, age > 2 AS stale, CAST(pending AS BIGINT) AS pending_changes FROM s LEFT JOIN d USING (snapshot_no)
"""


def change_offset_health(spark: SparkSession, root: str, kept: int = 2) -> DataFrame:
    """For a consumer at each snapshot: whether its base has expired, else how many changes wait for it.

    Only the newest ``kept`` snapshots are retained.  Each offset is read the
    way its consumer would read it, which also shows the stale ones.
    """
    staged = read_table(spark, root, TABLE)
    snapshots = retained_snapshots(staged, SNAPSHOT)
    state = new_run_dir(spark, "change_offset_health")
    report = spark.createDataFrame([], "snapshot_no int, stale boolean, pending_changes long")
    for offset in snapshots:
        consumer = SnapshotChangeStream(spark, f"{state}/{offset}", KEY, WATCHED, start=offset, retained=snapshots[:kept])
        try:
            pending = consumer.read(lambda n: staged.filter(F.col(SNAPSHOT) == n), to=snapshots[0])
        except StaleOffset:
            state_of_offset = spark.createDataFrame([(offset, True, None)], report.schema)
        else:
            state_of_offset = pending.agg(F.count(F.lit(1)).alias("pending_changes")).select(
                F.lit(offset).cast("int").alias("snapshot_no"), F.lit(False).alias("stale"), "pending_changes"
            )
        report = report.unionByName(state_of_offset)
    return report


# ---------------------------------------------------------------- corrections

# (column, new value, condition column, condition value), applied one after the other.
CORRECTIONS = [
    ("dept", "Operations", "dept", "Support"),
    ("job_title", "Service Lead", "dept", "Operations"),
    ("country", "Norland", "country", "Calder Isles"),
    ("title", "Dr", "education", "Doctorate"),
]

EMPLOYEE_BULK_UPDATE_SQL = """
WITH a AS (SELECT * EXCLUDE (snapshot_no) REPLACE (CASE WHEN dept = 'Support' THEN 'Operations' ELSE dept END AS dept)
           FROM employee_snapshots WHERE snapshot_no = 0)
SELECT employee_id, first_name, last_name, email, city,
       CASE WHEN country = 'Calder Isles' THEN 'Norland' ELSE country END AS country,
       CASE WHEN education = 'Doctorate' THEN 'Dr' ELSE title END AS title, dept,
       CASE WHEN dept = 'Operations' THEN 'Service Lead' ELSE job_title END AS job_title, education
FROM a
"""


def corrected(employees: DataFrame, updates: list[tuple[str, str, str, str]]) -> DataFrame:
    """``employees`` after an ordered list of updates, in one pass; each sees the results of those before it."""
    return reduce(
        lambda df, update: update_where(df, update[0], F.lit(update[1]), F.col(update[2]) == F.lit(update[3])), updates, employees
    )


def employee_bulk_update(
    spark: SparkSession, root: str, updates: list[tuple[str, str, str, str]] | None = None, name: str | None = None
) -> DataFrame:
    """The employee table after corrections, also seen by the view ``<name>_jobs`` that was defined before them.

    ``name`` is the catalog name of the table to create, by default a fresh one.
    """
    folder = new_run_dir(spark, "employee_bulk_update")
    name = name or "employees_" + folder.rsplit("/", 1)[-1]
    table = VersionedTable(spark, name, folder)
    table.write(_snapshot(spark, root, 0).select(*COLUMNS))
    spark.sql(f"CREATE VIEW {name}_jobs AS SELECT employee_id, dept, job_title FROM {name}")
    table.write(corrected(table.read(), CORRECTIONS if updates is None else updates))
    return table.read()


# ---------------------------------------------------------------- documents

EMPLOYEE_JSON_EXPORT_SQL = f"""
SELECT employee_id, '{{"employee_id":' || employee_id || {" || ".join(
    f"""COALESCE(',"{column}":' || CAST(to_json({column}) AS VARCHAR), '')""" for column in COLUMNS[1:])} || '}}' AS document
FROM employee_snapshots WHERE snapshot_no = (SELECT MAX(snapshot_no) FROM employee_snapshots)
"""


def json_documents(df: DataFrame) -> DataFrame:
    """One column ``document``: each row as a JSON object without white space, with no key for a NULL."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias("document"))


def employee_json_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The newest extract as JSON documents, written to text files in ``folder``, one per line, and read back."""
    staged = read_table(spark, root, TABLE)
    newest = staged.filter(F.col(SNAPSHOT) == staged.agg(F.max(SNAPSHOT)).first()[0])
    folder = folder or new_run_dir(spark, "employee_json_export")
    json_documents(newest.select(*COLUMNS)).write.text(folder)
    written = spark.read.text(folder).withColumnRenamed("value", "document")
    return written.select(F.get_json_object("document", "$.employee_id").cast("long").alias("employee_id"), "document")


# ---------------------------------------------------------------- people with several ids

EMPLOYEE_SAME_PERSON_SQL = """
WITH RECURSIVE k AS (
  SELECT DISTINCT employee_id, NULLIF(lower(trim(email, ' ')), '') AS email, NULLIF(lower(trim(first_name, ' ')), '') AS first,
         NULLIF(lower(trim(last_name, ' ')), '') AS last, NULLIF(lower(trim(city, ' ')), '') AS city FROM employee_snapshots),
link AS (SELECT DISTINCT a.employee_id AS a, b.employee_id AS b FROM k a JOIN k b ON a.email = b.email
         UNION SELECT DISTINCT a.employee_id, b.employee_id FROM k a JOIN k b ON a.first = b.first AND a.last = b.last AND a.city = b.city),
reach(id, other) AS (SELECT employee_id, employee_id FROM k UNION SELECT reach.id, link.b FROM reach JOIN link ON link.a = reach.other),
p AS (SELECT id AS employee_id, MIN(other) AS person_id FROM reach GROUP BY 1),
cur AS (SELECT DISTINCT employee_id, 1 AS held FROM employee_snapshots WHERE snapshot_no = (SELECT MAX(snapshot_no) FROM employee_snapshots)),
s AS (SELECT person_id, COUNT(*) AS id_count, COUNT(held) AS current_ids FROM p LEFT JOIN cur USING (employee_id) GROUP BY 1)
SELECT employee_id, person_id, id_count, current_ids FROM p JOIN s USING (person_id) WHERE id_count > 1
"""


def employee_same_person(spark: SparkSession, root: str) -> DataFrame:
    """Employee ids that belong to a person with several, by equal email or equal name and city.

    Ids that share a value are all linked to the smallest of them, so a value
    that many ids have makes as many links and not all their pairs.
    """
    staged = read_table(spark, root, TABLE)

    def cleaned(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    named = F.struct(*(cleaned(column).alias(column) for column in ("first_name", "last_name", "city")))
    complete = F.when(F.col("named.first_name").isNotNull() & F.col("named.last_name").isNotNull() & F.col("named.city").isNotNull(), F.to_json("named"))
    shared = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (("email", F.col("email")), ("name", complete))]
    values = staged.select(KEY, cleaned("email").alias("email"), named.alias("named")).select(KEY, F.explode(F.array(*shared)).alias("shared"))
    values = materialize(values.filter("shared.value is not null").select(KEY, "shared.*").distinct(), "employee_same_person-values")
    first = values.groupBy("kind", "value").agg(F.min(KEY).alias("dst"), F.max(KEY).alias("last")).filter("dst < last").drop("last")
    links = materialize(values.join(first, ["kind", "value"]).select(F.col(KEY).alias("src"), "dst").filter("src <> dst").distinct(), "employee_same_person-links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    people = connected_components(nodes, links, "employee_same_person").select(F.col("node").alias(KEY), F.col("component").alias("person_id"))
    current = staged.filter(F.col(SNAPSHOT) == staged.agg(F.max(SNAPSHOT)).first()[0]).select(KEY, F.lit(1).alias("held")).distinct()
    sizes = people.join(current, KEY, "left").groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"), F.count("held").alias("current_ids"))
    return people.join(sizes, "person_id").select(KEY, "person_id", "id_count", "current_ids")
