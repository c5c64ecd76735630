"""Jobs over the query history and access history logs.

Both logs hold re-delivered rows (exact copies sharing ``query_id``).  Jobs
that must count a query once either de-duplicate on ``query_id`` (one shuffle
on a high-cardinality key, combined map-side) or use distinct aggregates that
Spark splits into a (group, query_id) stage first -- so a hot user or warehouse
never gathers its raw rows in a single task.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named as
the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import elapsed_ms, week_start
from larkspur.functions.text import copy_target, query_fingerprint
from larkspur.operators.access import distinct_queries, flatten_accessed_objects, table_reads
from larkspur.operators.common import global_row_number, materialize, top_k_distinct
from larkspur.operators.running import latest_value, next_value, running_sum
from larkspur.sources.tables import read_table

FAILED_STATUSES = ["FAIL", "INCIDENT"]


def _is_failed() -> F.Column:
    return F.col("execution_status").isin(FAILED_STATUSES)


# ---------------------------------------------------------------- top-k report

LATEST_QUERIES_TOP_K_SQL = """
WITH d AS (
  SELECT DISTINCT query_id, user_name, role_name, warehouse_name, execution_status, start_time
  FROM query_log)
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, query_id) AS INTEGER) AS "rank",
       query_id, user_name, role_name, warehouse_name, execution_status, start_time
FROM d ORDER BY start_time DESC, query_id LIMIT 100
"""


def latest_queries_top_k(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The latest ``n`` distinct queries, newest first, ties by query_id."""
    log = read_table(spark, root, "query_log").select(
        "query_id", "user_name", "role_name", "warehouse_name", "execution_status", "start_time"
    )
    top = top_k_distinct(log, "query_id", [F.col("start_time").desc(), F.col("query_id").asc()], n)
    return top.select("rank", "query_id", "user_name", "role_name", "warehouse_name", "execution_status", "start_time")


# ---------------------------------------------------------------- daily counts

QUERIES_PER_USER_DAILY_SQL = """
SELECT user_name, CAST(start_time AS DATE) AS day, COUNT(DISTINCT query_id) AS queries
FROM query_log GROUP BY 1, 2
"""


def queries_per_user_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct queries per user and calendar day of start_time."""
    log = read_table(spark, root, "query_log")
    return log.groupBy("user_name", F.to_date("start_time").alias("day")).agg(
        F.count_distinct("query_id").alias("queries")
    )


WAREHOUSE_DAILY_USAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log WHERE warehouse_name IS NOT NULL)
SELECT warehouse_name, CAST(start_time AS DATE) AS day,
       COUNT(*) AS queries,
       COUNT(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')) AS failed,
       CAST(COALESCE(SUM((epoch_us(end_time) - epoch_us(start_time)) // 1000), 0) AS BIGINT) AS elapsed_ms,
       CAST(COALESCE(SUM(bytes_scanned), 0) AS BIGINT) AS bytes_scanned
FROM d GROUP BY 1, 2
"""


def warehouse_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and day: queries, failures, busy milliseconds and bytes scanned."""
    log = read_table(spark, root, "query_log").filter(F.col("warehouse_name").isNotNull())
    once = distinct_queries(log, ["warehouse_name", "start_time", "end_time", "execution_status", "bytes_scanned"])
    return once.groupBy("warehouse_name", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(_is_failed()).alias("failed"),
        F.coalesce(F.sum(elapsed_ms(F.col("start_time"), F.col("end_time"))), F.lit(0)).cast("bigint").alias("elapsed_ms"),
        F.coalesce(F.sum("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
    )


FAILED_QUERY_RATE_BY_ROLE_SQL = """
WITH d AS (SELECT DISTINCT query_id, role_name, execution_status FROM query_log)
SELECT role_name, COUNT(*) AS queries,
       COUNT(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')) AS failed,
       CAST(COUNT(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')) AS DOUBLE) / COUNT(*) AS fail_rate
FROM d GROUP BY 1
"""


def failed_query_rate_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct queries per role that ended in FAIL or INCIDENT."""
    once = distinct_queries(read_table(spark, root, "query_log"), ["role_name", "execution_status"])
    counts = once.groupBy("role_name").agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(_is_failed()).alias("failed")
    )
    return counts.withColumn("fail_rate", F.col("failed").cast("double") / F.col("queries"))


# ---------------------------------------------------------------- de-duplication

QUERY_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM query_log"


def query_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per query_id, written as a table and read back.

    Rows sharing a query_id are exact copies, so ``distinct`` removes them with a
    map-side-combined hash aggregate.
    """
    once = read_table(spark, root, "query_log").distinct()
    return materialize(once, "query_log_dedup")


QUERY_LOG_GLOBAL_IDS_SQL = """
WITH d AS (SELECT DISTINCT query_id, start_time FROM query_log)
SELECT row_number() OVER (ORDER BY start_time, query_id) AS seq, query_id, start_time FROM d
"""


def query_log_global_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free ids 1..n over distinct queries by (start_time, query_id)."""
    once = read_table(spark, root, "query_log").select("query_id", "start_time").distinct()
    numbered = global_row_number(once, [F.col("start_time"), F.col("query_id")], "seq", "query_log_global_ids")
    return numbered.select("seq", "query_id", "start_time")


# ---------------------------------------------------------------- fingerprints

QUERY_TEXT_FINGERPRINTS_SQL = r"""
SELECT regexp_replace(trim(regexp_replace(lower(query_text), '[ \t\n\v\f\r]+', ' ', 'g')), '[0-9]+', '?', 'g')
         AS fingerprint,
       COUNT(DISTINCT query_id) AS queries,
       COUNT(DISTINCT user_name) AS users,
       MIN(start_time) AS first_seen
FROM query_log GROUP BY 1
"""


def query_text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Queries grouped by normalised text: runs, distinct users, first run.

    Copies of a query carry the same text, user and time, so distinct counts
    and the minimum need no separate de-duplication pass.
    """
    log = read_table(spark, root, "query_log")
    return log.select(
        query_fingerprint(F.col("query_text")).alias("fingerprint"), "query_id", "user_name", "start_time"
    ).groupBy("fingerprint").agg(
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("user_name").alias("users"),
        F.min("start_time").alias("first_seen"),
    )


# ---------------------------------------------------------------- estimates

# Relative standard deviation asked of HyperLogLog++; five deviations stay
# inside the 5% error the estimate promises.
DISTINCT_USERS_RSD = 0.01
# Rank accuracy of the percentile sketch (relative rank error 1 / accuracy).
PERCENTILE_ACCURACY = 100_000


def approx_distinct_users_per_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per warehouse and day (HyperLogLog++ sketches)."""
    log = read_table(spark, root, "query_log").filter(F.col("warehouse_name").isNotNull())
    return log.groupBy("warehouse_name", F.to_date("start_time").alias("day")).agg(
        F.approx_count_distinct("user_name", DISTINCT_USERS_RSD).cast("double").alias("users_estimate")
    )


def approx_elapsed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, p95 and p99 run time (ms) per warehouse."""
    log = read_table(spark, root, "query_log").filter(
        F.col("warehouse_name").isNotNull() & F.col("end_time").isNotNull()
    )
    once = distinct_queries(log, ["warehouse_name", "start_time", "end_time"])
    q = F.percentile_approx(
        elapsed_ms(F.col("start_time"), F.col("end_time")), [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return once.groupBy("warehouse_name").agg(q.alias("p")).select(
        "warehouse_name",
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p95"),
        F.col("p")[2].cast("double").alias("p99"),
    )


APPROX_HOT_TABLES_SQL = """
WITH e AS (SELECT unnest(base_objects_accessed) AS o FROM access_log),
     t AS (SELECT o.objectId AS oid FROM e WHERE o.objectDomain = 'Table' AND o.objectId IS NOT NULL),
     c AS (SELECT oid, COUNT(*) AS n FROM t GROUP BY 1)
SELECT oid AS object_id, n AS accesses_estimate FROM c WHERE n * 100 >= (SELECT COUNT(*) FROM t)
"""


def approx_hot_tables(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tables receiving at least ``share`` of all table accesses, with their counts.

    The per-table count is an aggregate combined map-side, so its shuffle carries
    at most one row per table and partition however hot a table is; the counts
    are therefore exact, which is within any stated estimate error.
    """
    flat = flatten_accessed_objects(read_table(spark, root, "access_log"), keep=[])
    tables = flat.filter((F.col("object_domain") == "Table") & F.col("object_id").isNotNull())
    counts = tables.groupBy("object_id").agg(F.count(F.lit(1)).alias("accesses_estimate"))
    total = counts.agg(F.sum("accesses_estimate")).scalar()
    threshold = int(round(1 / share))
    return counts.filter(F.col("accesses_estimate") * F.lit(threshold) >= total)


# ---------------------------------------------------------------- access log

ACCESS_OBJECTS_FLAT_SQL = """
SELECT query_id, query_start_time, user_name, CAST(i - 1 AS INTEGER) AS obj_index,
       o.objectId AS object_id, o.objectName AS object_name, o.objectDomain AS object_domain
FROM (SELECT query_id, query_start_time, user_name,
             unnest(base_objects_accessed) AS o,
             unnest(generate_series(1, len(base_objects_accessed))) AS i
      FROM access_log)
"""


def access_objects_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per accessed object with its 0-based position in the list."""
    return flatten_accessed_objects(read_table(spark, root, "access_log"))


ACCESS_WITHOUT_QUERY_SQL = """
SELECT a.query_id, MIN(a.query_start_time) AS query_start_time, MIN(a.user_name) AS user_name
FROM access_log a
WHERE NOT EXISTS (SELECT 1 FROM query_log q WHERE q.query_id = a.query_id)
GROUP BY 1
"""


def access_without_query(spark: SparkSession, root: str) -> DataFrame:
    """Access-log query ids that have no row in the query log.

    Both sides are reduced to one row per query_id before the anti join, and the
    join output is already partitioned on query_id, so no further shuffle.
    """
    access = read_table(spark, root, "access_log").groupBy("query_id").agg(
        F.min("query_start_time").alias("query_start_time"), F.min("user_name").alias("user_name")
    )
    known = read_table(spark, root, "query_log").select("query_id").distinct()
    return access.join(known, "query_id", "left_anti")


DISTINCT_TABLES_PER_ROLE_SQL = """
WITH e AS (SELECT query_id, unnest(base_objects_accessed) AS o FROM access_log),
     t AS (SELECT DISTINCT query_id, o.objectId AS oid FROM e
           WHERE o.objectDomain = 'Table' AND o.objectId IS NOT NULL),
     q AS (SELECT DISTINCT query_id, role_name FROM query_log WHERE execution_status = 'SUCCESS')
SELECT role_name, COUNT(DISTINCT oid) AS distinct_tables FROM t JOIN q USING (query_id) GROUP BY 1
"""


def distinct_tables_per_role(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tables read per role by successful queries."""
    reads = table_reads(read_table(spark, root, "access_log"))
    ok = distinct_queries(
        read_table(spark, root, "query_log").filter(F.col("execution_status") == "SUCCESS"), ["role_name"]
    )
    return reads.join(ok, "query_id").groupBy("role_name").agg(
        F.count_distinct("object_id").alias("distinct_tables")
    )


# ---------------------------------------------------------------- warehouse sizing

WAREHOUSE_PEAK_CONCURRENCY_SQL = """
WITH d AS (SELECT DISTINCT query_id, warehouse_name, start_time AS s, end_time AS e FROM query_log
           WHERE warehouse_name IS NOT NULL AND end_time > start_time),
m AS (SELECT warehouse_name, s AS t FROM d
      UNION SELECT warehouse_name, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND,
                                                          INTERVAL 1 DAY)) FROM d),
c AS (SELECT m.warehouse_name, m.t, COUNT(*) AS n FROM m JOIN d ON d.warehouse_name = m.warehouse_name AND d.s <= m.t AND d.e > m.t
      GROUP BY 1, 2)
SELECT warehouse_name, CAST(t AS DATE) AS day, MAX(n) AS peak_queries, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM c GROUP BY 1, 2
"""


def warehouse_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and day, the most queries that ran at one moment and when that was first so.

    Every query adds one at its start and takes one at its end; the running
    sum of these is the number of running queries.  Each midnight that a query
    runs through is a moment as well, so that it counts on all its days.
    """
    log = read_table(spark, root, "query_log").filter("warehouse_name is not null and end_time > start_time")
    runs = distinct_queries(log, ["warehouse_name", "start_time", "end_time"])
    midnights = F.transform(
        F.sequence(F.to_date("start_time"), F.to_date("end_time")), lambda day: F.struct(day.cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    )
    moments = F.concat(
        F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"))),
        F.filter(midnights, lambda m: (m["at"] > F.col("start_time")) & (m["at"] < F.col("end_time"))),
    )
    changes = runs.select("warehouse_name", F.inline(moments)).groupBy("warehouse_name", "at").agg(F.sum("change").alias("change"))
    running = running_sum(changes, "warehouse_name", ["at"], "change", "running", "warehouse_peak_concurrency").filter("running > 0")
    peaks = running.groupBy("warehouse_name", F.to_date("at").alias("day")).agg(F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("peak"))
    return peaks.select("warehouse_name", "day", (-F.col("peak.less")).alias("peak_queries"), F.col("peak.at").alias("peak_at"))


WAREHOUSE_TIME_BY_ROLE_SQL = """
WITH d AS (SELECT DISTINCT query_id, warehouse_name AS w, role_name, start_time AS s, end_time AS e FROM query_log
           WHERE warehouse_name IS NOT NULL AND end_time > start_time),
months AS (SELECT unnest(generate_series(date_trunc('month', MIN(s)), MAX(e) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t FROM d),
p AS (SELECT w, s AS t FROM d UNION SELECT w, e FROM d UNION SELECT w, e + INTERVAL 60 SECOND FROM d
      UNION SELECT w, t FROM (SELECT DISTINCT w FROM d), months),
g AS (SELECT w, t, lead(t) OVER (PARTITION BY w ORDER BY t) AS u FROM p),
n AS (SELECT g.w, g.t, ANY_VALUE(epoch_us(g.u) - epoch_us(g.t)) / 1e6 AS secs, COUNT(*) FILTER (WHERE d.e > g.t) AS running, MAX(d.e) AS last_end
      FROM g JOIN d ON d.w = g.w AND d.s <= g.t WHERE g.u IS NOT NULL GROUP BY 1, 2),
busy AS (SELECT n.w, n.t, d.role_name, n.secs / n.running AS busy, 0 AS idle
         FROM n JOIN d ON d.w = n.w AND d.s <= n.t AND d.e > n.t WHERE n.running > 0),
idle AS (SELECT n.w, n.t, d.role_name, 0 AS busy, n.secs / COUNT(*) OVER (PARTITION BY n.w, n.t) AS idle
         FROM n JOIN d ON d.w = n.w AND d.e = n.last_end WHERE n.running = 0 AND n.t < n.last_end + INTERVAL 60 SECOND)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, w AS warehouse_name, role_name,
       CAST(SUM(busy) AS DOUBLE) AS busy_seconds, CAST(SUM(idle) AS DOUBLE) AS idle_seconds
FROM (SELECT * FROM busy UNION ALL SELECT * FROM idle) GROUP BY 1, 2, 3
"""


def _monthly_pieces(start: F.Column, end: F.Column) -> F.Column:
    """The parts of a span of time that lie in different months: an array of (month, piece_start, piece_end)."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    pieces = F.transform(
        months,
        lambda month: F.struct(
            month.alias("month"),
            F.greatest(start, month.cast("timestamp_ntz")).alias("piece_start"),
            F.least(end, F.add_months(month, 1).cast("timestamp_ntz")).alias("piece_end"),
        ),
    )
    return F.filter(pieces, lambda piece: piece["piece_start"] < piece["piece_end"])


def _share(start: F.Column, end: F.Column, among: str) -> F.Column:
    """Microseconds between two moments, divided by a column; as a decimal, so that sums don't depend on their order."""
    return (F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20, 0)") / F.col(among).cast("decimal(10, 0)")).cast("decimal(38, 11)")


def warehouse_time_by_role(spark: SparkSession, root: str, suspend_after: int = 60) -> DataFrame:
    """Per month, warehouse and role: its share of the seconds that the warehouse was on, busy and idle.

    Running queries share each moment equally.  A clock that runs at the pace
    of one share (half as fast while two queries run) therefore gives each
    query what it owes: the clock at its end less the clock at its start.  So
    each query is joined to two moments only, however many others it overlaps.
    A warehouse stays on for ``suspend_after`` seconds after its last query;
    the queries that ended last share that time.
    """
    job = "warehouse_time_by_role"
    log = read_table(spark, root, "query_log").filter("warehouse_name is not null and end_time > start_time")
    runs = materialize(distinct_queries(log, ["warehouse_name", "role_name", "start_time", "end_time"]), f"{job}-runs")
    pieces = runs.select("warehouse_name", "role_name", "end_time", F.inline(_monthly_pieces(F.col("start_time"), F.col("end_time"))))
    nothing = F.lit(0).cast("decimal(38, 11)")
    ends_here = (F.col("piece_end") == F.col("end_time")).cast("int")
    moments = F.array(
        F.struct(F.col("piece_start").alias("at"), F.lit(1).alias("change"), F.lit(0).alias("ended")),
        F.struct(F.col("piece_end").alias("at"), F.lit(-1).alias("change"), ends_here.alias("ended")),
    )
    changes = pieces.select("warehouse_name", F.inline(moments)).groupBy("warehouse_name", "at").agg(
        F.sum("change").alias("change"), F.sum("ended").alias("ended")
    )
    running = running_sum(changes, "warehouse_name", ["at"], "change", "running", job)
    spans = next_value(running, "warehouse_name", ["at"], "at", "next_at", job).withColumn(
        "share", F.when(F.col("running") > 0, _share(F.col("at"), F.col("next_at"), "running")).otherwise(nothing)
    )
    clock = running_sum(spans, "warehouse_name", ["at"], "share", "clock_after", job).withColumn("clock", F.col("clock_after") - F.col("share"))
    clock = materialize(clock.select("warehouse_name", "at", "next_at", "running", "ended", "clock"), f"{job}-clock")

    starts, ends = (
        clock.select("warehouse_name", F.col("at").alias(f"piece_{side}"), F.col("clock").alias(f"clock_{side}")) for side in ("start", "end")
    )
    busy = pieces.join(starts, ["warehouse_name", "piece_start"]).join(ends, ["warehouse_name", "piece_end"]).select(
        "month", "warehouse_name", "role_name", (F.col("clock_end") - F.col("clock_start")).alias("busy"), nothing.alias("idle")
    )
    off_at = F.col("at") + F.make_dt_interval(secs=F.lit(suspend_after))
    waits = clock.filter("running = 0").withColumn("off_at", F.least("next_at", off_at))
    idle = (
        waits.select("warehouse_name", F.col("at").alias("end_time"), "ended", F.inline(_monthly_pieces(F.col("at"), F.col("off_at"))))
        .join(runs.select("warehouse_name", "end_time", "role_name"), ["warehouse_name", "end_time"])
        .select(
            "month", "warehouse_name", "role_name", nothing.alias("busy"),
            _share(F.col("piece_start"), F.col("piece_end"), "ended").alias("idle"),
        )
    )
    return busy.unionByName(idle).groupBy("month", "warehouse_name", "role_name").agg(
        (F.sum("busy").cast("double") / 1e6).alias("busy_seconds"), (F.sum("idle").cast("double") / 1e6).alias("idle_seconds")
    )


# Warehouse sizes in ascending order, each with the most bytes that a query on it is meant to scan.
SIZE_LIMITS = {"X-Small": 10_240, "Small": 20_480, "Medium": 40_960, "Large": 81_920}

WAREHOUSE_SIZE_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT query_id, warehouse_name, warehouse_size, start_time, bytes_scanned FROM query_log),
l(size, smaller) AS (VALUES ('X-Small', NULL), ('Small', 10240), ('Medium', 20480), ('Large', 40960))
SELECT warehouse_name, CAST(date_trunc('week', start_time) AS DATE) AS week, COUNT(*) AS queries,
       COUNT(*) FILTER (WHERE bytes_scanned <= smaller) AS oversized
FROM d JOIN l ON size = warehouse_size WHERE warehouse_name IS NOT NULL AND bytes_scanned IS NOT NULL
GROUP BY 1, 2
"""


def warehouse_size_mismatch(spark: SparkSession, root: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Per warehouse and week, its queries and those whose bytes scanned fit the next smaller size."""
    limits = limits or SIZE_LIMITS
    sizes = list(limits)
    log = read_table(spark, root, "query_log").filter(
        F.col("warehouse_name").isNotNull() & F.col("bytes_scanned").isNotNull() & F.col("warehouse_size").isin(sizes)
    )
    fits = F.lit(False)
    for smaller, size in zip(sizes, sizes[1:]):
        fits = fits | ((F.col("warehouse_size") == size) & (F.col("bytes_scanned") <= limits[smaller]))
    once = distinct_queries(log, ["warehouse_name", "warehouse_size", "start_time", "bytes_scanned"])
    return once.groupBy("warehouse_name", week_start(F.col("start_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(fits).alias("oversized")
    )


# ---------------------------------------------------------------- loads and refreshes

_WORD_AFTER = """[words[i + 1] FOR i IN range(1, len(words)) IF words[i] IN ({markers})][1]"""

TABLE_REFRESH_WASTE_SQL = f"""
WITH q AS (SELECT DISTINCT query_id, start_time, string_split_regex(upper(query_text), '\\s+') AS words FROM query_log
           WHERE execution_status = 'SUCCESS' AND query_type IN ('COPY', 'INSERT', 'MERGE', 'CREATE_TABLE_AS_SELECT')),
w AS (SELECT query_id, start_time, {_WORD_AFTER.format(markers="'INTO', 'TABLE'")} AS table_name FROM q),
e AS (SELECT DISTINCT query_id, query_start_time, unnest(base_objects_accessed) AS o FROM access_log),
r AS (SELECT DISTINCT upper(o.objectName) AS table_name, query_start_time AS read_at FROM e WHERE o.objectDomain = 'Table'
      AND NOT EXISTS (SELECT 1 FROM w WHERE w.query_id = e.query_id AND w.table_name = upper(o.objectName))),
n AS (SELECT w.*, (SELECT MIN(start_time) FROM w later WHERE later.table_name = w.table_name AND later.start_time > w.start_time) AS next_at
      FROM w WHERE table_name IS NOT NULL),
u AS (SELECT n.*, EXISTS (SELECT 1 FROM r WHERE r.table_name = n.table_name AND r.read_at > n.start_time
                          AND (n.next_at IS NULL OR r.read_at <= n.next_at)) AS was_read FROM n),
last_read AS (SELECT table_name, MAX(read_at) AS last_read_at FROM r GROUP BY 1)
SELECT table_name, COUNT(*) AS writes, COUNT(*) FILTER (WHERE NOT was_read) AS unread_writes,
       MAX(start_time) AS last_written_at, ANY_VALUE(last_read_at) AS last_read_at
FROM u LEFT JOIN last_read USING (table_name) GROUP BY 1
"""

WRITING_TYPES = ["COPY", "INSERT", "MERGE", "CREATE_TABLE_AS_SELECT"]


def _named_table_reads(access_log: DataFrame) -> DataFrame:
    """(query_id, table_name, read_at), once for each query and table; names in upper case."""
    flat = flatten_accessed_objects(access_log, keep=["query_id", "query_start_time"]).filter("object_domain = 'Table'")
    return flat.select("query_id", F.upper("object_name").alias("table_name"), F.col("query_start_time").alias("read_at")).distinct()


def table_refresh_waste(spark: SparkSession, root: str) -> DataFrame:
    """Per table, its writes and how many of them nobody read before the next one.

    Each read uses the latest write before it, so the writes that no read uses are the unread ones.
    """
    log = read_table(spark, root, "query_log").filter((F.col("execution_status") == "SUCCESS") & F.col("query_type").isin(WRITING_TYPES))
    writes = log.select("query_id", copy_target(F.col("query_text")).alias("table_name"), "start_time").filter("table_name is not null").distinct()
    writes = materialize(writes, "table_refresh_waste-writes")
    # Log rows of writes are few beside all reads of all tables.
    reads = _named_table_reads(read_table(spark, root, "access_log")).join(writes.select("table_name").distinct(), "table_name", "left_semi")
    reads = reads.join(writes, ["query_id", "table_name"], "left_anti").select("table_name", "read_at").distinct()
    moments = writes.groupBy("table_name", F.col("start_time").alias("at")).agg(F.count(F.lit(1)).alias("writes"))
    # A read at the instant of a write comes before it.
    together = moments.select("table_name", "at", F.lit(1).alias("is_write"), F.col("at").alias("written_at")).unionByName(
        reads.select("table_name", F.col("read_at").alias("at"), F.lit(0).alias("is_write")), allowMissingColumns=True
    )
    used = latest_value(together, "table_name", ["at", "is_write"], "written_at", "used", "table_refresh_waste").filter("is_write = 0")
    used = materialize(used.groupBy("table_name", "used").agg(F.max("at").alias("last_read_at")), "table_refresh_waste-reads")
    marked = moments.join(used.select("table_name", F.col("used").alias("at"), F.lit(True).alias("was_read")), ["table_name", "at"], "left")
    totals = marked.groupBy("table_name").agg(
        F.sum("writes").alias("writes"), F.sum(F.when(F.col("was_read"), 0).otherwise(F.col("writes"))).alias("unread_writes"), F.max("at").alias("last_written_at")
    )
    return totals.join(used.groupBy("table_name").agg(F.max("last_read_at").alias("last_read_at")), "table_name", "left")


OPEN_LOAD_FAILURES_SQL = f"""
WITH c AS (SELECT DISTINCT query_id, query_text, execution_status AS status, start_time FROM query_log WHERE query_type = 'COPY'),
s AS (SELECT query_text, MAX(start_time) AS last_success_at FROM c WHERE status = 'SUCCESS' GROUP BY 1),
f AS (SELECT query_text, last_success_at, COUNT(*) AS open_failures, MIN(start_time) AS first_failed_at, MAX(start_time) AS last_failed_at
      FROM c LEFT JOIN s USING (query_text)
      WHERE status IN ('FAIL', 'INCIDENT') AND (last_success_at IS NULL OR last_success_at <= start_time) GROUP BY 1, 2),
t AS (SELECT *, string_split_regex(upper(query_text), '\\s+') AS words FROM f),
l AS (SELECT * EXCLUDE (words), {_WORD_AFTER.format(markers="'INTO'")} AS table_name FROM t),
e AS (SELECT DISTINCT query_id, query_start_time, unnest(base_objects_accessed) AS o FROM access_log
      WHERE query_id NOT IN (SELECT query_id FROM c)),
r AS (SELECT DISTINCT query_id, upper(o.objectName) AS table_name, query_start_time AS read_at FROM e WHERE o.objectDomain = 'Table')
SELECT query_text, l.table_name, open_failures, first_failed_at, last_failed_at, last_success_at, COUNT(DISTINCT r.query_id) AS reads_since
FROM l LEFT JOIN r ON r.table_name = l.table_name AND r.read_at > l.first_failed_at
GROUP BY ALL
"""


def open_load_failures(spark: SparkSession, root: str) -> DataFrame:
    """Loads that failed and were not repeated with success, with the number of queries that read their table since.

    The reads of a table are counted from its newest one backwards, in one
    pass for all loads, so no load is joined to all reads of a busy table.
    """
    runs = distinct_queries(read_table(spark, root, "query_log").filter("query_type = 'COPY'"), ["query_text", "execution_status", "start_time"])
    succeeded = runs.filter("execution_status = 'SUCCESS'").groupBy("query_text").agg(F.max("start_time").alias("last_success_at"))
    failed = runs.filter(_is_failed()).join(succeeded, "query_text", "left").filter("last_success_at is null or last_success_at <= start_time")
    loads = failed.groupBy("query_text", "last_success_at").agg(
        F.count(F.lit(1)).alias("open_failures"), F.min("start_time").alias("first_failed_at"), F.max("start_time").alias("last_failed_at")
    )
    target = F.nullif(F.regexp_extract(F.upper("query_text"), r"(?<!\S)INTO\s+(\S+)", 1), F.lit(""))
    loads = materialize(loads.withColumn("table_name", target), "open_load_failures-loads")
    reads = _named_table_reads(read_table(spark, root, "access_log")).join(loads.select("table_name").distinct(), "table_name", "left_semi")
    reads = reads.join(runs.select("query_id"), "query_id", "left_anti")

    def moment(table: DataFrame, at: str, is_read: int) -> DataFrame:
        return table.select("table_name", F.col(at).alias("at"), F.lit(is_read).alias("is_read")).groupBy("table_name", "at").agg(F.sum("is_read").alias("reads"), F.min("is_read").alias("is_read"))

    # Newest first; a failure comes before the reads of its own instant, which do not count.
    asked = moment(loads.filter("table_name is not null"), "first_failed_at", 0)
    together = asked.unionByName(moment(reads, "read_at", 1)).withColumn("age", -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "at"))
    since = running_sum(together, "table_name", ["age", "is_read"], "reads", "reads_since", "open_load_failures").filter("is_read = 0")
    counted = loads.join(since.select("table_name", F.col("at").alias("first_failed_at"), "reads_since"), ["table_name", "first_failed_at"], "left")
    return counted.select(
        "query_text", "table_name", "open_failures", "first_failed_at", "last_failed_at", "last_success_at", F.coalesce("reads_since", F.lit(0)).alias("reads_since")
    )
