"""Payment jobs: typed payments, quarantine of bad dates and weekly totals.

Raw payments arrive as loaded from CSV: the date is text in one of three
layouts (or junk), card names vary in case and padding, and some rows are
re-delivered.  Weekly totals feed a dashboard line chart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import parse_payment_timestamp, week_start
from larkspur.operators.common import materialize
from larkspur.sources.tables import read_table

TABLE = "payments"

PARSED_TS_SQL = """
CASE
  WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN TRY_STRPTIME(payment_date, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(payment_date, '%Y-%m-%d')
  WHEN regexp_full_match(payment_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_STRPTIME(payment_date, '%m/%d/%Y')
END
"""


def typed_payments(payments: DataFrame) -> DataFrame:
    """Adds ``payment_ts`` (NULL when the date does not parse) and ``week``."""
    ts = parse_payment_timestamp(F.col("payment_date"))
    return payments.withColumn("payment_ts", ts).withColumn("week", week_start(F.col("payment_ts")))


def normalised_card(card: F.Column) -> F.Column:
    """Card name without surrounding blanks, lower case; NULL stays NULL."""
    return F.lower(F.trim(card))


PAYMENTS_TYPED_SQL = f"""
SELECT id, {PARSED_TS_SQL} AS payment_ts, lower(trim(card_type)) AS card_type, amount_spent FROM payments
"""


def payments_typed(spark: SparkSession, root: str) -> DataFrame:
    """Payments with a parsed timestamp and a normalised card name."""
    typed = typed_payments(read_table(spark, root, TABLE))
    return typed.select("id", "payment_ts", normalised_card(F.col("card_type")).alias("card_type"), "amount_spent")


PAYMENTS_UNPARSED_DATES_SQL = f"""
SELECT id, payment_date, amount_spent FROM payments WHERE ({PARSED_TS_SQL}) IS NULL
"""


def payments_unparsed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: payments whose date is missing or unreadable."""
    typed = typed_payments(read_table(spark, root, TABLE))
    return typed.filter(F.col("payment_ts").isNull()).select("id", "payment_date", "amount_spent")


PAYMENT_DATE_BOUNDS_SQL = f"""
WITH p AS (SELECT CAST(({PARSED_TS_SQL}) AS DATE) AS d FROM payments)
SELECT MIN(d) AS min_date, MAX(d) AS max_date,
       CAST(date_trunc('week', MIN(d)) AS DATE) AS min_week, CAST(date_trunc('week', MAX(d)) AS DATE) AS max_week,
       COUNT(*) AS rows
FROM p WHERE d IS NOT NULL
"""


def payment_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest parsed date and week: the default bounds of the weekly filter."""
    typed = typed_payments(read_table(spark, root, TABLE)).filter(F.col("payment_ts").isNotNull())
    return typed.agg(
        F.min(F.to_date("payment_ts")).alias("min_date"),
        F.max(F.to_date("payment_ts")).alias("max_date"),
        F.min("week").alias("min_week"),
        F.max("week").alias("max_week"),
        F.count(F.lit(1)).alias("rows"),
    )


WEEKLY_PAYMENT_TOTALS_SQL = f"""
WITH p AS (SELECT {PARSED_TS_SQL} AS ts, amount_spent FROM payments)
SELECT CAST(date_trunc('week', ts) AS DATE) AS payment_date, CAST(SUM(amount_spent) AS DECIMAL(22, 2)) AS amount
FROM p WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def weekly_totals(payments: DataFrame) -> DataFrame:
    """(payment_date = week start, amount) over rows whose date parses, repeats included."""
    typed = typed_payments(payments).filter(F.col("payment_ts").isNotNull())
    return typed.groupBy(F.col("week").alias("payment_date")).agg(F.sum("amount_spent").alias("amount"))


def weekly_payment_totals(
    spark: SparkSession,
    root: str,
    min_date: dt.date | str | None = None,
    max_date: dt.date | str | None = None,
) -> DataFrame:
    """Weekly totals with week starts between ``min_date`` and ``max_date`` (inclusive), by week.

    Bounds default to the earliest and latest week in the data; a lower bound
    after the upper bound is rejected.  The bounds filter the aggregated weeks,
    so it touches one row per week.
    """
    low, high = _as_date(min_date), _as_date(max_date)
    weeks = weekly_totals(read_table(spark, root, TABLE))
    if (low is None) != (high is None):
        first, last = weeks.agg(F.min("payment_date"), F.max("payment_date")).first()
        low, high = low or first, high or last
    if low is not None and high is not None:
        if low > high:
            raise ValueError(f"min_date {low} is after max_date {high}")
        weeks = weeks.filter(F.col("payment_date").between(F.lit(low), F.lit(high)))
    return weeks.orderBy("payment_date")


def _as_date(value: dt.date | str | None) -> dt.date | None:
    """A bound as a date; texts are year-month-day, with or without leading zeros."""
    return dt.date(*map(int, value.split("-"))) if isinstance(value, str) else value


PAYMENTS_DEDUP_SQL = "SELECT DISTINCT * FROM payments"


def payments_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment id, written as a table and read back.

    Rows sharing an id are exact copies, so ``distinct`` removes them with a
    map-side-combined hash aggregate (no sort of the table).
    """
    return materialize(read_table(spark, root, TABLE).distinct(), "payments_dedup")


WEEKLY_TOTALS_BY_CARD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payments),
p AS (SELECT {PARSED_TS_SQL} AS ts, lower(trim(card_type)) AS card, amount_spent FROM d)
SELECT CAST(date_trunc('week', ts) AS DATE) AS week, card, COUNT(*) AS payments,
       CAST(SUM(amount_spent) AS DECIMAL(22, 2)) AS amount
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def weekly_totals_by_card(spark: SparkSession, root: str) -> DataFrame:
    """Per week and normalised card: payments (one per id) and their total."""
    once = read_table(spark, root, TABLE).select("id", "payment_date", "card_type", "amount_spent").distinct()
    typed = typed_payments(once).filter(F.col("payment_ts").isNotNull())
    return typed.groupBy("week", normalised_card(F.col("card_type")).alias("card")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_spent").alias("amount")
    )


PAYMENT_ARRIVAL_LAG_SQL = f"""
WITH p AS (SELECT DISTINCT id, CAST(({PARSED_TS_SQL}) AS DATE) AS d FROM payments),
l AS (SELECT payment_id AS id, CAST(MIN(loaded_at) AS DATE) AS loaded FROM payment_loads GROUP BY 1)
SELECT CAST(date_trunc('week', d) AS DATE) AS week, COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE loaded - d BETWEEN 7 AND 62) AS late_payments,
       CAST(COUNT(*) FILTER (WHERE loaded - d BETWEEN 7 AND 62) AS DOUBLE) / COUNT(*) AS late_share,
       MAX(loaded) AS last_load_day
FROM p JOIN l USING (id) WHERE d IS NOT NULL GROUP BY 1
"""

# A payment is late when it is loaded one to eight full weeks after its date.
LATE_DAYS = (7, 62)


def payment_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per week of payment, how many payments were loaded late and when the last one came in."""
    once = typed_payments(read_table(spark, root, TABLE).select("id", "payment_date").distinct()).filter("payment_ts is not null")
    loads = read_table(spark, root, "payment_loads").groupBy(F.col("payment_id").alias("id"))
    loaded = once.join(loads.agg(F.to_date(F.min("loaded_at")).alias("load_day")), "id")
    late = F.date_diff("load_day", F.to_date("payment_ts")).between(*LATE_DAYS)
    weeks = loaded.groupBy("week").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(late).alias("late_payments"), F.max("load_day").alias("last_load_day")
    )
    return weeks.select("week", "payments", "late_payments", (F.col("late_payments") / F.col("payments")).alias("late_share"), "last_load_day")
