"""Tag history to current tag values, allowed-value checks and role clearances.

A tag target is (domain, object_name, column_name, tag_name); NULL column names
compare equal.  The current value of a target is the value of its latest event
by (event_time, tag_event_id); an UNSET as latest event removes the value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.levels import (
    UNKNOWN_ROLE_LEVEL,
    ladder_level,
    parsed_level,
)

TARGET = ["domain", "object_name", "column_name", "tag_name"]

# Allowed values of the governed tags, compared exactly (case and blanks matter).
ALLOWED_TAG_VALUES = {
    "SECURITY_CLASS": ["Top Secret Tier A+++", "Tier B", "Internal", "Public", "Restricted"],
    "SECURITY_LEVEL": ["LEVEL_0", "LEVEL_1", "LEVEL_2", "LEVEL_3"],
}


def current_tags(tag_events: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Current value per tag target, after sets and unsets, optionally as of a time.

    ``max_by`` over the event order is an ordinary aggregate, so it is combined
    map-side before the shuffle on the target; repeated events collapse there.
    """
    events = tag_events
    if as_of is not None:
        events = events.filter(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = events.groupBy(*TARGET).agg(
        F.max_by(
            F.struct("action", "tag_value", "object_id"),
            F.struct("event_time", "tag_event_id"),
        ).alias("last")
    )
    return latest.filter(F.col("last.action") != "UNSET").select(
        *TARGET, F.col("last.object_id").alias("object_id"), F.col("last.tag_value").alias("tag_value")
    )


def tag_value_violations(current: DataFrame, allowed: dict[str, list[str]] = ALLOWED_TAG_VALUES) -> DataFrame:
    """Current values of governed tags that are not among the tag's allowed values."""
    checks = None
    for tag, values in allowed.items():
        bad = (F.col("tag_name") == tag) & ~F.coalesce(F.col("tag_value").isin(values), F.lit(False))
        checks = bad if checks is None else (checks | bad)
    return current.filter(checks).select(*TARGET, "tag_value")


def table_tag_values(current: DataFrame, tag_name: str) -> DataFrame:
    """(object_id, tag_value) of TABLE targets carrying ``tag_name``."""
    return current.filter((F.col("domain") == "TABLE") & (F.col("tag_name") == tag_name)).select(
        "object_id", "tag_value"
    )


def normalised_class(value: Column) -> Column:
    """A security class compared loosely: surrounding blanks dropped, lower case."""
    return F.lower(F.trim(value))


def role_clearances(tag_events: DataFrame, roles: DataFrame, tag_name: str = "SECURITY_LEVEL") -> DataFrame:
    """Current clearance tag of each role in ``roles`` (matched ignoring case).

    Returns role_name, tag_value (NULL when the role has none) and the level
    under the fixed ladder and under the parsed-number rule.
    """
    role_events = tag_events.filter((F.col("domain") == "ROLE") & (F.col("tag_name") == tag_name)).withColumn(
        "role_key", F.upper("object_name")
    )
    latest = role_events.groupBy("role_key").agg(
        F.max_by(F.struct("action", "tag_value"), F.struct("event_time", "tag_event_id")).alias("last")
    )
    values = latest.select(
        "role_key", F.when(F.col("last.action") != "UNSET", F.col("last.tag_value")).alias("tag_value")
    )
    return (
        roles.withColumn("role_key", F.upper("role_name"))
        .join(F.broadcast(values), "role_key", "left")
        .select(
            "role_name",
            "tag_value",
            ladder_level(F.col("tag_value"), UNKNOWN_ROLE_LEVEL).alias("ladder_level"),
            parsed_level(F.col("tag_value"), UNKNOWN_ROLE_LEVEL).alias("parsed_level"),
        )
    )


def column_tags(current: DataFrame, table_name: str, tag_name: str) -> DataFrame:
    """(column_key, tag_value) of column tags on one table; column_key is upper case."""
    return current.filter(
        (F.col("domain") == "COLUMN") & (F.col("object_name") == table_name) & (F.col("tag_name") == tag_name)
    ).select(F.upper("column_name").alias("column_key"), "tag_value")
