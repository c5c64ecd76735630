"""Text expressions: query fingerprints and comma-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_fingerprint(text: Column) -> Column:
    """Normalised form of a SQL text, so runs of the same statement group together.

    Lower-case, collapse every whitespace run to one space, trim, then replace
    every run of ASCII digits by ``?``.
    """
    collapsed = F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\x0B\f\r]+", " "))
    return F.regexp_replace(collapsed, r"[0-9]+", "?")


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing ``\\r`` left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields in an unquoted line (commas plus one)."""
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + F.lit(1)).cast("int")


def field(line: Column, position: int) -> Column:
    """The ``position``-th (1-based) unquoted field, NULL past the end or when empty."""
    value = F.when(field_count(line) >= position, F.split_part(line, F.lit(","), F.lit(position)))
    return F.nullif(value, F.lit(""))


def first_field(line: Column) -> Column:
    """Text before the first comma (the whole line when there is none)."""
    return F.substring_index(line, ",", 1)


def copy_target(text: Column) -> Column:
    """The table that a copying statement writes: the word after its first INTO or TABLE, in upper case; NULL without one."""
    return F.nullif(F.regexp_extract(F.upper(text), r"(?<!\S)(?:INTO|TABLE)\s+(\S+)", 1), F.lit(""))


def copy_sources(text: Column) -> Column:
    """The tables that a statement reads: every word after a FROM, JOIN or USING, in upper case."""
    return F.regexp_extract_all(F.upper(text), F.lit(r"(?<!\S)(?:FROM|JOIN|USING)\s+(?=(\S+))"), F.lit(1))
