"""Staged JSON documents held one per row, parsed into Spark's VARIANT type.

Each document is parsed where it lies (no single multi-line file task);
``try_parse_json`` gives NULL for invalid text, which is how bad documents are
quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# What Spark's JSON parser takes.  A text beyond that may be valid, so it fails the job instead of counting as invalid.
DEEPEST = 1000
LARGEST_BYTES = 16 * 1024 * 1024


def parse_documents(docs: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Valid documents with their parsed value in column ``doc``."""
    keep = keep if keep is not None else [c for c in docs.columns if c != body]
    checked = docs.select(*keep, F.col(body).alias("_text"), _sealed(docs, body).alias("_sealed"), F.sha2(body, 256).alias("_seal"))
    return checked.filter(_holds_one_value("_seal")).select(*keep, F.try_variant_get("_sealed", "$[0]", "variant").alias("doc"))


def invalid_documents(docs: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``body`` is not valid JSON (the quarantine)."""
    keep = keep if keep is not None else [c for c in docs.columns if c != body]
    checked = docs.select(*keep, F.col(body).alias("_text"), _sealed(docs, body).alias("_sealed"), F.sha2(body, 256).alias("_seal"))
    return checked.filter(~_holds_one_value("_seal")).select(*keep)


def _sealed(docs: DataFrame, body: str) -> Column:
    """The text parsed as the first item of an array whose last item is the text's digest.

    The parser alone accepts anything after a value.  Inside an array, what
    follows the value has to be the digest, or the text was not one value.
    Repeated keys are valid JSON; the last one counts.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), F.sha2(body, 256), F.lit('"]')))


def _holds_one_value(seal: str) -> Column:
    one_value = F.coalesce(F.try_variant_get("_sealed", "$[1]", "string") == F.col(seal), F.lit(False))
    beyond = F.col("_sealed").isNull() & ((F.octet_length("_text") > LARGEST_BYTES) | (_nesting(F.col("_text")) >= DEEPEST))
    message = F.lit(f"a document nests deeper than {DEEPEST - 1} levels or is larger than {LARGEST_BYTES} bytes, which is beyond the JSON parser")
    return F.when(F.coalesce(beyond, F.lit(False)), F.raise_error(message).cast("boolean")).otherwise(one_value)


def _nesting(text: Column) -> Column:
    """How deep arrays and objects nest; 0 without a closer look where there are too few brackets to matter."""
    bare = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    steps = F.transform(F.split(F.regexp_replace(bare, r"[^\[\]{}]+", ""), ""), lambda c: F.when(c.isin("[", "{"), 1).when(c.isin("]", "}"), -1).otherwise(0))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    deepest = F.aggregate(
        steps, start, lambda at, step: F.struct((at["now"] + step).alias("now"), F.greatest(at["most"], at["now"] + step).alias("most")), lambda at: at["most"]
    )
    return F.when(F.regexp_count(text, F.lit(r"[\[{]")) >= DEEPEST, deepest).otherwise(0)


def key_path(key: str, *rest: str) -> str:
    """A VARIANT path addressing ``key`` (spaces and slashes allowed) and further steps."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']" + "".join(rest)


def text_at(value: Column, key: str, *rest: str) -> Column:
    """The value under ``key`` as text; NULL when absent or JSON null."""
    return F.try_variant_get(value, key_path(key, *rest), "string")


def array_at(value: Column, key: str | None = None) -> Column:
    """The array under ``key`` (or the value itself) as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(value, "$" if key is None else key_path(key), "array<variant>")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, null, array or object."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )
