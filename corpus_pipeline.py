"""Turns raw documents into token ids for training.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the other tables, and returns a DataFrame; ``run`` writes what
each returns as Parquet and hands the written table on.

1. ``toxicity``: documents that the grammar finds toxic go.
2. ``line_dedup``: lines that occurred before, exactly or nearly, are removed.
3. ``near_dedup``: one document of each class of near duplicates stays.
4. ``source_mix``: documents are dropped or repeated so that sources meet their weights.
5. ``encoding``: texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.bpe import token_ids
from larkspur.llm.lines import drop_repeated_lines
from larkspur.llm.minhash import near_duplicate_documents
from larkspur.llm.mixing import mix_sources
from larkspur.llm.queries import toxicity_grammar, vocabulary
from larkspur.operators.common import materialize
from larkspur.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` that score below 0.5; null texts stay."""
    return docs.filter(toxicity_grammar(spark, folder).score(F.col("text")) < 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated lines, with ``n_chars`` brought up to date."""
    cleaned = drop_repeated_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each class of near duplicates; documents without an id stay."""
    kept = near_duplicate_documents(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).unionByName(docs.filter("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` mixed to the weights of their sources; a document can occur up to three times."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with their token ids instead of their texts."""
    others = [name for name in docs.columns if name not in ("text", "token_ids")]
    return docs.select(*others, token_ids(F.col("text"), vocabulary()).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
