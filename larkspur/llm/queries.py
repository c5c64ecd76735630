"""The operators of this package applied to whole tables.

Each function takes a session and the folder of tables and returns one row
for each document, vector or page (or, for packing, for each packed row).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import bpe
from larkspur.llm.collocations import collocations
from larkspur.llm.embeddings import near_duplicate_vectors
from larkspur.llm.language import LanguageModel, count_contexts
from larkspur.llm.lines import drop_repeated_lines
from larkspur.llm.minhash import near_duplicate_documents
from larkspur.llm.mixing import taken_words
from larkspur.llm.packing import pack_documents
from larkspur.llm.quality import QualityModel
from larkspur.llm.spelling import spelling_variants
from larkspur.llm.toxicity import ToxicityGrammar, labelled_texts
from larkspur.llm.url_rules import judge_urls
from larkspur.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary(folder: str | None = None) -> bytes:
    """The multilingual rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each id."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label and their component."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return taken_words(read_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicate_documents(read_table(spark, folder, "documents"))


def toxicity_grammar(spark: SparkSession, folder: str) -> ToxicityGrammar:
    """The grammar learned from the labelled documents outside fold 0 of 5."""
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    return ToxicityGrammar(labelled_texts(read_table(spark, folder, "documents"), labels))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity; fold 0 of 5 is held out from learning."""
    score = toxicity_grammar(spark, folder).score(F.col("text"))
    scored = read_table(spark, folder, "documents").select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = LanguageModel(count_contexts(docs.filter(fold("doc_id", 4) != 2)))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), model.predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the site rule that decides on its url."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents, packed into rows of 2,048."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary())


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur before, exactly or nearly."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and digest of its token ids, and the digest of what they decode to."""
    ranks = vocabulary()
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.token_ids(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("*", bpe.decoded_bytes(F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with the more frequent spelling that it stands for, if there is one."""
    return spelling_variants(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality; fold 0 of 5 is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = QualityModel(docs, read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
