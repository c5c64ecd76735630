"""Phrases whose words occur together far more often than apart, for each language."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.id_filter import set_bits
from larkspur.llm.phrase_trie import PhraseTrie, pair_slots
from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import slices
from larkspur.operators.common import materialize

# Distinct phrases and words that a task holds at most before it lets some go.
_HELD_PHRASES = 2_000_000
_HELD_WORDS = 600_000
_ROWS_PER_BATCH = 50_000


def phrase_counts(docs: DataFrame, common_pairs: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, uses) of the phrases that a ``PhraseTrie`` counts in ``docs`` (lang, text), which hold no nulls.

    The number of all words of a language stands under the empty phrase.  Tasks
    count in tries of bounded size; the runs that these let go meet in the
    partition of their first two words, where they are merged.
    """
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def release(lang: str) -> Iterator[pa.RecordBatch]:
            phrases, uses = tries[lang].release()
            for at in range(0, len(phrases), _ROWS_PER_BATCH):
                part = phrases.slice(at, _ROWS_PER_BATCH).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(part), pa.string()), "phrase": part, "uses": uses.slice(at, _ROWS_PER_BATCH)})

        def close(lang: str) -> Iterator[pa.RecordBatch]:
            while len(tries[lang]):
                yield from release(lang)
            del tries[lang]

        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for texts in slices(batch.column("text").filter(pc.equal(langs, lang))):
                    tries.setdefault(lang, PhraseTrie(common_pairs=common_pairs)).add(texts)
                    while sum(map(len, tries.values())) > _HELD_PHRASES:
                        yield from release(max(tries, key=lambda name: len(tries[name])))
                    if sum(len(trie.ids) for trie in tries.values()) > _HELD_WORDS:
                        yield from close(max(tries, key=lambda name: len(tries[name].ids)))
        for lang in list(tries):
            yield from close(lang)

    runs = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, uses long")
    runs = runs.withColumn("start", F.hash(F.substring_index("phrase", " ", 2))).repartition("lang", "start")
    return runs.groupBy("lang", "start", "phrase").agg(F.sum("uses").alias("uses")).drop("start")


def _pair_table(phrases: DataFrame) -> np.ndarray:
    """The table of bits for the pairs of words among ``phrases``."""

    @F.arrow_udf("long")
    def slot(pairs: pa.Array) -> pa.Array:
        words = np.array([[crc32(word.encode()) for word in pair.split(" ")] for pair in pairs.to_pylist()], dtype=np.uint64).reshape(-1, 2)
        return pa.array(pair_slots(words[:, 0], words[:, 1]).astype(np.int64))

    return set_bits(phrases.filter(F.size(F.split("phrase", " ")) == 2).select(slot("phrase").alias("slot")))


def collocations(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least_uses: int = 10, top: int = 2000, explained_percent: int = 50
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words of each language.

    A phrase is a run of neighbouring words, lower-cased in A-Z, with no
    punctuation mark ``. , ; : ! ?`` or line break between them.  ``a`` counts
    its uses, overlapping ones included, ``n`` all words of its language.  Cut
    after its first or second word it falls into two parts with ``l`` and
    ``r`` uses; of the cuts the one with the least ``score``, a million times
    a * a / (l * r) rounded down, counts, and of equal ones the first.

    Phrases with fewer than ``least_uses`` uses are left out, and so are pairs
    that stand in some longer phrase at least ``explained_percent`` of the time.
    Ties in score go by uses, then by the bytes of the phrase.

    Null texts are empty, and a null language is ``und``.  Rows that repeat
    count again.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    # The parts of a phrase are used at least as often as the phrase.  So only common pairs make up common
    # runs of three, and all parts of a common phrase are in this table, too.
    is_common = (F.col("uses") >= least_uses) | (F.col("phrase") == "")
    pairs = materialize(phrase_counts(texts).filter(is_common), "common-pairs")
    triples = phrase_counts(texts, _pair_table(pairs)).filter((F.col("uses") >= least_uses) & (F.col("phrase") != ""))
    common = materialize(pairs.unionByName(triples), "common-phrases")
    words = F.split("phrase", " ")
    phrases = common.withColumn("words", words).filter(F.size("words") > 1)

    def joined(first: int, count: int) -> Column:
        return F.array_join(F.slice("words", first, count), " ")

    longer = phrases.filter(F.size("words") == 3).select("lang", "uses", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < explained_percent * F.col("uses"))
    )
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), joined(1, k).alias("left"), joined(k + 1, F.size("words") - k).alias("right")),
    )
    left, right = (common.select("lang", F.col("phrase").alias(side), F.col("uses").alias(count)) for side, count in (("left", "l"), ("right", "r")))
    cut = own.select("lang", "phrase", F.col("uses").alias("a"), F.inline(cuts)).join(left, ["lang", "left"]).join(right, ["lang", "right"])
    # Products of counts can pass 64 bits, so they are decimals without a fraction.
    whole = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole["a"] * whole["a"]), whole["l"] * whole["r"])
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    sizes = common.filter("phrase = ''").select("lang", F.col("uses").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
