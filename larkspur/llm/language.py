"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import slices, text_bytes

# Symbols of the context trees: 0 for everything in ASCII that is no letter, 1 to 26 for a
# to z, the others for the bytes of further characters.  Two bytes of context are enough to
# tell languages apart in a sentence, and keep a tree at 3.5 MB.
SYMBOLS = 96
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % (SYMBOLS - 27)

UNKNOWN = "und"


def _contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes, offsets): each byte with the two before it as one number; texts start after two non-letters."""
    data, offsets = text_bytes(texts)
    symbols = _SYMBOL[data[: offsets[-1]]]
    codes = symbols.copy()
    codes[1:] += SYMBOLS * symbols[:-1]
    codes[2:] += SYMBOLS * SYMBOLS * symbols[:-2]
    filled = offsets[:-1][np.diff(offsets) > 0]
    codes[filled] = symbols[filled]
    second = offsets[:-1][np.diff(offsets) > 1] + 1
    codes[second] = symbols[second] + SYMBOLS * symbols[second - 1]
    return codes, offsets


def count_contexts(texts: DataFrame) -> DataFrame:
    """(lang, code, uses): how often each byte follows each two bytes, over all rows of ``texts`` (text, lang)."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(SYMBOLS**3, dtype=np.int64))
                for part in slices(pa.array(rows["text"], pa.string())):
                    total += np.bincount(_contexts(part)[0], minlength=SYMBOLS**3)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "code": seen, "uses": total[seen]})

    counted = texts.filter("lang is not null and text is not null").select("text", "lang")
    return counted.mapInPandas(count, "lang string, code int, uses long").groupBy("lang", "code").agg(F.sum("uses").alias("uses"))


def code_lengths(uses: np.ndarray) -> np.ndarray:
    """Bits that one language's context tree takes for each byte in each context.

    A context gives each byte it has seen n times the probability n / (N + D),
    with N uses and D different bytes in all, and escapes to the next shorter
    context with D / (N + D).  Unseen contexts pass on to the shorter one.
    """
    shorter = np.full(SYMBOLS, 1 / SYMBOLS)
    tree = uses.reshape((SYMBOLS,) * 3).astype(np.float64)
    for counts in (tree.sum(axis=(0, 1)), tree.sum(axis=0), tree):
        total, different = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
        escape = np.where(total > 0, different / np.maximum(total + different, 1), 1)
        shorter = np.where(counts > 0, counts / np.maximum(total + different, 1), escape * shorter)
    return -np.log2(shorter).astype(np.float32).ravel()


class LanguageModel:
    """Code lengths of every learned language; one tree of fixed size for each."""

    def __init__(self, contexts: DataFrame):
        """Freeze the statistics of ``count_contexts``: at most 96 cubed numbers for each language."""
        counted = contexts.toPandas()
        self.languages = sorted(counted["lang"].unique())
        self.trees = []
        for lang in self.languages:
            rows = counted[counted["lang"] == lang]
            uses = np.zeros(SYMBOLS**3)
            uses[rows["code"]] = rows["uses"]
            self.trees.append(code_lengths(uses))

    def predict(self, text: Column) -> Column:
        """Struct of ``lang``, the language that codes the text shortest, and ``score``, its share of the likelihood.

        Texts that are null or have no letter, and all texts if nothing was
        learned, are ``und`` with score 0.  Ties go to the first language in order.
        """
        ship_package()
        languages = np.array([*self.languages, UNKNOWN], dtype=object)
        trees = SparkSession.active().sparkContext.broadcast(self.trees)

        @F.arrow_udf("struct<lang: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            best, scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for part in slices(texts):
                codes, offsets = _contexts(part)
                lettered = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                bits = np.zeros((len(part), len(languages) - 1))
                filled = np.flatnonzero(np.diff(offsets))
                for k, tree in enumerate(trees.value if len(filled) else []):
                    bits[filled, k] = np.add.reduceat(tree[codes], offsets[:-1][filled], dtype=np.float64)
                if not trees.value:
                    lettered[:] = False
                choice = np.full(len(part), len(languages) - 1)
                score = np.zeros(len(part))
                if lettered.any():
                    choice[lettered] = bits[lettered].argmin(axis=1)
                    more = bits[lettered] - bits[lettered].min(axis=1, keepdims=True)
                    score[lettered] = 1 / np.exp2(-more).sum(axis=1)
                best.append(choice)
                scores.append(score)
            return pa.StructArray.from_arrays(
                [pa.array(languages[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"]
            )

        return identify(text)
