"""Scoring the quality of texts by how they are written, not by what they say."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.additive_model import AdditiveModel
from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import hash_words, shingles, slices

# Kinds of bytes whose share in a text, and in its worst window, is a feature.
_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,", "breaks": b"\n", "symbols": b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"}
_KIND = np.zeros((len(_KINDS), 256), dtype=bool)
for _row, _bytes in zip(_KIND, _KINDS.values()):
    _row[list(_bytes)] = True
_WINDOW = 256
FEATURES = [
    "words", "word length", "repeated neighbours", "distinct words", "repeated phrases",
    *(f"{kind}, {part}" for kind in _KINDS for part in ("in all", "worst window")),
]


def _shares_of_bytes(texts: pa.Array) -> list[np.ndarray]:
    """For each kind of bytes, its share in every text and the greatest share in one of the text's windows."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sizes, filled = np.diff(offsets), np.flatnonzero(np.diff(offsets))
    shares = [np.zeros(len(texts)) for _ in range(2 * len(_KINDS))]
    if len(filled):
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        windows = -(-sizes[filled] // _WINDOW)
        first = np.cumsum(windows) - windows
        starts = np.repeat(offsets[filled] - offsets[0], windows) + (np.arange(windows.sum()) - np.repeat(first, windows)) * _WINDOW
        lengths = np.diff(np.append(starts, len(data)))
        for k, kind in enumerate(_KIND):
            found = np.add.reduceat(kind[data].astype(np.int64), starts)
            shares[2 * k][filled] = np.add.reduceat(found, first) / sizes[filled]
            # The last window of a text can be short, so shares are of whole windows.
            shares[2 * k + 1][filled] = np.maximum.reduceat(found / np.maximum(lengths, _WINDOW), first)
    return shares


def _distinct_share(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The share of the terms of each text that occur for the first time; 1 for texts without terms."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    distinct = np.unique(owner << np.uint64(44) | hashes >> np.uint64(20)) >> np.uint64(44)
    return np.where(counts > 0, np.bincount(distinct.astype(np.int64), minlength=len(counts)) / np.maximum(counts, 1), 1.0)


def text_features(texts: pa.Array) -> np.ndarray:
    """(texts, FEATURES) of every whole text; null texts are empty."""
    parts = [np.zeros((0, len(FEATURES)))]
    for part in slices(texts):
        hashes, counts, _ = hash_words(part)
        owner = np.repeat(np.arange(len(counts)), counts)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
        sizes = pc.binary_length(part).fill_null(0).to_numpy(zero_copy_only=False)
        some = np.maximum(counts, 1)
        columns = [
            np.log1p(counts), sizes / some, np.bincount(owner[again], minlength=len(counts)) / some,
            _distinct_share(hashes, counts), 1 - _distinct_share(*shingles(hashes, counts, 5)), *_shares_of_bytes(part),
        ]
        parts.append(np.stack(columns, axis=1))
    return np.concatenate(parts)


class QualityModel:
    """A quality score learned from labelled texts."""

    def __init__(self, docs: DataFrame, labels: DataFrame, most: int = 50_000):
        """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality: 0 or 1) mark.

        About ``most`` labels are used, chosen by a hash of their ids, or all
        if there are fewer, so what the model is fitted on has a fixed size.
        Null texts count as empty; null ids and other labels are left out, and
        a label that occurs twice counts once.
        """
        ship_package()
        labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("doc_id is not null and quality in (0, 1)").distinct()
        steps = 1 << 40
        chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < min(steps, steps * most // max(labels.count(), 1)))

        @F.arrow_udf("array<double>")
        def features(texts: pa.Array) -> pa.Array:
            rows = text_features(texts)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))

        marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        rows = marked.select("doc_id", "quality", features("text").alias("features")).toPandas().sort_values(["doc_id", "quality"])
        table = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
        self.model = AdditiveModel(table, rows["quality"].to_numpy(dtype=np.float64))

    def score(self, text: Column) -> Column:
        """How likely a text is good, 0 to 1, from the whole text; null texts are empty.

        Without labels of both kinds, every text gets the share of good ones, or 0.5.
        """
        ship_package()
        model = self.model

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(model.score(text_features(texts)))

        return score(text)
