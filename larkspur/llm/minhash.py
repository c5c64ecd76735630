"""Near-duplicate documents by weighted minhash over word shingles (BagMinHash)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.id_filter import keep_likely
from larkspur.llm.linking import Pairs, Union, compare_in_cells, root_edges
from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import hash_words, mix64, shingles, slices
from larkspur.operators.common import materialize
from larkspur.operators.components import connected_components

BANDS = 32
BAND_ROWS = 5
_COMPONENTS = BANDS * BAND_ROWS
_BLOCK_BYTES = 4_000_000
_EMPTY = np.uint64(2**64 - 1)
_SHINGLE_BITS = 44
# A component agrees with the probability of the similarity, so over 160 of them the
# share that agrees strays by 0.03; pairs this far below the threshold are not verified.
_SLACK = 0.12


def bag_signatures(hashes: np.ndarray, counts: np.ndarray, components: int = _COMPONENTS) -> np.ndarray:
    """(texts, components) weighted minhash values of bags of shingles; all zero for an empty bag.

    A shingle that occurs w times stands for the weights from 0 to w.  The
    weights are cut into the intervals [0, 1), [1, 2), [2, 4), [4, 8), ...,
    and each interval of each shingle has a Poisson process of points, spread
    evenly over the weights of the interval and over the components.  A point
    counts if its weight lies below w, and a component takes the identity of
    its earliest point.  So two bags agree in a component with the
    probability of their weighted Jaccard similarity.  Points are drawn in
    order of time and only up to the time when every component has one.
    """
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((texts << np.uint64(_SHINGLE_BITS)) | (hashes >> np.uint64(64 - _SHINGLE_BITS)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    weight = np.diff(np.append(first, len(keys)))
    text = (keys[first] >> np.uint64(_SHINGLE_BITS)).astype(np.int64)
    shingle = keys[first] & np.uint64((1 << _SHINGLE_BITS) - 1)
    best = np.full(len(counts) * components, _EMPTY)
    until = (np.log(components) + 6) / np.maximum(counts, 1)
    open_texts = counts > 0
    while open_texts.any():
        low, width = 0, 1
        chosen = np.flatnonzero(open_texts[text])
        while len(chosen):
            _draw_points(best, shingle[chosen], text[chosen], weight[chosen], low, width, until, components)
            low, width = low + width, max(1, low + width)
            chosen = chosen[weight[chosen] > low]
        open_texts &= (best.reshape(-1, components) == _EMPTY).any(axis=1)
        until = until * 2
    best[best == _EMPTY] = 0
    return (best & np.uint64(0xFFFFFFFF)).reshape(-1, components)


def _draw_points(best, shingle, text, weight, low, width, until, components):
    """Add the points of one weight interval of some shingles to ``best``: time in the high half, identity in the low."""
    state = mix64(shingle * np.uint64(0x9E3779B97F4A7C15) + np.uint64(low))
    time = np.zeros(len(state))
    while len(state):
        state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (components * width)
        early = time <= until[text]
        state, time, text, weight = state[early], time[early], text[early], weight[early]
        place = mix64(state ^ np.uint64(0xA0761D6478BD642F))
        slot = text * components + (place % np.uint64(components)).astype(np.int64)
        point = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (state & np.uint64(0xFFFFFFFF))
        if width > 1:
            counted = low + ((place >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64) < weight
            slot, point = slot[counted], point[counted]
        np.minimum.at(best, slot, point)


def _sign(texts: pa.Array, size: int) -> pa.Array:
    bands, sketches = [], []
    for part in slices(texts):
        hashes, counts, _ = hash_words(part)
        hashes, counts = shingles(hashes, counts, size)
        signature = bag_signatures(hashes, counts)
        band = np.zeros((len(part), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            band = mix64(band * np.uint64(3) + signature[:, row::BAND_ROWS])
        bands += [row if count else None for row, count in zip(band.view(np.int64), counts)]
        sketches += [row.tobytes() for row in signature.astype(np.uint8)]
    return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"])


def _overlap(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags, each given as sorted distinct shingles and their counts."""
    at = np.searchsorted(right[0], left[0])
    at[at == len(right[0])] = 0
    shared = np.minimum(left[1], right[1][at])[right[0][at] == left[0]].sum()
    return shared / (left[1].sum() + right[1].sum() - shared)


def near_duplicate_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """(id, class_id, kept): documents united by a weighted Jaccard similarity of ``threshold`` or more.

    The similarity is that of the bags of shingles of ``words`` neighbouring
    words, lower-cased and without punctuation.  ``class_id`` is the smallest
    id that a document reaches over links; ``kept`` marks that document.

    1. Equal texts are united by their digest; one of each goes on.
    2. Bands of the minhash signatures collide for a pair at the threshold
       with a probability over 0.99999.  Every document is tied to the first
       one of each of its bands, and what hangs together is a group.
    3. The texts of each group are compared in cells of bounded size: pairs
       whose signatures allow it are verified by the overlap of their bags,
       unless they are connected already.

    Null texts link with nothing.  Equal texts are in one class even if they
    are empty or have no words.  A document of fewer than ``words`` words has
    one shingle.  An id that occurs twice gets one row for each of its texts.
    Other columns are ignored.
    """
    ship_package()
    job = "document-duplicates"

    @F.arrow_udf("struct<bands: array<long>, sketch: binary>")
    def sign(texts: pa.Array) -> pa.Array:
        return _sign(texts, words)

    items = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = materialize(
        items.select("id", F.unhex(F.md5("text")).alias("digest"), F.octet_length("text").alias("size"), sign("text").alias("s")),
        f"{job}-signatures",
    )
    texts = signed.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    members = signed.select("id", "digest").distinct().join(texts, "digest", "left")
    # Ids of distinct texts: one id can stand for several texts if it occurs with each of them.
    bands = signed.join(texts, [signed["digest"] == texts["digest"], signed["id"] == texts["first"]], "left_semi").select(
        "id", F.explode("s.bands").alias("band")
    )
    leads = bands.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead < last")
    ties = bands.join(leads, "band").filter("id != lead").select(F.col("id").alias("src"), F.col("lead").alias("dst")).distinct()
    ties = materialize(ties, f"{job}-ties")
    tied = ties.select(F.col("src").alias("node")).union(ties.select("dst")).distinct()
    groups = materialize(connected_components(tied, ties, f"{job}-groups"), f"{job}-groups")
    candidates = materialize(
        keep_likely(items, "id", groups.select("node"))
        .join(groups, F.col("id") == F.col("node"))
        .select("id", "text", "component", F.octet_length("text").alias("size"))
        .join(signed.select("id", "digest", "s.sketch"), "id")
        .filter(F.unhex(F.md5("text")) == F.col("digest"))
        .drop("digest"),
        f"{job}-candidates",
    )

    def compare(rows: pd.DataFrame, pairs: Pairs) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), -1)
        likely = [(np.zeros(0), *(np.zeros(0, dtype=np.int64),) * 2)]
        for i, j in pairs:
            alike = (sketch[i] == sketch[j]).mean(axis=1)
            near = alike >= threshold - _SLACK
            likely.append((alike[near], i[near], j[near]))
        alike, i, j = (np.concatenate(part) for part in zip(*likely))
        order = np.argsort(-alike, kind="stable")
        bags: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        wanted = np.unique(np.concatenate([i, j]))
        for at, text in zip(wanted.tolist(), rows["text"].to_numpy()[wanted]):
            hashes, counts, _ = hash_words(pa.array([text]))
            bags[at] = np.unique(shingles(hashes, counts, words)[0], return_counts=True)
        union = Union(len(rows))
        for a, b in zip(i[order].tolist(), j[order].tolist()):
            if union.find(a) != union.find(b) and _overlap(bags[a], bags[b]) >= threshold:
                union.unite(a, b)
        return root_edges(rows["id"].to_numpy(), union.roots())

    links = materialize(compare_in_cells(candidates, "component", "id", "size", _BLOCK_BYTES, compare), f"{job}-links")
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    classes = connected_components(linked, links, f"{job}-classes")
    own = F.coalesce("first", "id")
    return members.join(classes, own == classes["node"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("component", own).alias("class_id"),
        (F.coalesce("component", own) == F.col("id")).alias("kept"),
    )
