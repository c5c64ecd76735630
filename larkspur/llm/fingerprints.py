"""SimHash fingerprints of documents and the search for near ones."""

from __future__ import annotations

from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.linking import Pairs, compare_in_cells, root_edges, roots
from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import damp_repeats, hash_words, shingles, sign_fingerprints, slices
from larkspur.operators.common import materialize
from larkspur.operators.components import connected_components

BITS = 256
_BLOCK_ROWS = 4000
_ROWS_PER_KEY = 1000
_MISSED = 0.01


def fingerprint(text: Column, words: int = 5) -> Column:
    """SimHash of a text column: 256 bits as an array of four longs.

    The terms are runs of ``words`` neighbouring words; one that occurs n times
    has 1 + log2(n) votes.  A text of fewer words has one term.  Equal texts have equal
    fingerprints, and texts without words, also null ones, have zeros.
    """
    ship_package()

    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        signs = [sign_fingerprints(*damp_repeats(*shingles(*hash_words(part)[:2], words)), BITS) for part in slices(texts)]
        rows = np.concatenate(signs).view(np.int64) if signs else np.zeros((0, BITS // 64), dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * (BITS // 64), pa.int32()), pa.array(rows.ravel()))

    return sign(text)


def as_hex(value: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(value, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal bits of two fingerprints: about 0.5 for unrelated texts, 1 for equal ones."""
    differing = F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return 1 - differing / BITS


def differing_bits(parts: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many bits the fingerprints at the indices i and j differ; ``parts`` has an array of longs for each 64 bits."""
    return sum(np.bitwise_count((part[i] ^ part[j]).view(np.uint64)).astype(np.int16) for part in parts)


def expected_radius(cosine: float, bits: int, deviations: float) -> int:
    """How many bits differ at most for texts whose terms have this cosine, up to so many standard deviations.

    Each bit differs with the probability of the angle over pi.
    """
    share = acos(cosine) / pi
    return int(bits * share + deviations * sqrt(bits * share * (1 - share)))


# Two texts that share 0.8 of all their terms have a cosine of 2 * 0.8 / (1 + 0.8).
RADIUS = expected_radius(1.6 / 1.8, BITS, deviations=2)


def link_near_fingerprints(rows: DataFrame, parts: list[str], radius: int) -> DataFrame:
    """Links (src, dst) that connect all ids that share a key and whose fingerprints differ in ``radius`` bits or fewer.

    ``rows`` is a written table with one row for each ``id``, a long; ``keys``
    is an array of longs, and the columns ``parts``, also longs, make up the
    fingerprint.  Ids that are connected over such steps are linked, not every pair.
    """
    tables = rows.select("id", *parts, F.explode("keys").alias("key"), F.lit(1).alias("one"))

    def compare(cell: pd.DataFrame, pairs: Pairs) -> pd.DataFrame:
        value = [cell[part].to_numpy() for part in parts]
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        for i, j in pairs:
            near = differing_bits(value, i, j) <= radius
            found.append((i[near], j[near]))
        i, j = (np.concatenate(side) for side in zip(*found))
        return root_edges(cell["id"].to_numpy(), roots(len(cell), i, j))

    return compare_in_cells(tables, "key", "id", "one", _BLOCK_ROWS, compare).distinct()


def _sampled_bits(count: int) -> list[np.ndarray]:
    """The bits that make up the key of each search table over ``count`` fingerprints.

    A key has as many bits as leave about ``_ROWS_PER_KEY`` unrelated rows
    alike, and there are so many tables that two fingerprints at the radius
    agree in none of them in one of a hundred cases.
    """
    width = min(32, ceil(log2(max(1, count / _ROWS_PER_KEY))))
    agree = (1 - RADIUS / BITS) ** width
    rng = np.random.default_rng(0)
    return [rng.permutation(BITS)[:width] for _ in range(ceil(log(_MISSED) / log(1 - min(agree, 1 - _MISSED))))]


def near_classes(documents: DataFrame) -> DataFrame:
    """(fingerprint, near_class) for each distinct fingerprint of ``documents`` (id, fingerprint).

    Documents whose fingerprints differ in ``RADIUS`` of all bits or fewer are
    linked; ``near_class`` is the smallest id that links reach.  Each
    fingerprint stands in several tables, each ordered by other bits, and is
    compared with those that agree in them.  ``documents`` is a written table.
    """
    ship_package()
    job = "near-fingerprints"
    values = materialize(
        documents.groupBy("fingerprint").agg(F.min("id").alias("first")).withColumn("id", F.xxhash64("fingerprint")), job
    )
    tables = _sampled_bits(values.count())

    @F.arrow_udf("array<long>")
    def keys(fingerprints: pa.Array) -> pa.Array:
        rows = fingerprints.flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, BITS // 8)
        bits = np.unpackbits(rows, axis=1, bitorder="little")
        made = np.zeros((len(rows), len(tables)), dtype=np.int64)
        for table, chosen in enumerate(tables):
            made[:, table] = table << 32
            for place, bit in enumerate(chosen):
                made[:, table] |= bits[:, bit].astype(np.int64) << place
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(tables), pa.int32()), pa.array(made.ravel()))

    parts = [f"part{k}" for k in range(BITS // 64)]
    split = [F.col("fingerprint")[k].alias(part) for k, part in enumerate(parts)]
    links = materialize(link_near_fingerprints(values.select("id", *split, keys("fingerprint").alias("keys")), parts, RADIUS), f"{job}-links")
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    components = connected_components(linked, links, job)
    classed = values.join(components, values["id"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "id").alias("class")
    )
    firsts = classed.groupBy("class").agg(F.min("first").alias("near_class"))
    return classed.join(firsts, "class").select("fingerprint", "near_class")
