"""Near-duplicate embeddings: sign hashes propose pairs, exact cosines decide."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.linking import EDGES, Pairs, compare_in_cells, roots
from larkspur.llm.shipping import ship_package
from larkspur.operators.common import materialize
from larkspur.operators.components import connected_components

_SEED = 7
_BLOCK_VECTORS = 1000


def sign_hashes(vectors: pa.Array, tables: int, bits: int) -> pa.Array:
    """For each vector and table, the sides of ``bits`` random hyperplanes as one integer."""
    out: list[np.ndarray | None] = [None] * len(vectors)
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        values = np.stack([vectors[int(k)].values.to_numpy(zero_copy_only=False) for k in at]).astype(np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        planes = np.random.default_rng([_SEED, int(size)]).standard_normal((int(size), tables * bits))
        sides = (values @ planes > 0).reshape(len(at), tables, bits)
        codes = sides @ (1 << np.arange(bits))
        for k, code in zip(at, codes):
            out[k] = code.astype(np.int32)
    return pa.array(out, pa.list_(pa.int32()))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.93,
    tables: int = 24,
    bits: int = 10,
) -> DataFrame:
    """(id, n_links, component_id, kept): the vectors linked by a cosine of ``threshold`` or more.

    Only vectors with the same non-null label and length are compared.  Two of
    them meet when all ``bits`` signs of one of the ``tables`` agree; at a
    cosine of 0.93 one pair in 2,500 never meets, at 0.97 fewer than one in a
    million.  Each meeting pair is decided by its cosine in double precision
    and counted in the first table where it meets.  Buckets hold the vectors
    of a label divided by two to the ``bits``: add a bit and half as many
    tables again each time the largest label grows twofold.

    Equal vectors are compared once and counted with their number.  A vector
    that is null, empty, zero or has null or non-finite components, or whose
    label is null, links with nothing and is its own component.  Repeated ids
    are taken as one vector each: the result has one row for each id, with the
    smallest of its vectors.  Other columns are ignored.
    """
    ship_package()
    job = "embedding-duplicates"
    items = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    items = items.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & ~bad & F.exists("vector", lambda x: x != 0)

    @F.arrow_udf("array<int>")
    def hash_signs(batch: pa.Array) -> pa.Array:
        return sign_hashes(batch, tables, bits)

    distinct = items.filter(F.coalesce(usable, F.lit(False))).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    distinct = materialize(distinct.withColumn("codes", hash_signs("vector")), f"{job}-hashes")
    buckets = distinct.select("*", F.posexplode("codes").alias("table", "code")).select(
        F.xxhash64("label", F.size("vector"), "table", "code").alias("bucket"),
        "id", "label", "vector", "copies", "codes", "table", F.lit(1).alias("one"),
    )

    def compare(rows: pd.DataFrame, pairs: Pairs) -> pd.DataFrame:
        values = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        codes, table = np.stack(rows["codes"].to_numpy()), rows["table"].to_numpy()
        links = [(np.zeros(0, dtype=np.int64),) * 2]
        for i, j in pairs:
            near = np.einsum("pd,pd->p", values[i], values[j]) >= threshold
            i, j = i[near], j[near]
            met_before = (codes[i] == codes[j]) & (np.arange(tables) < table[i][:, None])
            new = ~met_before.any(axis=1)
            links.append((i[new], j[new]))
        i, j = (np.concatenate(side) for side in zip(*links))
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        counts = (np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))).astype(np.int64)
        linked = np.flatnonzero(counts)
        return pd.DataFrame({"src": ids[linked], "dst": ids[roots(len(rows), i, j)[linked]], "links": counts[linked]})

    found = materialize(
        compare_in_cells(buckets, "bucket", "id", "one", _BLOCK_VECTORS, compare, f"{EDGES}, links long"),
        f"{job}-links",
    )
    components = connected_components(distinct.select(F.col("id").alias("node")), found.select("src", "dst"), job)
    links = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(components, distinct["id"] == components["node"])
        .join(links, "node", "left")
        .select("label", "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return items.join(groups, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
