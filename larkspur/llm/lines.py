"""Removing lines that repeat, exactly or nearly, within and across documents."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.fingerprints import differing_bits, expected_radius
from larkspur.llm.id_filter import keep_likely
from larkspur.llm.linking import Pairs, Union, compare_sized_groups
from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import hash_words, least_run_keys, mix64, number_repeats, shingles, sign_fingerprints, slices
from larkspur.operators.common import materialize
from larkspur.operators.components import connected_components

_BLOCK_LINES = 4000
# Small enough for the arrays of so much text to stay in a processor's cache.
_SLICE_BYTES = 750_000
# Unrelated lines differ in about half of these bits, near ones in a third at most.
_BITS = 256
_PARTS = [f"bits{k}" for k in range(_BITS // 64)]
_WORDS_PER_KEY = 3
_MISSED = 0.02


def _neighbours_kept(similarity: float, words: int) -> float:
    """The least share of neighbouring words of a line that are neighbours in a line of this edit similarity, too."""
    edits = int((1 - similarity) * words + 1e-9)
    return max(words - 1 - 2 * edits, 1) / (words - 1)


def _keys_needed(similarity: float, words: int) -> int:
    """With how many keys two lines of this edit similarity share none in one of fifty cases at most."""
    edits = int((1 - similarity) * words + 1e-9)
    shared = max(words - _WORDS_PER_KEY * edits, 1) / (words + edits)
    return ceil(log(_MISSED) / log(1 - min(shared, 1 - _MISSED)))


def _hash_lines(texts: pa.Array, similarity: float) -> pa.Array:
    """For each text, its lines' identity (a hash of their words in order; null without words), length, SimHash and minhash keys.

    Lines so short that no word can differ at this ``similarity`` have no keys.
    """
    shortest = ceil(1 / (1 - similarity) - 1e-9)
    keys = _keys_needed(similarity, shortest)
    sizes, lines, lengths = [np.zeros(0, dtype=np.int64)], [pa.array([], pa.int64())], [np.zeros(0, dtype=np.int64)]
    fingerprints, shared = [np.zeros((0, len(_PARTS)), dtype=np.uint64)], [np.zeros((0, keys), dtype=np.uint32)]
    for part in slices(texts, _SLICE_BYTES):
        hashes, counts, per_text = hash_words(part, newline_breaks=True)
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(mix64(hashes + mix64(place))))
        ends = np.cumsum(counts)
        identity = mix64(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))
        lines.append(pa.array(identity.view(np.int64), mask=counts == 0))
        # Frequent words make all long lines alike, but pairs of neighbours do not.
        neighbours, made = shingles(hashes, counts, 2)
        fingerprints.append(sign_fingerprints(number_repeats(neighbours, made), made, _BITS))
        shared.append(least_run_keys(hashes, counts, keys, _WORDS_PER_KEY))
        sizes.append(counts)
        lengths.append(per_text)
    size = np.concatenate(sizes)
    chosen = size >= similarity * shortest - 1e-9
    values = pa.StructArray.from_arrays(
        [
            pa.concat_arrays(lines),
            pa.array(size, pa.int32()),
            *(pa.array(np.ascontiguousarray(bits).view(np.int64)) for bits in np.concatenate(fingerprints).T),
            pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(chosen * keys)), pa.int32()), pa.array(np.concatenate(shared)[chosen].view(np.int32).ravel())
            ),
        ],
        ["line", "size", *_PARTS, "keys"],
    )
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.concatenate(lengths))), pa.int32()), values)


def edit_distance(left: list[int], right: list[int]) -> int:
    """Fewest insertions, deletions and replacements that turn one sequence into the other.

    Myers' algorithm: a whole column of the distance table is two integers of
    one bit for each item of ``left``.
    """
    if not left:
        return len(right)
    where: dict[int, int] = {}
    for k, item in enumerate(left):
        where[item] = where.get(item, 0) | 1 << k
    full, top = (1 << len(left)) - 1, 1 << (len(left) - 1)
    up, down, distance = full, 0, len(left)
    for item in right:
        match = where.get(item, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
    return distance


def _within(left: list[int], right: list[int], similarity: float) -> bool:
    """Whether the edit similarity of two lines, given by their words, reaches ``similarity``."""
    most = (1 - similarity) * max(len(left), len(right)) + 1e-9
    one, other = set(left), set(right)
    # Each word that only one line has takes an edit, which rules out most pairs at once.
    return max(len(one - other), len(other - one)) <= most and edit_distance(left, right) <= most


def _alike(left: pa.ListArray, right: pa.ListArray, similarity: float) -> np.ndarray:
    """Whether the edit similarity of each pair of lines, given by their words, reaches ``similarity``.

    Most near lines differ in single words and one inserted or deleted passage.
    Comparing word by word, from the start up to some word and from there on
    counted from the end, shows that without an edit distance.
    """
    one, other = left.flatten().to_numpy(), right.flatten().to_numpy()
    sizes, other_sizes = (pc.list_value_length(lines).to_numpy().astype(np.int64) for lines in (left, right))
    shared, gap = np.minimum(sizes, other_sizes), np.abs(sizes - other_sizes)
    # Each pair has one step more than words that both lines have; its first step stands for no word.
    starts = np.cumsum(shared + 1) - shared - 1
    step = np.arange(len(shared) + shared.sum()) - np.repeat(starts, shared + 1)
    pair = np.repeat(np.arange(len(shared)), shared + 1)[step > 0]
    word = step[step > 0] - 1
    at, other_at = (np.cumsum(sizes) - sizes)[pair] + word, (np.cumsum(other_sizes) - other_sizes)[pair] + word
    from_start = one[at] != other[other_at]
    from_end = one[at + (sizes - shared)[pair]] != other[other_at + (other_sizes - shared)[pair]]
    change = np.zeros(len(step), dtype=np.int64)
    change[step > 0] = from_start.astype(np.int64) - from_end
    total = np.cumsum(change)
    fewest = np.bincount(pair[from_end], minlength=len(shared)) + gap
    if len(starts):
        fewest += np.minimum.reduceat(total, starts) - total[starts]
    alike = fewest <= (1 - similarity) * np.maximum(sizes, other_sizes) + 1e-9
    unsure = np.flatnonzero(~alike)
    alike[unsure] = [_within(a, b, similarity) for a, b in zip(left.take(pa.array(unsure)).to_pylist(), right.take(pa.array(unsure)).to_pylist())]
    return alike


def _nodes(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()


def _with_common_keys(keyed: DataFrame, common: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is in ``common``, which has each key once; few others are shuffled."""
    # The optimizer would move a semi join ahead of the filter.
    return keep_likely(keyed, "key", common).join(common.hint("shuffle_hash"), "key")


def _near_links(distinct: DataFrame, similarity: float, job: str) -> DataFrame:
    """Pairs of lines (src, dst) that connect all lines that share a key and whose lengths and SimHashes allow this edit ``similarity``."""
    radius = expected_radius(_neighbours_kept(similarity, ceil(1 / (1 - similarity) - 1e-9)), _BITS, deviations=2)
    keyed = distinct.select("line", "size", *_PARTS, F.posexplode("keys").alias("table", "hash")).withColumn(
        "key", F.shiftleft(F.col("table").cast("long"), 32) + F.col("hash")
    )
    # Most keys are of one line only; of these nothing but the count is shuffled.
    common = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1"), f"{job}-common")
    shared = _with_common_keys(keyed, common).select("key", "line", "size", *_PARTS, "uses")

    def compare(cell: pd.DataFrame, pairs: Pairs) -> pd.DataFrame:
        """A spanning forest of near pairs; surest pairs first, so that few of its links fail later."""
        fingerprint, size, union = [cell[part].to_numpy() for part in _PARTS], cell["size"].to_numpy(), Union(len(cell))
        links, doubtful = [], [(np.zeros(0, dtype=np.int64),) * 3]
        # Some line that each is connected to; pairs with the same one need no comparison.
        known = np.arange(len(cell))

        def link(i: np.ndarray, j: np.ndarray) -> None:
            for a, b in zip(i.tolist(), j.tolist()):
                if union.find(a) != union.find(b):
                    union.unite(a, b)
                    links.append((a, b))
                    known[a] = known[b] = union.find(a)

        for i, j in pairs:
            # Every word that a line has more than the other takes an edit.
            possible = np.abs(size[i] - size[j]) <= (1 - similarity) * np.maximum(size[i], size[j]) + 1e-9
            possible &= known[i] != known[j]
            i, j = i[possible], j[possible]
            bits = differing_bits(fingerprint, i, j)
            link(i[bits <= radius // 2], j[bits <= radius // 2])
            rest = (bits > radius // 2) & (bits <= radius)
            doubtful.append((bits[rest], i[rest], j[rest]))
        bits, i, j = (np.concatenate(part) for part in zip(*doubtful))
        order = np.argsort(bits, kind="stable")
        link(i[order], j[order])
        line = cell["line"].to_numpy()
        one, other = line[[a for a, _ in links]], line[[b for _, b in links]]
        return pd.DataFrame({"src": np.minimum(one, other), "dst": np.maximum(one, other)})

    return materialize(compare_sized_groups(shared, "key", "line", common, "uses", _BLOCK_LINES, compare).distinct(), f"{job}-near")


def _texts_at(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each ``line`` of ``wanted``, which stands at its id, digest and line_no; few other lines are shuffled."""
    place = ["id", "digest", "line_no"]
    texts = docs.filter("text is not null").select("id", F.xxhash64("text").alias("digest"), "text")
    # Spark would split each text once more to look for empty arrays if the outer form did not keep those.
    lines = texts.select("id", "digest", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "text"))
    likely = keep_likely(lines.withColumn("place", F.xxhash64(*place)), "place", wanted.select(F.xxhash64(*place).alias("place")))
    # Rows that repeat an id and text have the same lines.
    return likely.join(wanted, place).dropDuplicates(place).select("line", "text")


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each line of ``docs`` (id, text) that occurred before: id, digest of the text, line_no from 0.

    See ``drop_repeated_lines`` for what counts as an occurrence.
    """
    ship_package()
    job = "line-duplicates"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_lines(batch.column("text"), similarity)
            text = pc.list_parent_indices(lines)
            line_no = np.arange(len(text)) - lines.offsets.to_numpy()[text.to_numpy()]
            places = [batch.column("id").take(text), batch.column("digest").take(text), pa.array(line_no, pa.int32())]
            values = lines.flatten()
            yield pa.RecordBatch.from_arrays([*places, *values.flatten()], ["id", "digest", "line_no", *(field.name for field in values.type)])

    texts = docs.filter("text is not null").select("id", F.xxhash64("text").alias("digest"), "text")
    schema = f"id long, digest long, line_no int, line long, size int, {', '.join(f'{part} long' for part in _PARTS)}, keys array<int>"
    places = materialize(texts.mapInArrow(hashed, schema), f"{job}-lines")
    distinct = materialize(
        places.filter("line is not null").groupBy("line").agg(
            F.min(F.struct("id", "digest", "line_no")).alias("first"), *(F.min(name).alias(name) for name in ("size", *_PARTS)),
            F.any_value("keys").alias("keys"), F.count(F.lit(1)).alias("uses"),
        ),
        f"{job}-distinct",
    )
    near = _near_links(distinct, similarity, job)
    wanted = materialize(distinct.join(_nodes(near), F.col("line") == F.col("node")).select("line", "first.*"), f"{job}-wanted")

    @F.arrow_udf("array<long>")
    def words_of(texts: pa.Array) -> pa.Array:
        hashes, counts, _ = hash_words(texts)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(hashes.view(np.int64)))

    texts = _texts_at(docs, wanted)
    words = materialize(texts.select("line", words_of("text").alias("words")), f"{job}-words")

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_alike(left, right, similarity), pa.bool_())

    one, other = (words.select(F.col("line").alias(end), F.col("words").alias(f"{end}_words")) for end in ("src", "dst"))
    links = near.join(one, "src").join(other, "dst").filter(alike("src_words", "dst_words")).select("src", "dst")
    links = materialize(links, f"{job}-links")
    classes = connected_components(_nodes(links), links, f"{job}-classes")
    # Only lines that occur twice or have a near copy can lose an occurrence.
    placed = wanted.select(F.col("line").alias("node"), F.struct("id", "digest", "line_no").alias("first")).join(classes, "node")
    kept = placed.join(placed.groupBy("component").agg(F.min("first").alias("kept")), "component").select(F.col("node").alias("line"), "kept")
    repeated = distinct.filter("uses > 1").select("line", "first").join(kept, "line", "full").select("line", F.coalesce("kept", "first").alias("kept"))
    return places.join(repeated, "line").filter(F.col("kept") != F.struct("id", "digest", "line_no")).select("id", "digest", "line_no")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with one occurrence of every line, and the columns ``lines`` and ``dropped_lines``.

    Lines are compared by their words, lower-cased and without punctuation.
    Two lines are linked when these are equal, or when their edit similarity
    (one less the share of words to insert, delete or replace) reaches
    ``similarity``.  Of all lines that links connect, the first by id and
    position stays; the others are removed from their texts.

    Only lines that share a minhash key of their words and have SimHash
    fingerprints as near as the similarity lets expect are compared.  That
    misses about one in fifty pairs right at ``similarity``, and fewer above.

    Lines without words stay, and so do documents that lose all their lines:
    their text is then empty.  Null texts stay null, with no lines.  Rows that
    repeat an id and text count as one document and stay alike.  Existing
    columns named ``lines`` or ``dropped_lines`` are replaced.
    """
    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    dropped = (
        repeated_lines(slim, similarity)
        .groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
        .agg(F.collect_set("line_no").alias("_dropped"))
    )
    text = F.col(text_column)
    joined = docs.drop("lines", "dropped_lines").join(
        dropped.hint("shuffle_hash"), (F.col(id_column).cast("long") == F.col("_id")) & (F.xxhash64(text) == F.col("_digest")), "left"
    )
    lines = F.split(text, "\n")

    def without_dropped(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_dropped"))
        return F.array_join(F.transform(kept, lambda at: parts[at]), "\n")

    # The text is split once, as the only item of an array, and not again for each line.
    return joined.withColumns(
        {
            text_column: F.when(F.col("_dropped").isNull(), text).otherwise(F.transform(F.array(lines), without_dropped)[0]),
            "lines": F.when(text.isNull(), 0).otherwise(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1),
            "dropped_lines": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")),
        }
    ).drop("_id", "_digest", "_dropped")
