"""Grouping the spelling variants of words around their most frequent form."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.letter_trie import letter_counts, near_words, subtrees_in_reach
from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import slices
from larkspur.operators.common import materialize

_HELD_WORDS = 500_000
_BLOCK_WORDS = 100_000
_LONG = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
# The first byte of U+00C0 to U+00FF in UTF-8, which no other character has in this range's place.
_LATIN_LEAD = 0xC3


def _crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32 (reversed polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of bytes, going on from the checksum of what stands ``before`` it."""
    state = ~before
    at, place = np.flatnonzero((sizes > 0) & (sizes <= _LONG)), 0
    while len(at):
        state[at] = _CRC[(state[at] ^ data[starts[at] + place]) & 255] ^ state[at] >> 8
        place += 1
        at = at[sizes[at] > place]
    for k in np.flatnonzero(sizes > _LONG):
        state[k] = ~np.uint32(zlib.crc32(data[starts[k] : starts[k] + sizes[k]].tobytes(), int(before[k])))
    return ~state


def words_with_slips(ids: pa.Array, texts: pa.Array, slip_every: int) -> pa.Array:
    """The words of all texts, A-Z lower-cased; about one in ``slip_every`` lacks a letter.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF.  The
    checksum of its document's id and the word decides whether it lacks a letter and which.
    """
    text = pa.large_string()
    joined = pc.binary_join_element_wise(texts.cast(text), pa.scalar("", text), pa.scalar("\n", text), null_handling="replace", null_replacement="")
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = _LOWER[np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    lead = data == _LATIN_LEAD
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    prefixes = np.array([zlib.crc32(f"{'' if k is None else k}:".encode()) for k in ids.to_pylist()], dtype=np.uint32)
    check = _checksums(data, starts, sizes, prefixes[np.searchsorted(offsets - offsets[0], starts, side="right") - 1])
    slips = np.flatnonzero(check % np.uint32(slip_every) == 0)
    changed = []
    for start, size, number in zip(starts[slips].tolist(), sizes[slips].tolist(), check[slips].tolist()):
        word = data[start : start + size].tobytes().decode()
        gone = number % len(word)
        changed.append(word[:gone] + word[gone + 1 :])
    kept = np.ones(len(starts), dtype=bool)
    kept[slips] = False
    inside[_expand_runs(starts[slips], sizes[slips])] = False
    ends = np.append(0, np.cumsum(sizes[kept])).astype(np.int64)
    whole = pa.Array.from_buffers(text, len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return pa.concat_arrays([whole, pa.array(changed, text)])


def _expand_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)


def word_uses(docs: DataFrame, slip_every: int, least_letters: int, least_uses: int) -> DataFrame:
    """(word, n) of the words of ``docs`` (id, text) that are long and frequent enough."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

        for batch in batches:
            low = 0
            for texts in slices(batch.column("text")):
                words = words_with_slips(batch.column("id").slice(low, len(texts)), texts, slip_every)
                low += len(texts)
                found = pc.value_counts(words)
                found = found.filter(pc.greater_equal(pc.utf8_length(found.field("values")), least_letters))
                for word, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                    held[word] = held.get(word, 0) + n
                if len(held) > _HELD_WORDS:
                    yield counted()
                    held = {}
        yield counted()

    counts = docs.select("id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_uses)


def _near_counts(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for the words of a written table (word, n) that have near words; ``best`` is the most frequent."""

    @F.arrow_udf("array<long>")
    def subtrees(batch: pa.Array) -> pa.Array:
        reached = subtrees_in_reach(letter_counts(batch.to_pylist()))
        offsets = np.append(0, np.cumsum([len(row) for row in reached])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*reached, np.zeros(0, dtype=np.int64)])))

    visits = words.select("word", "n", F.posexplode(subtrees("word")).alias("visit", "subtree"))
    # A subtree of many words is cut into blocks; its words stand in one each, and all words that ask visit every block.
    sizes = visits.filter("visit = 0").groupBy("subtree").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_WORDS).alias("blocks"))
    own_block = F.pmod(F.xxhash64("word"), F.col("blocks"))
    dealt = visits.join(sizes, "subtree").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("subtree", "block", "word", "n", ((F.col("visit") == 0) & (F.col("block") == own_block)).alias("held"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        held = frame[frame["held"]].reset_index(drop=True)
        asked, found = near_words(frame["word"].tolist(), held["word"].tolist())
        near = pd.DataFrame({"word": frame["word"].to_numpy()[asked], "near": held["word"].to_numpy()[found], "near_n": held["n"].to_numpy()[found]})
        near = near.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
        groups = near.groupby("word", sort=False)
        return groups.first().assign(n_near=groups.size()).reset_index()[["word", "near", "near_n", "n_near"]]

    parts = dealt.groupBy("subtree", "block").applyInPandas(search, "word string, near string, near_n long, n_near long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def spelling_variants(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_letters: int = 5, least_uses: int = 3, slip_every: int = 97
) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every frequent word with the more frequent one that it is a variant of.

    Words are runs of Latin letters with at least ``least_letters`` letters and
    ``least_uses`` uses ``n``, A-Z lower-cased.  Two words are near if one letter
    is inserted, deleted or replaced.  The ``form`` of a word is its most
    frequent near word (of equal ones the first by code points), provided that
    this is used twice as often at least; ``form_n`` are its uses.  ``root`` is
    where a chain of forms ends.

    To show how well variants are found, about one use in ``slip_every`` loses
    a letter first, chosen by a checksum, so reruns agree.

    Null texts have no words, null ids count as empty, and rows that repeat count again.
    """
    slim = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    words = materialize(word_uses(slim, slip_every, least_letters, least_uses), "spelling-words")
    joined = words.join(_near_counts(words), "word", "left")
    is_form = -F.col("best.less") >= 2 * F.col("n")
    forms = materialize(
        joined.select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each round doubles how far a root lies ahead.  Uses at least double with every step, so few rounds do.
    ahead = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(ahead.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        ahead = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
