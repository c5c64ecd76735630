"""Mixing sources of few documents, where whole documents hardly add up to a target."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

from larkspur.llm.mixing import mix_sources, taken_words


def test_small_sources_come_nearly_as_close_as_any_choice(spark):
    rng = random.Random(3)
    docs = [(10 * s + k, "w " * rng.randrange(50, 400), f"s{s:02}") for s in range(30) for k in range(rng.choice([2, 4, 6]))]
    rows = taken_words(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    source = {doc_id: name for doc_id, _, name in docs}
    sizes, taken, target = defaultdict(list), defaultdict(int), {}
    for row in rows:
        name = source[row.doc_id]
        sizes[name].append(row.size)
        taken[name] += row.taken
        target[name] = row.target
    for name, own in sizes.items():
        best = min(abs(sum(c * size for c, size in zip(copies, own)) - target[name]) for copies in product(range(4), repeat=len(own)))
        assert abs(taken[name] - target[name]) <= best + 0.05 * target[name], name


def test_columns_of_any_name_and_a_very_long_text(spark):
    rows = [(1, "long " * 300_000, "a", 7, 8), (2, "short one", "a", 7, 8), (3, "word " * 1000, "b", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, block int")
    mixed = mix_sources(docs).collect()
    assert {row.doc_id for row in mixed} >= {3} and all((row.copy, row.block) == (7, 8) for row in mixed)
    words = {row.doc_id: row.taken // row.size for row in taken_words(docs).collect()}
    assert words == {k: sum(row.doc_id == k for row in mixed) for k in (1, 2, 3)}
