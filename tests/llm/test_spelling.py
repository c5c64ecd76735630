"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from larkspur.llm import spelling
from larkspur.llm.letter_trie import near_words, one_edit_apart


def _distance_one(a: str, b: str) -> bool:
    """By trying every edit of the shorter word."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain(rows: list, slip_every: int) -> list[tuple]:
    uses: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % slip_every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            uses[run] += 1
    words = {word: n for word, n in uses.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if _distance_one(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    out = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), words[form[word]] if form[word] else None))
    return sorted(out)


def _words(rng: random.Random, count: int) -> list[str]:
    """Words of few letters, many of which are one edit apart."""
    return ["".join(rng.choice("eeétaxÉ÷z") for _ in range(rng.randrange(3, 9))) for _ in range(count)]


@pytest.mark.parametrize("block", [100_000, 40])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", block)
    rng = random.Random(4)
    words = _words(rng, 500) + ["a" * 90, "a" * 91, "b" + "a" * 90, "Colour", "color"]
    weights = [1 / (1 + k % 40) for k in range(len(words))]
    rows = [(k, " ".join(rng.choices(words, weights, k=80)) + rng.choice(["", "1é2", "ŝ", "\n"])) for k in range(200)]
    rows += [(900, None), (901, ""), (902, "a" * 90 + " " + "a" * 91 + ", colour"), rows[0]]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, word string").repartition(4)
    found = spelling.spelling_variants(docs, slip_every=7)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 7)


def test_trie_finds_every_near_word():
    words = sorted(set(_words(random.Random(8), 1500)))
    one, other = near_words(words, words)
    found = sorted((words[i], words[j]) for i, j in zip(one, other))
    assert found == sorted((a, b) for a in words for b in words if _distance_one(a, b) and a != b)
    assert one_edit_apart("abc", "abcd") and one_edit_apart("xbc", "abc") and not one_edit_apart("abc", "abc") and not one_edit_apart("abc", "acb")


def test_empty_tables_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
