"""Which lines are compared word by word, and which of these need an edit distance."""

from __future__ import annotations

import random

import pyarrow as pa

from larkspur.llm import lines
from larkspur.llm.lines import _alike, _within, repeated_lines


def test_lines_of_too_different_length_are_no_candidates(spark, monkeypatch):
    written = {}

    def materialize(df, job):
        written[job] = table = write(df, job)
        return table

    write = lines.materialize
    monkeypatch.setattr(lines, "materialize", materialize)
    words = [f"w{k}" for k in range(40)]
    # The second line has all words of the first and a quarter more of its own; the last two differ in one word.
    texts = [" ".join(words[:30]), " ".join(words), "a b c d e f g h i j", "a b c d e f g h i k"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert [row.id for row in repeated_lines(docs).collect()] == [3]
    assert written["line-duplicates-near"].count() == 1


def test_single_changes_and_one_passage_need_no_edit_distance(monkeypatch):
    line = list(range(50))
    near = [[*line[:9], 99, *line[10:]], [*line[:20], 7, 7, 7, *line[20:]], [*line[:30], *line[35:48], 99, 49]]
    monkeypatch.setattr(lines, "edit_distance", None)
    assert _alike(pa.array([line] * 3), pa.array(near), 0.8).tolist() == [True] * 3


def test_alike_agrees_with_the_edit_distance():
    rng = random.Random(8)
    pairs = []
    for _ in range(2000):
        one = rng.choices(range(6), k=rng.choice([0, 1, 5, 9, 30]))
        other = list(one)
        for _ in range(rng.randrange(2 + len(one) // 3)):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randrange(2)] = rng.choices(range(6), k=rng.randrange(2))
        pairs.append((one, other))
    left, right = (pa.array(side, pa.list_(pa.int64())) for side in zip(*pairs))
    assert _alike(left, right, 0.8).tolist() == [_within(one, other, 0.8) for one, other in pairs]
