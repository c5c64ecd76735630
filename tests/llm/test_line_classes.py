"""Removed lines against classes from comparing all pairs of lines."""

from __future__ import annotations

import random

from larkspur.llm.lines import drop_repeated_lines, edit_distance


def test_dropped_lines_equal_all_pairs(spark):
    rng = random.Random(21)
    words = ["of", "the", "in", "and", "to"] * 6 + [f"w{k}" for k in range(400)]
    lines: list[list[str]] = []
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([3, 6, 12, 40, 90]))
        for copy in range(rng.choice([1, 2, 9])):
            # Copies stray from each other step by step, so some are near only over others between them.
            base = [rng.choice(words) if rng.random() < 0.05 else word for word in base]
            lines.append(base)
    lines += [["odd"] * 3000, ["odd"] * 2999 + ["end"]]
    low = list(range(len(lines)))

    def root(k: int) -> int:
        while low[k] != k:
            k = low[k]
        return k

    for i, one in enumerate(lines):
        for j in range(i):
            longest = max(len(one), len(lines[j]))
            if abs(len(one) - len(lines[j])) <= 0.2 * longest and edit_distance(one, lines[j]) <= 0.2 * longest + 1e-9:
                a, b = root(i), root(j)
                low[max(a, b)] = min(a, b)
    again = {k for k in range(len(lines)) if root(k) != k}
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    dropped = {r.doc_id for r in drop_repeated_lines(docs).filter("dropped_lines > 0").collect()}
    assert dropped <= again
    assert len(dropped) >= 0.98 * len(again)
