"""Phrase statistics against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from larkspur.llm import collocations as module
from larkspur.llm.collocations import collocations


def _plain(rows: list, least_uses: int, top: int) -> list[tuple]:
    """What ``collocations`` returns, by counting in dictionaries."""
    uses: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                uses[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in uses.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least_uses:
                continue
            longer = [count for other, count in f.items() if len(other) > len(phrase) and count >= least_uses and phrase in (other[:2], other[1:])]
            if any(100 * count >= 50 * a for count in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def _texts(seed: int, count: int) -> list[tuple]:
    """Texts that are made up for the test, from few words, so that phrases repeat."""
    rng = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "é", "ÉA", " ", "a-b", "x"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ! "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(count)]
    return [(rng.choice(["en", "en", "de", None]), text) for text in texts] + [("en", None), ("xx", ""), ("en", "one new york times " * 3000)]


@pytest.mark.parametrize("held", [4_000_000, 50])
def test_matches_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(module, "_HELD_PHRASES", held)
    monkeypatch.setattr(module, "_HELD_WORDS", held)
    rows = _texts(1, 300)
    docs = spark.createDataFrame([(k, *row, "extra") for k, row in enumerate(rows)], "doc_id long, lang string, text string, phrase string").repartition(5)
    found = collocations(docs, least_uses=5, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 5, 40)


def test_containers_burst_and_leave_in_order():
    import pyarrow as pa

    from larkspur.llm.phrase_trie import PhraseTrie

    trie, whole = PhraseTrie(burst=20), Counter()
    for _, text in _texts(2, 200):
        trie.add(pa.array([text], pa.string()))
    assert len(trie.containers) > 3
    while len(trie):
        phrases, uses = trie.release()
        whole.update(dict(zip(phrases.to_pylist(), uses.to_pylist())))
    assert whole[""] == sum(count for phrase, count in whole.items() if phrase and " " not in phrase)


def test_empty_tables_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
