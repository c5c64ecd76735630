"""Operators across documents, vectors and urls, against brute force.

All texts, urls and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm.embeddings import near_duplicate_vectors
from larkspur.llm.fingerprints import fingerprint, near_classes
from larkspur.llm.lines import drop_repeated_lines, edit_distance
from larkspur.llm.linking import roots
from larkspur.llm.minhash import bag_signatures, near_duplicate_documents
from larkspur.llm.mixing import mix_sources, source_targets, taken_words
from larkspur.llm.url_rules import judge_urls
from larkspur.llm.wordhash import mix64

WORDS = [f"word{k}" for k in range(500)]


def components(ids, pairs):
    at = {value: k for k, value in enumerate(sorted(ids))}
    low = roots(len(at), np.array([at[a] for a, _ in pairs], dtype=int), np.array([at[b] for _, b in pairs], dtype=int))
    return {value: sorted(ids)[low[k]] for value, k in at.items()}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    vectors = [(k, (centres[k % 12] + rng.standard_normal(16) * rng.choice([0, 0.1, 0.25])).tolist(), k % 2) for k in range(300)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, vectors[0][1], None), (905, [], 0)]
    frame = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<double>, label int, component string")
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in vectors}
    pairs = [(a, b) for a, _, x in vectors for b, _, y in vectors if a < b and x == y and unit[a] @ unit[b] >= 0.93]
    links, wanted = Counter(k for pair in pairs for k in pair), components([v[0] for v in vectors + odd], pairs)
    assert len(pairs) > 500
    assert {k: (r.n_links, r.component_id, r.kept) for k, r in found.items()} == {k: (links[k], c, c == k) for k, c in wanted.items()}
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def bag(text):
    words = text.split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def test_weighted_signatures_are_unbiased():
    left = mix64(np.repeat(np.arange(200, dtype=np.uint64), np.arange(200) % 7 + 1))
    right = mix64(np.repeat(np.arange(60, 260, dtype=np.uint64), np.arange(200) % 7 + 1))
    a, b = Counter(left.tolist()), Counter(right.tolist())
    true = sum((a & b).values()) / sum((a | b).values())
    agree = []
    for salt in range(40):
        signature = bag_signatures(mix64(np.concatenate([left, right]) + np.uint64(salt)), np.array([len(left), len(right)]))
        agree.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(agree) - true) < 0.02


def test_near_documents_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = {}
    for group in range(12):
        base = rng.choices(WORDS, k=rng.choice([8, 60, 300]))
        for copy in range(8):
            edited = [rng.choice(WORDS) if rng.random() < copy * 0.006 else word for word in base]
            texts[group * 10 + copy] = " ".join(edited)
    odd = {900: None, 901: None, 902: "", 903: "", 904: "one two", 905: "one two", 906: "..."}
    frame = spark.createDataFrame([(k, t, 1) for k, t in (texts | odd).items()] + [(900, None, 1)], "doc_id long, text string, component int")
    pairs = [(902, 903), (904, 905)]
    for a in texts:
        for b in texts:
            if a < b and sum((bag(texts[a]) & bag(texts[b])).values()) >= 0.8 * sum((bag(texts[a]) | bag(texts[b])).values()):
                pairs.append((a, b))
    assert {r.doc_id: r.class_id for r in near_duplicate_documents(frame).collect()} == components(list(texts | odd), pairs)
    assert near_duplicate_documents(frame.limit(0)).count() == 0


def test_near_fingerprints_are_found(spark):
    """The second text of each pair shares 0.8 or more of its runs of five words with the first."""
    rng = random.Random(12)
    texts, near = [], 0
    while near < 2000:
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([60, 150, 300]))]
        cut = rng.randrange(1, len(words) // 9)
        edited = words[:-cut] + [f"new{k}" for k in range(cut)]
        left, right = bag(" ".join(words)), bag(" ".join(edited))
        if sum((left & right).values()) >= 0.8 * sum((left | right).values()):
            texts += [(2 * near, " ".join(words)), (2 * near + 1, " ".join(edited))]
            near += 1
    rows = spark.createDataFrame(texts, "id long, text string").select("id", fingerprint(F.col("text")).alias("fingerprint"))
    signed = corpus_pipeline.materialize(rows, "test-fingerprints")
    classes = {r.id: r.near_class for r in signed.join(near_classes(signed), "fingerprint").collect()}
    assert all(classes[k] in (k, k - k % 2) for k in classes)
    assert sum(classes[2 * k + 1] == 2 * k for k in range(near)) >= 0.98 * near


def test_edit_distance_equals_the_table():
    rng = random.Random(7)
    for _ in range(500):
        a, b = (rng.choices(range(4), k=rng.randrange(12)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[:], i
            for j, y in enumerate(b, 1):
                row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
        assert edit_distance(a, b) == row[-1]


def test_repeated_lines_go(spark):
    long = WORDS[:200]
    near = [*long[:-1], "other"]
    rows = [
        (1, "Hello World\n\n" + " ".join(long)), (2, "hello, world!\nnew one"), (2, "hello, world!\nnew one"), (3, " ".join(near) + "\nlast"),
        (4, None), (5, ""), (6, "Hello world"), (7, "same\nsame\n--\n--"),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lines string")
    found = sorted((r.doc_id, r.text, r.dropped_lines) for r in drop_repeated_lines(frame).collect() if r.doc_id != 4)
    assert found[0][1] == rows[0][1]
    assert found[1:3] == [(2, "new one", 1)] * 2
    assert found[3] == (3, "last", 1)
    assert found[4:] == [(5, "", 0), (6, "", 1), (7, "same\n--\n--", 1)]
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_near_lines_are_found(spark):
    """The second line of each pair is the first with up to a fifth of its words replaced or removed."""
    rng = random.Random(11)
    rows, edits = [], {}
    for k in range(2000):
        line = [f"w{rng.randrange(10**6)}" if rng.random() < 0.6 else rng.choice(WORDS[:20]) for _ in range(rng.choice([5, 10, 20, 40, 100]))]
        edited, edits[2 * k + 1] = line[:], rng.choice([0.05, 0.1, 0.15, 0.2])
        for at in rng.sample(range(len(line)), int(edits[2 * k + 1] * len(line) + 1e-9)):
            edited[at] = rng.choice(["", f"new{rng.randrange(10**6)}", f"new{rng.randrange(10**6)}"])
        rows += [(2 * k, " ".join(line)), (2 * k + 1, " ".join(edited))]
    dropped = {r.doc_id for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("dropped_lines > 0").collect()}
    assert dropped <= set(edits)
    for share in (0.05, 0.1, 0.15, 0.2):
        planted = {k for k, edited in edits.items() if edited == share}
        assert len(planted & dropped) >= 0.97 * len(planted), share


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(8)
    for _ in range(4):
        sizes = {(None if k == 0 else f"s{k}"): rng.choice([1, 5, 50, 1000, 20000]) for k in range(rng.randrange(1, 9))}
        names = sorted(filter(None, sizes)) + [None] * (None in sizes)
        weight, free, rest, wanted = {s: k % 3 + 1 for k, s in enumerate(names)}, set(names), sum(sizes.values()), {}
        while free:
            total = sum(weight[s] for s in free)
            over = [s for s in free if rest * weight[s] / total > 3 * sizes[s]]
            if not over:
                wanted |= {s: rest * weight[s] / total for s in free}
            for s in over:
                wanted[s] = 3 * sizes[s]
            rest -= sum(3 * sizes[s] for s in over)
            free = free - set(over) if over else set()
        found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
        assert found == pytest.approx(wanted)


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(k, " ".join(WORDS[: rng.randrange(1, 30)]), rng.choice(["a", "b", "b", "b", None])) for k in range(900)] + [(950, None, "empty"), (951, "", "a")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, shard int")
    taken = taken_words(docs).collect()
    assert len(taken) == len(rows) and all(r.taken <= 3 * r.size for r in taken)
    source = {r[0]: r[2] for r in rows}
    words, target = Counter(), {}
    for r in taken:
        words[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(words[s] == pytest.approx(target[s], rel=0.02) for s in target)
    mixed = mix_sources(docs, levels=3)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in taken)
    counts = [r["count"] for r in mixed.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.5 * min(counts)
    assert copies == Counter(r.doc_id for r in mix_sources(docs, levels=3).collect())
    assert taken_words(docs.limit(0)).count() == mix_sources(docs.limit(0)).count() == 0


def test_rules_equal_trying_each(spark):
    rules = [
        ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/deep/", "allow"),
        ("net", "/es/", "block"), ("net", "/es/", "allow"), ("net", "/es/a/b", "allow"),
    ]
    rng = random.Random(10)
    hosts = ["example.com", "WWW.Example.com", "a.example.com", "badexample.com", "x.net", "net", "org", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/en/deep/1', '/es/', '/es/a/bc', '/es/a'])}{rng.choice(['', '?q=/en/', '#x'])}" for _ in range(300)]
    urls += [None, "", "example.com/en/", "x://y://example.com/en/"]
    frame = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for row in found:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + row.host).endswith("." + h) and row.path.startswith(p)]
        wanted = max(fits, default=(0, None, "allow"))
        assert (row.rule, row.verdict) == wanted[1:], row
        rest = (row.url or "").partition("://")[2]
        assert rest.lower().startswith(row.host) and row.path in rest


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, "", "en", None, 0)], docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
        docs = corpus_pipeline.materialize(stage(spark, docs.unionByName(odd) if name == "toxicity" else docs, sf0001), f"test-{name}")
        assert docs.columns == columns or name == "encoding"
        assert docs.count() > 50
    assert docs.filter(F.col("token_ids").isNull()).count() == 0
