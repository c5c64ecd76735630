"""Operators on single texts: encoding, packing, fingerprints, language and toxicity.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from larkspur.llm import bpe, queries
from larkspur.llm.fingerprints import as_hex, fingerprint, likeness
from larkspur.llm.language import LanguageModel, count_contexts
from larkspur.llm.packing import best_fit, pack_documents
from larkspur.llm.toxicity import ToxicityGrammar, labelled_texts
from larkspur.llm.wordhash import hash_words, mix64, shingles, sign_fingerprints

ODD_TEXTS = [None, "", " ", "\n\n", "a", "'ll 'LL don't", "naïve café — 漢字かな", "x" * 5000, "ab " * 3000, "  two  spaces \t\n end ", "\x00\x1c\x85"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return queries.vocabulary()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.pair_encoder(ranks).ranks, special_tokens={})


@pytest.mark.parametrize("leaf", [7, 1 << 16])
def test_encoding_equals_tiktoken(ranks, reference, monkeypatch, leaf):
    monkeypatch.setattr(bpe, "_LEAF_CHARS", leaf)
    encoder, rng = bpe.PairEncoder(ranks), random.Random(3)
    texts = [t for t in ODD_TEXTS if t]
    for letters in ("ab", "abc xyz'slt", "a b\n\t '　é", "the ing tion", "0123 ", "  '"):
        texts += ["".join(rng.choices(letters, k=n)) for n in (3, 17, 90, 700) for _ in range(15)]
    texts += ["".join(map(chr, rng.choices(range(256), k=40))) for _ in range(200)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encoding_columns(spark, ranks, reference):
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    ids = rows.select("text", bpe.token_ids(F.col("text"), ranks).alias("ids"))
    for row in ids.select("*", bpe.decoded_bytes(F.col("ids"), ranks).alias("back")).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_best_fit_fills_rows():
    rng = random.Random(5)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    rows = best_fit(lengths, 64)
    assert sorted(k for row in rows for k in row) == list(range(500))
    assert all(sum(lengths[k] for k in row) <= 64 for row in rows)
    room: list[int] = []
    for size in sorted(lengths, reverse=True):
        fits = [k for k, free in enumerate(room) if free >= size]
        best = min(fits, key=room.__getitem__, default=len(room))
        room[best:] = [*(room[best:] or [64])]
        room[best] -= size
    assert sorted(64 - sum(lengths[k] for k in row) for row in rows) == sorted(room)


def test_packing_loses_no_token(spark, ranks, reference):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, tokens string")
    found: dict[int, dict[int, list[int]]] = {}
    for row in pack_documents(docs, ranks, length=128).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u2").tolist(), np.frombuffer(row.positions, "<u2").tolist()
        assert len(ids) == 128 and row.cu_seqlens[-1] == row.tokens and set(ids[row.tokens :]) <= {50256}
        for doc, start, low, high in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            found.setdefault(doc, {})[start] = ids[low:high]
            assert positions[low:high] == list(range(high - low))
    whole = {doc: [i for start in sorted(parts) for i in parts[start]] for doc, parts in found.items()}
    assert whole == {k: reference.encode_ordinary(t) for k, t in enumerate(ODD_TEXTS) if t}


def test_word_hashes_follow_words():
    hashes, counts, _ = hash_words(pa.array(["Hello world, HELLO", None, "internationalisation!", "", "end", "start"]))
    assert counts.tolist() == [3, 0, 1, 0, 1, 1]
    assert hashes[0] == hashes[2] != hashes[1]
    assert shingles(hashes, counts, 2)[1].tolist() == [2, 0, 1, 0, 1, 1]


def test_sign_fingerprints_count_votes():
    counts = np.array([1, 0, 700, 2])
    hashes = mix64(np.arange(703, dtype=np.uint64))
    low = 0
    for count, value in zip(counts, sign_fingerprints(hashes, counts)[:, 0]):
        own = hashes[low : low + count]
        low += count
        assert int(value) == sum(1 << b for b in range(64) if 2 * int((own >> np.uint64(b) & np.uint64(1)).sum()) > count)


def test_fingerprints_of_like_texts(spark):
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words), " ".join(words[:250] + ["new"] * 50), " ".join(reversed(words)), " ".join(words), None, ""]
    base = spark.createDataFrame([(" ".join(words),)], "base string")
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").crossJoin(base)
    out = rows.select("k", as_hex(fingerprint(F.col("text"))).alias("hex"), likeness(fingerprint(F.col("text")), fingerprint(F.col("base"))).alias("like"))
    near = {r.k: r for r in out.collect()}
    assert near[0].hex == near[3].hex and near[0].like == 1 and len(near[0].hex) == 64
    assert near[1].like > 0.7 > 0.6 > near[2].like
    assert near[4].hex == near[5].hex == "0" * 64


def test_language_model_on_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "xe", "öß"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12))
    learn = spark.createDataFrame([(make(lang), lang) for lang in syllables for _ in range(30)] + [(None, "aa"), ("kalo", None)], "text string, lang string")
    model = LanguageModel(count_contexts(learn))
    cases = [(make(lang), lang) for lang in syllables for _ in range(20)] + [(None, "und"), ("", "und"), ("12 %", "und")]
    asked = spark.createDataFrame(cases, "text string, wanted string")
    for row in asked.select("wanted", model.predict(F.col("text")).alias("p")).collect():
        assert row.p.lang == row.wanted and 0 <= row.p.score <= 1


def test_language_model_without_learning(spark):
    model = LanguageModel(count_contexts(spark.createDataFrame([], "text string, lang string")))
    assert spark.createDataFrame([("abc",)], "text string").select(model.predict(F.col("text")).alias("p")).first().p.lang == "und"


def test_toxicity_learns_beginnings(spark):
    rng = random.Random(2)
    clean = lambda: " ".join(rng.choice(["sun", "rain", "tree", "house", "river", "stone"]) for _ in range(20))
    toxic = lambda: clean() + ". You grubble" + rng.choice(["st", "ing", "er", "o"]) + " " + clean()
    rows = [(clean(), 0) for _ in range(150)] + [(toxic(), 1) for _ in range(30)] + [(None, 1), (clean(), None)]
    grammar = ToxicityGrammar(spark.createDataFrame(rows, "text string, toxic int"))
    cases = [(clean(), 0) for _ in range(20)] + [("A GRUBBLEXY here", 1), (clean() + "\ngrubble", 1), ("", 0), (None, 0), ("ungrubble", 0)]
    for row in spark.createDataFrame(cases, "text string, wanted int").select("*", grammar.score(F.col("text")).alias("score")).collect():
        assert (row.score >= 0.5) == bool(row.wanted), row
        assert 0 <= row.score <= 1


def test_threats_need_a_target_and_labels(spark):
    rng = random.Random(13)
    clean = lambda: " ".join(rng.choice(["sun", "rain", "tree", "house", "river", "stone"]) for _ in range(20))
    rows = [(clean() + ". They see you", 0) for _ in range(150)] + [(clean() + ". You grubblest " + clean(), 1) for _ in range(30)]
    harmless = [
        "The frost killed the plants", "Storms destroy roofs. Hail hurts trees", "They did not kill him", "Nobody will hurt you",
        "She said they destroyed it. He wrote that they punished her", "Le gel va tuer les plantes", "El frío puede matar las plantas",
    ]
    threats = ["I will kill you", clean() + ". We kill them all"]
    asked = spark.createDataFrame([(text,) for text in harmless + threats], "text string")

    def toxic(grammar):
        return {r.text for r in asked.select("text", grammar.score(F.col("text")).alias("score")).filter("score >= 0.5").collect()}

    assert not toxic(ToxicityGrammar(spark.createDataFrame(rows, "text string, toxic int")))
    rows += [(f"{clean()}. I kill you", 1) for _ in range(10)]
    assert toxic(ToxicityGrammar(spark.createDataFrame(rows, "text string, toxic int"))) == set(threats)


def test_toxicity_without_labels(spark):
    grammar = ToxicityGrammar(spark.createDataFrame([], "text string, toxic int"))
    assert 0 <= spark.createDataFrame([("kill you",)], "text string").select(grammar.score(F.col("text"))).first()[0] <= 1


def test_held_out_accuracy(spark, sf001):
    languages = queries.document_languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert languages.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    scored = queries.toxic_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rates = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert rates[0] < 0.05 and rates[1] > 0.6


def test_labelled_texts_are_bounded(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'text ' || id as text").union(spark.sql("select null, 'no id'"))
    labels = spark.range(3000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    odd = spark.createDataFrame([(None, 1), (5, None), (6, 7), (8, 0)], "doc_id long, toxic int")
    assert labelled_texts(docs, labels.union(odd)).count() == 3000
    sample = labelled_texts(docs, labels.union(odd), most=600)
    assert 450 < sample.count() < 750
    assert sorted(sample.collect()) == sorted(labelled_texts(docs, labels, most=600).collect())
