"""The quality model on labelled texts that it has not seen, and on rows without much to learn."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.llm.additive_model import AdditiveModel
from larkspur.llm.quality import FEATURES, QualityModel, text_features
from larkspur.llm.queries import document_quality


def _texts(seed: int, count: int) -> list[tuple]:
    """Made-up texts: sentences, and among them lists, shouting and stuck words."""
    rng = random.Random(seed)
    words = ["river", "stone", "the", "of", "a", "walks", "light", "under", "seven", "old"]
    rows = []
    for k in range(count):
        plain = " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ","]) for _ in range(rng.randrange(20, 200)))
        bad = rng.random() < 0.3
        junk = rng.choice([" | ".join(rng.choices(words, k=40)), " ".join(["STOP!!"] * 30), " ".join([rng.choice(words)] * 40)])
        rows.append((k, plain + "\n" + junk if bad else plain, int(not bad)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(_texts(1, 1500), "doc_id long, text string, quality int")
    return QualityModel(rows, rows)


def test_held_out_texts_are_told_apart(spark, model):
    unseen = spark.createDataFrame(_texts(2, 600), "doc_id long, text string, quality int")
    right = unseen.filter((model.score(F.col("text")) >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 0.97 * 600


def test_every_text_has_a_score(spark, model):
    odd = [None, "", " ", "\n\n", "é", "word", "a" * 300_000, "the river " * 60_000, "|" * 10_000]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in odd], "text string").select(model.score(F.col("text"))).collect()]
    assert len(scores) == len(odd) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]


def test_without_labels_of_both_kinds_nothing_is_judged(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None), (None, "three")], "doc_id long, text string")
    for labels, share in (([], 0.5), ([(1, 1), (1, 1), (2, 1), (None, 0), (3, 7)], 2.5 / 3)):
        model = QualityModel(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
        assert scores == pytest.approx([share] * 3)


def test_pairs_of_features_are_learned():
    """Whether exactly one of two features is high can't be told from each of them alone."""
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) != (features[:, 1] > 0.5)).astype(float)
    model = AdditiveModel(features[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_features_of_slices_and_whole_arrays_agree():
    texts = pa.array([row[1] for row in _texts(3, 50)] + [None, ""])
    assert text_features(texts).shape == (52, len(FEATURES))
    assert np.array_equal(text_features(texts.slice(7, 20)), text_features(texts)[7:27])


def test_labelled_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = document_quality(spark, sf001).join(labels, "doc_id").filter("held_out")
    assert judged.filter("predicted = quality").count() >= 0.95 * judged.count()
