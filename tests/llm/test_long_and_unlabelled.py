"""Long runs of one letter, several threats in a clause, and tables without labels."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from larkspur.llm.bpe import PairEncoder, read_vocabulary
from larkspur.llm.id_filter import keep_likely
from larkspur.llm.queries import VOCABULARY_FILE
from larkspur.llm.toxicity import THREATS, PATTERNS, ToxicityGrammar, aimed_threats


@pytest.fixture(scope="module")
def encoder() -> PairEncoder:
    return PairEncoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def test_long_runs_of_one_letter_take_seconds(encoder):
    start = time.time()
    for letter in "a=é":
        data = (letter * 200_000).encode()
        assert encoder.decode(encoder.encode_bytes(data)) == data
    assert time.time() - start < 30


def test_both_ways_to_merge_agree(encoder):
    rng = random.Random(2)
    for _ in range(400):
        data = "".join(rng.choices("aaaab=é \n", k=rng.randrange(1, 120))).encode()
        assert encoder.merge_long(data) == encoder.merge(data)
    for size in (129, 1000, 5001):
        data = b"a" * size + b"ab" * 40
        assert encoder.encode_bytes(data) == encoder.merge_long(data)


def test_all_threats_of_a_clause_count():
    """The sentences are made up for the test."""
    found = {THREATS[code // PATTERNS - 1] for code in aimed_threats("I will kill and punish you. The frost will destroy plants.")}
    assert found == {"kill", "punish"}


def test_without_labels_no_text_is_toxic(spark):
    grammar = ToxicityGrammar(spark.createDataFrame([], "text string, toxic int"))
    texts = spark.createDataFrame([("a plain text",), ("",), (None,)], "text string")
    assert texts.filter(grammar.score(F.col("text")) < 0.5).count() == 3


def test_filter_keeps_all_wanted_rows(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "'text' as text")
    kept = keep_likely(rows, "id", spark.range(0, 20_000, 100))
    assert kept.columns == ["id", "text"]
    assert kept.filter("id % 100 = 0").count() == 200 and kept.count() < 300
    assert keep_likely(rows, "id", spark.range(0)).isEmpty()
