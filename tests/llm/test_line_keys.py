"""What the search for near lines shuffles, and how many keys it needs."""

from __future__ import annotations

import random

import pyarrow as pa

from larkspur.llm.lines import _hash_lines, _texts_at, _with_common_keys


def test_rows_without_a_common_key_are_filtered_before_the_join(spark):
    keyed = spark.range(20_000).selectExpr("id AS key", "id AS line")
    kept = _with_common_keys(keyed, spark.range(0, 20_000, 100).toDF("key"))
    joins = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and "_filter" not in joins[0] and "_filter" in joins[1]
    assert sorted(row.key for row in kept.collect()) == list(range(0, 20_000, 100))


def test_few_keys_find_near_lines():
    rng = random.Random(4)
    words = ["of", "the", "in", "and", "to"] * 40 + [f"w{k}" for k in range(2000)]
    for size in (5, 10, 35, 110):
        pairs = []
        for _ in range(500):
            line = rng.choices(words, k=size)
            near = list(line)
            for at in rng.sample(range(size), size // 5):
                near[at] = rng.choice(words)
            pairs += [" ".join(line), " ".join(near)]
        keys = [line[0]["keys"] for line in _hash_lines(pa.array(pairs), 0.8).to_pylist()]
        assert max(map(len, keys)) <= 12
        assert sum(any(a == b for a, b in zip(one, other)) for one, other in zip(keys[::2], keys[1::2])) >= 0.96 * 500


def test_only_wanted_lines_are_joined(spark):
    # Made-up texts, one of them twice.
    docs = spark.createDataFrame([(1, "a b\nc d\ne f"), (1, "a b\nc d\ne f"), (1, "g\nh"), (2, "a b\nc d"), (3, None)], "id long, text string")
    wanted = docs.filter("text LIKE '%e f' OR id = 2").distinct().selectExpr("id * 10 AS line", "id", "xxhash64(text) AS digest", "1 AS line_no")
    texts = _texts_at(docs, wanted)
    assert sorted(map(tuple, texts.collect())) == [(10, "c d"), (20, "c d")]
    plan = texts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins, split = [k for k, line in enumerate(plan) if "Join" in line], next(k for k, line in enumerate(plan) if "Generate posexplode" in line)
    # Texts are cut into lines, and lines are filtered, before the join that shuffles them.
    assert len(joins) == 2 and joins[0] < joins[1] < split and "_filter" in plan[joins[1]]
