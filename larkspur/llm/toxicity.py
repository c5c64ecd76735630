"""Toxic documents by a weighted finite-state grammar of clauses.

Small word classes -- insults and threats, the people they aim at, negations
and reports of what others said -- are composed into one machine that reads a
clause word by word.  A clause counts only if an insult occurs in it, or
a threat together with someone it aims at; what the machine has read by its end
(its pattern) sets how much.  The insults, as weighted beginnings of words,
the weights of the patterns, and how toxic each threat is in each pattern are
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.shipping import ship_package
from larkspur.operators.common import materialize

# Word classes of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy punish töten umbringen vernichten tuer détruire frapper matar destruir golpear".split()
TARGETS = "you your he she they him her them people du dich ihr sie euch tu toi vous ils elles tú vosotros usted ellos ellas".split()
NEGATIONS = "not no never nobody isn't aren't don't nicht kein keine nie ne pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says called calls wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

# What the machine has read of a clause: one bit for each class.
_CLASSES = (TARGETS, NEGATIONS, REPORTS)
_BIT = {word: 1 << k for k, words in enumerate(_CLASSES) for word in words}
PATTERNS = 1 << len(_CLASSES)
_AIMED = 1 << _CLASSES.index(TARGETS)
_THREAT_RANKS = tuple((word, float(k + 1)) for k, word in enumerate(THREATS))

_WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_SHORTEST, _LONGEST = 3, 10
_HELD_ENTRIES = 500_000
# A word beginning is a candidate if chance would hardly explain how often its documents are
# toxic, and is learned if it explains some of them better than every other candidate.
_LEAST_EVIDENCE = 6.0
_LEAST_EXPLAINED = 2
_LEAST_ODDS = 20
_PRIOR_USES = 20
# A threat that no labelled document has is no reason to call a text toxic.
_THREAT_PRIOR = 0.3
_THREAT_PRIOR_USES = 4


def _logit(share: float) -> float:
    return log(share / (1 - share))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 100_000) -> DataFrame:
    """(text, toxic) of about ``most`` labelled documents, or of all if there are fewer.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Ids are chosen
    by their hash, so reruns agree.  The chosen labels are few enough to go to
    every task, which spares a shuffle of the texts, and the result is a
    written table.  A label that occurs twice counts once; null ids and labels
    other than 0 and 1 are left out.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)").distinct()
    steps = 1 << 40
    share = min(steps, steps * most // max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    return materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")


def count_beginnings(labelled: DataFrame) -> DataFrame:
    """(beginning, toxic, clean): in how many documents of ``labelled`` (text, toxic) some word starts so."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pd.DataFrame:
            keys = list(held[0].keys() | held[1].keys())
            out = pd.DataFrame({"beginning": keys, "toxic": [held[1][k] for k in keys], "clean": [held[0][k] for k in keys]})
            held[0].clear()
            held[1].clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORDS.findall(text.lower()))
                held[toxic].update({word[:n] for word in words for n in range(_SHORTEST, min(len(word), _LONGEST) + 1)})
                if len(held[0]) + len(held[1]) > _HELD_ENTRIES:
                    yield flush()
        if held[0] or held[1]:
            yield flush()

    counted = labelled.filter("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    return (
        counted.mapInPandas(count, "beginning string, toxic long, clean long")
        .groupBy("beginning")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


@lru_cache(maxsize=3)
def _machine(insults: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for beginning, weight in insults:
        machine.add_word(beginning, (len(beginning), weight))
    machine.add_word("\0", (1, 0.0))
    machine.make_automaton()
    return machine


def _matches(text: str, beginnings: tuple[tuple[str, float], ...]) -> Iterator[tuple[int, int, float]]:
    """(end of its clause, pattern of the clause, weight) of every word of a text with one of the ``beginnings``."""
    text = text.lower()
    end, pattern = -1, 0
    for last, (length, weight) in _machine(beginnings).iter(text):
        first = last - length + 1
        if not weight or first and text[first - 1].isalpha():
            continue
        if first >= end:
            stop = _CLAUSE_END.search(text, last)
            end = stop.start() if stop else len(text)
            start = max(text.rfind(mark, 0, first) for mark in ".!?;\n") + 1
            pattern = 0
            for word in _WORDS.findall(text, start, end):
                pattern |= _BIT.get(word, 0)
        yield end, pattern, weight


def matched_clauses(text: str, insults: tuple[tuple[str, float], ...]) -> list[tuple[int, float]]:
    """(pattern, weight of the strongest insult) of every clause of a text that has one."""
    found: dict[int, tuple[int, float]] = {}
    for end, pattern, weight in _matches(text, insults):
        found[end] = (pattern, max(weight, found.get(end, (0, weight))[1]))
    return list(found.values())


def aimed_threats(text: str) -> set[int]:
    """A code for each threat and pattern that occur in a clause of a text together with a target."""
    return {int(rank) * PATTERNS + pattern for _, pattern, rank in _matches(text, _THREAT_RANKS) if pattern & _AIMED}


class ToxicityGrammar:
    """The learned grammar: weighted insults, a weight for each clause pattern, and one for texts without a match."""

    def __init__(self, labelled: DataFrame, max_insults: int = 2000):
        """Learn from all rows of ``labelled`` (text, toxic: 0 or 1); others and null texts are left out.

        ``max_insults`` bounds the learned word beginnings, strongest first.
        Without labels no insult is learned, and texts without a threat score 0.1.
        """
        labelled = labelled.select("text", "toxic").filter("text is not null and toxic in (0, 1)")
        rows = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
        toxic, total = int(rows["toxic"] or 0), rows["all"]
        # Toxic texts are the exception, so without labels none is called toxic.
        share = (toxic + 0.1) / (total + 1)
        uses, hits = F.col("toxic") + F.col("clean"), F.col("toxic")
        evidence = hits * F.log(hits / (uses * share)) + F.when(
            F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (uses * (1 - share)))
        ).otherwise(0.0)
        strongest = (
            count_beginnings(labelled)
            .filter((hits > 0) & (hits >= _LEAST_ODDS * F.col("clean")) & (hits > uses * share))
            .withColumn("evidence", evidence)
            .filter(F.col("evidence") >= _LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), "beginning")
            .limit(max_insults)
            .collect()
        )
        # Threats are weighed on their own, with their targets.
        strongest = [r for r in strongest if not any(w.startswith(r["beginning"]) or r["beginning"].startswith(w) for w in THREATS)]
        ranks = {r["beginning"]: (r["evidence"], len(r["beginning"])) for r in strongest}
        candidates = tuple((beginning, float(k + 1)) for k, beginning in enumerate(sorted(ranks, key=ranks.get)))
        explained = self._count_explained(labelled.filter("toxic = 1"), candidates)
        own = {
            r["beginning"]: _logit((r["toxic"] + 0.5) / (r["toxic"] + r["clean"] + 1))
            for r in strongest
            if explained.get(r["beginning"], 0) >= _LEAST_EXPLAINED
        }
        self.insults = tuple(sorted(own.items()))
        self.threats = self._weigh_threats(labelled)
        self.patterns = [0.0] * PATTERNS
        self.unmatched = _logit(share)
        self._weigh_patterns(labelled)

    @staticmethod
    def _count_explained(toxic: DataFrame, candidates: tuple[tuple[str, float], ...]) -> dict[str, int]:
        """For how many toxic documents each candidate is the strongest that occurs.

        Copies of one toxic document share all their words.  Those words look
        toxic too, but the documents are explained by an insult that others have.
        """
        beginnings = {rank: beginning for beginning, rank in candidates}

        @F.arrow_udf("string")
        def explanation(texts: pa.Array) -> pa.Array:
            best = [max((weight for _, weight in matched_clauses(text, candidates)), default=0.0) for text in texts.to_pylist()]
            return pa.array([beginnings.get(rank) for rank in best], pa.string())

        counted = toxic.select(explanation("text").alias("beginning")).groupBy("beginning").agg(F.count(F.lit(1)).alias("texts"))
        return {r["beginning"]: r["texts"] for r in counted.collect()}

    @staticmethod
    def _weigh_threats(labelled: DataFrame) -> dict[int, float]:
        """The share of toxic documents among those with each aimed threat, drawn towards the prior."""
        ship_package()

        @F.arrow_udf("array<int>")
        def threats(texts: pa.Array) -> pa.Array:
            return pa.array([sorted(aimed_threats(text)) for text in texts.to_pylist()], pa.list_(pa.int32()))

        counted = labelled.select("toxic", F.explode(threats("text")).alias("threat")).groupBy("threat")
        return {
            r["threat"]: (int(r["toxic"]) + _THREAT_PRIOR * _THREAT_PRIOR_USES) / (r["all"] + _THREAT_PRIOR_USES)
            for r in counted.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).collect()
        }

    def _weigh_patterns(self, labelled: DataFrame) -> None:
        insults = self.insults
        ship_package()

        @F.arrow_udf("int")
        def strongest_pattern(texts: pa.Array) -> pa.Array:
            clauses = [matched_clauses(text, insults) for text in texts.to_pylist()]
            return pa.array([max(c, key=lambda x: x[1])[0] if c else -1 for c in clauses], pa.int32())

        seen = {
            r["pattern"]: (int(r["toxic"]), r["all"])
            for r in labelled.select("toxic", strongest_pattern("text").alias("pattern"))
            .groupBy("pattern")
            .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all"))
            .collect()
        }
        toxic, total = seen.pop(-1, (0, 0))
        if total:
            self.unmatched = _logit((toxic + 0.5) / (total + 1))
        matched = (sum(t for t, _ in seen.values()) + 0.5) / (sum(n for _, n in seen.values()) + 1)
        for pattern, (toxic, total) in seen.items():
            self.patterns[pattern] = _logit((toxic + _PRIOR_USES * matched) / (total + _PRIOR_USES)) - _logit(matched)

    def score(self, text: Column) -> Column:
        """How likely a text is toxic, 0 to 1: the chance that one of its insults or its strongest threat is.

        Texts without an insult, also empty and null ones, get at least the
        share of toxic documents among those without one.
        """
        ship_package()
        insults, patterns, threats = self.insults, self.patterns, self.threats
        unmatched = 1 / (1 + exp(-self.unmatched))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = []
            for text in texts.to_pylist():
                clean = 1 - max([unmatched, *(threats.get(threat, _THREAT_PRIOR) for threat in aimed_threats(text or ""))])
                for pattern, weight in matched_clauses(text or "", insults):
                    clean /= 1 + exp(weight + patterns[pattern])
                scores.append(1 - clean)
            return pa.array(scores, pa.float64())

        return score(text)
