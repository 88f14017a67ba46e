"""Toxicity terms, typing errors and context. All texts, insults included, are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqtab.llm import toxicity

TERMS = ["blorgon$", "snarkle$", "wumpfel", "zib$"]


@pytest.fixture(scope="module")
def matcher():
    return toxicity.Matcher(TERMS, [4.0] * len(TERMS))


def _distance(a: str, b: str) -> int:
    """Insertions, deletions, changes and swaps of neighbours between two words."""
    d = {(i, -1): i + 1 for i in range(-1, len(a))} | {(-1, j): j + 1 for j in range(-1, len(b))}
    for i in range(len(a)):
        for j in range(len(b)):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i] != b[j]))
            if i and j and a[i] == b[j - 1] and a[i - 1] == b[j]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a) - 1, len(b) - 1]


def test_the_automaton_accepts_what_the_distance_allows(matcher):
    r, words = random.Random(3), []
    for _ in range(4000):
        word = list(r.choice(TERMS).rstrip("$"))
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(word))
            word[at : at + r.randint(0, 2)] = r.choices("abglnorsz", k=r.randint(0, 2))
            word = word or ["b"]
        words.append("".join(word))
    found = {place: edits for _, place, _, edits in matcher.hits([" ".join(words)])}
    place = 0
    for word in words:
        near = []
        for term in TERMS:
            whole = term.rstrip("$")
            ends = [len(word)] if term.endswith("$") else range(1, len(word) + 1)
            best = min(_distance(word[:end], whole) for end in ends)
            if word[0] == whole[0] and best <= toxicity.allowed_edits(term):
                near.append(best)
        assert found.get(place) == min(near, default=None), word
        place += len(word) + 1


def test_quotation_counts_less_than_abuse(matcher):
    abuse, plain, told, quoted, other = matcher.evidence(
        ["You blorgon!", "A blorgon walks by", "The word blorgon is old", 'He used "blorgon" as an example', "You baker!"])
    assert abuse > plain > told > 0 and plain > quoted > other == 0
    misspelled = matcher.evidence(["you bl*rgon", "you blrogon", "you blorgons", None, ""])
    assert (misspelled[:3] > 0).all() and (misspelled[:3] < abuse).all() and not misspelled[3:].any()
    known = toxicity.Matcher(TERMS, [4.0] * 4, frozenset(["blorgan"]))
    assert matcher.evidence(["a blorgan"])[0] > 0 == known.evidence(["a blorgan"])[0]


def test_held_out_documents_are_told_apart(spark):
    r, rows = random.Random(8), []
    words = ["".join(r.choices("aeioudlmnrst", k=r.randint(2, 8))) for _ in range(800)]
    for i in range(600):
        text = r.choices(words, k=r.randint(20, 200))
        if toxic := i % 4 == 0:
            for _ in range(3):
                text.insert(r.randrange(len(text)), r.choice(["blorgon", "snarkle", "wumpfel" + r.choice(words)]))
        rows.append((i, " ".join(text), int(toxic), "clashes"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_toxicity(table, table.where(toxicity.in_training(F.col("doc_id"))).select("doc_id", "toxic"))
    assert {"blorgon$", "snarkle$"} <= set(model.matcher.terms) and len(model.matcher.terms) < 10
    scored = {r.doc_id: r.score for r in toxicity.score_documents(table, model).collect()}
    held = [r[0] for r in table.where(~toxicity.in_training(F.col("doc_id"))).select("doc_id").collect()]
    assert len(held) > 80 and np.mean([(scored[i] >= 0.5) == (i % 4 == 0) for i in held]) > 0.97


def test_missing_labels_and_texts_have_defined_scores(spark):
    rows = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (7, 1)], "doc_id long, toxic int")
    for known, score in ((labels.limit(0), 0), (labels, 1)):
        model = toxicity.fit_toxicity(rows, known)
        assert [round(r.score, 3) for r in toxicity.score_documents(rows, model).collect()] == [score] * 3
    assert toxicity.score_documents(rows.limit(0), model).count() == 0
