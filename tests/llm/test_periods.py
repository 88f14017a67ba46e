"""Periodic runs against a search of every start and period. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from seqtab.llm import periods


def _all_runs(words, least_words=24, least_periods=3):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found, n = {}, len(words)
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _text(r: random.Random) -> str:
    letters = [chr(97 + i) for i in range(r.choice([1, 2, 3, 30]))]
    words = []
    for _ in range(r.randint(0, 6)):
        part = r.choices(letters, k=r.randint(1, 20))
        words += part * r.choice([1, 1, 2, 3, 5, 12]) + part[: r.randint(0, len(part))]
    return r.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_brute_force(seed):
    r = random.Random(seed)
    texts = [_text(r) for _ in range(150)]
    found = periods.text_runs([t.encode() for t in texts])
    want = [_all_runs(t.split()) for t in texts]
    assert found == want
    assert sum(map(bool, want)) > 30


def test_lyndon_lengths_equal_their_definition():
    r = random.Random(4)
    for _ in range(200):
        text = r.choices(range(r.randint(1, 4)), k=r.randint(0, 25))
        # The longest Lyndon word ends where the next smaller suffix starts.
        want = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert periods.lyndon_lengths(text) == want


def test_documents_are_collapsed(spark):
    rows = [(1, "x " + "a b C " * 9 + "end", "q"), (2, None, None), (3, "", ""), (4, "one two", "runs"), (None, "a " * 30_000, "q"),
            (1, "x " + "a b C " * 9 + "end", "q"), (5, "a b c " * 7, "q"), (6, " ".join("ab" * 20), "q")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periods.find_runs(documents).collect())
    one = (1, [(1, 27, 3)], "x a b C end")
    assert found == sorted([one, one, (2, [], ""), (3, [], ""), (4, [], "one two"), (0, [(0, 30_000, 1)], "a"), (5, [], ("a b c " * 7).strip()),
                            (6, [], " ".join("ab" * 20))])
    assert periods.find_runs(documents.limit(0)).count() == 0


def test_words_of_overlapping_runs_are_dropped_once():
    words = np.arange(10).astype("S").tolist()
    assert periods.collapse(words, [(0, 5, 2), (3, 6, 3)]) == [b"0", b"1", b"5", b"9"]
