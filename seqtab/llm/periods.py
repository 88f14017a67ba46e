"""Finds periodic runs of words, such as a passage that is repeated over and over.

A run is a stretch of words in which each word equals the one a fixed period before it, and that
cannot be made longer. Every run holds a Lyndon word of its period, that is, a word smaller than
all its own rotations, in one of two opposite orders of the letters. The first phase of Baier's
suffix sorting groups suffixes by the longest Lyndon word they start with, which gives these
words for every position. Each is then extended to both sides as far as the text goes on
with its period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtab.llm.batches import map_slices
from seqtab.llm.shingles import CHUNK_BYTES, mix, word_hashes

# Runs have at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# Any so many neighbouring words of a run occur again in it, a period before or after.
GRAM = LEAST_WORDS // LEAST_PERIODS


def lyndon_lengths(text: list[int]) -> list[int]:
    """For each position the length of the longest Lyndon word that starts there.

    Groups hold the positions that start with the same word so far, and are taken from the
    largest word down. Words of a group taken are final. They lengthen the word before them,
    so that its position moves to a new group just above its old one.
    """
    n, letters = len(text), sorted(set(text))
    number = {letter: i for i, letter in enumerate(letters)}
    group = [number[letter] for letter in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(letters) - 1)), [*range(1, len(letters)), -1]
    # Neighbours among the positions whose words are not final.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    lengths, top = [0] * n, len(letters) - 1
    while top >= 0:
        moved: dict[int, dict[int, list[int]]] = {}
        before, times, last = -1, 0, -1
        own = [i for i in members[top] if group[i] == top]
        for i in own:
            lengths[i] = right[i] - i
        for i in [*own, n]:
            if times and (i == n or left[i] != last):
                right[before], left[right[last]] = right[last], before
                if before >= 0:
                    moved.setdefault(group[before], {}).setdefault(times, []).append(before)
                times = 0
            if i < n:
                before = before if times else left[i]
                times, last = times + 1, i
        for old, longer in moved.items():
            for times in sorted(longer, reverse=True):
                new = len(members)
                members.append(longer[times])
                for i in longer[times]:
                    group[i] = new
                below.append(old)
                above.append(above[old])
                if above[old] >= 0:
                    below[above[old]] = new
                above[old] = new
        top = below[top]
    return lengths


class CommonExtensions:
    """How far a text goes on alike from two positions, forwards and backwards."""

    def __init__(self, text: np.ndarray):
        # One table per power of two: equal numbers stand for equal stretches of that length.
        self.tables = [np.unique(text, return_inverse=True)[1]]
        while (step := 1 << len(self.tables) - 1) < len(text):
            last = self.tables[-1]
            _, same = np.unique(last[:-step] * len(text) + last[step:], return_inverse=True)
            if len(same) == 0 or same.max() == len(same) - 1:
                break
            self.tables.append(same)

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters from a and from the later b on."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.tables) - 1, -1, -1):
            table, step = self.tables[k], 1 << k
            while len(go := np.flatnonzero(b < len(table))):
                go = go[table[a[go]] == table[b[go]]]
                a[go] += step
                b[go] += step
                if k < len(self.tables) - 1 or not len(go):
                    break
        return a - start

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters before a and before the later b."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.tables) - 1, -1, -1):
            table, step = self.tables[k], 1 << k
            while len(go := np.flatnonzero(a >= step)):
                go = go[table[a[go] - step] == table[b[go] - step]]
                a[go] -= step
                b[go] -= step
                if k < len(self.tables) - 1 or not len(go):
                    break
        return start - a


def runs_of(text: np.ndarray) -> list[tuple[int, int, int]]:
    """start, length and period of all runs of letters above 0, in order; 0 parts texts."""
    if not len(text):
        return []
    # Every 0 becomes a letter of its own, so that nothing extends across it.
    apart = np.where(text > 0, text, -np.arange(len(text)))
    extensions, found = CommonExtensions(apart), []
    for order in (text, np.where(text > 0, text.max() + 1 - text, 0)):
        period = np.array(lyndon_lengths(order.tolist()))
        start = np.flatnonzero(text > 0)
        start = start[start + period[start] < len(text)]
        period = period[start]
        end = start + period
        some = apart[start] == apart[end]
        some |= (start > 0) & (apart[start - 1] == apart[end - 1])
        start, end, period = start[some], end[some], period[some]
        back = extensions.backwards(start, end)
        length = period + back + extensions.forwards(start, end)
        good = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.column_stack([start - back, length, period])[good])
    return list(map(tuple, np.unique(np.concatenate(found), axis=0).tolist()))


def _stretches(data: np.ndarray, borders: np.ndarray) -> list[tuple[int, int, int]]:
    """Row, first word and end of the stretches in which every word lies in a repeated gram.

    A run lies inside one of them, and most texts have none.
    """
    words, starts = word_hashes(data, borders)
    if len(words) < LEAST_WORDS:
        return []
    cuts = np.searchsorted(starts, borders)
    owner = np.repeat(np.arange(len(borders) - 1), np.diff(cuts))
    keys = owner[: len(words) - GRAM + 1].astype(np.uint64)
    for k in range(GRAM):
        keys = mix(keys) + words[k : k + len(keys)]
    at = np.flatnonzero(owner[: len(keys)] == owner[GRAM - 1 :])
    at = at[np.argsort(keys[at], kind="stable")]
    same = np.concatenate(([False], keys[at[1:]] == keys[at[:-1]], [False]))
    again = at[same[1:][: len(at)] | same[: len(at)]]
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + GRAM, minlength=len(words) + 1)
    # The row's number from 1 on where its words are covered, else 0.
    label = np.where(np.cumsum(edges[:-1]) > 0, owner + 1, 0)
    change = np.flatnonzero(np.concatenate(([True], label[1:] != label[:-1], [True])))
    first, last = change[:-1], change[1:]
    good = (label[first] > 0) & (last - first >= LEAST_WORDS)
    row = owner[first[good]]
    return list(zip(row.tolist(), (first[good] - cuts[row]).tolist(), (last[good] - cuts[row]).tolist()))


def text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """start, length and period of each text's runs, ordered by start and period."""
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    codes: dict[bytes, int] = {}
    joined, places = [0], []
    split: tuple[int, list[bytes]] = (-1, [])
    for row, first, last in _stretches(data, ends):
        if split[0] != row:
            split = row, texts[row].split()
        places.append((len(joined), row, first))
        joined += [codes.setdefault(word, len(codes) + 1) for word in split[1][first:last]]
        joined.append(0)
    at = np.array([p[0] for p in places])
    for start, length, period in runs_of(np.array(joined)) if places else []:
        begin, row, first = places[int(np.searchsorted(at, start, "right")) - 1]
        found[row].append((start - begin + first, length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run the first period stays."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [word for word, kept in zip(words, keep.tolist()) if kept]


def find_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each whole text and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0; case matters. A run has at
    least 24 words and 3 periods. Returns doc_id, runs (start, length and period, the smallest
    one; ordered by start and period) and collapsed: the words left after each run's repetitions
    are taken out, joined by one space. A null text is empty and has no runs. One row per input
    row, repeated rows included; other columns are ignored.
    """
    def make():
        def apply(rows):
            texts = [(t or "").encode() for t in rows.column(1).to_pylist()]
            runs, first = [], 0
            # Long texts are looked at one by one.
            while first < len(texts):
                last, size = first + 1, len(texts[first])
                while last < len(texts) and (size := size + len(texts[last])) <= CHUNK_BYTES:
                    last += 1
                runs += text_runs(texts[first:last])
                first = last
            left = [b" ".join(collapse(t.split(), r) if r else t.split()).decode() for t, r in zip(texts, runs)]
            return [rows.column(0), *(pa.array([[run[k] for run in r] for r in runs], pa.list_(pa.int64())) for k in range(3)), left]
        return apply

    found = map_slices(documents.select("doc_id", "text"),
                       "doc_id long, start array<long>, length array<long>, period array<long>, collapsed string", make)
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
