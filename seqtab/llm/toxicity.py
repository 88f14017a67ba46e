"""Scores documents for abuse by a learned lexicon, misspelled terms and context included.

Labelled documents show which words, or beginnings of words, mark abuse. A trie of these terms is
intersected with the Levenshtein automaton of each: the result is one table of states that reads
all words of a batch at once, letter by letter, and ends in a term wherever a word is close
enough to it. A window of words around each hit then tells insults from words that are only
quoted or reported.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtab.llm.batches import map_slices
from seqtab.llm.shared import saved

# Labelled documents of each class that the model learns from, at most; drawn by a hash of their ids.
SAMPLE = 2000
# Shortest and longest beginning of a word that may be a term, and the mark at the end of whole words.
STEM, LONGEST_STEM, END = 4, 10, "$"
# Evidence (a log likelihood ratio) that a term needs, and terms after which a document calls for no more.
LEAST_EVIDENCE, ENOUGH_TERMS = 12.0, 5
# Words looked at on either side of a hit.
WINDOW = 6
REPORTING = frozenset("said says say called calls quoted quote quotes wrote writes word words term terms phrase slur insult reported "
                      "dit mot mots terme insulte sagte schrieb nannte wort wörter begriff zitat dijo llamó palabra palabras término".split())
ADDRESS = frozenset("you your yours yourself you're dich dir euch toi vous usted ustedes".split())
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
# Characters that hide a letter when they stand between two others.
MASKS = "*@$!#"


@lru_cache(maxsize=2)
def _symbols(letters: str) -> np.ndarray:
    """The symbol of each character: 0 outside words, 1 inside, 2 and more for letters of terms; 255 for masks."""
    table = np.array([chr(c).isalnum() for c in range(0x110000)], np.uint8)
    table[[ord(c) for c in MASKS]] = 255
    table[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
    return table


def allowed_edits(term: str) -> int:
    """Typing errors to forgive; short words and beginnings of words have too many neighbours."""
    return int(len(term) > (STEM + 1 if term.endswith(END) else STEM + 2))


@dataclass
class Matcher:
    """The automaton of all words within the allowed distance of some term."""

    terms: list[str]
    weights: list[float]
    # Words that look like a misspelled term but are known to be others.
    known: frozenset[str] = frozenset()
    letters: str = field(init=False)
    steps: np.ndarray = field(init=False)
    term: np.ndarray = field(init=False)
    edits: np.ndarray = field(init=False)

    def __post_init__(self):
        self.letters = "".join(sorted(set("".join(self.terms)) - {END}))[:250]
        symbol = {c: i + 2 for i, c in enumerate(self.letters)} | {END: 0}
        allowed = [allowed_edits(t) for t in self.terms]
        trie: list[dict[int, int]] = [{}]
        most, ends = [0], {}
        for i, term in enumerate(self.terms):
            node = 0
            for c in term:
                if (s := symbol.get(c, 1)) not in trie[node]:
                    trie[node][s] = len(trie)
                    trie.append({})
                    most.append(0)
                node = trie[node][s]
                most[node] = max(most[node], allowed[i])
            ends[node] = i

        def read(items: frozenset, c: int) -> frozenset:
            """Where the (node, edits, letter still to come) of a state lead on symbol c."""
            found: dict[tuple[int, int], int] = {}

            def add(node: int, edits: int, due: int = -1) -> None:
                if edits <= most[node] and edits < found.get((node, due), 9):
                    found[node, due] = edits
                    # A letter of the term may be missing in the word.
                    for s, child in trie[node].items() if due < 0 else ():
                        if s:
                            add(child, edits + 1)

            for node, edits, due in items:
                if due >= 0:
                    if c == due:
                        add(node, edits)
                    continue
                if c in trie[node]:
                    add(trie[node][c], edits)
                # The first letter is taken as right.
                if c and node:
                    add(node, edits + 1)
                    for s, child in trie[node].items():
                        if s and s != c:
                            add(child, edits + 1)
                            if c in trie[child]:
                                add(trie[child][c], edits + 1, s)
            return frozenset((node, edits, due) for (node, due), edits in found.items())

        states, steps = {frozenset(): 0, frozenset([(0, 0, -1)]): 1}, []
        queue = list(states)
        for items in queue:
            row = []
            for c in range(len(self.letters) + 2):
                if (new := read(items, c)) not in states:
                    states[new] = len(states)
                    queue.append(new)
                row.append(states[new])
            steps.append(row)
        self.steps = np.array(steps, np.int32)
        hits = [min(((e, ends[n]) for n, e, due in items if due < 0 and n in ends and e <= allowed[ends[n]]), default=(9, -1)) for items in queue]
        self.edits, self.term = (np.array([h[k] for h in hits]) for k in (0, 1))

    def hits(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """Text, place, term and edits of every word of lower-case texts that is close to a term."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = _symbols(self.letters)[codes]
        masked = np.flatnonzero(kind == 255)
        around = [np.where((k >= 0) & (k < len(kind)), kind[np.clip(k, 0, len(kind) - 1)], 0) for k in (masked - 1, masked + 1)]
        kind[masked] = (around[0] > 0) & (around[0] < 255) & (around[1] > 0) & (around[1] < 255)
        starts = np.flatnonzero((kind > 0) & np.concatenate(([True], kind[:-1] == 0))[: len(kind)])
        best, term = np.full(len(starts), 9), np.full(len(starts), -1)
        at, word, state = starts, np.arange(len(starts)), np.ones(len(starts), np.int32)
        while len(at):
            now = kind[at]
            state = self.steps[state, now]
            better = np.flatnonzero(self.edits[state] < best[word])
            best[word[better]], term[word[better]] = self.edits[state[better]], self.term[state[better]]
            live = np.flatnonzero((state > 0) & (now > 0))
            at, word, state = at[live] + 1, word[live], state[live]
        some = np.flatnonzero(term >= 0)
        text = np.searchsorted(ends, starts[some], "right")
        place = starts[some] - np.concatenate(([0], ends))[text]
        return list(zip(text.tolist(), place.tolist(), term[some].tolist(), best[some].tolist()))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """The weights of each text's hits, by their context and less if misspelled."""
        found, texts = np.zeros(len(texts)), [(t or "").lower() for t in texts]
        for i, place, term, edits in self.hits(texts):
            if not edits or word_at(texts[i], place) not in self.known:
                found[i] += self.weights[term] * context_weight(texts[i], place) * 0.7**edits
        return found


def word_at(text: str, place: int) -> str:
    end = place
    while end < len(text) and (text[end].isalnum() or text[end] in MASKS and text[end + 1 : end + 2].isalnum()):
        end += 1
    return text[place:end]


def context_weight(text: str, place: int) -> float:
    """How far a hit counts as abuse: little in quotation marks or beside words that report, more if someone is addressed."""
    end = place + len(word_at(text, place))
    before, after = text[max(0, place - 12 * WINDOW) : place], text[end : end + 12 * WINDOW]
    near = {w.strip(".,;:!?()" + OPENING + CLOSING) for w in before.split()[-WINDOW:] + after.split()[:WINDOW]}
    marks = [c for c in before.rsplit("\n", 1)[-1] if c in OPENING + CLOSING]
    quoted = bool(marks) and marks[-1] in OPENING and (marks[-1] != '"' or marks.count('"') % 2 == 1) and any(
        c in CLOSING for c in after.split("\n", 1)[0])
    weight = (0.3 if quoted else 1.0) * (0.3 if near & REPORTING else 1.0)
    return weight * (1.5 if near & ADDRESS and not quoted else 1.0)


def choose_terms(entries: list[tuple[str, list[int], int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms and their weights from (entry, toxic documents with it, number of clean ones with it).

    Takes the entry with the most evidence first. Documents with enough terms no longer count, so
    the many words that copies of one document share do not all become terms. Documents left
    without any term may bring in entries with half the evidence.
    """
    share = toxic / max(toxic + clean, 1)

    def strength(abusive: int, other: int) -> float:
        if abusive < 3 or abusive / toxic < 10 * (other + 0.5) / clean:
            return 0.0
        total = abusive + other
        return abusive * math.log(abusive / (total * share)) + (other * math.log(other / (total * (1 - share))) if other else 0.0)

    having: dict[int, int] = defaultdict(int)
    found: dict[str, float] = {}
    for enough, least in ((ENOUGH_TERMS, LEAST_EVIDENCE), (1, LEAST_EVIDENCE / 2)):
        heap = [(-strength(len(ids), other), -len(entry), entry, ids, other) for entry, ids, other in entries]
        heapq.heapify(heap)
        while heap and -heap[0][0] >= least:
            _, length, entry, ids, other = heapq.heappop(heap)
            if any(entry.startswith(t.rstrip(END)) or t.startswith(entry.rstrip(END)) for t in found):
                continue
            now = strength(sum(having[i] < enough for i in ids), other)
            if now < least:
                continue
            if heap and now < -heap[0][0]:
                heapq.heappush(heap, (-now, length, entry, ids, other))
                continue
            found[entry] = math.log((len(ids) + 0.5) / (toxic + 1)) - math.log((other + 0.5) / (clean + 1))
            for i in ids:
                having[i] += 1
    return found


@dataclass
class ToxicityModel:
    """Terms, and a logistic curve over the logarithm of a document's evidence."""

    matcher: Matcher | None
    offset: float
    slope: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(evidence), -500, 500)))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression by Newton's method, with a slight penalty so that it ends when classes are apart."""
    x, w = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x[:, 0] * w[0] + x[:, 1] * w[1], -500, 500)))
        slope = (x * (weight * (toxic - p))[:, None]).sum(axis=0) - 0.01 * w
        bend = np.einsum("ni,nj->ij", x * (weight * p * (1 - p))[:, None], x) + 0.01 * np.eye(2)
        w = w + np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learns from up to ``sample`` documents of each class; ``labels`` has doc_id and toxic (0 or 1).

    Labels that are null, or whose document is missing, are left out. Without documents of both
    classes, or without terms that tell them apart, every score is the share of label 1, or 0
    without any.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), "toxic").where(F.col("toxic").isin(0, 1))
    count = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(sample) for c in (0, 1)]
    # At most twice the sample size.
    known = saved(documents.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), F.col("doc_id") == F.col("_id"))
                  .select("toxic", "text", F.monotonically_increasing_id().alias("row")))
    drawn_count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = drawn_count.get(1, 0), drawn_count.get(0, 0)
    share = min(max(count.get(1, 0) / max(sum(count.values()), 1), 1e-6), 1 - 1e-6)
    constant = ToxicityModel(None, math.log(share / (1 - share)), 0.0)
    if not toxic or not clean:
        return constant
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(
        F.array(F.concat(w, F.lit(END))), F.transform(F.sequence(F.lit(STEM), F.least(F.length(w), F.lit(LONGEST_STEM))),
                                                     lambda k: F.substring(w, F.lit(1), k))))
    entries = known.select("toxic", "row", F.explode(F.array_distinct(F.flatten(stems))).alias("entry"))
    telling = saved(entries.groupBy("entry").agg(F.sum("toxic").alias("abusive"), F.sum(1 - F.col("toxic")).alias("other"))
                    .where((F.col("abusive") >= 3) & (F.col("abusive") / toxic >= 10 * F.col("other") / clean)))
    where: dict[tuple[str, int], list[int]] = defaultdict(list)
    for r in entries.where("toxic = 1").join(telling, "entry").select("entry", "other", "row").collect():
        where[r["entry"], r["other"]].append(r["row"])
    chosen = choose_terms([(entry, rows, other) for (entry, other), rows in where.items()], toxic, clean)
    if not chosen:
        return constant
    matcher = Matcher(list(chosen), list(chosen.values()))

    def similar(rows):
        texts = [(t or "").lower() for t in rows.column(0).to_pylist()]
        return [sorted({word_at(texts[i], place) for i, place, _, edits in matcher.hits(texts) if edits})]

    others = map_slices(known.where("toxic = 0").select("text"), "word string", lambda: similar)
    matcher.known = frozenset(r["word"] for r in others.distinct().collect())
    rows = map_slices(known.select("toxic", "text"), "toxic int, evidence double",
                      lambda: lambda rows: [rows.column(0).cast(pa.int32()), matcher.evidence(rows.column(1).to_pylist())]).collect()
    label, evidence = np.array([r["toxic"] for r in rows]), np.array([r["evidence"] for r in rows])
    weight = np.where(label == 1, share / toxic, (1 - share) / clean) * len(rows)
    return ToxicityModel(matcher, *_fit_curve(evidence, label, weight))


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a fifth of all ids is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher for abuse) of every whole text.

    A null or empty text has no evidence against it. One row per input row, repeated rows
    included; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def apply(rows):
            texts = rows.column(1).to_pylist()
            return [rows.column(0), model.score(model.matcher.evidence(texts) if model.matcher else np.zeros(len(texts)))]
        return apply

    return map_slices(documents.select("doc_id", "text"), "doc_id long, score double", make)
