"""Byte-level BPE encoding and decoding by speculation and verification.

A greedy longest match proposes the tokens of each word. The proposal equals what merging
would give exactly when every pair of neighbouring tokens is compatible, that is, when no
merge across their border comes before the merges that built the two tokens. All pairs of
a batch are tested at once with array operations, and only words with a failing pair go
through the exact merges.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from seqtab.llm.batches import map_slices
from seqtab.llm.byte_pairs import NEVER, BytePairs, byte_letters, id_bytes
from seqtab.llm.word_tokens import LONGEST_CACHED, SEPARATORS, read_tokenizer

# The published split pattern of byte-level BPE vocabularies; white space by its Unicode property.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHE_WORDS = 400_000
# Words with the space before them: no token crosses their borders.
_UNIT = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Tokens that a proposal may hold have up to so many bytes, which fit one integer.
WINDOW = 8


class Speculator:
    """Proposes tokens by longest match and verifies them."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        made = np.flatnonzero(pairs.rank >= 0)
        good = np.ones(len(pairs.rank), bool)
        # Only tokens that merging their own bytes gives back may be proposed.
        good[made] = self.compatible(pairs.left[made], pairs.right[made], joined=True)
        while (bad := made[good[made] & ~(good[pairs.left[made]] & good[pairs.right[made]])]).size:
            good[bad] = False
        letters = byte_letters()
        by_length: list[list[tuple[int, int]]] = [[] for _ in range(WINDOW + 1)]
        for token, i in pairs.vocab.items():
            if len(token) <= WINDOW and good[i]:
                by_length[len(token)].append((int.from_bytes(bytes(letters[c] for c in token)), i))
        self.tables = [(np.array([k for k, _ in t] + [2**64 - 1], np.uint64), np.array([i for _, i in t] + [-1], np.int64))
                       for t in map(sorted, by_length)]

    def compatible(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether merging leaves the border between each token a and token b in place.

        Goes back through the merges on both sides of the border, the latest first. A merge
        across it wins if it ranks before the merges that took up its two parts; of equal
        ranks, the one further left goes first. ``joined`` ignores the pair itself.
        """
        rank, left, right = self.pairs.rank, self.pairs.left, self.pairs.right
        fine, at = np.ones(len(a), bool), np.arange(len(a))
        left_used, right_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            if not joined:
                across = self.pairs.ranks(a, b)
                fine[at[(across < left_used) & (across <= right_used) & (across < NEVER)]] = False
            joined = False
            live = fine[at] & ((rank[a] >= 0) | (rank[b] >= 0))
            at, a, b, left_used, right_used = (x[live] for x in (at, a, b, left_used, right_used))
            on_left = rank[a] > rank[b]
            left_used, right_used = np.where(on_left, rank[a], left_used), np.where(on_left, right_used, rank[b])
            a, b = np.where(on_left, right[a], a), np.where(on_left, b, left[b])
        return fine

    def propose(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest matches from each word's start on: their words and token ids."""
        padded = np.concatenate((data, np.zeros(WINDOW, np.uint8))).astype(np.uint64)
        window = np.zeros(len(data), np.uint64)
        for k in range(WINDOW):
            window = window << np.uint64(8) | padded[k : k + len(data)]
        ends = np.cumsum(sizes)
        word, at = np.arange(len(sizes)), ends - sizes
        owners, tokens = [], []
        while len(word := word[(more := at < ends[word])]):
            at = at[more]
            token, room = np.full(len(at), -1, np.int64), ends[word] - at
            length = np.zeros(len(at), np.int64)
            for k in range(WINDOW, 0, -1):
                open_ = np.flatnonzero((token < 0) & (room >= k))
                keys, ids = self.tables[k]
                key = window[at[open_]] >> np.uint64(64 - 8 * k)
                slot = np.searchsorted(keys, key)
                hit = (keys[slot] == key) & (ids[slot] >= 0)
                token[open_[hit]], length[open_[hit]] = ids[slot[hit]], k
            owners.append(word)
            tokens.append(token)
            at = at + length
        owner, flat = np.concatenate([word[:0], *owners]), np.concatenate([word[:0], *tokens])
        order = np.argsort(owner, kind="stable")
        return owner[order], flat[order]

    def encode(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as ``id_bytes`` gives them."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw], np.int64)
        owner, flat = self.propose(np.frombuffer(b"".join(raw), np.uint8), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        fails = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]).tolist()
        cuts, ids = (4 * np.searchsorted(owner, np.arange(len(raw) + 1))).tolist(), id_bytes(flat)
        found = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for i, exact in zip(fails, self.pairs.merge([raw[i] for i in fails])):
            found[i] = exact
        return found


class Codec:
    """Encodes and decodes whole texts, remembering the ids of words it has seen."""

    def __init__(self, json: str):
        pairs = BytePairs(json)
        self.special, self.speculator = pairs.special, Speculator(pairs)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        self.shown: list[bytes] = [b""] * len(pairs.rank)
        for token, i in pairs.vocab.items():
            self.shown[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.shown[i] = token.encode()
        self.units: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if self.cut is None or not self.cut.search(text):
            return (SPLIT if SEPARATORS.search(text) else _UNIT).findall(text)
        return [w for i, p in enumerate(self.cut.split(text)) for w in ([p] if i % 2 else SPLIT.findall(p))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        self.units = self.units if len(self.units) < CACHE_WORDS else {}
        self.words = self.words if len(self.words) < CACHE_WORDS else {}
        units, words = self.units, self.words
        split = [self._split(t) for t in texts]
        new = {u: SPLIT.findall(u) for u in set().union(*split) if u not in units and u not in self.special}
        fresh = [w for w in set().union(*new.values()) if w not in words]
        words.update(zip(fresh, self.speculator.encode(fresh)))
        units.update({u: b"".join(map(words.__getitem__, w)) for u, w in new.items()})
        units.update({s: id_bytes([i]) for s, i in self.special.items()})
        out = [b"".join(map(units.__getitem__, s)) for s in split]
        for table, seen in ((units, new), (words, fresh)):
            for word in seen:
                if len(word) > LONGEST_CACHED:
                    del table[word]
        return out

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def worker_codec(json: str) -> Codec:
    return Codec(json)


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids (binary: little-endian 32-bit token ids) of every whole text.

    Special strings inside a text become their special tokens; none are added. A null or
    empty text has empty ids. One row per input row; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def make():
        codec = worker_codec(shared.value)
        return lambda rows: [rows.column(0), codec.encode([t or "" for t in rows.column(1).to_pylist()])]

    return map_slices(documents.select("doc_id", "text"), "doc_id long, ids binary", make)


def decode_documents(spark: SparkSession, encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and the text they decode to, special tokens included; null ids are empty."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def make():
        codec = worker_codec(shared.value)
        return lambda rows: [rows.column(0), rows.column(1), [codec.decode(i or b"") for i in rows.column(1).to_pylist()]]

    return map_slices(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", make)
