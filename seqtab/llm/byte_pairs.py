"""A byte-level BPE vocabulary as arrays, merging many words at once."""

from __future__ import annotations

import json as jsonlib

import numpy as np

NEVER = np.int64(1 << 40)


def id_bytes(ids) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """The merges of a tokenizer file, and words encoded by them."""

    def __init__(self, text: str):
        spec = jsonlib.loads(text)
        self.vocab = vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        end = spec["model"].get("end_of_word_suffix") or ""
        self.byte_ids, self.last_ids = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte], self.last_ids[byte] = vocab[letter], vocab[letter + end]
        size = max([*vocab.values(), *self.special.values()]) + 1
        # The merge that makes each token: its rank (-1 for single bytes) and its two parts.
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        merges = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            i, j, k = vocab[a], vocab[b], vocab[a + b]
            merges.append((i << 32 | j, rank, k))
            if self.rank[k] < 0:
                self.rank[k], self.left[k], self.right[k] = rank, i, j
        merges.sort()
        self.pair_key, self.pair_rank, _ = (np.array([*x, last], np.int64) for x, last in
                                            zip(zip(*merges), (1 << 62, NEVER, 0)))
        self.made = np.zeros(len(merges), np.int64)
        self.made[self.pair_rank[:-1]] = [k for _, _, k in merges]
        # Most pairs are no merge: a small table of key remainders rules them out first.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.pair_key[:-1])] = True

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key ^ (key >> 19)) * 0x9E3779B1 >> 8) & ((1 << 22) - 1)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each token pair; NEVER where there is none."""
        key = a << 32 | b
        out = np.full(len(key), NEVER)
        some = np.flatnonzero(self.maybe[self._slot(key)])
        at = np.searchsorted(self.pair_key, key[some])
        out[some] = np.where(self.pair_key[at] == key[some], self.pair_rank[at], NEVER)
        return out

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids by exact merging: the lowest rank first, then from the left.

        One step merges the lowest-ranked pair of every word, so the number of steps
        follows the longest chain of merges in a word and not the number of words.
        """
        if not words:
            return []
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        tokens = self.byte_ids[data]
        ends = np.cumsum(sizes)
        tokens[ends[sizes > 0] - 1] = self.last_ids[data[ends[sizes > 0] - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self._neighbour_ranks(tokens, owner)
        while len(tokens):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(starts, len(owner)))
            least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = least == NEVER
            if over.any():
                done.append((owner[over], tokens[over]))
                tokens, owner, rank, least = (x[~over] for x in (tokens, owner, rank, least))
                if not len(tokens):
                    break
            hits = np.flatnonzero(rank == least)
            # In a run of overlapping equal pairs every second one merges, from the left.
            run = np.concatenate(([0], np.cumsum(np.diff(hits) != 1)))
            first = hits[np.concatenate(([True], run[1:] != run[:-1]))]
            hits = hits[(hits - first[run]) % 2 == 0]
            tokens[hits] = self.made[rank[hits]]
            keep = np.ones(len(tokens), bool)
            keep[hits + 1] = False
            stale = np.zeros(len(tokens), bool)
            stale[hits] = stale[np.maximum(hits - 1, 0)] = True
            # A removed neighbour may stand between a merged token and the one before it.
            before = hits[(hits > 1)] - 2
            stale[before[~keep[before + 1]]] = True
            tokens, owner, rank, stale = tokens[keep], owner[keep], rank[keep], np.flatnonzero(stale[keep])
            following = np.minimum(stale + 1, len(tokens) - 1)
            fresh = self.ranks(tokens[stale], tokens[following])
            rank[stale] = np.where((following > stale) & (owner[stale] == owner[following]), fresh, NEVER)
        owner, tokens = (np.concatenate(x) for x in zip(*done)) if done else (owner, tokens)
        order = np.argsort(owner, kind="stable")
        ids, cuts = id_bytes(tokens[order]), 4 * np.searchsorted(owner[order], np.arange(len(words) + 1))
        cuts = cuts.tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _neighbour_ranks(self, tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
        rank = np.full(len(tokens), NEVER)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.ranks(tokens[inner], tokens[inner + 1])
        return rank
