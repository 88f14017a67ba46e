"""Token ids and counts for tokenizers whose tokens never span white space.

Such a tokenizer encodes a text as the concatenation of its white-space-delimited words,
so each worker encodes a distinct word once and then looks it up.
"""

from __future__ import annotations

import re
from functools import lru_cache
from operator import add

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from seqtab.llm.batches import map_slices
from seqtab.llm.byte_pairs import BytePairs, id_bytes

# Words that a worker remembers at most, and the longest of them: about 100 MB together.
CACHE_WORDS = 400_000
LONGEST_CACHED = 64
# str.split() also breaks at these four separators, which are not white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
# A word of Latin letters with closing punctuation: letters and punctuation never merge.
_LATIN, _MARKS = re.compile("[a-zß-öø-ÿœ]+"), ".,;:!?"


def read_tokenizer(path: str) -> str:
    """The JSON of a tokenizer file, read where the caller runs and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """Values of words' token ids: a fixed table, and a cache filled with what it misses.

    Most words of a corpus are rare. A full cache therefore drops those that did not come up
    again, and keeps the frequent ones.
    """

    def __init__(self, json: str, value, fixed: dict | None = None):
        self.value, self.fixed = value, {"": value([])} | (fixed or {})
        self.pairs, self.encode = BytePairs(json), load_tokenizer(json).encode_batch
        self.words, self.parts = {}, dict(self.fixed)
        # Words found in the cache since it was last full.
        self.again: set[str] = set()

    def _learn(self, new: list[str]) -> None:
        """Plain words are merged in one batch, in lower case and without punctuation, as most
        new words differ from known ones only so; the tokenizer itself encodes all others."""
        plain, letters, marks, other = [], [], [], []
        for word, low in zip(new, map(str.lower, new)):
            body = low.rstrip(_MARKS)
            if body.isalpha() and (body.isascii() or _LATIN.fullmatch(body)):
                plain.append(word)
                letters.append(body)
                marks.append(low[len(body):])
            else:
                other.append(word)
        self.words.update(zip(other, (self.value(e.ids) for e in self.encode(other, add_special_tokens=False))))
        parts = list({*letters, *marks}.difference(self.parts))
        merged = self.pairs.merge([p.encode() for p in parts])
        self.parts.update(zip(parts, merged if self.value is id_bytes else [len(i) // 4 for i in merged]))
        known = self.parts.__getitem__
        self.words.update(zip(plain, map(add, map(known, letters), map(known, marks))))

    def look_up(self, texts: list[str | None]) -> list[list]:
        """For each text the values of its words, in order."""
        split = [[t] if SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)]
        if len(self.words) > CACHE_WORDS:
            self.words = {w: self.words[w] for w in self.again} if len(self.again) <= CACHE_WORDS // 2 else {}
            self.again = set()
        if len(self.parts) > CACHE_WORDS:
            self.parts = dict(self.fixed)
        distinct = set().union(*split)
        new = list(distinct.difference(self.words))
        distinct.difference_update(new)
        self.again |= distinct
        self._learn(new)
        out = [list(map(self.words.__getitem__, s)) for s in split]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self.words[word]
                self.parts.pop(word.lower(), None)
        return out


@lru_cache(maxsize=2)
def worker_ids(json: str) -> WordTable:
    """The worker's table of each word's token ids, as ``id_bytes`` gives them."""
    return WordTable(json, id_bytes)


_COUNTS: dict[str, WordTable] = {}


def frequent_words(json: str) -> dict[str, int]:
    """Token counts of the words that the tokenizer's vocabulary holds whole.

    Those are the words that were most frequent when the vocabulary was learned. The
    table has at most one entry per vocabulary entry, whatever the corpus.
    """
    tokenizer = load_tokenizer(json)
    whole = [w.removesuffix("</w>") for w in tokenizer.get_vocab() if w.endswith("</w>")]
    whole = [w for w in whole if w.isascii() and w.isalpha()]
    found = tokenizer.encode_batch(whole, add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(whole, found)}


def count_tokens(spark: SparkSession, documents: DataFrame, tokenizer_path: str,
                 limit: int = 2048) -> DataFrame:
    """Tokens per document, as the tokenizer counts them without added special tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``), one
    row per input row. A null text counts as empty and gives zeros. Repeated rows are
    counted each; columns other than doc_id and text are ignored.

    Each task looks words up in two tiers: a broadcast table of frequent words, bounded by
    the vocabulary, and then the worker's own cache. No word is ever shuffled.
    """
    json = read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast((json, frequent_words(json)))

    def make():
        json, frequent = shared.value
        if json not in _COUNTS:
            _COUNTS[json] = WordTable(json, len, frequent)
        table = _COUNTS[json]

        def apply(rows):
            texts = [t or "" for t in rows.column(1).to_pylist()]
            counts = [sum(found) for found in table.look_up(texts)]
            sizes = [len(t) if t.isascii() else len(t.encode()) for t in texts]
            return [rows.column(0), sizes, counts, [n > limit for n in counts]]
        return apply

    return map_slices(documents.select("doc_id", "text"),
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean", make)
