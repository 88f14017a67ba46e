"""Text operators against brute force, the tokenizers library and exact round trips.

All texts are made up for the tests. The table has null, empty, repeated and long texts, and
extra columns whose names the operators also use.
"""

import datetime
import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqtab.llm import bpe, exact_dedup, ngram_join, packing, quality, sharding, word_tokens
from seqtab.llm.main_text import main_text
from seqtab.llm.url_filter import judge_captures

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, id string, set string, shard string, length string"


def _texts() -> list:
    r = random.Random(5)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(1, 7))) for _ in range(400)]
    base = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(60)]
    near = []
    for text in base[:30]:
        changed = text.split()
        changed[r.randrange(len(changed))] = "changed,"
        near.append(" ".join(changed).upper() + r.choice(["", "\n", " End."]))
    odd = [None, "", " \t\n", "one", "Two words", "<|endoftext|> inside<|endoftext|>", "é ΣΑΣ 日本語 🙂\x1cb", "x" * 5000]
    return base + near + odd + base[:5] * 2 + [" ".join(r.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], SCHEMA).cache()


def _shingles(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(4, 85), (2, 60)])
def test_similar_documents_are_linked(documents, texts, width, percent):
    sets = [_shingles(t, width) for t in texts]
    component = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = ngram_join.link_documents(documents, width, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(s), component[i]) for i, s in enumerate(sets)]


def test_equal_texts_keep_the_largest_id(documents, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    found = exact_dedup.deduplicate(documents).orderBy("doc_id").collect()
    want = [(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)]
    assert [tuple(r) for r in found] == want


def test_tokens_equal_the_library_and_decode_back(spark, documents, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    want = [word_tokens.id_bytes(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = bpe.decode_documents(spark, bpe.encode_documents(spark, documents, path), path).orderBy("doc_id").collect()
    assert [bytes(r.ids) for r in rows] == want
    assert [r.text for r in rows] == [t or "" for t in texts]


def test_counts_and_packed_pieces_cover_every_token(spark, documents, texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    ids = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counts = word_tokens.count_tokens(spark, documents, path, limit=100).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in counts] == [(len((t or "").encode()), len(i), len(i) > 100) for t, i in zip(texts, ids)]
    rows = packing.pack_documents(spark, documents, path, capacity=256, end_id=1).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    assert [b"".join(p for _, p in sorted(pieces[i])) for i in range(len(texts))] == [word_tokens.id_bytes([*i, 1]) for i in ids]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) * 256 <= 1.15 * sum(len(i) + 1 for i in ids) + 256


def test_shards_are_even_and_numbered(documents, texts):
    rows = sharding.shard_by_bytes(documents.where("doc_id < 90"), shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(90))
    size = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(size) - min(size) <= 2 * max(r.size for r in rows)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_quality_separates_held_out_documents(spark, texts):
    good = [(i, t.capitalize() + ".") for i, t in enumerate(texts[:60])]
    bad = [(i + 100, " ".join(w + "###" for w in t.split())) for i, t in good]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = rows.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    model = quality.quality_model(rows, labels)
    scored = rows.select("doc_id", model.column(quality.statistics("text")).alias("s")).where(~quality.in_training(F.col("doc_id"))).collect()
    assert sum((r.s >= 0.5) == (r.doc_id < 100) for r in scored) >= 0.9 * len(scored) > 0
    assert quality.quality_model(rows, labels.limit(0)).prior == 0.5


def test_empty_tables_stay_empty(spark, documents):
    none = documents.limit(0)
    assert ngram_join.link_documents(none).count() == exact_dedup.deduplicate(none).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert packing.pack_documents(spark, none, f"{TOKENIZERS}/word_bpe_49k.json").count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<nav><a href=/a>Home</a></nav><div class='cookie-notice'>We use it to see that you are here</div><article>"
            "<h1>A &amp; B</h1><p>First\n  line<br>goes on</p><script>x('</p>')</script></article>"
            "<section id=comments><p>That was the best of all that I have read</p></section><footer>&copy; us</footer>")
    assert main_text(page) == "A & B\nFirst line goes on"
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_captures_meet_the_entry_of_their_time(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    entries = spark.createDataFrame([("bad.org", day(5), True), ("bad.org", day(9), False), ("ok.bad.org", day(5), False),
                                     (None, day(1), True)], "host string, listed_at timestamp, blocked boolean")
    asked = [(1, "http://www.bad.org/x", 4, False), (2, "http://www.bad.org/x", 5, True), (3, "http://BAD.org:80", 9, False),
             (4, "https://a.ok.bad.org", 6, False), (5, "http://notbad.org", 6, False), (6, None, 6, False), (7, "bad.org", 6, False)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, u, d, _ in asked], "capture_id long, url string, fetched_at timestamp")
    found = judge_captures(captures, entries).orderBy("capture_id").collect()
    assert [r.blocked for r in found] == [b for *_, b in asked]
