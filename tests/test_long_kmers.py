"""Long k-mers counted through shared strings equal those counted one window at a time."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seqtab.operators import long_kmers
from seqtab.session import sql_conf

OTHER = str.maketrans("ACGT", "TGCA")


def _reads():
    # made-up reads: random ones, copies, repeats of one letter, unknown bases, short and rejected lines
    rng = random.Random(5)
    reads = ["".join(rng.choices("ACGTN", [9, 9, 9, 9, 1], k=rng.randrange(15, 120))) for _ in range(150)]
    reads += [reads[0]] * 40 + ["A" * 300, "AC" * 90, "T" * 21, "ACGT" * 5, "", None, "acgt" * 20, "ACGT" * 9 + "\r"]
    return [(i % 3, read) for i, read in enumerate(reads)]


def _windows(read, k):
    return [read[i:i + k] for i in range(len(read) - k + 1)] if read and set(read) <= set("ACGTN") else []


@pytest.mark.parametrize("k", [12, 21, 31])
def test_counts_equal_counting_every_window(spark, k):
    lines = spark.createDataFrame(_reads(), "lane int, line string").repartition(3)
    got = {(r.lane, r.kmer): r.n for r in long_kmers.long_kmer_counts(lines, k, by=["lane"]).collect()}
    assert got == Counter((lane, w) for lane, read in _reads() for w in _windows(read, k))


def test_lines_longer_than_a_block_lose_no_window(spark):
    lines = spark.createDataFrame(_reads(), "lane int, line string").where("line rlike '^[ACGTN]*$' AND NOT line LIKE '%\r'")
    strings = long_kmers.window_strings(lines, 21, block=40).collect()
    got = Counter()
    for r in strings:
        for w in _windows(r.seq.decode(), 21):
            got[w] += r.n
    assert got == Counter(w for _, read in _reads() for w in _windows(read, 21))


def test_both_strands_count_as_one(spark):
    reads = _reads()
    turned = [(lane, read and read[::-1].translate(OTHER)) if i % 2 else (lane, read) for i, (lane, read) in enumerate(reads)]
    want = Counter(min(w, w[::-1].translate(OTHER)) for _, read in reads for w in _windows(read, 21))
    for rows in (reads, turned):
        rows = [r for r in rows if r[1] is None or "\r" not in r[1]]
        lines = spark.createDataFrame(rows, "lane int, line string")
        assert {r.kmer: r.n for r in long_kmers.long_kmer_counts(lines, both_strands=True).collect()} == want


@pytest.mark.parametrize("k", [21, 31])
def test_private_kmers_lie_in_one_group(spark, k):
    lanes = {}
    for lane, read in _reads():
        for w in _windows(read, k):
            lanes.setdefault(min(w, w[::-1].translate(OTHER)), []).append(lane)
    lines = spark.createDataFrame(_reads(), "lane int, line string").repartition(3)
    with sql_conf(spark, spark__sql__execution__arrow__maxRecordsPerBatch=30):
        got = long_kmers.long_kmer_counts(lines, k, by=["lane"], both_strands=True, private=True, block=50).collect()
    assert {r.kmer: (r.lane, r.n) for r in got} == {w: (found[0], len(found)) for w, found in lanes.items() if len(set(found)) == 1}


def test_a_task_counts_some_buckets_at_a_time():
    # made-up strings in eight buckets; the third is larger than a block
    rows = pa.table({"bucket": np.repeat(np.arange(8), [9, 9, 90, 9, 9, 9, 9, 9]), "kmer": np.arange(153) % 5, "n": np.ones(153, dtype=np.int64)})
    tables = list(long_kmers._bucket_counts(rows.to_batches(max_chunksize=7), ["bucket", "kmer"], lambda b: pa.Table.from_batches([b]), block=20))
    assert len(tables) > 4 and max(map(len, tables)) <= 20
    found = [(r["bucket"], r["kmer"], r["n"]) for t in tables for r in t.to_pylist()]
    assert len(found) == len({r[:2] for r in found}) == 40 and sum(r[2] for r in found) == 153


def test_neighbouring_windows_travel_together(spark):
    rng = random.Random(6)
    read = "".join(rng.choices("ACGT", k=5000))
    strings = long_kmers.window_strings(spark.createDataFrame([(read,)], "line string"), 21).collect()
    assert sum(len(r.seq) - 20 for r in strings) == 4980
    assert sum(len(r.seq) for r in strings) < 5000 * 21 / 4


def test_empty_table_and_small_k(spark):
    none = spark.createDataFrame([], "line string")
    assert long_kmers.long_kmer_counts(none).collect() == []
    with pytest.raises(ValueError):
        long_kmers.long_kmer_counts(none, k=11)


def test_more_letters_are_sorted_by_more_tasks(spark):
    lines = spark.createDataFrame(_reads(), "file int, line string")
    many, few = (long_kmers.long_kmer_counts(lines, task_letters=n) for n in (200, 10**9))
    assert many.rdd.getNumPartitions() > 50 > few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect())
