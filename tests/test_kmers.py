"""K-mer counting: worked cases, the fixed-length rule and a brute-force property."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqtab.operators import kmers


def _lines(spark, seqs):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(seqs)],
                                 "file string, line_no long, line string")


def _counts(df):
    return {r["kmer"]: r["n"] for r in df.collect()}


def test_alphabet_filter_keeps_only_upper_case_bases(spark):
    # a carriage return, lower case, another ambiguity letter, a header and a separator
    seqs = ["ACGTN", "", "acgt", "ACGR", "@r1", "+", "ACG\r"]
    kept = [r["line"] for r in kmers.accepted_lines(_lines(spark, seqs)).collect()]
    assert sorted(kept) == ["", "ACGTN"]


def test_pooled_counts_worked_example(spark):
    df = _lines(spark, ["ACGTACG", "AAAAN", "AC", "acgt", "GGTT"])
    got = _counts(kmers.kmer_totals(df))
    assert got == {"AAA": 2, "ACG": 2, "AAN": 1, "CGT": 1, "GGT": 1, "GTA": 1, "GTT": 1, "TAC": 1}


def test_fixed_length_rule_gives_short_and_empty_keys(spark):
    df = _lines(spark, ["ACGTA"])
    got = _counts(kmers.kmer_counts(df, k=3, read_length=100))
    assert got == {"ACG": 1, "CGT": 1, "GTA": 1, "TA": 1, "A": 1, "": 93}


def test_long_read_real_length_and_fixed_length(spark):
    df = _lines(spark, ["A" * 150])
    assert _counts(kmers.kmer_counts(df))["AAA"] == 148
    assert _counts(kmers.kmer_counts(df, read_length=100))["AAA"] == 98


def test_windows_positions_and_per_read_counts(spark):
    df = _lines(spark, ["ACGTAC", "GG"])
    rows = kmers.kmer_windows(df).orderBy("line_no", "pos").collect()
    assert [(r["pos"], r["kmer"]) for r in rows] == [(1, "ACG"), (2, "CGT"), (3, "GTA"), (4, "TAC")]
    per = kmers.kmer_counts_per_read(_lines(spark, ["AAAA", "AAAC"])).collect()
    assert sorted((r["line_no"], r["kmer"], r["n"]) for r in per) == [
        (0, "AAA", 2), (1, "AAA", 1), (1, "AAC", 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ACGTNa\r", max_size=30), max_size=12),
       st.integers(min_value=1, max_value=5))
def test_counts_equal_a_naive_counter(spark, seqs, k):
    expected = Counter()
    for s in seqs:
        if all(ch in "ACGTN" for ch in s):
            for i in range(len(s) - k + 1):
                expected[s[i:i + k]] += 1
    got = _counts(kmers.kmer_totals(_lines(spark, seqs), k=k)) if seqs else {}
    assert got == dict(expected)


def test_merge_adds_per_key(spark):
    a = spark.createDataFrame([("AAA", 2), ("CCC", 1)], "kmer string, n long")
    b = spark.createDataFrame([("AAA", 3), ("GGG", 4)], "kmer string, n long")
    assert _counts(kmers.merge_counts(a, b)) == {"AAA": 5, "CCC": 1, "GGG": 4}


def test_per_read_counts_take_more_tasks_for_more_letters(spark):
    lines = _lines(spark, ["ACGTACGTAC"] * 60)
    found = kmers.kmer_counts_per_read(lines, task_letters=20).withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in found}) > 10
    assert Counter(r["kmer"] for r in found for _ in range(r["n"])) == {"ACG": 120, "CGT": 120, "GTA": 120, "TAC": 120}
