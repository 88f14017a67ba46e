"""Positions and FASTQ blocks against brute force, with tiny buckets to cross boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seqtab.operators import fastq, positions


def _table(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def _random_lines(seed=7):
    rng = random.Random(seed)
    rows = []
    for f in ("b.fastq.gz", "a_1.fastq.gz", "a_2.fastq.gz"):
        no = rng.randint(0, 3)
        for _ in range(rng.randint(5, 40)):
            rows.append((f, no, rng.choice(["@r x", "ACGT", "+", "IIII", "ACG\r", "@q", "II"])))
            no += rng.randint(1, 3)
    return rows


@pytest.mark.parametrize("bucket", [1, 2, 3, 5, 1 << 20])
def test_file_positions_match_brute_force(spark, bucket):
    rows = _random_lines()
    got = positions.file_positions(_table(spark, rows), bucket_lines=bucket).collect()
    expect = {}
    for f in {r[0] for r in rows}:
        for i, no in enumerate(sorted(r[1] for r in rows if r[0] == f)):
            expect[(f, no)] = i
    assert {(r["file"], r["line_no"]): r["pos"] for r in got} == expect


@pytest.mark.parametrize("bucket", [2, 7, 1 << 20])
def test_global_line_index_is_a_permutation_in_order(spark, bucket):
    rows = _random_lines(3)
    got = positions.global_line_index(_table(spark, rows), bucket_lines=bucket).collect()
    order = sorted((r[0], r[1]) for r in rows)
    assert {(r["file"], r["line_no"]): r["global_line"] for r in got} == {
        k: i for i, k in enumerate(order)}


def test_drop_first_row_removes_exactly_one_line(spark):
    # the smaller file name holds fewer lines; only its first line goes
    rows = [("a", 5, "AAA"), ("a", 9, "CCC"), ("b", 0, "GGGG"), ("b", 1, "TTTT")]
    left = positions.drop_first_row(_table(spark, rows)).collect()
    assert sorted(r["line"] for r in left) == ["CCC", "GGGG", "TTTT"]


def test_global_rank_orders_all_rows(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(50)], "id int, v int")
    ranked = positions.global_rank(df, [F.col("v").desc(), F.col("id")], num_partitions=4)
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    assert got == [r[0] for r in sorted(((i, (i * 37) % 11) for i in range(50)),
                                        key=lambda t: (-t[1], t[0]))]
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 51))


def _brute_blocks(rows):
    out = {}
    for f in {r[0] for r in rows}:
        lines = [r[2][:-1] if r[2].endswith("\r") else r[2]
                 for r in sorted((r for r in rows if r[0] == f), key=lambda r: r[1])]
        for b in range(0, len(lines), 4):
            blk = lines[b:b + 4]
            if len(blk) < 4:
                reason = "incomplete"
            elif not blk[0].startswith("@"):
                reason = "bad_header"
            elif not blk[2].startswith("+"):
                reason = "bad_separator"
            elif len(blk[1]) != len(blk[3]):
                reason = "length_mismatch"
            else:
                reason = None
            out[(f, b // 4)] = (len(blk), reason)
    return out


@pytest.mark.parametrize("bucket", [1, 3, 6, 1 << 20])
def test_blocks_match_brute_force(spark, bucket):
    rows = _random_lines(11)
    got = fastq.classified_blocks(_table(spark, rows), bucket_lines=bucket).collect()
    assert {(r["file"], r["record_no"]): (r["n_lines"], r["reason"]) for r in got} == \
        _brute_blocks(rows)


def test_records_parse_fields(spark):
    # a made-up record of a paired run, with a carriage return on every line
    rows = [("XR1_2.fastq.gz", i, s + "\r")
            for i, s in enumerate(["@XR1.1 extra", "ACGTN", "+", "IIIII"])]
    rec = fastq.fastq_records(_table(spark, rows)).collect()[0]
    assert (rec["run_id"], rec["mate"], rec["read_id"], rec["seq"], rec["qual"]) == \
        ("XR1", 2, "XR1.1", "ACGTN", "IIIII")


def test_running_total_before_matches_brute_force(spark):
    rows = [(k, s, (s * 7 + len(k) + (k == "b")) % 5) for k in ("a", "b") for s in range(40)]
    df = spark.createDataFrame(rows, "k string, s int, v long")
    got = positions.running_total_before(df, "k", "s", "v", out="b", num_partitions=5).collect()
    expect = {}
    for k in ("a", "b"):
        acc = 0
        for _, s, v in sorted(r for r in rows if r[0] == k):
            expect[(k, s)] = acc
            acc += v
    assert {(r["k"], r["s"]): r["b"] for r in got} == expect
