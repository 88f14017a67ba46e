"""File-based jobs on small gzip files written by the test."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from seqtab.plans import jobs


def _write(folder, name, lines):
    with gzip.open(os.path.join(folder, name), "wt", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _stage():
    d = tempfile.mkdtemp(prefix="seqtab-stage-")
    # made-up FASTQ content: file a sorts first and its first line is a read
    _write(d, "a_1.fastq.gz", ["AAA", "CCC", "ACG\r"])
    _write(d, "b_1.fastq.gz", ["GGGG", "TTTT", ""])
    _write(d, "b_2.fastq.gz", ["@h", "ACGT"])
    return d


def _as_dict(df, by=None):
    return {((r[by],) if by else ()) + (r["kmer"],): r["n"] for r in df.collect()}


def test_whole_input_job_drops_one_line_and_round_trips(spark):
    d = _stage()
    out = jobs.kmer_count_job(spark, f"{d}/*.fastq.gz", os.path.join(d, "out"), k=3,
                              read_length=None)
    got = _as_dict(jobs.read_counts(spark, out))
    assert got == {("CCC",): 1, ("GGG",): 2, ("TTT",): 2, ("ACG",): 1, ("CGT",): 1}


def test_fixed_length_job_writes_the_empty_key(spark):
    d = _stage()
    out = jobs.kmer_count_job(spark, f"{d}/*.fastq.gz", os.path.join(d, "out"), k=3,
                              read_length=5)
    got = _as_dict(jobs.read_counts(spark, out))
    # accepted after the drop: CCC, GGGG, TTTT, the empty line and ACGT, 3 keys each
    assert got == {("CCC",): 1, ("CC",): 1, ("C",): 1, ("GGG",): 2, ("GG",): 1,
                   ("TTT",): 2, ("TT",): 1, ("",): 3, ("ACG",): 1, ("CGT",): 1, ("GT",): 1}


def test_per_file_and_per_run_jobs(spark):
    d = _stage()
    pf = jobs.kmer_count_per_file(spark, f"{d}/*.fastq.gz", os.path.join(d, "pf"), read_length=None)
    got = _as_dict(jobs.read_counts(spark, pf, by="file"), by="file")
    assert got == {("a_1.fastq.gz", "CCC"): 1, ("b_1.fastq.gz", "TTT"): 2,
                   ("b_2.fastq.gz", "ACG"): 1, ("b_2.fastq.gz", "CGT"): 1}
    pr = jobs.kmer_count_per_run(spark, f"{d}/*.fastq.gz", os.path.join(d, "pr"), read_length=None)
    got = _as_dict(jobs.read_counts(spark, pr, by="run_id"), by="run_id")
    assert got[("b", "TTT")] == 2 and ("b", "GGG") not in got and got[("b", "ACG")] == 1


def test_restartable_job_resumes_without_double_counting(spark):
    d = _stage()
    work = os.path.join(d, "work")
    pattern = f"{d}/*.fastq.gz"
    assert not jobs.restartable_kmer_count(spark, pattern, work, files_per_batch=1, max_batches=1)
    assert jobs.restartable_kmer_count(spark, pattern, work, files_per_batch=1)
    got = _as_dict(jobs.read_pooled_counts(spark, work))
    assert got == {("AAA",): 1, ("CCC",): 1, ("GGG",): 2, ("TTT",): 2, ("ACG",): 1, ("CGT",): 1}


def test_restartable_job_counts_small_batches_at_once(spark, monkeypatch):
    from threading import Barrier

    d, together, store = _stage(), Barrier(3, timeout=60), jobs.published.store

    def meeting(rows, root):
        if root.endswith("parts"):
            # Every batch waits here until all three are being counted.
            together.wait()
        return store(rows, root)

    monkeypatch.setattr(jobs.published, "store", meeting)
    work = os.path.join(d, "work")
    assert jobs.restartable_kmer_count(spark, f"{d}/*.fastq.gz", work, files_per_batch=1)
    log = jobs.published.read_log(spark, f"{work}/parts").collect()
    assert sorted(r["version"] for r in log) == [1, 2, 3] and all(len(r["names"]) == 1 for r in log)


@pytest.mark.parametrize("stop_at", range(6))
def test_restartable_job_survives_a_stop_at_any_write(spark, monkeypatch, stop_at):
    from pyspark.sql import DataFrameWriter

    d = _stage()
    work, pattern = os.path.join(d, "work"), f"{d}/*.fastq.gz"
    write, writes = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == stop_at + 1:
            # what a stop during a write leaves behind: a folder without its files
            os.makedirs(os.path.join(path, "_temporary"), exist_ok=True)
            raise KeyboardInterrupt
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        jobs.restartable_kmer_count(spark, pattern, work, files_per_batch=1)
    assert jobs.restartable_kmer_count(spark, pattern, work, files_per_batch=1)
    got = _as_dict(jobs.read_pooled_counts(spark, work))
    assert got == {("AAA",): 1, ("CCC",): 1, ("GGG",): 2, ("TTT",): 2, ("ACG",): 1, ("CGT",): 1}


def test_merge_is_additive_and_ignores_a_repeated_batch(spark):
    d = tempfile.mkdtemp(prefix="seqtab-totals-")
    a = spark.createDataFrame([("AAA", 2)], "kmer string, n long")
    b = spark.createDataFrame([("AAA", 1), ("CCC", 5)], "kmer string, n long")
    assert jobs.merge_batch_into_totals(spark, d, a, "one")
    assert jobs.merge_batch_into_totals(spark, d, b, "two")
    assert not jobs.merge_batch_into_totals(spark, d, b, "two")
    assert _as_dict(jobs.read_totals(spark, d)) == {("AAA",): 3, ("CCC",): 5}


def test_command_line_runs_the_whole_job(spark):
    from seqtab import cli

    d = _stage()
    out = os.path.join(d, "cli-out")
    assert cli.main(["kmer-count", f"{d}/*.fastq.gz", "3", out, "--read-length", "0"]) == 0
    got = _as_dict(jobs.read_counts(spark, out))
    assert got == {("CCC",): 1, ("GGG",): 2, ("TTT",): 2, ("ACG",): 1, ("CGT",): 1}


def _fastq_lines():
    # made-up records: a valid one, a bad header, a length mismatch, then an incomplete block
    return ["@r1 x", "ACGT", "+", "IIII\r", "r2", "ACGT", "+", "IIII",
            "@r3", "ACG", "+", "II", "@r4", "AC"]


def test_parse_fastq_files_numbers_lines_across_splits(spark):
    from seqtab.operators import fastq
    from seqtab.session import sql_conf

    d = tempfile.mkdtemp(prefix="seqtab-fq-")
    lines = _fastq_lines()
    _write(d, "s1_1.fastq.gz", lines)
    with open(os.path.join(d, "s2_2.fastq"), "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    with sql_conf(spark, spark__sql__files__maxPartitionBytes=16):
        reads, bad = jobs.parse_fastq_files(spark, f"{d}/s*", os.path.join(d, "reads"),
                                            os.path.join(d, "quarantine"))
    table = spark.createDataFrame(
        [(f, i, line) for f in ("s1_1.fastq.gz", "s2_2.fastq") for i, line in enumerate(lines)],
        "file string, line_no long, line string")
    want = {(r["file"], r["record_no"], r["reason"]) for r in fastq.fastq_quarantine(table).collect()}
    got = {(r["file"], r["record_no"], r["reason"]) for r in spark.read.parquet(bad).collect()}
    assert got == want
    rec = {(r["file"], r["record_no"], r["seq"], r["run_id"]) for r in spark.read.parquet(reads).collect()}
    assert rec == {("s1_1.fastq.gz", 0, "ACGT", "s1"), ("s2_2.fastq", 0, "ACGT", "s2")}


def _index_lines():
    # a made-up index: header, comment, one well-formed line and one cut short
    fields = ["ftp://x/R1/R1_1.fastq.gz", "md5", "R1", "S", "Vardeni cohort", "C", "SB",
              "2009/06/12", "SM", "SM", "VRD", "EX", "P", "M", "L", "RN", "RB", "0", "PAIRED",
              "ftp://x/R1/R1_2.fastq.gz", "0", "", "", "10", "1000", "G"]
    return ["FASTQ_FILE\tMD5", "# note", "\t".join(fields), "ftp://x/R2.fastq.gz\tVardeni"]


def test_parse_sequence_index_and_fetch_list(spark):
    d = tempfile.mkdtemp(prefix="seqtab-index-")
    path = os.path.join(d, "index.tsv")
    with open(path, "w") as fh:
        fh.write("\n".join(_index_lines()) + "\n")
    table, quarantine = jobs.parse_sequence_index(spark, path, os.path.join(d, "t"),
                                                  os.path.join(d, "q"))
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 1 and rows[0]["line_no"] == 2 and str(rows[0]["submission_date"]) == "2009-06-12"
    assert [(r["line_no"], r["n_fields"]) for r in spark.read.parquet(quarantine).collect()] == [(3, 2)]
    missing = jobs.write_fetch_list(spark, path, "Vardeni", os.path.join(d, "fetch"))
    urls = [r["value"] for r in jobs.read_fetch_list(spark, os.path.join(d, "fetch")).collect()]
    assert missing == 0
    assert sorted(urls) == ["ftp://x/R1/R1_1.fastq.gz", "ftp://x/R2.fastq.gz"]
    assert jobs.write_fetch_list(spark, path, "note", os.path.join(d, "fetch2")) == 1
    assert jobs.write_fetch_list(spark, path, "absent", os.path.join(d, "fetch3")) == 0


def test_every_selected_line_without_a_url_is_reported(spark):
    d = tempfile.mkdtemp(prefix="seqtab-index-")
    path = os.path.join(d, "index.tsv")
    lines = [f"Vardeni sample {i}" + (" ftp://x/a.gz" if i % 5 == 0 else "") for i in range(1500)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(d, "fetch")
    assert jobs.write_fetch_list(spark, path, "Vardeni", out) == 1200
    report = {r.value for r in jobs.read_fetch_list(spark, out, "no_url").collect()}
    assert report == {f"{i}\t{line}" for i, line in enumerate(lines) if i % 5}
    assert jobs.read_fetch_list(spark, out).count() == 300


def test_clean_encounters_job_checks_the_schema(spark, data_dir):
    from seqtab.sources.tables import SchemaMismatch

    d = tempfile.mkdtemp(prefix="seqtab-enc-")
    src = os.path.join(data_dir, "sf0.001")
    out = jobs.write_clean_encounters(spark, src, os.path.join(d, "clean"))
    clean = spark.read.parquet(out)
    assert clean.count() == spark.read.parquet(f"{src}/encounters.parquet").count()
    assert "examide" not in clean.columns and clean.columns[:2] == ["group", "label"]
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{src}/encounters.parquet")
    # a made-up retyped copy of the table: one integer column stored as text
    bad = raw.withColumn("time_in_hospital", F.col("time_in_hospital").cast("string"))
    os.makedirs(os.path.join(d, "bad"))
    bad.write.parquet(os.path.join(d, "bad", "encounters.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.write_clean_encounters(spark, os.path.join(d, "bad"), os.path.join(d, "clean2"))


def test_folder_listing_reports_sizes_and_kinds(spark):
    from seqtab.operators import index

    d = tempfile.mkdtemp(prefix="seqtab-list-")
    os.makedirs(os.path.join(d, "retry"))
    for name, size in [("a_1.fastq.gz", 10), ("a_1.fastq.gz._COPYING_", 3),
                       ("a_1.fastq.gz.md5", 5), ("retry/b.fastq.gz", 7), ("README", 1)]:
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(b"x" * size)
    listing = index.staged_file_listing(index.list_folder(spark, d)).collect()
    got = sorted((r["name"], r["length"], r["kind"]) for r in listing)
    assert got == [("README", 1, "other"), ("a_1.fastq.gz", 10, "reads"),
                   ("a_1.fastq.gz._COPYING_", 3, "partial"), ("a_1.fastq.gz.md5", 5, "checksum"),
                   ("b.fastq.gz", 7, "reads")]
