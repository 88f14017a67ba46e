"""Totals kept as a log of changes: sums, repeats, retractions, bounded disk use, stops."""

from __future__ import annotations

import os
import tempfile

import pytest

from seqtab.plans import jobs
from seqtab.sources import changes


def _change(spark, **counts):
    return spark.createDataFrame(list(counts.items()), changes.COUNTS).coalesce(1)


def _totals(spark, root):
    return {r.kmer: r.n for r in changes.totals(spark, root).collect()}


def test_disk_use_stays_bounded_also_after_a_stop(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="seqtab-log-"), "totals")
    most = 0
    for i in range(100):
        if i == 50:
            # what a new process knows after a stop: nothing
            changes._written.clear()
            changes._replaced.clear()
        assert changes.add(_change(spark, AAA=1, **{f"C{i % 7}": 2}), root, [f"b{i}"], compact_after=8)
        most = max(most, len(os.listdir(f"{root}/data")))
    assert _totals(spark, root) == {"AAA": 100, **{f"C{j}": 2 * len(range(j, 100, 7)) for j in range(7)}}
    assert most <= 4 * 9 + 2
    assert not changes.add(_change(spark, AAA=1), root, ["b3"])
    assert changes.names(spark, root) == {f"b{i}" for i in range(100)}


@pytest.mark.parametrize("stop_at", range(4))
def test_a_stop_at_any_write_changes_nothing(spark, monkeypatch, stop_at):
    from pyspark.sql import DataFrameWriter

    root = os.path.join(tempfile.mkdtemp(prefix="seqtab-log-"), "totals")
    changes.add(_change(spark, AAA=5), root, ["one"])
    write, writes = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == stop_at + 1:
            # what a stop during a write leaves behind: a folder without its files
            os.makedirs(os.path.join(path, "_temporary"), exist_ok=True)
            raise KeyboardInterrupt
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(KeyboardInterrupt):
            changes.add(_change(spark, AAA=1, CCC=2), root, ["two"], compact_after=1)
    changes.add(_change(spark, AAA=1, CCC=2), root, ["two"], compact_after=1)
    assert _totals(spark, root) == {"AAA": 6, "CCC": 2}


def test_files_are_taken_out_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="seqtab-log-"), "totals")
    lines = spark.createDataFrame([("a", "AAAA"), ("a", "@r"), ("b", "AAAC"), ("c", "GGG")], "file string, line string")
    from seqtab.operators import kmers

    jobs.merge_batch_into_totals(spark, root, kmers.kmer_totals(lines), "all")
    gone = spark.createDataFrame([("c",), ("b",), ("b",), ("not staged",)], "file string")
    assert jobs.retract_files(spark, root, lines, gone.where("file = 'c'")) == 1
    assert jobs.retract_files(spark, root, lines, gone) == 1
    assert jobs.retract_files(spark, root, lines, gone) == 0
    assert _totals(spark, root) == {"AAA": 2}
