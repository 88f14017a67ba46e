"""End-to-end k-mer jobs over staged read files, each writing its result.

* :func:`kmer_count_job` - pooled counts of every file matched by a pattern,
  the first line of the whole input dropped, written as '<kmer> <n>' lines.
* :func:`kmer_count_per_file` / :func:`kmer_count_per_run` - the same job
  run once per file or once per sequencing run (mates pooled), all in one
  Spark job with one result folder per file or run.
* :func:`restartable_kmer_count` - pooled counts in file batches with a
  durable progress table, so a stopped run resumes without double counting.
* :func:`merge_batch_into_totals` - add a batch's counts to a totals table,
  ignoring a batch that was already merged; :func:`retract_files` takes files back out.
* :func:`parse_fastq_files`, :func:`parse_sequence_index`, :func:`write_fetch_list`
  and :func:`write_clean_encounters` - the parsing and selection steps that turn
  raw inputs into tables, each writing its result and its quarantine.

Counting uses the fixed-length rule by default (every
accepted line yields ``read_length - k + 1`` keys, short or empty past its
end); ``read_length=None`` counts real windows only.
"""

from __future__ import annotations

import logging
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtab.functions.dna import DNA_ALPHABET, run_id_of
from seqtab.operators import fastq, index, kmers, prepare
from seqtab.sources import changes, published, tables
from seqtab.sources.text import (input_files, is_first_line, one_split_per_task, read_lines,
                                 read_numbered_lines, unsplittable_skew)

DEFAULT_READ_LENGTH = 100

_log = logging.getLogger("seqtab")


def format_counts(counts: DataFrame) -> DataFrame:
    """One text column: '<kmer> <n>' (an empty k-mer gives a line starting with a space)."""
    return counts.select(F.concat_ws(" ", F.col("kmer"), F.col("n").cast("string")).alias("value"))


def read_counts(spark: SparkSession, path: str, by: str | None = None) -> DataFrame:
    """Read '<kmer> <n>' text results back as (by?, kmer, n).

    The key is everything before the last space, so an empty key survives.
    """
    # The folder names stay text: a run called 0012 is not the number 12.
    schema = "value string" + (f", {by} string" if by else "")
    df = spark.read.schema(schema).option("lineSep", "\n").text(path)
    cols = []
    if by:
        cols.append(F.col(by))
    v = F.col("value")
    return df.select(*cols, F.regexp_extract(v, r"^(.*) [0-9]+$", 1).alias("kmer"),
                     F.regexp_extract(v, r" ([0-9]+)$", 1).cast("long").alias("n"))


def _count(lines: DataFrame, k: int, read_length: int | None, by=(),
           rebalance: bool = False) -> DataFrame:
    """Count k-mers of accepted lines; ``rebalance`` spreads them over all cores first.

    Rebalancing hashes the accepted lines on their position (path, split,
    row), a deterministic placement, so the window generation of a large
    unsplittable file is shared by every task instead of the one that read it.
    """
    acc = kmers.accepted_lines(lines, "line", DNA_ALPHABET)
    if rebalance:
        acc = acc.repartition(int(acc.sparkSession.sparkContext.defaultParallelism),
                              "path", "split_start", "split_row")
    return kmers.kmer_counts(acc, k=k, seq="line", by=list(by), read_length=read_length)


def kmer_count_job(spark: SparkSession, input_pattern: str, output_path: str, k: int = 3,
                   read_length: int | None = DEFAULT_READ_LENGTH) -> str:
    """Count k-mers over all matched files and write '<kmer> <n>' lines to ``output_path``.

    The single first line of the whole input (the first line of the file
    whose path sorts first) is dropped.
    """
    files = input_files(spark, input_pattern)
    if not files:
        raise FileNotFoundError(input_pattern)
    skewed = unsplittable_skew(spark, input_pattern)
    with one_split_per_task(spark):
        lines = read_lines(spark, input_pattern)
        lines = lines.where(~(is_first_line() & (F.col("path") == F.lit(files[0]))))
        counts = _count(lines, k, read_length, rebalance=skewed)
        format_counts(counts).write.text(output_path)
    return output_path


def kmer_count_per_file(spark: SparkSession, input_pattern: str, output_path: str, k: int = 3,
                        read_length: int | None = DEFAULT_READ_LENGTH) -> str:
    """Counts of each file, its own first line dropped; one result folder per file.

    Results land in ``<output_path>/file=<name>/``, one text file each.
    """
    skewed = unsplittable_skew(spark, input_pattern)
    with one_split_per_task(spark):
        lines = read_lines(spark, input_pattern).where(~is_first_line())
        counts = _count(lines, k, read_length, by=["file"], rebalance=skewed)
        (counts.repartition("file")
               .select("file", F.concat_ws(" ", "kmer", F.col("n").cast("string")).alias("value"))
               .write.partitionBy("file").text(output_path))
    return output_path


def kmer_count_per_run(spark: SparkSession, input_pattern: str, output_path: str, k: int = 3,
                       read_length: int | None = DEFAULT_READ_LENGTH) -> str:
    """Counts of each run (mates pooled), the first line of each run's input dropped.

    A run's input is its files in name order, so the dropped line is the
    first line of the run's first file. The (run, first file) map comes from
    the file listing, one row per run, and is broadcast.
    """
    files = input_files(spark, input_pattern)
    listing = spark.createDataFrame([(p,) for p in files], "path string")
    listing = listing.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file"))
    first = (listing.groupBy(run_id_of("file").alias("run_id"))
                    .agg(F.min("path").alias("_first_path")))
    with one_split_per_task(spark):
        lines = read_lines(spark, input_pattern).withColumn("run_id", run_id_of("file"))
        lines = lines.join(F.broadcast(first), "run_id", "left")
        lines = lines.where(~(is_first_line() & (F.col("path") == F.col("_first_path"))))
        counts = _count(lines, k, read_length, by=["run_id"],
                        rebalance=unsplittable_skew(spark, input_pattern))
        (counts.repartition("run_id")
               .select("run_id", F.concat_ws(" ", "kmer", F.col("n").cast("string")).alias("value"))
               .write.partitionBy("run_id").text(output_path))
    return output_path


# ---------------------------------------------------------------- restartable job

_COUNTS = "kmer string, n long"

# File batches counted at once at most.
MOST_BATCHES = 8


def restartable_kmer_count(spark: SparkSession, input_pattern: str, work_dir: str, k: int = 3,
                           read_length: int | None = None, files_per_batch: int | None = None,
                           max_batches: int | None = None) -> bool:
    """Count k-mers file batch by file batch, recording finished files durably.

    Each batch publishes its counts together with the names of its files, so a
    batch that stops half-way is simply redone. By default a batch has as many
    files as the session has cores. Small batches keep few cores busy, so several are
    counted at once; those that finish together are recorded together.
    ``max_batches`` stops early, as an interruption would. When every file is done, the pooled counts are published
    for :func:`read_pooled_counts`. Returns True once they cover all files.
    """
    parts = f"{work_dir}/parts"
    log = published.read_log(spark, parts)
    done = {r["path"] for r in log.select(F.explode("names").alias("path")).collect()}
    version = (published.latest_version(spark, parts) or 0) + 1
    todo = [p for p in input_files(spark, input_pattern) if p not in done]
    cores = int(spark.sparkContext.defaultParallelism)
    size = files_per_batch or cores
    batches = [todo[at:at + size] for at in range(0, len(todo), size)]
    now = batches[:max_batches]
    # Batches share the cores, so lines are only spread if all files together would leave cores idle.
    skewed = bool(now) and unsplittable_skew(spark, [p for batch in now for p in batch])

    def count(batch: list[str]) -> str:
        return published.store(_count(read_lines(spark, batch), k, read_length, rebalance=skewed), parts)

    pool = ThreadPoolExecutor(max_workers=min(MOST_BATCHES, max(1, 2 * cores // size)))
    try:
        running = {pool.submit(count, batch): batch for batch in now}
        while running:
            done = wait(running, return_when=FIRST_COMPLETED).done
            entries = [(version + i, running.pop(job), job.result()) for i, job in enumerate(done)]
            published.record(spark, parts, entries)
            version += len(entries)
    finally:
        pool.shutdown(cancel_futures=True)
    if len(now) < len(batches):
        return False
    final = f"{work_dir}/final"
    if published.latest_version(spark, final) != version - 1:
        folders = [f"{parts}/{r['folder']}" for r in published.read_log(spark, parts).collect()]
        counts = spark.read.schema(_COUNTS).parquet(*folders) if folders else spark.createDataFrame([], _COUNTS)
        pooled = counts.groupBy("kmer").agg(F.sum("n").alias("n"))
        published.publish(pooled, final, version - 1)
    return True


def read_pooled_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The pooled counts (kmer, n) of a finished :func:`restartable_kmer_count`."""
    return published.read_latest(spark, f"{work_dir}/final", _COUNTS)


# ---------------------------------------------------------------- merging into totals

def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The current totals (kmer, n)."""
    return changes.totals(spark, totals_dir)


def merge_batch_into_totals(spark: SparkSession, totals_dir: str, batch: DataFrame,
                            batch_id: str) -> bool:
    """Add a batch's (kmer, n) to the totals; a batch id merged before is ignored.

    Only the batch is written. A merge that stops half-way leaves the previous totals
    in force. Returns False when the batch had already been merged.
    """
    return changes.add(batch, totals_dir, [batch_id])


def retract_files(spark: SparkSession, totals_dir: str, lines: DataFrame, files: DataFrame,
                  k: int = 3) -> int:
    """Take the k-mers of some files back out of the totals; returns how many files that were.

    ``lines`` holds the lines of the counted files and ``files`` the names (``file``) to take out.
    Only their lines are counted, and the files that stay are not read again where the lines are
    partitioned by file. The names are recorded with the change, so files taken out before are
    passed over. They go through the driver, as every list of files does.
    """
    prefix = "retracted "
    done = changes.names(spark, totals_dir)
    staged = lines.select("file").distinct().join(files.select("file").distinct(), "file")
    names = sorted(row["file"] for row in staged.collect() if prefix + row["file"] not in done)
    if names:
        gone = lines.join(spark.createDataFrame([(name,) for name in names], "file string"), "file", "left_semi")
        counts = kmers.kmer_totals(gone, k=k).select("kmer", (-F.col("n")).alias("n"))
        changes.add(counts, totals_dir, [prefix + name for name in names])
    return len(names)


# ---------------------------------------------------------------- parsing jobs

def parse_fastq_files(spark: SparkSession, input_pattern: str, reads_path: str,
                      quarantine_path: str) -> tuple[str, str]:
    """Parse gzip FASTQ files into a reads table (partitioned by run) and a quarantine.

    Lines keep their carriage returns when read; record validation removes
    one per line, as for the stored lines. The blocks are computed once and
    persisted so that both tables come from the same pass over the files.
    """
    with one_split_per_task(spark):
        lines = read_numbered_lines(spark, input_pattern)
        blocks = fastq.classified_blocks(lines).persist()
        try:
            fastq.records_of(blocks).write.partitionBy("run_id").parquet(reads_path)
            fastq.quarantine_of(blocks).write.parquet(quarantine_path)
        finally:
            blocks.unpersist()
    return reads_path, quarantine_path


def parse_sequence_index(spark: SparkSession, index_path: str, table_path: str,
                         quarantine_path: str) -> tuple[str, str]:
    """Write the typed sequence index and, separately, its lines with a wrong field count."""
    with one_split_per_task(spark):
        lines = read_numbered_lines(spark, index_path).select("line_no", "line").persist()
        try:
            index.parse_index(lines).write.parquet(table_path)
            index.index_quarantine(lines).write.parquet(quarantine_path)
        finally:
            lines.unpersist()
    return table_path, quarantine_path


def write_fetch_list(spark: SparkSession, index_path: str, term: str, out_path: str) -> int:
    """Write the URLs of the index lines selected by ``term``, and the selected lines without one.

    One pass writes two text folders: ``outcome=fetch`` with a URL per line, and ``outcome=no_url``
    with every other selected line, as line number, tab, line. Returns the number of the latter.
    """
    with one_split_per_task(spark):
        lines = index.term_lines(read_numbered_lines(spark, index_path), term)
        url = index.first_url("line")
        (lines.select(F.coalesce(url, F.concat_ws("\t", F.col("line_no").cast("string"), "line")).alias("value"),
                      F.when(url.isNull(), "no_url").otherwise("fetch").alias("outcome"))
              .repartition("outcome").write.partitionBy("outcome").text(out_path))
    missing = read_fetch_list(spark, out_path, "no_url").count()
    if missing:
        _log.warning("%d selected index lines have no read-file URL; see %s/outcome=no_url", missing, out_path)
    return missing


def read_fetch_list(spark: SparkSession, path: str, outcome: str = "fetch") -> DataFrame:
    """The lines (``value``) that :func:`write_fetch_list` wrote for an outcome; maybe none."""
    written = spark.read.schema("value string, outcome string").option("lineSep", "\n").text(path)
    return written.where(F.col("outcome") == outcome).select("value")


def write_clean_encounters(spark: SparkSession, folder: str, out_path: str) -> str:
    """Check the encounter table's schema, clean it and write group, label and features.

    A missing or retyped column raises before anything is written.
    """
    prepare.load_encounters(tables.encounters(spark, folder)).write.parquet(out_path)
    return out_path
