"""K-mer counting over lines of sequencing text.

The plan for pooled counts is ``scan -> filter -> generate -> partial hash
aggregate -> exchange -> final hash aggregate``: every window is produced
and counted inside one code-generated stage, and only one row per distinct
k-mer and task crosses the shuffle. Windows are cut from a binary view of
the line, which avoids UTF-8 decoding per window; the key turns back into
text after the aggregation, on at most one row per distinct k-mer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtab.functions.dna import DNA_ALPHABET, col_of, is_accepted
from seqtab.operators.partitioning import target_parallelism

# Letters whose windows one task counts read by read.
TASK_LETTERS = 2_000_000


def accepted_lines(lines: DataFrame, line: str = "line",
                   alphabet: str = DNA_ALPHABET) -> DataFrame:
    """Keep the rows whose line consists only of ``alphabet`` letters."""
    return lines.where(is_accepted(line, alphabet))


def _positions(seq: Column, k: int, read_length: int | None) -> Column:
    """1-based window starts: real length, or a fixed count per line."""
    if read_length is None:
        return F.sequence(F.lit(1), F.length(seq) - (k - 1))
    return F.sequence(F.lit(1), F.lit(read_length - k + 1))


def with_windows(df: DataFrame, k: int, seq: str, read_length: int | None,
                 keep: Sequence[str], as_binary: bool) -> DataFrame:
    """``keep``, ``pos`` and ``kmer`` of every window; binary windows are cut faster."""
    s = F.col(seq)
    if read_length is None:
        df = df.where(F.length(s) >= k)
    elif read_length < k:
        raise ValueError("read_length must be at least k")
    src = s.cast("binary") if as_binary else s
    staged = df.select(*keep, src.alias("_seq"))
    # Window starts are computed from the staged column, so the binary view
    # is made once per line below the generator rather than once per window.
    # Accepted lines are ASCII, where byte and character lengths agree.
    pos = _positions(F.col("_seq"), k, read_length)
    return (staged.select(*keep, "_seq", F.explode(pos).alias("pos"))
                  .select(*keep, "pos", F.substring("_seq", F.col("pos"), k).alias("kmer")))


def kmer_windows(lines: DataFrame, k: int = 3, seq: str = "line",
                 keep: Sequence[str] = ("file", "line_no"),
                 read_length: int | None = None) -> DataFrame:
    """One row per window: ``keep`` columns, 1-based ``pos`` and the ``kmer`` text.

    With ``read_length`` unset, a line of length L >= k gives its L-k+1
    windows and shorter lines give none. With ``read_length`` set, every
    line gives exactly ``read_length - k + 1`` windows, cut short or empty
    past the end of the line (the fixed-length rule).
    """
    out = with_windows(lines, k, seq, read_length, list(keep), as_binary=True)
    return out.withColumn("kmer", F.col("kmer").cast("string")).withColumn(
        "pos", F.col("pos").cast("int"))


def kmer_counts(lines: DataFrame, k: int = 3, seq: str = "line",
                by: Sequence[str] = (), read_length: int | None = None) -> DataFrame:
    """Occurrences of each k-mer, pooled over all rows or per ``by`` group.

    Columns: ``by``..., ``kmer`` string, ``n`` bigint. The caller filters the
    lines first (for example with :func:`accepted_lines`).
    """
    keys = list(by)
    windows = with_windows(lines, k, seq, read_length, keys, as_binary=True)
    return (windows.groupBy(*keys, "kmer").agg(F.count(F.lit(1)).alias("n"))
                   .select(*keys, F.col("kmer").cast("string").alias("kmer"), "n"))


def kmer_counts_per_read(lines: DataFrame, k: int = 3, seq: str = "line",
                         read_key: Sequence[str] = ("file", "line_no"),
                         task_letters: int = TASK_LETTERS) -> DataFrame:
    """Occurrences of each k-mer within each read (one row per read and k-mer).

    The lines are hash-partitioned on the read key before windows are cut,
    so every read's windows are counted in the task that holds the read and
    the aggregation needs no shuffle of its own: one read moves once, instead
    of one partial count per distinct k-mer of the read.

    Nearly every window gives a row of its own, so a task needs many times the memory
    of its lines. A first pass adds up their letters, and the number of partitions follows from that.
    """
    keys = list(read_key)
    letters = lines.agg(F.sum(F.length(seq))).first()[0] or 0
    partitions = max(target_parallelism(lines), -(-letters // task_letters))
    return kmer_counts(lines.repartition(partitions, *keys), k=k, seq=seq, by=keys)


def merge_counts(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add count tables with columns (by..., kmer, n) key by key."""
    keys = list(by) + ["kmer"]
    union = tables[0].select(*keys, "n")
    for t in tables[1:]:
        union = union.unionByName(t.select(*keys, "n"))
    return union.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))


def kmer_totals(lines: DataFrame, k: int = 3, seq: str = "line",
                alphabet: str = DNA_ALPHABET) -> DataFrame:
    """Accepted lines counted with their real lengths: the everyday entry point."""
    return kmer_counts(accepted_lines(lines, seq, alphabet), k=k, seq=seq)


def share_within(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``share`` = n / total n of the row's ``by`` group.

    Totals are a separate small aggregate joined back on ``by``, so no group
    is gathered into one window task.
    """
    keys = list(by)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_total"))
    return (counts.join(totals, keys, "inner")
                  .withColumn("share", F.col("n") / F.col("_total")).drop("_total"))
