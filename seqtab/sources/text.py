"""Reading staged read files (gzip-compressed FASTQ text) as lines.

Lines are split on '\\n' only, so a carriage return stays part of its line
and the alphabet test rejects it, exactly as for lines stored in a table.

Jobs that need to know which line comes first in a file read under
:func:`one_split_per_task`: every file split then gets its own task, so the
first row a task reads from a split that starts at byte 0 is the file's
first line. That makes "drop the first line" a row-local predicate with no
extra pass over the data. Gzip files cannot be split, so each file is one
task; a splittable codec (or plain text) spreads a large file over many.
"""

from __future__ import annotations

import contextlib
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtab.session import sql_conf

# Bits of the within-task row number in monotonically_increasing_id().
_ROW_BITS = (1 << 33) - 1

# A URI scheme and the slashes after it: listings write 'file:///x' where
# file metadata writes 'file:/x', so paths are compared with one slash.
_SCHEME_SLASHES = r"^([A-Za-z][A-Za-z0-9+.-]*):/+"


def canonical_path(path: str) -> str:
    """A path in the form used for comparisons (one slash after the scheme)."""
    return re.sub(_SCHEME_SLASHES, r"\1:/", path)


@contextlib.contextmanager
def one_split_per_task(spark: SparkSession):
    """Within the block, never pack several file splits into one task."""
    max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728")
    with sql_conf(spark, spark__sql__files__openCostInBytes=max_bytes):
        yield


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """(path, file, split_start, split_row, line) for every line of the files.

    ``file`` is the base name of the file, ``split_start`` the byte where the
    task's split begins and ``split_row`` the 0-based row within that split.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.regexp_replace(F.col("_metadata.file_path"), _SCHEME_SLASHES, "$1:/").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("split_row"),
        F.col("value").alias("line"))


def is_first_line() -> Column:
    """True on the first line of a file (valid under :func:`one_split_per_task`)."""
    return (F.col("split_start") == 0) & (F.col("split_row") == 0)


def input_files(spark: SparkSession, paths) -> list[str]:
    """The files a path pattern resolves to (a listing; no file is opened)."""
    return sorted(canonical_path(p)
                  for p in spark.read.option("lineSep", "\n").text(paths).inputFiles())


def input_file_sizes(spark: SparkSession, paths) -> list[tuple[str, int]]:
    """(path, bytes) of the matched files, from the listing only (no file is opened)."""
    listing = (spark.read.format("binaryFile").load(paths)
                    .select("path", "length").collect())
    return sorted((canonical_path(r["path"]), int(r["length"])) for r in listing)


def unsplittable_skew(spark: SparkSession, paths, cores: int | None = None) -> bool:
    """True when reading ``paths`` would leave most cores idle or one task far behind.

    Gzip files are read by one task each, so either there are fewer files
    than cores, or the largest file holds more than two cores' fair share
    of all bytes.
    """
    sizes = [n for _, n in input_file_sizes(spark, paths)]
    if not sizes:
        return False
    cores = cores or int(spark.sparkContext.defaultParallelism)
    total = sum(sizes)
    return len(sizes) < cores or max(sizes) > 2 * total / cores


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """(file, line_no, line): every line with its 0-based number within its file.

    Must run under :func:`one_split_per_task`. A gzip file is one split, so
    its line number is the row number within the split. When some input can
    be split, each split's first line number is the running total of the
    line counts of the file's earlier splits: a table with one row per split
    (a bound known from the listing), so it is broadcast.
    """
    lines = read_lines(spark, paths)
    if all(p.endswith(".gz") for p in input_files(spark, paths)):
        return lines.select("file", F.col("split_row").alias("line_no"), "line")
    counts = lines.groupBy("path", "split_start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("path", "split_start",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (lines.join(F.broadcast(offsets), ["path", "split_start"])
                 .select("file", (F.col("_off") + F.col("split_row")).alias("line_no"), "line"))
