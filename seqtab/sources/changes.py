"""Totals per k-mer kept as a log of changes.

A change is a small table (kmer, n) in its own folder, named by one row of the log; n is negative
where counts are taken back. The totals are the sums over the folders that the log names, so a
change costs what it holds, not what the totals hold. After ``COMPACT_AFTER`` changes they are
summed into one table, which takes their place in the log.

A log row is one file that appears by a single rename. A job stopped before that leaves the totals
as they were, and the change can be made again. One job at a time may write.

Compacting removes what the compaction before it had replaced, so readers have that long to
finish. Only folders that this process wrote itself are removed: a job that stops leaves at most
two copies of the totals and the changes since then behind, whatever its number of changes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COUNTS = "kmer string, n long"
LOG = "first long, last long, names array<string>, folder string"
COMPACT_AFTER = 16

# Folders this process wrote, by totals folder: those in use, and those already replaced.
_written: dict[str, set[str]] = {}
_replaced: dict[str, list[str]] = {}


def _log(spark: SparkSession, root: str) -> list[Row]:
    """The log rows in force, oldest first: those that no compaction covers. One per change since the last."""
    try:
        rows = spark.read.schema(LOG).option("recursiveFileLookup", True).parquet(f"{root}/log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    kept: list[Row] = []
    for row in sorted(rows, key=lambda r: (r["first"], -r["last"])):
        if not kept or row["last"] > kept[-1]["last"]:
            kept.append(row)
    return kept


def _publish(counts: DataFrame, root: str, first: int, last: int, names: list[str]) -> None:
    folder = f"{last:012d}-{uuid.uuid4().hex}"
    _written.setdefault(root, set()).add(folder)
    counts.select("kmer", F.col("n").cast("long").alias("n")).write.parquet(f"{root}/data/{folder}")
    row = counts.sparkSession.createDataFrame([(first, last, names, folder)], LOG)
    row.coalesce(1).write.parquet(f"{root}/log/{folder}")


def _sum(spark: SparkSession, root: str, log: list[Row]) -> DataFrame:
    if not log:
        return spark.createDataFrame([], COUNTS)
    rows = spark.read.schema(COUNTS).parquet(*(f"{root}/data/{r['folder']}" for r in log))
    return rows.groupBy("kmer").agg(F.sum("n").alias("n")).where("n != 0")


def _remove(spark: SparkSession, root: str, folders: list[str]) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in folders:
        files.delete(path(f"{root}/log/{folder}"), True)
        files.delete(path(f"{root}/data/{folder}"), True)


def names(spark: SparkSession, root: str) -> set[str]:
    """The names of all changes made so far."""
    return {name for row in _log(spark, root) for name in row["names"]}


def totals(spark: SparkSession, root: str) -> DataFrame:
    """The current totals (kmer, n); a k-mer whose changes cancel out gives no row."""
    return _sum(spark, root, _log(spark, root))


def add(counts: DataFrame, root: str, new_names: list[str], compact_after: int = COMPACT_AFTER) -> bool:
    """Add a change (kmer, n) under its names. Returns False, changing nothing, if one was used before."""
    spark, log = counts.sparkSession, _log(counts.sparkSession, root)
    if not {name for row in log for name in row["names"]}.isdisjoint(new_names):
        return False
    last = log[-1]["last"] + 1 if log else 0
    _publish(counts, root, last, last, new_names)
    if len(log) >= compact_after:
        compact(spark, root)
    return True


def compact(spark: SparkSession, root: str) -> None:
    """Put one table in the place of all changes so far."""
    log = _log(spark, root)
    if len(log) < 2:
        return
    _publish(_sum(spark, root, log), root, log[0]["first"], log[-1]["last"], [n for row in log for n in row["names"]])
    _remove(spark, root, _replaced.pop(root, []))
    mine = _written[root]
    _replaced[root] = [row["folder"] for row in log if row["folder"] in mine]
    mine.difference_update(_replaced[root])
