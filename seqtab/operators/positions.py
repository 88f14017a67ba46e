"""Exact positions and ranks without gathering a file or a table into one task.

A naive ``row_number()`` over ``partitionBy(file)`` sends a whole file to one
task, and over an unpartitioned window it sends the whole table. Here rows
are cut into bounded buckets instead: positions inside a bucket come from a
bounded window, and each bucket's starting offset comes from a small table
of per-bucket counts (one row per bucket), whose running sums are cheap.
The small table is joined back by key; adaptive execution broadcasts it when
its measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtab.session import checkpoint_root

# Rows of one file per positional bucket: bounds the work of one window group.
DEFAULT_BUCKET_LINES = 1 << 20


def _bucket(order: str, size: int) -> Column:
    return F.expr(f"({order} - pmod({order}, {size})) div {size}")


def with_file_positions(lines: DataFrame, file: str = "file", order: str = "line_no",
                        bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Add ``_bucket``, ``_off``, ``_cnt`` and ``pos`` (0-based rank of ``order`` in its file).

    ``order`` must be unique within a file and may have gaps. ``_off`` and
    ``_cnt`` are the bucket's first position and row count, which callers use
    to tell whether neighbouring positions lie in the same bucket.
    """
    b = lines.withColumn("_bucket", _bucket(order, bucket_lines))
    counts = b.groupBy(file, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(file).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    w = Window.partitionBy(file, "_bucket").orderBy(order)
    return (b.join(offsets, [file, "_bucket"], "inner")
             .withColumn("pos", F.col("_off") + F.row_number().over(w) - 1))


def file_positions(lines: DataFrame, file: str = "file", order: str = "line_no",
                   bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """The input rows plus ``pos``, their 0-based position within their file."""
    return with_file_positions(lines, file, order, bucket_lines).drop("_bucket", "_off", "_cnt")


def global_line_index(lines: DataFrame, file: str = "file", order: str = "line_no",
                      bucket_lines: int = DEFAULT_BUCKET_LINES,
                      out: str = "global_line") -> DataFrame:
    """Number all rows 0..N-1 in (file, order) order across all files.

    The running sum over the per-bucket count table is one small window
    (one row per bucket, about rows / ``bucket_lines`` plus one per file);
    the rows themselves are only ever ranked within a bucket.
    """
    b = lines.withColumn("_bucket", _bucket(order, bucket_lines))
    counts = b.groupBy(file, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy(file, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file, "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(file, "_bucket").orderBy(order)
    return (b.join(offsets, [file, "_bucket"], "inner")
             .withColumn(out, (F.col("_off") + F.row_number().over(w) - 1).cast("long"))
             .drop("_bucket", "_off"))


def drop_first_row(lines: DataFrame, file: str = "file", order: str = "line_no",
                   by: Sequence[str] = ()) -> DataFrame:
    """Drop the single first row in (file, order) order, per ``by`` group or overall.

    The first row is found by two small aggregates (the smallest file, then
    its smallest ``order``) and removed with an anti join on a table that has
    one row per group.
    """
    keys = list(by)
    first_file = lines.groupBy(*keys).agg(F.min(file).alias(file))
    first = (lines.join(first_file, keys + [file], "left_semi")
                  .groupBy(*keys, file).agg(F.min(order).alias(order)))
    return lines.join(first, keys + [file, order], "left_anti")


def _stored_ranges(df: DataFrame, order: Sequence[Column | str], n: int | None) -> DataFrame:
    """``df`` in ranges of ``order``, written to the shared checkpoint folder with the
    number of each row's range in ``_pid``."""
    checkpoint_root(df.sparkSession)
    n = n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def global_rank(df: DataFrame, order: Sequence[Column | str], out: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total ``order`` (which must be unique).

    Rows are range-partitioned on the order, ranked inside each range, and
    shifted by the row count of the earlier ranges; the offsets table has one
    row per range partition, a size bound known in advance, so it is broadcast.
    Range bounds are sampled anew by every plan that contains them, so the
    ranges are written once with their numbers and read by both the ranking and
    the counting branch.
    """
    parted = _stored_ranges(df, order, num_partitions)
    local = parted.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid", "inner")
                 .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
                 .drop("_pid", "_rn", "_off"))


def running_total_before(df: DataFrame, key: str, order: str, value: str,
                         out: str = "_before", num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same ``key`` in ``order``.

    ``(key, order)`` must be unique. Rows are range-partitioned on it, summed
    inside each range, and shifted by the totals of the earlier ranges of the
    same key, taken from a table with one row per range and key. A key holding most rows is thus
    spread over many tasks.
    """
    parted = _stored_ranges(df, [key, order], num_partitions)
    inside = Window.partitionBy("_pid", key).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    totals = parted.groupBy("_pid", key).agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", key, F.coalesce(F.sum("_t").over(earlier), F.lit(0))
                            .alias("_o"))
    return (local.join(offsets, ["_pid", key])
                 .withColumn(out, F.col("_o") + F.col("_local"))
                 .drop("_pid", "_local", "_o"))
