"""Intermediate tables that every executor can read again, and ranks within large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqtab.session import checkpoint_root


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read back from the session's shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def numbered(rows: DataFrame, group: str, name: str, *identity: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in the column ``name``.

    A group of any size is spread over as many parts as the session has shuffle
    partitions, by a hash of the ``identity`` columns. Rows are numbered inside a part and
    moved up by the rows in the parts before it, known from one small row per part.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*identity), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
               .select(F.col(group).alias("_group"), F.col("_part").alias("_at"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inner = Window.partitionBy(group, "_part").orderBy(*identity)
    same: Column = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))
    return (rows.withColumn("_row", F.row_number().over(inner)).join(offsets, same, "left")
            .withColumn(name, (F.col("_before") + F.col("_row") - 1).cast("long"))
            .drop("_part", "_group", "_at", "_before", "_row"))


def in_blocks(rows: DataFrame, key: list[str], identity: str, size: int) -> DataFrame:
    """Deal groups so that all pairs of a group's rows meet, about ``size`` rows at a time.

    Adds ``block``, a row's own part of its group, and ``low`` and ``high``: the two parts
    that are compared. Groups of up to ``size`` rows have one part and are not copied.
    """
    names = [f"_{k}" for k in key]
    full = (rows.groupBy(*[F.col(k).alias(n) for k, n in zip(key, names)]).agg(F.count("*").alias("_n"))
            .where(F.col("_n") > size).withColumn("_parts", F.ceil(F.col("_n") / size).cast("int")))
    same = [F.col(k) == F.col(n) for k, n in zip(key, names)]
    return (rows.join(full, same, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(identity), F.col("_parts")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop(*names, "_n", "_parts", "_other"))
