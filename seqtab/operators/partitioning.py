"""Partition-count guards.

A scan yields one task per file split or row group. When an input arrives in
fewer splits than the session has cores (a single large row group, or a few
gzip files), CPU-heavy steps such as window generation would run on a few
cores only. ``spread`` hash-partitions such an input on its key before the
heavy step; inputs that already have enough splits pass through unchanged,
so at cluster scale no extra shuffle is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def target_parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame, keys: Sequence[str], min_partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when it has fewer partitions than cores.

    Hashing on a unique key keeps the placement of every row deterministic,
    so a re-run task after an executor loss receives exactly the same rows;
    without keys Spark's round-robin repartition sorts each task's rows
    first for the same reason.
    """
    target = min_partitions or target_parallelism(df)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
