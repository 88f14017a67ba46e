"""Exact deduplication of an incoming batch against an immutable snapshot.

The snapshot has one static binary-fuse filter per bucket of digests. The batch's distinct
digests are screened by the filters; only positives are joined with the snapshot's exact
digests. Copies inside the batch are grouped on their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtab.llm.fuse_filter import build_filter, may_contain
from seqtab.llm.shared import saved

# Distinct digests per bucket and table, on average: bounds the memory of building and of asking a filter.
BUCKET_KEYS = 50_000


def text_digests(documents: DataFrame) -> DataFrame:
    """doc_id, SHA-256 and byte length of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                            F.octet_length(text).cast("long").alias("n_bytes"))


def text_groups(digests: DataFrame) -> DataFrame:
    """Equal texts as one row each: the largest doc_id and the number of rows."""
    return (digests.groupBy("text_sha256", "n_bytes").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))
            .withColumn("key", F.xxhash64("text_sha256")))


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of a snapshot's ``text_groups``."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = build_filter(rows["key"].to_numpy().astype(np.int64).view(np.uint64))
        return pd.DataFrame([(rows["bucket"].iloc[0], *made)], columns=["bucket", "seed", "segment", "segments", "data"])

    return (snapshot.select(F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"), "key").groupBy("bucket")
            .applyInPandas(build, "bucket int, seed long, segment long, segments long, data binary"))


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The batch's ``text_groups`` that the snapshot's filters may contain."""
    def positives(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty or rows.empty:
            return rows.iloc[:0]
        keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
        return rows[may_contain(keys, *found.iloc[0][["seed", "segment", "segments", "data"]])]

    rows = batch.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(positives, rows.schema).drop("bucket")


def deduplicate_batch(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Finds the copies of each text over an incoming batch and an existing snapshot.

    Of equal texts the row with the largest doc_id stays. Returns one row per input row of
    either table: doc_id, keep_id, group_size, kept and text_sha256. Null and empty texts
    equal each other. Rows that repeat both id and text count as copies and share ``kept``;
    a null id stays only if all ids of its group are null. Texts are compared by byte length
    and SHA-256. Other columns are ignored; either table may be empty.
    """
    new, old = saved(text_digests(batch)), saved(text_digests(snapshot))
    new_groups, old_groups = saved(text_groups(new)), saved(text_groups(old))
    buckets = 1 + max(old_groups.count(), new_groups.count()) // BUCKET_KEYS
    positive = screen(new_groups, build_filters(old_groups, buckets), buckets)
    text = ["text_sha256", "n_bytes"]
    both = saved(positive.select(*text, F.col("last_id").alias("new_id"), F.col("copies").alias("new_copies"))
                 .join(old_groups.select(*text, F.col("last_id").alias("old_id"), F.col("copies").alias("old_copies")), text)
                 .select(*text, F.greatest("new_id", "old_id").alias("both_id"),
                         (F.col("new_copies") + F.col("old_copies")).alias("both_copies")))

    def decided(rows: DataFrame, groups: DataFrame) -> DataFrame:
        final = (groups.join(both, text, "left")
                 .select(*text, F.coalesce("both_id", "last_id").alias("keep_id"),
                         F.coalesce("both_copies", "copies").alias("group_size")))
        return rows.join(final, text).select("doc_id", "keep_id", "group_size",
                                             F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    return decided(new, new_groups).unionByName(decided(old, old_groups))


def deduplicate(documents: DataFrame) -> DataFrame:
    """All documents, with the older half of the id range as the snapshot and the rest as the batch."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return deduplicate_batch(documents.where(~older), documents.where(older))
