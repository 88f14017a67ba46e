"""Contiguous shards of nearly equal bytes, from global prefix sums of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqtab.llm.shared import saved

# Equal texts that a cut would part stay together if they are at most this share of a shard.
WHOLE_GROUP = 0.01


def shard_by_bytes(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Deals documents to shards 0 to ``shards`` - 1 with nearly equal total sizes.

    A document's size is its text's UTF-8 bytes plus 1; a null text counts no bytes. In the
    order of the texts' hashes, shard k takes the documents whose preceding bytes lie in the
    k-th equal part of the total. Equal texts are neighbours in that order, so they share a
    shard unless they are many; larger groups are cut like all others.

    Returns doc_id, size, text_crc32, shard and slot (0, 1, 2, ... inside the shard), one
    row per input row, repeated rows and null ids included. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_hash"),
                             F.monotonically_increasing_id().alias("_row"))
    # One range partition per shuffle partition; its number is stored with its rows, so that
    # the totals below and the rows they are added to always speak of the same partitions.
    parts = saved(sizes.repartitionByRange("_hash", "doc_id", "_row").withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (parts.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
              .select(F.col("_part").alias("_at"), F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")))
    total = parts.agg(F.sum("size").alias("total")).scalar()
    inner = Window.partitionBy("_part").orderBy("_hash", "doc_id", "_row")
    upto = inner.rowsBetween(Window.unboundedPreceding, -1)
    placed = (parts.withColumn("_start", F.coalesce(F.sum("size").over(upto), F.lit(0)))
              .withColumn("_place", F.row_number().over(inner) - 1)
              # One row per partition.
              .join(F.broadcast(totals), F.col("_part") == F.col("_at"))
              .withColumn("_start", F.col("_start") + F.col("_bytes_before"))
              .withColumn("_place", F.col("_place") + F.col("_rows_before"))
              .withColumn("shard", F.floor(F.col("_start") / total * shards).cast("int")))
    placed = saved(placed.select("doc_id", "size", "text_crc32", "_hash", "_place", "shard"))
    # The texts around the cuts: at most two rows per shard.
    edges = placed.groupBy("shard").agg(F.min_by("_hash", "_place").alias("_low"), F.max_by("_hash", "_place").alias("_high"))
    edge = edges.select(F.explode(F.array("_low", "_high")).alias("_hash")).distinct()
    parted = (placed.join(F.broadcast(edge), "_hash").groupBy("_hash")
              .agg(F.min("shard").alias("_first"), F.max("shard").alias("_last"), F.sum("size").alias("_bytes"))
              .where((F.col("_first") < F.col("_last")) & (F.col("_bytes") <= total / shards * WHOLE_GROUP))
              .select("_hash", "_first"))
    whole = (placed.join(F.broadcast(parted), "_hash", "left")
             .withColumn("shard", F.coalesce("_first", "shard")))
    starts = whole.groupBy(F.col("shard").alias("_shard")).agg(F.min("_place").alias("_begin"))
    return (whole.join(F.broadcast(starts), F.col("shard") == F.col("_shard"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_place") - F.col("_begin")).cast("long").alias("slot")))
