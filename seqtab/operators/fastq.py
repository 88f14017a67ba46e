"""FASTQ structure: cut each file's lines into 4-line blocks and validate them.

A record is the block of lines at positions 4r..4r+3 of its file, after one
trailing carriage return is removed from each line. A block is valid when it
has 4 lines, line 1 starts with '@', line 3 starts with '+' and lines 2 and 4
have equal length. Positions come from :mod:`seqtab.operators.positions`, so
a single large file is spread over many tasks.

Blocks are assembled with ``lead`` inside the same bounded window that
assigns positions; only the few blocks that straddle a bucket boundary (or
end a file early) take a second, tiny aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtab.functions.dna import drop_trailing_cr, is_accepted, mate_of, run_id_of
from seqtab.operators.positions import DEFAULT_BUCKET_LINES, with_file_positions

REASONS = ("incomplete", "bad_header", "bad_separator", "length_mismatch")


def fastq_blocks(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One row per 4-line block: file, record_no, n_lines, l1..l4 (carriage return removed).

    Lines missing from an incomplete last block are null.
    """
    text = lines.select("file", "line_no", drop_trailing_cr("line").alias("text"))
    pos = with_file_positions(text, bucket_lines=bucket_lines)
    w = Window.partitionBy("file", "_bucket").orderBy("line_no")
    rec = F.floor(F.col("pos") / 4).cast("long")
    staged = (pos.withColumn("record_no", rec)
                 .withColumn("slot", (F.col("pos") % 4).cast("int"))
                 .withColumn("_inside", (F.col("record_no") * 4 >= F.col("_off"))
                             & (F.col("record_no") * 4 + 3 <= F.col("_off") + F.col("_cnt") - 1)))
    inside = (staged.select("file", "record_no", "slot", "_inside", F.col("text").alias("l1"),
                            *[F.lead("text", i).over(w).alias(f"l{i + 1}") for i in (1, 2, 3)])
                    .where(F.col("_inside") & (F.col("slot") == 0))
                    .select("file", "record_no", F.lit(4).alias("n_lines"),
                            "l1", "l2", "l3", "l4"))
    edge = (staged.where(~F.col("_inside"))
                  .groupBy("file", "record_no")
                  .agg(F.count(F.lit(1)).cast("int").alias("n_lines"),
                       *[F.max(F.when(F.col("slot") == i, F.col("text"))).alias(f"l{i + 1}")
                         for i in range(4)]))
    return inside.unionByName(edge)


def block_reason() -> Column:
    """Null for a valid block, else the first failing check."""
    return (F.when(F.col("n_lines") < 4, F.lit("incomplete"))
             .when(~F.col("l1").startswith("@"), F.lit("bad_header"))
             .when(~F.col("l3").startswith("+"), F.lit("bad_separator"))
             .when(F.length("l2") != F.length("l4"), F.lit("length_mismatch")))


def classified_blocks(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Blocks with a ``reason`` column, null when the block is a valid record."""
    return fastq_blocks(lines, bucket_lines).withColumn("reason", block_reason())


def records_of(blocks: DataFrame) -> DataFrame:
    """Valid records as typed reads from classified blocks."""
    return (blocks.where(F.col("reason").isNull())
                  .select("file", run_id_of("file").alias("run_id"),
                          mate_of("file").alias("mate"), "record_no",
                          F.regexp_extract("l1", r"^@([^ ]*)", 1).alias("read_id"),
                          F.col("l2").alias("seq"), F.col("l4").alias("qual")))


def quarantine_of(blocks: DataFrame) -> DataFrame:
    """Invalid blocks with the first failing check and their first line."""
    return (blocks.where(F.col("reason").isNotNull())
                  .select("file", "record_no", F.col("n_lines").cast("int").alias("n_lines"),
                          "reason", F.col("l1").alias("first_line")))


def fastq_records(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Parse FASTQ lines into read records (valid blocks only)."""
    return records_of(classified_blocks(lines, bucket_lines))


def fastq_quarantine(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Every block that is not a valid record, with the reason."""
    return quarantine_of(classified_blocks(lines, bucket_lines))


def base_composition(records: DataFrame, common: str = "ACGTN") -> DataFrame:
    """Per file, occurrences of each sequence character, lower case folded to upper.

    The ``common`` letters are counted per read by length differences, so a
    read yields one row per common letter plus one per other character
    (usually none) instead of one row per base; the per-file sums then come
    from a partial aggregation.
    """
    up = F.upper("seq")
    counted = [F.struct(F.lit(b).alias("base"),
                        (F.length(up) - F.length(F.translate(up, b, ""))).alias("n"))
               for b in common]
    rest = F.transform(F.split(F.translate(up, common, ""), ""),
                       lambda ch: F.struct(ch.alias("base"), F.lit(1).alias("n")))
    cells = F.concat(F.array(*counted), rest)
    exploded = records.select("file", F.explode(cells).alias("c")).select("file", "c.*")
    return (exploded.where((F.col("base") != "") & (F.col("n") > 0))
                    .groupBy("file", "base").agg(F.sum("n").cast("long").alias("n")))


def read_length_histogram(records: DataFrame) -> DataFrame:
    """Per file, the number of valid reads of each length."""
    return (records.groupBy("file", F.length("seq").cast("int").alias("read_length"))
                   .agg(F.count(F.lit(1)).alias("n_reads")))


def duplicate_reads(records: DataFrame) -> DataFrame:
    """Per file, reads, distinct sequences and the share of repeats.

    Sequences are first counted per (file, seq), a shuffle keyed by the
    sequence itself, so a file with many reads is spread over many tasks;
    the per-file totals then come from a partial aggregation.
    """
    per_seq = records.groupBy("file", "seq").agg(F.count(F.lit(1)).alias("_n"))
    out = per_seq.groupBy("file").agg(F.sum("_n").cast("long").alias("n_reads"),
                                      F.count(F.lit(1)).alias("n_distinct"))
    return (out.withColumn("n_duplicates", F.col("n_reads") - F.col("n_distinct"))
               .withColumn("duplicate_share", F.col("n_duplicates") / F.col("n_reads")))


def file_summary(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Validation summary per file: lines, valid records, bad blocks, bases, accepted lines."""
    raw = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_accepted("line"), 1)).alias("n_accepted"),
        F.max(F.col("line").endswith("\r")).alias("has_cr"))
    per_block = blocks.groupBy("file").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_bad_blocks"),
        F.sum(F.when(F.col("reason").isNull(), F.length("l2"))).cast("long").alias("n_bases"))
    return (raw.join(per_block, "file", "left")
               .select("file", "n_lines",
                       F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                       F.coalesce("n_bad_blocks", F.lit(0)).cast("long").alias("n_bad_blocks"),
                       F.coalesce("n_bases", F.lit(0)).cast("long").alias("n_bases"),
                       "n_accepted", "has_cr"))


def mate_pair_check(lines: DataFrame, records: DataFrame) -> DataFrame:
    """For each paired run, valid records of both mates and a status."""
    pattern = r"^(.*)_([12])\.fastq\.gz$"
    files = (lines.select("file").distinct()
                  .where(F.col("file").rlike(pattern))
                  .select("file", F.regexp_extract("file", pattern, 1).alias("run_id"),
                          F.regexp_extract("file", pattern, 2).cast("int").alias("mate")))
    per_file = records.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    counted = (files.join(per_file, "file", "left")
                    .withColumn("_n", F.coalesce("_n", F.lit(0)).cast("long")))
    out = counted.groupBy("run_id").agg(
        F.max(F.when(F.col("mate") == 1, F.col("_n"))).alias("records_1"),
        F.max(F.when(F.col("mate") == 2, F.col("_n"))).alias("records_2"))
    status = (F.when(F.col("records_1").isNull() | F.col("records_2").isNull(), "mate_missing")
               .when(F.col("records_1") != F.col("records_2"), "count_mismatch")
               .otherwise("ok"))
    return out.withColumn("status", status)
