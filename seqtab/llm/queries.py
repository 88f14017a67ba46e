"""The operators applied to whole stored tables: functions of a session and the tables' folder.

Results carry checksums in place of texts and token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtab.llm import (bpe, exact_dedup, main_text, near_vectors, ngram_join, packing, quality, sharding, toxicity,
                        word_tokens)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ngram_links(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 4-word shingles with a Jaccard similarity of 0.85 or more."""
    return ngram_join.link_documents(_table(spark, folder, "documents"), width=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.95)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    shards = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded again, as token counts and checksums."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(spark, _table(spark, folder, "documents"), path)
    return bpe.decode_documents(spark, encoded, path).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.deduplicate(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return word_tokens.count_tokens(spark, _table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens; ids as checksums."""
    packed = packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                                    capacity=2048, end_id=1, keep_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that has not seen a third of the labels."""
    documents = _table(spark, folder, "documents")
    model = quality.quality_model(documents, _table(spark, folder, "labels"))
    score = model.column(quality.statistics("text"))
    return documents.select("doc_id", (~quality.in_training(F.col("doc_id"))).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a model that has not seen a fifth of the labels."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").where(toxicity.in_training(F.col("doc_id"))))
    return toxicity.score_documents(documents, model).select(
        "doc_id", (~toxicity.in_training(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
