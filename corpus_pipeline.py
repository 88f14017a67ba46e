"""From raw documents to packed training sequences, in four stages.

Each stage works on all documents that the stage before it kept. Its result is written as
Parquet under the session's shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtab.llm import exact_dedup, ngram_join, packing, quality
from seqtab.llm.queries import tokenizer_file
from seqtab.session import scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.column(quality.statistics("text")) >= 0.5)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select(F.col("doc_id").alias("_kept")), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one with the largest id."""
    return _only(docs, exact_dedup.deduplicate(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8 or more."""
    return _only(docs, ngram_join.link_documents(docs, width=5, percent=80).where("doc_id <=> component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, with the ids of every piece."""
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=1)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
