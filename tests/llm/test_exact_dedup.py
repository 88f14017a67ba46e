"""Exact copies between batches and snapshots of very different sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seqtab.llm import exact_dedup

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("published", [0, 3])
def test_a_large_batch_is_screened_in_small_groups(spark, monkeypatch, published):
    largest, screen = [], exact_dedup.screen

    def watched(batch, filters, buckets):
        largest.append(batch.groupBy(F.pmod("key", F.lit(buckets))).count().agg(F.max("count")).first()[0])
        return screen(batch, filters, buckets)

    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 50)
    monkeypatch.setattr(exact_dedup, "screen", watched)
    new = spark.createDataFrame([(100 + i, f"text {i}") for i in range(400)], SCHEMA)
    old = spark.createDataFrame([(i, f"text {i}") for i in range(published)], SCHEMA)
    rows = exact_dedup.deduplicate_batch(new, old).collect()
    assert len(rows) == 400 + published
    assert {r.doc_id for r in rows if not r.kept} == set(range(published))
    assert {r.doc_id for r in rows if r.group_size == 2} == {*range(published), *range(100, 100 + published)}
    assert largest[0] < 100
