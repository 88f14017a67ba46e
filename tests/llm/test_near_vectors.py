"""Embedding links against all-pairs cosines, on rows built here."""

import math

import numpy as np
from pyspark.sql import types as T

from seqtab.llm.batches import linked_labels
from seqtab.llm.near_vectors import near_duplicates


def test_links_match_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(150, 16)).astype(np.float32)
    near = np.concatenate([base[:40] + r.normal(size=(40, 16)).astype(np.float32) * s for s in (0.1, 0.25, 0.4)])
    x = np.concatenate([base, near, np.repeat(base[:1], 30, 0), base[1:3] * 2])
    rows = [(i, [float(v) for v in e], 1) for i, e in enumerate(x)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(len(x) + i, v, None) for i, v in enumerate(odd)]
    schema = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                           T.StructField("id", T.IntegerType())])
    table = spark.createDataFrame(rows, schema)
    found = near_duplicates(table).orderBy("vec_id").collect()
    unit = x.astype(np.float64)
    unit /= np.sqrt((unit**2).sum(axis=1))[:, None]
    links = np.einsum("ik,jk->ij", unit, unit) >= 0.95
    np.fill_diagonal(links, False)
    label = linked_labels(*np.nonzero(links), len(x))
    assert links.sum() > 100
    assert [r.n_links for r in found] == links.sum(axis=1).tolist() + [0] * len(odd)
    assert [r.component_id for r in found] == label.tolist() + [len(x) + i for i in range(len(odd))]
    assert [r.kept for r in found] == [r.vec_id == r.component_id for r in found]
    assert near_duplicates(table.limit(0)).count() == 0
