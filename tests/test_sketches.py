"""Estimates and thresholds against exact answers computed with DuckDB."""

from __future__ import annotations

import os

import oracle
from seqtab.plans import sequencing, tabular

_K21 = """
SELECT substring(line, p, 21) AS kmer, count(*) AS n
FROM (SELECT line, unnest(generate_series(1, length(line) - 20)) AS p
      FROM fastq_lines WHERE regexp_full_match(line, '[ACGTN]*') AND length(line) >= 21)
GROUP BY 1
"""


def test_distinct_21mers_within_two_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = oracle.duck(folder)
    exact_w, exact_d = con.sql(f"SELECT sum(n), count(*) FROM ({_K21})").fetchall()[0]
    r = sequencing.approx_distinct_kmers_k21(spark, folder).collect()[0]
    assert r["windows"] == exact_w
    assert abs(r["distinct_estimate"] - exact_d) <= 0.02 * exact_d


def test_heavy_21mers_respect_both_thresholds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = oracle.duck(folder)
    exact = dict(con.sql(_K21).fetchall())
    w = sum(exact.values())
    got = {r["kmer"]: r["n_estimate"] for r in sequencing.heavy_kmers_k21(spark, folder).collect()}
    must = {k for k, n in exact.items() if n >= sequencing.HEAVY_PHI * w}
    assert must <= set(got)
    for k, est in got.items():
        assert exact[k] >= (sequencing.HEAVY_PHI - sequencing.HEAVY_EPS) * w
        assert exact[k] <= est <= exact[k] + sequencing.HEAVY_EPS * w


def test_category_cardinality_estimate_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r["column"]: r["n_categories"] for r in
             tabular.category_cardinality(spark, folder).collect()}
    est = {r["column"]: r["n_categories_estimate"] for r in
           tabular.approx_category_cardinality(spark, folder).collect()}
    assert set(exact) == set(est)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n


def test_misra_gries_bounds_with_heavy_pruning(spark):
    import random
    from collections import Counter

    from seqtab.operators import heavy

    rng = random.Random(4)
    k, phi, eps = 4, 0.05, 0.02
    # reads mixing a planted frequent motif with random bases, so the
    # 100-counter summaries overflow and prune many times
    seqs = ["".join(rng.choice("ACGTN") for _ in range(rng.randint(0, 40)))
            + ("ACGT" * rng.randint(0, 3)) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in seqs], "line string").repartition(3)
    exact = Counter(s[i:i + k] for s in seqs for i in range(len(s) - k + 1))
    w = sum(exact.values())
    got = {r["kmer"]: r["n_estimate"] for r in heavy.heavy_hitters(df, k, phi, eps).collect()}
    assert {m for m, n in exact.items() if n >= phi * w} <= set(got)
    for m, est in got.items():
        assert exact[m] >= (phi - eps) * w
        assert exact[m] <= est <= exact[m] + eps * w
