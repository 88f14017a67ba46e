"""Frequent k-mers in one pass with bounded memory per task (mergeable Misra-Gries).

Each task reads its lines in Arrow batches, encodes every window of an
ASCII read alphabet as a 64-bit integer (3 bits per letter, so up to 21
letters), counts a batch's codes exactly with NumPy and folds them into a
summary of at most ``capacity`` counters: when the summary overflows, the
(capacity+1)-th largest count is subtracted from all counters and the
non-positive ones are dropped. Summaries are mergeable (Agarwal et al.,
2012): the per-task summaries are summed per code by a Spark aggregation
and pruned once more the same way. A counter then underestimates the true
count by at most W / (capacity + 1), where W is the number of windows.

Reported counts add that bound back, so each lies between the true count
and the true count plus the bound, and a threshold on them keeps every
k-mer at or above it while excluding everything more than the bound below.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqtab.functions.dna import DNA_ALPHABET

BITS = 3


def task_summaries(lines: DataFrame, k: int, capacity: int, line: str = "line",
                   alphabet: str = DNA_ALPHABET) -> DataFrame:
    """(code, n) counters of each task's summary, plus one (null, W_task) row per task.

    The task function is self-contained (NumPy and pandas only), so it is
    shipped to the Python workers by value.
    """
    if k * BITS > 63 or len(alphabet) > (1 << BITS) - 1:
        raise ValueError("k-mers must fit in 63 bits")
    table = np.full(256, -1, dtype=np.int64)
    for i, ch in enumerate(alphabet):
        table[ord(ch)] = i
    bits = BITS

    def summarise(batches):
        def window_codes(series):
            joined = "".join(series.tolist()).encode("ascii")
            n = len(joined) - k + 1
            if n <= 0:
                return np.empty(0, dtype=np.int64)
            digits = table[np.frombuffer(joined, dtype=np.uint8)]
            code = np.zeros(n, dtype=np.int64)
            for j in range(k):
                code = (code << bits) | digits[j:j + n]
            lengths = series.str.len().to_numpy()
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            valid = np.zeros(n, dtype=bool)
            for s0, length in zip(starts, lengths):
                if length >= k:
                    valid[s0:s0 + length - k + 1] = True
            return code[valid]

        def prune(codes, counts):
            if len(codes) <= capacity:
                return codes, counts
            cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
            counts = counts - cut
            keep = counts > 0
            return codes[keep], counts[keep]

        codes = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        windows = 0
        for pdf in batches:
            w = window_codes(pdf[line])
            windows += len(w)
            if not len(w):
                continue
            u, c = np.unique(w, return_counts=True)
            codes, inv = np.unique(np.concatenate([codes, u]), return_inverse=True)
            counts = np.bincount(inv, weights=np.concatenate([counts, c])).astype(np.int64)
            codes, counts = prune(codes, counts)
        yield pd.DataFrame({"code": pd.array(list(codes) + [None], dtype="Int64"),
                            "n": pd.array(list(counts) + [windows], dtype="Int64")})

    return lines.select(line).mapInPandas(summarise, "code long, n long")


def decode(code, k: int, alphabet: str = DNA_ALPHABET):
    """Column expression turning a window code back into its k letters."""
    letters = F.array(*[F.lit(ch) for ch in alphabet])
    parts = [F.element_at(letters, (F.shiftright(code, BITS * (k - 1 - j)).bitwiseAND(
        F.lit((1 << BITS) - 1)) + 1).cast("int")) for j in range(k)]
    return F.concat(*parts)


def heavy_hitters(lines: DataFrame, k: int, phi: float, eps: float, line: str = "line",
                  alphabet: str = DNA_ALPHABET) -> DataFrame:
    """(kmer, n_estimate) for k-mers of ``lines`` whose estimate reaches ``phi`` of all windows.

    The lines must already be filtered to the alphabet. The summary keeps
    ceil(2 / eps) counters, so the underestimate is below eps / 2 of W.
    """
    capacity = int(math.ceil(2.0 / eps))
    summaries = task_summaries(lines, k, capacity, line, alphabet)
    total = summaries.where(F.col("code").isNull()).agg(F.sum("n").alias("W"))
    merged = (summaries.where(F.col("code").isNotNull())
              .groupBy("code").agg(F.sum("n").alias("n")))
    ranked = merged.orderBy(F.col("n").desc(), F.col("code")).limit(capacity + 1)
    cut = (ranked.withColumn("_r", F.row_number().over(Window.orderBy(F.col("n").desc(),
                                                                          F.col("code"))))
           .where(F.col("_r") == capacity + 1).select(F.col("n").alias("_cut")))
    cut = cut.unionByName(cut.sparkSession.createDataFrame([(0,)], "_cut long")).agg(
        F.max("_cut").alias("_cut"))
    w_total = total.scalar()
    pruned = F.col("n") - cut.scalar()
    bound = F.floor(w_total / (capacity + 1))
    est = (merged.withColumn("n_estimate", (pruned + bound).cast("long"))
                 .where((pruned > 0) & (F.col("n_estimate") >= F.lit(phi) * w_total)))
    return est.select(decode(F.col("code"), k, alphabet).alias("kmer"), "n_estimate")
