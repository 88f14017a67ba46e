"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtab.llm.shingles import text_buffer, word_hashes

# Bytes counted together: upper case, digits, exclamation marks, bars, other symbols,
# sentence punctuation and white space. All others count as letters.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"|", b"#$%&*+/<=>@\\^_`{}~[]", b".,;:?", b" \t\n\r\x0b\x0c"]
_GROUP_OF = np.full(256, len(_GROUPS))
for _number, _letters in enumerate(_GROUPS):
    _GROUP_OF[list(_letters)] = _number
STATISTICS = len(_GROUPS) + 2
# How far each class's covariance is drawn towards a multiple of the identity.
SHRINKAGE = 0.05


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text: the log share of each byte group, of words
    that repeat the word before them, and the log mean word length. Null texts are empty."""
    data, ends = text_buffer(column)
    rows, groups = len(column), len(_GROUPS) + 1
    sizes = np.diff(ends)
    counts = np.bincount(np.repeat(np.arange(rows) * groups, sizes) + _GROUP_OF[data], minlength=rows * groups)
    shares = counts.reshape(rows, groups)[:, :-1] / np.maximum(sizes, 1)[:, None]
    words, starts = word_hashes(data, ends)
    owner = np.searchsorted(ends, starts, "right") - 1
    n_words = np.maximum(np.bincount(owner, minlength=rows), 1)
    again = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    repeats = np.bincount(again, minlength=rows) / n_words
    return np.column_stack([np.log(shares + 1e-3), np.log(repeats + 1e-2), np.log(sizes / n_words + 1)])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(text: pa.Array) -> pa.Array:
    """``text_statistics`` as a column expression."""
    parts = [text_statistics(text.slice(i, 512)) for i in range(0, len(text), 512)]
    flat = np.concatenate([np.zeros((0, STATISTICS)), *parts])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * STATISTICS, pa.int32()), pa.array(flat.ravel()))


@dataclass
class QualityModel:
    """Two Gaussians over the statistics, by their means and inverse Cholesky factors."""

    prior: float
    means: list[np.ndarray]
    roots: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 where both classes are equally likely."""
        if not self.means:
            return np.full(len(x), self.prior)
        density = []
        for mean, root in zip(self.means, self.roots):
            apart = np.einsum("ij,kj->ki", root, x - mean)
            density.append(np.log(np.diag(root)).sum() - (apart**2).sum(axis=1) / 2)
        odds = density[1] - density[0] + np.log(self.prior / (1 - self.prior))
        # Dividing by the number of statistics keeps far documents apart in double precision.
        return 1 / (1 + np.exp(-np.clip(odds / STATISTICS, -500, 500)))

    def column(self, values: Column) -> Column:
        """The score of a ``statistics`` column."""
        @F.arrow_udf(T.DoubleType())
        def scored(values: pa.Array) -> pa.Array:
            return pa.array(self.score(values.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)))
        return scored(values)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learns from rows with ``values`` (a ``statistics`` column) and ``quality`` 0 or 1.

    All rows count; Spark adds up each class's moments, so the driver sees two rows. Rows
    with another or no quality are left out. If a class has fewer than two rows, every score
    is the share of label 1 among the rows, or 0.5 without rows.
    """
    value = [F.col("values")[i] for i in range(STATISTICS)]
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    moments = (labelled.where(F.col("quality").isin(0, 1)).groupBy("quality")
               .agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in value]).alias("total"),
                    F.array(*[F.sum(value[i] * value[j]) for i, j in pairs]).alias("products"))
               .orderBy("quality").collect())
    n = {row["quality"]: row["n"] for row in moments}
    prior = n.get(1, 0) / sum(n.values()) if n else 0.5
    if len(moments) < 2 or min(n.values()) < 2:
        return QualityModel(prior, [], [])
    means, roots = [], []
    for row in moments:
        mean, second = np.array(row["total"]) / row["n"], np.zeros((STATISTICS, STATISTICS))
        for (i, j), product in zip(pairs, row["products"]):
            second[i, j] = second[j, i] = product / row["n"]
        spread = second - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * max(np.trace(spread) / STATISTICS, 1e-6) * np.eye(STATISTICS)
        means.append(mean)
        roots.append(np.linalg.inv(np.linalg.cholesky(spread)))
    return QualityModel(prior, means, roots)


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a third of all ids is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from the documents whose labels may be used."""
    known = labels.where(in_training(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), "quality")
    values = documents.select("doc_id", statistics("text").alias("values"))
    return fit_quality(values.join(known, F.col("doc_id") == F.col("_id")))
