"""Profiles of a cleaned table: category frequencies, widths, histograms, densities.

Per-column statistics are computed in long form, (column, value) rows made
by ``unpivot``, so one aggregation covers every column, and per-task partial
aggregation keeps frequent values from overloading a task. Small per-column
tables (bin edges, grids) are joined back by column name; their size is
bounded by the number of columns times a fixed grid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtab.operators.prepare import long_form

BINS = 10
GRID_POINTS = 200


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                           "column string, _ord int")


def value_counts(clean: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n) for every non-null value of the listed string columns."""
    lf = long_form(clean, columns).where(F.col("value").isNotNull())
    return lf.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def cardinality(clean: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n_categories): distinct non-null values, 0 for an all-null column."""
    nd = value_counts(clean, columns).groupBy("column").agg(
        F.count(F.lit(1)).alias("n_categories"))
    return (_names(clean, columns).join(nd, "column", "left")
            .select("column", F.coalesce("n_categories", F.lit(0)).cast("long")
                    .alias("n_categories")))


def approx_cardinality(clean: DataFrame, columns: Sequence[str],
                       relative_sd: float = 0.01) -> DataFrame:
    """(column, n_categories_estimate) from a HyperLogLog++ sketch per column."""
    lf = long_form(clean, columns).where(F.col("value").isNotNull())
    est = lf.groupBy("column").agg(
        F.approx_count_distinct("value", rsd=relative_sd).alias("_e"))
    return (_names(clean, columns).join(est, "column", "left")
            .select("column", F.coalesce("_e", F.lit(0)).cast("double")
                    .alias("n_categories_estimate")))


def encoded_width(clean: DataFrame, categorical: Sequence[str],
                  numeric: Sequence[str]) -> DataFrame:
    """(column, role, width): one-hot slots of a category column, 1 per numeric column.

    All-null columns are dropped by imputation and have width 0.
    """
    cat = cardinality(clean, categorical).select(
        "column", F.lit("categorical").alias("role"), F.col("n_categories").cast("int").alias("width"))
    present = clean.agg(*[F.count(F.col(c)).alias(c) for c in numeric]) if numeric else None
    if present is None:
        return cat
    num = present.unpivot([], list(numeric), "column", "_n").select(
        "column", F.lit("numeric").alias("role"),
        F.when(F.col("_n") > 0, 1).otherwise(0).cast("int").alias("width"))
    return cat.unionByName(num)


def bin_edges(clean: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """(column, lo, hi) range of the non-null values, widened by 0.5 when constant."""
    lf = long_form(clean, columns, "double").where(F.col("value").isNotNull())
    mm = lf.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    const = F.col("_min") == F.col("_max")
    return mm.select("column",
                     F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                     F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))


def _edge(i, lo="lo", hi="hi", bins: int = BINS):
    """Edge i of ``bins`` equal-width bins; the last edge is exactly ``hi``."""
    i = F.lit(i) if isinstance(i, int) else i
    step = (F.col(hi) - F.col(lo)) / bins
    return F.when(i == bins, F.col(hi)).otherwise(i * step + F.col(lo))


def bin_of(value: str = "value", lo: str = "lo", hi: str = "hi", bins: int = BINS):
    """Bin index 0..bins-1 of a value within [lo, hi]; the maximum falls in the last bin.

    A first guess from the scaled offset is corrected against the computed
    edges, so values on an edge land in the bin that starts there.
    """
    v = F.col(value)
    guess = F.floor((v - F.col(lo)) * (F.lit(float(bins)) / (F.col(hi) - F.col(lo)))).cast("int")
    g = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    g = F.when(v < _edge(g, lo, hi, bins), g - 1).otherwise(g)
    g = F.when((v >= _edge(g + 1, lo, hi, bins)) & (g != bins - 1), g + 1).otherwise(g)
    return F.least(F.greatest(g, F.lit(0)), F.lit(bins - 1))


def bin_of_value(v, lo: float, hi: float, bins: int = BINS):
    """:func:`bin_of` for fixed edges known on the driver (one column's lo and hi)."""
    step = (hi - lo) / bins

    def edge(i):
        return F.when(i == bins, F.lit(hi)).otherwise(i * F.lit(step) + F.lit(lo))
    v = v.cast("double")
    g = F.floor((v - lo) * (float(bins) / (hi - lo))).cast("int")
    g = F.least(F.greatest(g, F.lit(0)), F.lit(bins - 1))
    g = F.when(v < edge(g), g - 1).otherwise(g)
    g = F.when((v >= edge(g + 1)) & (g != bins - 1), g + 1).otherwise(g)
    return F.least(F.greatest(g, F.lit(0)), F.lit(bins - 1))


def histograms(clean: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """(column, bin, lo, hi, n) for every bin of every column with a non-null value."""
    edges = bin_edges(clean, columns, bins)
    lf = long_form(clean, columns, "double").where(F.col("value").isNotNull())
    counts = (lf.join(F.broadcast(edges), "column")
                .groupBy("column", bin_of(bins=bins).alias("bin"))
                .agg(F.count(F.lit(1)).alias("n")))
    grid = edges.select("column", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
                .select("column", F.col("bin").cast("int").alias("bin"),
                        _edge(F.col("bin"), bins=bins).alias("bin_lo"),
                        _edge(F.col("bin") + 1, bins=bins).alias("bin_hi"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
                .withColumnRenamed("bin_lo", "lo").withColumnRenamed("bin_hi", "hi"))


def pair_bins_by_class(clean: DataFrame, features: Sequence[str], outcome: str,
                       bins: int = BINS) -> DataFrame:
    """Binned joint counts of each feature pair per class (the scatter panels of a pair plot)."""
    edges = {r["column"]: (r["lo"], r["hi"]) for r in bin_edges(clean, features, bins).collect()}
    rows = clean.select(outcome, *features)
    binned = rows.select(outcome, *[
        (F.when(F.col(f).isNotNull(), bin_of_value(F.col(f), edges[f][0], edges[f][1], bins))
         if f in edges else F.lit(None).cast("int")).alias(f"{f}__bin") for f in features
    ], *[F.col(f).isNotNull().alias(f"{f}__ok") for f in features])
    pairs = [(x, y) for i, x in enumerate(features) for y in features[i + 1:]]
    cells = F.array(*[F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                               F.col(f"{x}__bin").alias("x_bin"), F.col(f"{y}__bin").alias("y_bin"),
                               (F.col(f"{x}__ok") & F.col(f"{y}__ok")).alias("ok"))
                      for x, y in pairs])
    exploded = (binned.where(F.col(outcome).isNotNull())
                      .select(F.col(outcome).alias("outcome"), F.explode(cells).alias("c"))
                      .where("c.ok"))
    return (exploded.groupBy("c.x_column", "c.y_column", "outcome", "c.x_bin", "c.y_bin")
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select("x_column", "y_column", "outcome",
                            F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "n"))


def density_by_class(clean: DataFrame, features: Sequence[str], outcome: str,
                     points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per feature and class on a grid of ``points``.

    The bandwidth is Scott's rule, s * n^(-1/5) with the class's sample
    deviation. Densities are scaled by the class share, so the curves of a
    feature sum to the density of all its rows. Each class's values are
    reduced to (value, count) first, and the kernel sum runs over those
    distinct values against a small broadcast grid.
    """
    lf = (long_form(clean, features, "double", keep=[outcome])
          .where(F.col("value").isNotNull() & F.col(outcome).isNotNull())
          .withColumnRenamed(outcome, "outcome"))
    distinct = lf.groupBy("column", "outcome", "value").agg(F.count(F.lit(1)).alias("c"))
    stats = lf.groupBy("column", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    totals = lf.groupBy("column").agg(F.count(F.lit(1)).alias("_total"))
    stats = (stats.join(totals, "column")
                  .where((F.col("n") >= 2) & (F.col("s") > 0))
                  .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2))))
    a = F.col("_min") - 3 * F.col("h")
    b = F.col("_max") + 3 * F.col("h")
    grid = stats.select("column", "outcome", "h", "_total",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        a.alias("_a"), b.alias("_b"))
    grid = grid.withColumn("x", F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a"))
                           / (points - 1))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kern = F.col("c") * F.exp(-0.5 * z * z)
    norm = F.col("_total") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (distinct.join(F.broadcast(grid), ["column", "outcome"])
                    .groupBy("column", "outcome", "point", "x", "h", "_total")
                    .agg(F.sum(kern).alias("_k"))
                    .select("column", "outcome", F.col("point").cast("int"), "x",
                            (F.col("_k") / norm).alias("density")))


def outcome_association(clean: DataFrame, columns: Sequence[str], outcome: str, classes: int) -> DataFrame:
    """How strongly each column goes with the outcome: (column, n_rows, n_values, chi2, strength).

    ``outcome`` holds codes from 0 to ``classes`` - 1. Every distinct value is a category and nulls
    are left out. ``chi2`` is Pearson's statistic. ``strength`` is Cramer's V with the correction of
    Bergsma (2013), so that columns with many values do not look related by chance alone; it is null
    where the table of counts is too small for it.

    Chi-squared is n * (sum of o^2 / (row total * column total) - 1). The column total is a constant
    of each class, so sums per value, then per column, are enough and nothing is joined.
    """
    codes = range(classes)
    rows = long_form(clean, columns, keep=[outcome]).where("value is not null")
    per_value = rows.groupBy("column", "value").agg(
        F.count("*").alias("n"), *(F.count_if(F.col(outcome) == j).alias(f"o{j}") for j in codes))
    sums = per_value.groupBy("column").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_values"), *(F.sum(f"o{j}").alias(f"c{j}") for j in codes),
        *(F.sum(F.col(f"o{j}") * F.col(f"o{j}") / F.col("n")).alias(f"s{j}") for j in codes))
    share = sum((F.coalesce(F.try_divide(f"s{j}", f"c{j}"), F.lit(0.0)) for j in codes), F.lit(0.0))
    n, r = F.col("n_rows"), F.col("n_values")
    c = sum(((F.col(f"c{j}") > 0).cast("int") for j in codes), F.lit(0))
    excess = F.greatest(F.lit(0.0), F.col("chi2") / n - F.try_divide((r - 1) * (c - 1), n - 1))
    room = F.least(F.try_divide((r - 1) * (n - r), n - 1), F.try_divide((c - 1) * (n - c), n - 1))
    return sums.withColumn("chi2", F.greatest(F.lit(0.0), n * (share - 1))).select(
        "column", "n_rows", "n_values", "chi2", F.sqrt(F.try_divide(excess, room)).alias("strength"))
