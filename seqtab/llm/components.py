"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtab.llm.shared import saved


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and component: for each linked value the smallest value it is connected with.

    Each round moves every node's larger neighbours to its smallest one, then its smaller
    neighbours likewise. Rounds grow with the logarithm of the longest chain. Links of a
    value with itself and nulls are ignored.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = saved(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = seen
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m")).withColumn("m", F.least("x", "m"))
        large = both.join(least, F.col("u") == F.col("x")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("x")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = saved(small.select("e.u", "e.v").where("u != v").distinct())
