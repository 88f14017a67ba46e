"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

A vector is rotated by random signs and fast Hadamard transforms; the axis it then lies
closest to is its hash. Similar vectors share a bucket, or one has the other's bucket as
its next best, in at least one of several tables. Every such pair is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtab.llm.batches import linked_labels, map_slices, runs
from seqtab.llm.components import connected_components
from seqtab.llm.shared import in_blocks, saved

TABLES = 8
# Hashes that make up a bucket. Each table looks into the best bucket and one next best per hash.
HASHES = 2
PROBES = 1 + HASHES
# Vectors compared with each other in one task; larger buckets are dealt in blocks of this size.
BLOCK = 2000


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    for flip in signs:
        x = x * flip
        width = 1
        while width < x.shape[1]:
            pair = x.reshape(len(x), -1, 2, width)
            x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(len(x), -1)
            width *= 2
    return x


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """For each vector and table the best bucket and the next best ones."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    random, codes = np.random.default_rng(20), np.zeros((len(x), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        best, other = [], []
        for _ in range(HASHES):
            y = _rotate(x, random.choice([-1.0, 1.0], (3, size)))
            order = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            top = np.take_along_axis(y, order, axis=1)
            swap = np.abs(top[:, 0]) < np.abs(top[:, 1])
            axis = 2 * order + (top < 0)
            best.append(np.where(swap, axis[:, 1], axis[:, 0]))
            other.append(np.where(swap, axis[:, 0], axis[:, 1]))
        for probe in range(PROBES):
            for k in range(HASHES):
                codes[:, table, probe] = codes[:, table, probe] * 2 * size + (other if probe == k + 1 else best)[k]
    return codes


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In which tables rows of codes a and b share a bucket that is the best one of either."""
    return (a[:, :, :1] == b).any(axis=2) | (b[:, :, :1] == a).any(axis=2)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def _links_in_bucket(rows: pa.RecordBatch, threshold: float, kind: type) -> tuple | None:
    """Verified pairs that meet here first: ids, how many vectors each links, and a label."""
    table, bucket, low, high = (rows.column(i)[0].as_py() for i in range(4))
    block, ids, copies = (rows.column(i).to_numpy() for i in (4, 5, 6))
    codes = np.frombuffer(b"".join(rows.column(7).to_pylist()), np.int32).reshape(len(ids), TABLES, PROBES)
    x = _unit(np.frombuffer(b"".join(rows.column(8).to_pylist()), kind).reshape(len(ids), -1))
    home = np.flatnonzero(codes[:, table, 0] == bucket)
    found = []
    for part in range(0, len(home), 500):
        own = home[part : part + 500]
        i, j = np.nonzero(np.einsum("ik,jk->ij", x[own], x) >= threshold)
        found.append((own[i], j))
    i, j = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 2
    j_home = codes[j, table, 0] == bucket
    keep = (i != j) & (~j_home | (i < j)) & ((low == high) | (block[i] != block[j]))
    i, j = i[keep], j[keep]
    # A pair counts where it meets first: in the first table, and there in the smaller bucket.
    a, b = codes[i], codes[j]
    swapped = (b[:, table, :1] == a[:, table]).any(axis=1) & (b[:, table, 0] < bucket)
    first = ~_meet(a[:, :table], b[:, :table]).any(axis=1) & ~swapped
    i, j = i[first], j[first]
    if not len(i):
        return None
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    order = np.argsort(ids)
    place = np.argsort(order)
    label = ids[order[linked_labels(place[i], place[j], len(ids))[place]]]
    some = links > 0
    return ids[some], links[some].astype(np.int64), label[some]


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links all vectors whose cosine similarity reaches ``threshold``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable by links) and kept (whether that is the
    vector's own). Vectors that are null, empty, zero or hold null or non-finite values link
    with nothing. Vectors must have one length. Equal vectors are compared once and counted
    as often as they occur. Other columns are ignored.
    """
    kind = np.float32 if embeddings.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else np.float64
    value = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, v: s + v * v))
    usable = F.coalesce(norm > 0, F.lit(False)) & F.coalesce(norm < float("inf"), F.lit(False))
    rows = embeddings.select("vec_id", "embedding", usable.alias("usable"), F.xxhash64("embedding").alias("h1"),
                             F.xxhash64(F.lit(1), "embedding").alias("h2"))
    # Equal vectors become one, named by their smallest id.
    groups = saved(rows.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).where("id is not null"))

    def hashed(piece):
        x = piece.column(2).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(piece.num_rows, -1)
        codes = bucket_codes(_unit(x)).astype(np.int32)
        return [piece.column(0), piece.column(1), codes.reshape(len(x), -1).tolist(),
                [c.tobytes() for c in codes], [v.tobytes() for v in x]]

    coded = saved(map_slices(groups.select("id", "copies", "embedding"),
                             "id long, copies long, places array<long>, codes binary, vector binary", lambda: hashed))
    placed = coded.select("id", "copies", "codes", "vector", F.posexplode("places").alias("at", "bucket")).withColumn(
        "table", F.expr(f"cast(at div {PROBES} as int)"))
    dealt = in_blocks(placed, ["table", "bucket"], "id", BLOCK).select(
        "table", "bucket", "low", "high", "block", "id", "copies", "codes", "vector")
    key = ["table", "bucket", "low", "high"]

    def compare(batches):
        for bucket in runs(batches, len(key)):
            if (out := _links_in_bucket(bucket, threshold, kind)) is not None:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["id", "links", "label"])

    links = saved(dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "id long, links long, label long"))
    found = (coded.select("id", "copies")
             .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(connected_components(links, "id", "label").withColumnRenamed("node", "id"), "id", "left"))
    by_vector = groups.select("h1", "h2", "id").join(found, "id").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c"))
    component = F.coalesce(F.when(F.col("usable"), F.col("c")), F.col("vec_id"))
    return rows.drop("embedding").join(by_vector, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce(F.when(F.col("usable"), F.col("n")), F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
