"""Packs documents into fixed-length token sequences by cutting-stock column generation.

Only the histogram of piece lengths reaches the driver. It has at most ``CLASSES`` bars,
however many documents there are. A linear program over patterns (how many pieces of each
length class share a sequence) is solved on it; a knapsack prices new patterns. The
rounded patterns are then laid over the ranked pieces with joins.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqtab.llm.batches import map_slices
from seqtab.llm.shared import numbered, saved
from seqtab.llm.word_tokens import read_tokenizer, worker_ids
from seqtab.session import scratch_dir

# Lengths are rounded up to multiples of capacity / CLASSES when sequences are planned.
CLASSES = 128
# The plan may use so much more than the fewest sequences before rounding.
SLACK = 2e-3


def token_pieces(spark: SparkSession, documents: DataFrame, tokenizer_path: str, capacity: int,
                 end_id: int, keep_ids: bool = True) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut into pieces of ``capacity``.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32 (of the
    little-endian 32-bit ids), doc_tokens and, with ``keep_ids``, the ids themselves. A null
    or empty text is the end id alone. Repeated rows give repeated pieces.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids

    def make():
        table, end = worker_ids(shared.value), np.array([end_id], "<u4").tobytes()

        def apply(rows):
            out = []
            for doc, found in zip(rows.column(0).to_pylist(), table.look_up(rows.column(1).to_pylist())):
                ids = b"".join([*found, end])
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    out.append((doc, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4, piece))
            return [list(c) for c in zip(*out)][: 5 + keep_ids] if out else [[]] * (5 + keep_ids)
        return apply

    return map_slices(documents.select("doc_id", "text"), schema, make)


def _best_pattern(value: np.ndarray, size: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The knapsack: how many of each size fit in ``room`` with the largest total value."""
    best, chosen = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(size, r, "right")
        best[r], chosen[r] = best[r - 1], -1
        if fits:
            total = value[:fits] + best[r - size[:fits]]
            k = int(total.argmax())
            if total[k] > best[r]:
                best[r], chosen[r] = total[k], k
    pattern, r = np.zeros(len(size)), room
    while r > 0:
        if chosen[r] < 0:
            r -= 1
        else:
            pattern[chosen[r]] += 1
            r -= size[chosen[r]]
    return float(best[room]), pattern


def plan_patterns(size: np.ndarray, count: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces are placed in few sequences.

    ``size`` is ascending and ``count`` says how many pieces have that size. Solves the
    linear program by the simplex method with a knapsack that finds entering patterns,
    rounds the result down and fills what remains with the largest pieces that fit.
    """
    left, plan = count.astype(np.int64).copy(), []
    basis = np.diag(room // size).astype(float)
    inverse, amount = np.diag(1 / (room // size)), count / (room // size)
    while len(size):
        price = inverse.sum(axis=0)
        value, pattern = _best_pattern(price, size, room)
        if amount.sum() <= (price * count).sum() / max(value, 1.0) * (1 + SLACK):
            break
        step = (inverse * pattern).sum(axis=1)
        ratio = np.where(step > 1e-9, np.maximum(amount, 0) / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        amount = amount - ratio[out] * step
        amount[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse = inverse - step[:, None] * row
        inverse[out] = row
    for pattern, times in zip(basis.T.astype(np.int64), np.floor(amount + 1e-6).astype(np.int64)):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min())) if used.any() else 0
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, space = np.zeros_like(left), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], space // size[k])
            space -= pattern[k] * size[k]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def pack(pieces: DataFrame, capacity: int, *identity: str) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one sequence lie next to each other from offset 0 on and never exceed
    ``capacity``. ``identity`` names the columns that tell pieces apart; equal rows are
    interchangeable. All other columns are kept. An empty table stays empty.
    """
    # Lengths in parts of the capacity, rounded up: where the parts fit, the pieces fit.
    parts = min(CLASSES, capacity)
    pieces = saved(pieces.withColumn("_size", F.ceil(F.col("length") * parts / capacity).cast("int")))
    bars = sorted(pieces.groupBy("_size").count().collect())
    size, count = (np.array([bar[i] for bar in bars], np.int64) for i in (0, 1))
    spans, first = [], 0
    placed = np.zeros(len(size), np.int64)
    for pattern, times in plan_patterns(size, count, parts):
        for k in np.flatnonzero(pattern).tolist():
            spans.append((int(size[k]), int(placed[k]), int(placed[k] + times * pattern[k]), int(pattern[k]), first))
            placed[k] += times * pattern[k]
        first += times
    # At most one row per pattern and class: bounded by the number of classes.
    spans = pieces.sparkSession.createDataFrame(
        spans, "_class int, _from long, _to long, _copies long, _first long")
    ranked = numbered(pieces, "_size", "_rank", *identity)
    at = (F.col("_size") == F.col("_class")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    order = Window.partitionBy("sequence_id").orderBy("_size", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.join(F.broadcast(spans), at)
            .withColumn("sequence_id", F.col("_first") + F.expr("(_rank - _from) div _copies"))
            .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
            .drop("_size", "_rank", *spans.columns))


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Every document's pieces, as ``token_pieces`` cuts them, placed in sequences by ``pack``.

    With ``keep_ids`` the pieces are stored once, compressed. Places are worked out without
    the ids, which then join them in a single shuffle.
    """
    pieces = token_pieces(spark, documents, tokenizer_path, capacity, end_id, keep_ids)
    if not keep_ids:
        return pack(pieces, capacity, "doc_id", "start", "ids_crc32")
    path = scratch_dir(spark, "pieces")
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    placed = pack(pieces.drop("ids"), capacity, "piece")
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece")
