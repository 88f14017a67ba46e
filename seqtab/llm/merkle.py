"""A Merkle manifest: one digest that vouches for every row of a dataset, and proofs for single rows.

The rows of each group, such as a source, are the leaves of a tree in which every 16 neighbours
have one parent. The groups' roots are the leaves of one more tree.

A tree is stored in blocks: aligned subtrees of up to 4096 leaves. The roots of a tree's blocks
are the leaves of the blocks above them, until one block is left. Inside a block the nodes lie in
van Emde Boas order: the upper half of the levels first, then each subtree below it, all split
again in the same way. A path from a leaf to the root so touches few memory pages, whatever their
size, and nodes that a small tree lacks lie at the end and are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtab.llm.batches import runs
from seqtab.llm.shared import saved
from seqtab.operators.positions import global_rank

FANOUT = 16
# Levels between the leaves of a full block and its root.
HEIGHT = 3


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) over values: each as its UTF-8 length, a colon and its text, or "-" if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@lru_cache(maxsize=8)
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a full tree lie in van Emde Boas order, by depth from the root on."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    first, size, subtrees = sum(map(len, upper)), sum(map(len, lower)), FANOUT ** (levels // 2)
    starts = first + size * np.arange(subtrees)[:, None]
    return upper + [(starts + nodes).ravel() for nodes in lower]


def _height(leaves: int, most: int) -> int:
    """Levels above the leaves of a block of up to ``most`` levels in a tree with so many leaves."""
    height = 0
    while height < most and FANOUT**height < leaves:
        height += 1
    return height


def build_block(leaves: bytes, height: int) -> bytes:
    """The nodes of a subtree over the given leaf digests, in their stored order; the root is first."""
    places, level = addresses(height + 1), np.frombuffer(leaves, np.uint8).reshape(-1, 32)
    nodes, last = np.zeros((sum(map(len, places)), 32), np.uint8), 0
    for at in places[::-1]:
        nodes[at[: len(level)]] = level
        last = max(last, int(at[: len(level)].max()))
        text = level.tobytes().hex().encode()
        level = np.frombuffer(b"".join(sha256(text[k : k + 64 * FANOUT]).digest() for k in range(0, len(text), 64 * FANOUT)),
                              np.uint8).reshape(-1, 32)
    return nodes[: last + 1].tobytes()


def paths(nodes: bytes, leaves: int, height: int) -> Iterator[list[tuple[int, str]]]:
    """For each leaf of a block and each level up to its root: the place in its run, and the run's digests."""
    stored, texts = np.frombuffer(nodes, np.uint8).reshape(-1, 32), []
    for up, at in enumerate(addresses(height + 1)[:0:-1]):
        text = stored[at[: -(-leaves // FANOUT**up)]].tobytes().hex()
        texts.append([text[k : k + 64 * FANOUT] for k in range(0, len(text), 64 * FANOUT)])
    for leaf in range(leaves):
        steps = []
        for level in texts:
            steps.append((leaf % FANOUT, level[leaf // FANOUT]))
            leaf //= FANOUT
        yield steps


def _pack(steps: list[tuple[int, str]]) -> bytes:
    return b"".join(bytes((place, len(run) // 64)) + bytes.fromhex(run) for place, run in steps)


def _unpack(path: bytes) -> list[tuple[int, str]]:
    steps, at = [], 0
    while at < len(path):
        end = at + 2 + 32 * path[at + 1]
        steps.append((path[at], path[at + 2 : end].hex()))
        at = end
    return steps


def proof_digest(steps: list[tuple[int, str]]) -> str:
    """SHA-256 over the digests that a proof consists of: the siblings on every level, upwards."""
    return sha256("".join(run[: 64 * place] + run[64 * place + 64 :] for place, run in steps).encode()).hexdigest()


def fold(leaf: str, steps: list[tuple[int, str]]) -> str:
    """The root that a leaf digest and the siblings of its proof lead to."""
    for place, run in steps:
        leaf = sha256((run[: 64 * place] + leaf + run[64 * place + 64 :]).encode()).hexdigest()
    return leaf


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The rows one by one, as blocks are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield [column[i].as_py() for column in batch.columns]


def _blocks(leaves: DataFrame, most: int) -> DataFrame:
    """Blocks of trees whose ``leaves`` have tree, place, n (leaves of the tree) and digest.

    The columns id and claimed, if there are any, are kept with the blocks in the same order.
    """
    kept = [c for c in ("id", "claimed") if c in leaves.columns]
    schema = "tree long, block long, n long, leaves long, root binary, nodes binary" + ", ids array<long>, claims binary" * bool(kept)

    def build(batches):
        for rows in runs(batches, 2, least=1):
            tree, block, _, n = (rows.column(i)[0].as_py() for i in range(4))
            nodes = build_block(b"".join(rows.column(4).to_pylist()), _height(n, most))
            made = [[tree], [block], [n], [rows.num_rows], [nodes[:32]], [nodes]]
            if kept:
                made += [pa.array([rows.column(5).to_pylist()], pa.list_(pa.int64())), [b"".join(rows.column(6).to_pylist())]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in made], names=[c.split()[0] for c in schema.split(", ")])

    block = F.expr(f"place div {FANOUT**most}").alias("block")
    return saved(leaves.select("tree", block, "place", "n", "digest", *kept).repartition("tree", "block")
                 .sortWithinPartitions("tree", "block", "place").mapInArrow(build, schema))


def build_levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """All blocks of some trees, the lowest first. Every tree ends in one block with its root."""
    levels = [_blocks(leaves, most)]
    while not (lower := levels[-1].where(F.col("n") > FANOUT**most)).isEmpty():
        levels.append(_blocks(lower.select("tree", F.col("block").alias("place"), F.col("root").alias("digest"),
                                           F.ceil(F.col("n") / FANOUT**most).cast("long").alias("n")), most))
    return levels


def roots(levels: list[DataFrame], most: int) -> DataFrame:
    """tree and root of every tree."""
    found = [level.where(F.col("n") <= FANOUT**most).select("tree", "root") for level in levels]
    return reduce(DataFrame.union, found)


def _leaf_paths(blocks: DataFrame, most: int) -> DataFrame:
    """tree, place and path of every leaf of ``blocks``, whose own ``path`` goes on from their roots."""
    def descend(batches):
        for tree, block, n, leaves, nodes, path in _each(batches):
            ways, first = [_pack(steps) + path for steps in paths(nodes, leaves, _height(n, most))], block * FANOUT**most
            yield pa.RecordBatch.from_arrays([pa.array([tree] * leaves), pa.array(range(first, first + leaves)), pa.array(ways)],
                                             names=["tree", "place", "path"])

    return blocks.select("tree", "block", "n", "leaves", "nodes", "path").mapInArrow(descend, "tree long, place long, path binary")


def _with_paths(levels: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The lowest blocks with ``path``: the way up from the block's root, ending as ``above`` has it for the tree."""
    blocks: DataFrame | None = None
    for level in levels[::-1]:
        top = level.where(F.col("n") <= FANOUT**most).join(above, "tree")
        if blocks is not None:
            higher = _leaf_paths(blocks, most).withColumnRenamed("place", "block")
            top = top.unionByName(level.where(F.col("n") > FANOUT**most).join(higher, ["tree", "block"]))
        blocks = top
    return blocks


def verify_rows(rows: DataFrame, most: int = HEIGHT) -> DataFrame:
    """Builds the manifest of ``rows`` and checks a claimed digest of each row against its root.

    ``rows`` has doc_id, group (text), leaf (the row's digest, hex) and claimed (the digest to
    check, hex). Leaves are ordered by doc_id within their group and groups by their UTF-8 bytes,
    nulls first. Rows with equal ids are ordered by their digests; equal rows are leaves of their own.

    Returns doc_id, leaf, subroot (of the group), root, proof_sha256 (``proof_digest``),
    folded_root (where the claimed digest leads with the siblings of the leaf) and verified
    (whether that is the root). An empty table gives none. Other columns are ignored. Blocks have
    up to ``most`` levels above their leaves.
    """
    rows = rows.select("doc_id", "group", "leaf", "claimed", F.monotonically_increasing_id().alias("_row"))
    ranked = global_rank(rows, ["group", "doc_id", "leaf", "claimed", "_row"], out="_rank")
    # A group's tree is numbered by its first row, so the numbers are in the groups' order.
    groups = saved(ranked.groupBy(F.col("group").alias("_group")).agg(F.min("_rank").alias("tree"), F.count("*").alias("n")))
    levels = build_levels(ranked.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "n", (F.col("_rank") - F.col("tree")).alias("place"), F.unhex("leaf").alias("digest"), F.col("doc_id").alias("id"),
        F.unhex("claimed").alias("claimed")), most)
    subroots = saved(global_rank(roots(levels, most), ["tree"], out="_rank").select("tree", "root", (F.col("_rank") - 1).alias("place")))
    upper = build_levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("n"),
                                         "place", F.col("root").alias("digest")), most)
    top = roots(upper, most).first()
    root = "" if top is None else top["root"].hex()
    start = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.unhex(F.lit("")).alias("path"))
    above = saved(subroots.join(_leaf_paths(_with_paths(upper, start, most), most).drop("tree"), "place")
                  .select("tree", "path", F.lower(F.hex("root")).alias("subroot")))

    def check(batches):
        for n, leaves, nodes, path, subroot, ids, claims in _each(batches):
            height, upwards, claims = _height(n, most), _unpack(path), claims.hex()
            stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)[addresses(height + 1)[-1][:leaves]].tobytes().hex()
            ways = [steps + upwards for steps in paths(nodes, leaves, height)]
            found = [fold(claims[i : i + 64], steps) for i, steps in zip(range(0, len(claims), 64), ways)]
            columns = [pa.array(ids, pa.int64()), [stored[i : i + 64] for i in range(0, len(stored), 64)], [subroot] * leaves,
                       [root] * leaves, list(map(proof_digest, ways)), found, [f == root for f in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])

    schema = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    blocks = _with_paths(levels, above.select("tree", "path"), most).join(above.select("tree", "subroot"), "tree")
    return blocks.select("n", "leaves", "nodes", "path", "subroot", "ids", "claims").mapInArrow(check, schema)
