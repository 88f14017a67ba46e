"""Merkle proofs against a tree built level by level. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seqtab.llm import merkle


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings, upwards."""
    proofs, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in members[j]:
                    proofs[leaf] += [nodes[k] for k in run if k != j]
        nodes, members = ([_digest("".join(nodes[k] for k in run)) for run in runs],
                          [[i for k in run for i in members[k]] for run in runs])
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc, group, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2])):
        groups.setdefault(group, []).append((doc, leaf))
    trees = [_tree([leaf for _, leaf in own]) for own in groups.values()]
    root, above = _tree([subroot for subroot, _ in trees])
    return sorted((doc, leaf, subroot, root, _digest("".join(proof + up))) for (subroot, proofs), own, up in zip(trees, groups.values(), above)
                  for (doc, leaf), proof in zip(own, proofs))


@pytest.mark.parametrize("height", [1, 2, 3])
def test_proofs_equal_a_tree_built_level_by_level(spark, height):
    sizes = {None: 17, "": 1, "Z": 300, "a": 16, "é": 33} | {f"g{i:02}": 1 + i % 3 for i in range(20)}
    rows = [(1000 * k + i, group, _digest(f"{group} {i}")) for k, (group, n) in enumerate(sizes.items()) for i in range(n)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, "doc_id long, group string, leaf string").withColumn("place", F.lit("clashes"))
    claimed = F.when(F.col("doc_id") % 7 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = merkle.verify_rows(table.withColumn("claimed", claimed), height).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == _expected(rows)
    assert all(r.verified == (r.doc_id % 7 != 0) == (r.folded_root == r.root) for r in found)


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (None, "1", "-")], "a long, b string, c string")
    assert [r[0] for r in rows.select(merkle.row_digest("a", "b", "c")).collect()] == [
        _digest(t) for t in ("1:1-2:é", "1:10:2:é", "-1:11:-")]


def test_single_rows_and_empty_tables(spark):
    schema = "doc_id long, group string, leaf string, claimed string"
    leaf = _digest("x")
    assert [tuple(r) for r in merkle.verify_rows(spark.createDataFrame([(None, None, leaf, leaf)], schema)).collect()] == [
        (None, leaf, leaf, leaf, _digest(""), leaf, True)]
    assert merkle.verify_rows(spark.createDataFrame([], schema)).count() == 0


def test_nodes_lie_in_van_emde_boas_order():
    for levels in range(1, 5):
        places = merkle.addresses(levels)
        assert sorted(p for depth in places for p in depth) == list(range(sum(16**d for d in range(levels))))
    # Of four levels, the upper two come first and then each subtree of the lower two as a whole.
    upper, middle = merkle.addresses(4)[1:3]
    assert upper.tolist() == list(range(1, 17)) and middle[:3].tolist() == [17, 34, 51]
