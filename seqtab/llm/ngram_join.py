"""Links documents by the Jaccard similarity of their word shingles, exactly.

1. Every document's shingles become a set of 64-bit hashes; equal sets count once.
2. The first few hashes of each set, in ascending order, go to one inverted list per hash.
   Similar sets share more than half of them, so a set is dropped unless that many of its
   hashes occur elsewhere. Long lists, as common passages make them, then only matter to
   sets with so many hashes in long lists that two of them could share nothing else.
3. Documents that share a list get the same home group, and visit the homes of others that
   they share a list with.
4. In each group an inverted index answers a T-occurrence search for every document: short
   lists are merged, long ones are probed by binary search for the documents that can still
   reach the required overlap (DivideSkip).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtab.llm.batches import linked_labels, map_slices, runs
from seqtab.llm.components import connected_components
from seqtab.llm.shared import in_blocks, saved
from seqtab.llm.shingles import mix, shingle_sets
from seqtab.session import sql_conf

# Sets in an inverted list from which on it is long.
LONG_LIST = 64
# Hashes that one task sorts at once, and documents that share one inverted index.
PART_HASHES, BLOCK = 500_000, 400
# Rows of packed hashes in an Arrow batch; a row holds up to a few dozen kilobytes.
PACKED_ROWS = 500
# How much probing a long list costs per step of binary search, relative to merging an entry.
PROBE_COST = 0.1


def least_overlap(n, percent: int):
    """Shared shingles that a set of n needs with any similar set."""
    return (percent * n + 99) // 100


def first_hashes(n, percent: int):
    """How many first hashes of a set of n are enough to share one with any similar set."""
    return n - least_overlap(n, percent) + 1


def _signature(shingles: np.ndarray) -> int:
    """A 64-bit name for a set; the order of its hashes is that of the set."""
    if not len(shingles):
        return 0
    weight = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int(mix(np.array([(mix(shingles) * weight).sum()], np.uint64)).view(np.int64)[0])


def similar_in_group(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of sets whose Jaccard similarity is at least ``percent`` / 100."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    lengths = np.diff(np.append(starts, len(tokens)))
    keys = tokens[starts]
    first, second = [], []
    for i, own in enumerate(sets):
        lists = np.searchsorted(keys, own)
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        need = int(least_overlap(len(own), percent))
        # The longer the longest list, the more lists are worth probing instead of merging.
        skip = min(need - 1, int(need / (PROBE_COST * math.log2(lengths[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - skip], lists[len(lists) - skip :]
        n = lengths[short]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[short], n)
        count = np.bincount(owner[at], minlength=len(sets))
        near = np.flatnonzero((count >= need - skip) & (count > 0))
        near = near[(near > i) & (sizes[near] * 100 >= percent * len(own)) & (len(own) * 100 >= percent * sizes[near])]
        if not len(near):
            continue
        shared = count[near]
        for k, left in zip(long.tolist(), range(skip, 0, -1)):
            holders = owner[starts[k] : starts[k] + lengths[k]]
            place = np.minimum(np.searchsorted(holders, near), len(holders) - 1)
            shared = shared + (holders[place] == near)
            if (live := shared + left - 1 >= need).all():
                continue
            near, shared = near[live], shared[live]
            if not len(near):
                break
        good = near[100 * shared >= percent * (len(own) + sizes[near] - shared)]
        first.append(np.full(len(good), i))
        second.append(good)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *first]), np.concatenate([none, *second])


def _inverted_lists(documents: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """Hashes that several sets have among their first ones: token, set, n and long."""
    def deal(rows):
        tokens, names, sizes = [], [], []
        for own in shingle_sets(rows.column(0), width):
            if n := len(own):
                take = own[: 2 * first_hashes(n, percent)]
                tokens.append(take)
                names.append(np.full(len(take), _signature(own)))
                sizes.append(np.full(len(take), n))
        if not tokens:
            return [[], []]
        rows = np.column_stack([np.concatenate(tokens).view(np.int64), np.concatenate(names), np.concatenate(sizes)])
        part = (mix(rows[:, 0].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        rows, part = rows[order := np.argsort(part, kind="stable")], part[order]
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        return [part[cuts[:-1]], [rows[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]]

    def gather(batches):
        for part in runs(batches, 1, least=1):
            packed = part.column(1)
            ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
            rows = np.frombuffer(packed.buffers()[2], np.int64, (ends[-1] - ends[0]) // 8, ends[0]).reshape(-1, 3)
            rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            rows = rows[new]
            starts = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
            length = np.diff(np.append(starts, len(rows)))
            length = np.repeat(length, length)
            rows, length = rows[length > 1], length[length > 1]
            for at in range(0, len(rows), 50_000):
                columns = [pa.array(np.ascontiguousarray(c)) for c in rows[at : at + 50_000].T]
                columns.append(pa.array(length[at : at + 50_000] > LONG_LIST))
                yield pa.RecordBatch.from_arrays(columns, names=["token", "set", "n", "long"])

    dealt = map_slices(documents.select("text"), "part long, hashes binary", lambda: deal)
    return (dealt.repartition("part").sortWithinPartitions("part")
            .mapInArrow(gather, "token long, set long, n long, long boolean"))


def _groups(lists: DataFrame, percent: int) -> DataFrame:
    """set and home: the groups in which each set meets all that it may be similar to.

    Of the 2p hashes looked up for a set, at most p - 1 are missing from a similar one. The
    smallest similar set has ``percent`` of the size, which gives the least number shared.
    """
    def first(n: str) -> str:
        return f"({n} - ({percent} * {n} + 99) div 100 + 1)"

    smallest = f"(({percent} * n + 99) div 100)"
    shared = F.expr(f"least({first(smallest)}, {smallest} - {first(smallest)}) + 1")
    close = (lists.groupBy("set", "n").agg(F.count("*").alias("known"), F.count_if("long").alias("in_long"))
             .where(F.col("known") >= shared).select("set", (F.col("in_long") >= shared).alias("common")))
    size = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    lists = saved(lists.join(close, "set").where("common or not long").select("token", "set", size.alias("size")))
    home = saved(lists.join(lists.groupBy("token").agg(F.min("set").alias("low")), "token")
                 .groupBy("set").agg(F.min("low").alias("home")))
    placed = saved(lists.join(home, "set"))
    # Only lists whose documents have several homes make anyone visit.
    split = placed.groupBy("token").agg(F.min("home").alias("a"), F.max("home").alias("b")).where("a < b").select("token")
    several = placed.join(split, "token")
    homes = several.select("token", F.col("home").alias("other"), F.col("size").alias("near")).distinct()
    visits = (several.join(homes, "token").where((F.col("home") > F.col("other")) & (F.abs(F.col("size") - F.col("near")) <= 1))
              .select("set", F.col("other").alias("home")))
    return home.union(visits).distinct()


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: doc_id, n_shingles (the set's size) and component_id (the
    smallest doc_id reachable by links, its own included). Shingles are runs of ``width``
    words, as ``shingles`` defines them. A null text or one without words has no shingles and
    links with nothing. Repeated rows link with each other. Other columns are ignored.
    """
    def describe(rows):
        sets = list(shingle_sets(rows.column(1), width))
        return [rows.column(0), [len(s) for s in sets], [_signature(s) for s in sets]]

    described = saved(map_slices(documents.select("doc_id", "text"), "doc_id long, n_shingles long, set long", lambda: describe))
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    parts = 1 + int(total * (2 - percent / 50)) // PART_HASHES
    with sql_conf(documents.sparkSession, spark__sql__execution__arrow__maxRecordsPerBatch=PACKED_ROWS):
        lists = saved(_inverted_lists(documents, width, percent, parts))
    groups = saved(_groups(lists, percent))
    named = described.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("id"))
    wanted = groups.select("set").distinct().join(named, "set")

    def shingled(rows):
        return [rows.column(0), rows.column(1), [s.tobytes() for s in shingle_sets(rows.column(2), width)]]

    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
    sets = map_slices(texts.select("set", "id", "text"), "set long, id long, shingles binary", lambda: shingled)
    key = ["home", "low", "high"]
    dealt = in_blocks(groups, ["home"], "set", BLOCK).join(sets, "set").select(*key, "block", "id", "shingles")

    def search(batches):
        for group in runs(batches, len(key)):
            ids = group.column(4).to_numpy()
            i, j = similar_in_group([np.frombuffer(s.as_py(), np.uint64) for s in group.column(5)], percent)
            if len(i):
                order = np.argsort(ids, kind="stable")
                place = np.argsort(order)
                label = ids[order[linked_labels(place[i], place[j], len(ids))[place]]]
                some = label != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(label[some])], names=["id", "label"])

    links = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "id long, label long")
    components = connected_components(links, "id", "label")
    found = named.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("set").alias("_set"), F.coalesce("component", "id").alias("_component"))
    return described.join(found, (F.col("set") == F.col("_set")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))
