"""Counts of long k-mers with a small shuffle.

Nearly every 21-letter window of a read set is distinct within a task, so counting windows
before the shuffle saves nothing: each letter of a read would travel 21 times. Here neighbouring
windows travel together. The minimiser of a window is the smallest hash among its 11-letter words
(Roberts et al., 2004), so neighbours mostly share it, and a stretch of windows with the same
minimiser is sent as one string. Equal k-mers have equal minimisers, so one shuffle on a
bucket of minimisers brings them to the same task. Only the strings are sorted there, by bucket. A task
cuts and counts the windows of some buckets at a time, as whole numbers, so it holds neither all
windows nor all distinct k-mers of its share.

A word and its reverse complement hash alike. A k-mer therefore meets its reverse complement in
the same task, and both strands can be counted together without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtab.functions.dna import DNA_ALPHABET
from seqtab.operators.kmers import accepted_lines
from seqtab.operators.partitioning import target_parallelism

WORD = 11

# Minimisers are folded into this many buckets: far more than a cluster has tasks, in few bytes.
BUCKETS = 1 << 20

# Letters of the lines whose strings one task sorts; few enough to be sorted in memory.
TASK_LETTERS = 20_000_000

# Letters cut, and windows counted, at once by a task; bounds its memory whatever the length of a line.
BLOCK = 1 << 20


def _spans(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every ``width`` neighbours, from spans of doubling length."""
    done, out, power, span = 0, None, values, 1
    while True:
        if width & span:
            out = power if out is None else combine(out[:len(power) - done], power[done:], span)
            done += span
        if done == width:
            return out
        power = combine(power[:-span], power[span:], span)
        span *= 2


def _minimisers(letters: np.ndarray, k: int) -> np.ndarray:
    """The minimiser of every window of ``letters`` (0 to 4, where 3 - x complements x and 4 is N)."""
    words = _spans(letters, WORD, lambda left, right, span: left * np.uint64(5 ** span) + right)
    back = np.where(letters == 4, letters, np.uint64(3) - letters)[::-1]
    strand = _spans(back, WORD, lambda left, right, span: left * np.uint64(5 ** span) + right)[::-1]
    hashed = np.minimum(words, strand) * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return _spans(hashed, k - WORD + 1, lambda left, right, span: np.minimum(left, right))


def _stretches(text: np.ndarray, line: np.ndarray, k: int):
    """Start, number of letters and minimiser of each stretch of windows that travels as one string."""
    codes = np.full(256, 4, dtype=np.uint64)
    codes[np.frombuffer(b"ACGT", dtype=np.uint8)] = np.arange(4)
    least = _minimisers(codes[text], k)
    whole = line[:len(least)] == line[k - 1:]
    joined = whole[1:] & whole[:-1] & (least[1:] == least[:-1])
    starts = np.flatnonzero(whole & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(whole & ~np.concatenate([joined, [False]]))
    return starts, ends - starts + k, least[starts]


def _strings(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    letters = text[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])


def window_strings(lines: DataFrame, k: int, seq: str = "line", by: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """The windows of every line as strings: ``by``..., ``bucket``, ``seq`` (binary) and ``n``.

    Each window of each line lies in exactly one string. ``n`` counts the equal lines that a task
    met together; they are sent once. Lines are ASCII without nulls, as accepted lines are.
    """
    if k <= WORD:
        raise ValueError(f"k must be greater than {WORD}")
    keys = list(by)

    def cut(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch]).group_by([*keys, "seq"], use_threads=False).aggregate([([], "count_all")])
            if not len(rows):
                continue
            column, rows = rows["seq"].cast(pa.large_binary()).combine_chunks(), rows.drop_columns(["seq"])
            bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
            text = np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
            line = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(bounds))
            for at in range(0, len(text) - k + 1, block):
                part = slice(at, at + block + k - 1)
                starts, sizes, least = _stretches(text[part], line[part], k)
                if len(starts):
                    source = rows.take(pa.array(line[part][starts]))
                    yield pa.RecordBatch.from_arrays(
                        [*(source[key].combine_chunks() for key in keys), pa.array((least % np.uint64(BUCKETS)).astype(np.int32)),
                         _strings(text[part], starts, sizes), source["count_all"].combine_chunks()],
                        names=[*keys, "bucket", "seq", "n"])

    out = T.StructType([*(lines.schema[key] for key in keys), T.StructField("bucket", T.IntegerType()),
                        T.StructField("seq", T.BinaryType()), T.StructField("n", T.LongType())])
    return lines.select(*keys, F.col(seq).alias("seq")).where(F.length("seq") >= k).mapInArrow(cut, out)


class _Numbers:
    """K-mers as whole numbers, in the same order; those too long for one 63-bit number take several."""

    def __init__(self, k: int, alphabet: str):
        self.letters = np.frombuffer("".join(sorted(set(alphabet))).encode(), dtype=np.uint8)
        base, size = len(self.letters), 1
        while base ** (size + 1) < 1 << 63:
            size += 1
        self.k, self.parts = k, [(at, min(size, k - at)) for at in range(0, k, size)]
        self.names = [f"part{i}" for i in range(len(self.parts))]
        self.code = np.zeros(256, dtype=np.int64)
        self.code[self.letters] = np.arange(base)
        # The code of each letter on the other strand.
        self.other = self.code[np.frombuffer(self.letters.tobytes().translate(bytes.maketrans(b"ACGT", b"TGCA")), dtype=np.uint8)]

    def _words(self, codes: np.ndarray, size: int) -> np.ndarray:
        return _spans(codes, size, lambda left, right, span: left * len(self.letters) ** span + right)

    def of(self, text: np.ndarray, both_strands: bool) -> list[np.ndarray]:
        """The numbers of the window that starts at each letter, or of its reverse complement if that is smaller."""
        codes, n = self.code[text], len(text) - self.k + 1
        found = [self._words(codes, size)[at:at + n] for at, size in self.parts]
        if both_strands:
            back = self.other[codes][::-1]
            turned = [self._words(back, size)[::-1][self.k - at - size:][:n] for at, size in self.parts]
            smaller, equal = np.zeros(n, dtype=bool), np.ones(n, dtype=bool)
            for here, there in zip(found, turned):
                smaller |= equal & (there < here)
                equal &= there == here
            found = [np.where(smaller, there, here) for here, there in zip(found, turned)]
        return found

    def text(self, counts: pa.Table) -> pa.Array:
        out = np.empty((len(counts), self.k), dtype=np.uint8)
        for name, (at, size) in zip(self.names, self.parts):
            rest = np.asarray(counts[name])
            for place in reversed(range(at, at + size)):
                left = rest // len(self.letters)
                out[:, place] = self.letters[rest - left * len(self.letters)]
                rest = left
        offsets = (np.arange(len(counts) + 1) * self.k).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _windows(strings: pa.RecordBatch, keys: list[str], numbers: _Numbers, both_strands: bool) -> pa.Table:
    """One row for each window of some strings."""
    column = strings["seq"].cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(bounds))
    whole = row[:1 - numbers.k] == row[numbers.k - 1:]
    source = pa.array(row[:1 - numbers.k][whole])
    parts = {name: values[whole] for name, values in zip(numbers.names, numbers.of(text, both_strands))}
    return pa.table({name: strings[name].take(source) for name in [*keys, "bucket"]} | parts | {"n": strings["n"].take(source)})


def _totals(windows: list[pa.Table], by: list[str]) -> pa.Table:
    found = pa.concat_tables(windows).group_by(by, use_threads=False).aggregate([("n", "sum")])
    return found.select([*by, "n_sum"]).rename_columns([*by, "n"])


def _bucket_counts(batches, by: list[str], make, block: int):
    """Counts by ``by``, with a bucket's rows all in one table, from strings that are sorted by bucket."""
    held, size, goal = [], 0, block
    for batch in batches:
        if not len(batch):
            continue
        held.append(make(batch))
        size += len(held[-1])
        if size >= goal:
            found, last = _totals(held, by), batch["bucket"][-1]
            # The next strings may belong to the last bucket too.
            ends = pc.equal(found["bucket"], last)
            yield found.filter(pc.invert(ends))
            held = [found.filter(ends)]
            size = len(held[0])
            goal = max(block, 2 * size)
    if held:
        yield _totals(held, by)


def long_kmer_counts(lines: DataFrame, k: int = 21, seq: str = "line", by: Sequence[str] = (),
                     both_strands: bool = False, alphabet: str = DNA_ALPHABET, private: bool = False,
                     block: int = BLOCK, task_letters: int = TASK_LETTERS) -> DataFrame:
    """Occurrences of each k-mer of the accepted lines: ``by``..., ``kmer``, ``n``.

    A first pass adds up the letters, and the number of tasks that sort and count follows from that.

    With ``both_strands``, a k-mer and its reverse complement are one, written as the smaller of
    the two. With ``private``, only k-mers found in a single group of ``by`` are returned. Lines
    shorter than k give nothing.
    """
    keys, numbers = list(by), _Numbers(k, alphabet)
    accepted = accepted_lines(lines, seq, alphabet)
    letters = accepted.agg(F.sum(F.length(seq))).first()[0] or 0
    partitions = max(target_parallelism(lines), -(-letters // task_letters))
    strings = window_strings(accepted, k, seq, keys)

    def count(batches):
        kmer = ["bucket", *numbers.names]
        for found in _bucket_counts(batches, [*keys, *kmer], lambda batch: _windows(batch, keys, numbers, both_strands), block):
            if private:
                groups = found.group_by(kmer, use_threads=False).aggregate([([], "count_all"), ("n", "sum"), *((key, "first") for key in keys)])
                groups = groups.filter(pc.equal(groups["count_all"], 1))
                found = pa.table({name: groups[name] for name in kmer} | {"n": groups["n_sum"]} | {key: groups[f"{key}_first"] for key in keys})
            yield from pa.table({key: found[key] for key in keys} | {"kmer": numbers.text(found), "n": found["n"]}).to_batches(max_chunksize=100_000)

    out = T.StructType([*(lines.schema[key] for key in keys), T.StructField("kmer", T.StringType()), T.StructField("n", T.LongType())])
    return strings.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(count, out)
