"""Helpers that run Arrow-batched functions over a table's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows turned into Python objects at once.
SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``SLICE_ROWS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def map_slices(rows: DataFrame, schema: str,
               make: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Apply a function to small slices of rows; it returns one value list per column.

    ``make`` runs once per task and returns the function, so that models and caches are
    built where they are used.
    """
    fields = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for piece in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x)
                 for x in apply(piece)], names=fields)

    return rows.mapInArrow(run, schema)


def runs(batches: Iterator[pa.RecordBatch], keys: int, least: int = 2) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first ``keys`` columns, which hold integers, as one batch per
    key of at least ``least`` rows. Only one Arrow batch and one key's rows are in memory."""
    rest: pa.RecordBatch | None = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        if not rows.num_rows:
            continue
        changes = np.zeros(rows.num_rows - 1, bool)
        for k in range(keys):
            column = rows.column(k).to_numpy(zero_copy_only=False)
            changes |= column[1:] != column[:-1]
        starts = np.concatenate(([0], np.flatnonzero(changes) + 1))
        for start, length in zip(starts[:-1], np.diff(starts)):
            if length >= least:
                yield rows.slice(start, length)
        rest = rows.slice(starts[-1])
    if rest is not None and rest.num_rows >= least:
        yield rest


def linked_labels(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """For 0 to n - 1 the smallest number each is connected with by the given links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[first], label[second])
        new = label.copy()
        np.minimum.at(new, first, low)
        np.minimum.at(new, second, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
