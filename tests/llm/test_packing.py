"""Pieces fill sequences of any capacity without overlap."""

from __future__ import annotations

import random

import pytest

from seqtab.llm.packing import pack


def _first_fit(lengths, capacity):
    """Sequences that first-fit decreasing needs, which is near the fewest possible."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(room) if left >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else capacity) - length]
    return len(room)


@pytest.mark.parametrize("capacity", [1, 7, 128, 513, 2050])
def test_every_piece_has_its_own_place(spark, capacity):
    rng = random.Random(capacity)
    lengths = [capacity] * 5 + [rng.randint(1, capacity) for _ in range(300)] + [max(1, capacity // 2)] * 40
    placed = pack(spark.createDataFrame(list(enumerate(lengths)), "id long, length long"), capacity, "id").collect()
    assert sorted((r.id, r.length) for r in placed) == list(enumerate(lengths))
    end: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= capacity
    assert len(end) <= 1.05 * _first_fit(lengths, capacity)
