"""A cuckoo filter over 64-bit hashes: set membership with deletions and no false negatives.

A hash leaves a 16-bit mark in one of two buckets of four; either bucket can be
found from the other and the mark, so marks can move when a bucket is full.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
# Rounds of moving marks before a table counts as full.
MAX_ROUNDS = 500


def empty(expected: int) -> np.ndarray:
    """A table with room for ``expected`` hashes, about half of it free for later ones."""
    buckets = 1 << max(6, int(np.ceil(np.log2(max(1, expected) / (0.5 * SLOTS)))))
    return np.zeros((buckets, SLOTS), np.uint16)


def _marks(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    marks = (hashes >> np.uint64(48)).astype(np.uint16)
    marks[marks == 0] = 1
    return marks, (hashes & np.uint64(len(table) - 1)).astype(np.int64)


def _other(table: np.ndarray, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    return at ^ ((marks.astype(np.int64) * 0x5BD1E995 >> 7) & (len(table) - 1))


def insert(table: np.ndarray, hashes: np.ndarray) -> bool:
    """Add distinct hashes in place; False if the table is too full, which leaves it unusable."""
    marks, at = _marks(table, hashes)
    second = _other(table, marks, at)
    at = np.where((table[at] == 0).any(1), at, second)
    for turn in range(MAX_ROUNDS):
        if not marks.size:
            return True
        bucket, first = np.unique(at, return_index=True)  # one mark a bucket and round
        free = table[bucket] == 0
        has_room = free.any(1)
        slot = np.where(has_room, free.argmax(1), (turn + first) % SLOTS)
        evicted = table[bucket, slot]
        table[bucket, slot] = marks[first]
        waiting = np.ones(marks.size, bool)
        waiting[first] = False
        moved = evicted[~has_room]
        marks, at = (np.concatenate((marks[waiting], moved)),
                     np.concatenate((at[waiting], _other(table, moved, bucket[~has_room]))))
    return False


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash in the table, and for a few in ten thousand others."""
    marks, at = _marks(table, hashes)
    return (table[at] == marks[:, None]).any(1) | (table[_other(table, marks, at)] == marks[:, None]).any(1)


def delete(table: np.ndarray, hashes: np.ndarray) -> None:
    """Remove hashes that were inserted, one mark each."""
    marks, at = _marks(table, hashes)
    for mark, here, there in zip(marks, at, _other(table, marks, at)):
        bucket = here if (table[here] == mark).any() else there
        slot = np.flatnonzero(table[bucket] == mark)
        if slot.size:
            table[bucket, slot[0]] = 0
