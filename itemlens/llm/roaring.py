"""A sorted set of offsets based on Roaring bitmaps (Lemire, Ssi-Yan-Kai and Kaser, 2016).

Offsets are grouped by all but their lowest 16 bits. Each group is stored in the most compact
container type: a sorted array, a bitmap or a list of runs. Selecting by rank uses the cumulative
cardinalities to find the container, then selects within it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_CONTAINER_CAPACITY = 1 << 16


class ArrayContainer(NamedTuple):
    """A sparse container that stores its members as a sorted array."""

    members: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


class BitmapContainer(NamedTuple):
    """A dense container that stores its members as a bitmap of 1,024 64-bit words."""

    words: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        low_bits_mask = (~(-1 << (offsets & 63))).view(np.uint64)
        return self._before()[offsets >> 6] + np.bitwise_count(
            self.words[offsets >> 6] & low_bits_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_idx + (
            bits.cumsum(axis=1) > (ranks - prefix_counts[word_idx])[:, None]
        ).argmax(axis=1)

    def _before(self) -> np.ndarray:
        return np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))


class RunContainer(NamedTuple):
    """A container that stores runs of consecutive members as inclusive first and last offsets."""

    firsts: np.ndarray
    lasts: np.ndarray

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self.lasts, offsets)
        return self._before()[run_idx] + np.maximum(
            offsets - np.append(self.firsts, _CONTAINER_CAPACITY)[run_idx], 0
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        run_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        return self.firsts[run_idx] + ranks - prefix_counts[run_idx]

    def _before(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.lasts.astype(np.int64) - self.firsts + 1))


Container = ArrayContainer | BitmapContainer | RunContainer


class OffsetSet:
    """A compressed set of the offsets at which ``is_member`` is true."""

    def __init__(self, is_member: np.ndarray):
        chunks = [
            is_member[start : start + _CONTAINER_CAPACITY]
            for start in range(0, len(is_member), _CONTAINER_CAPACITY)
        ]
        cardinalities = np.array(
            [np.count_nonzero(chunk) for chunk in chunks], np.int64
        )
        self.keys = np.flatnonzero(cardinalities)
        self.containers = [
            _build_smallest_container(chunks[key], cardinalities[key])
            for key in self.keys
        ]
        self.before = np.append(0, np.cumsum(cardinalities[self.keys]))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members below each offset."""
        keys, low_bits = np.divmod(offsets, _CONTAINER_CAPACITY)
        container_ids = np.searchsorted(self.keys, keys)
        has_container = np.isin(keys, self.keys)
        ranks = self.before[container_ids]
        ranks[has_container] += self._ask(
            container_ids[has_container],
            low_bits[has_container],
            lambda container, values: container.rank(values),
        )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the members at the given zero-based ranks."""
        container_ids = np.searchsorted(self.before, ranks, "right") - 1
        low_bits = self._ask(
            container_ids,
            ranks - self.before[container_ids],
            lambda container, values: container.select(values),
        )
        return self.keys[container_ids] * _CONTAINER_CAPACITY + low_bits

    def _ask(
        self, container_ids: np.ndarray, values: np.ndarray, operation: Callable
    ) -> np.ndarray:
        results = np.zeros(len(container_ids), np.int64)
        order = np.argsort(container_ids)
        unique_ids, group_starts = np.unique(container_ids[order], return_index=True)
        for container_id, indices in zip(unique_ids, np.split(order, group_starts[1:])):
            results[indices] = operation(self.containers[container_id], values[indices])
        return results


def _build_smallest_container(is_member: np.ndarray, cardinality: int) -> Container:
    transitions = np.diff(is_member, prepend=False, append=False)
    array_bytes = 2 * cardinality
    bitmap_bytes = _CONTAINER_CAPACITY // 8
    run_bytes = 2 * np.count_nonzero(transitions)
    if run_bytes < min(array_bytes, bitmap_bytes):
        boundaries = np.flatnonzero(transitions)
        return RunContainer(
            boundaries[::2].astype(np.uint16), (boundaries[1::2] - 1).astype(np.uint16)
        )
    if array_bytes <= bitmap_bytes:
        return ArrayContainer(np.flatnonzero(is_member).astype(np.uint16))
    return BitmapContainer(
        np.packbits(
            np.pad(is_member, (0, _CONTAINER_CAPACITY - len(is_member))),
            bitorder="little",
        ).view("<u8")
    )
