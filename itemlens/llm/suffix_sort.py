"""Per-task NumPy kernels for a depth-limited radix sort of suffixes.

A *window* is a suffix truncated to the depth limit. Its *signature* is the minimum hash over its byte
n-grams of a given size (a minimizer; Roberts et al., 2004). Equal windows have equal signatures, so
signatures can serve as leading radix digits. Adjacent windows usually share a signature, and such a *run*
is shuffled as a single substring instead of one record per byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from itemlens.llm.buffers import expand_group_indices

_DIGIT_BYTES = 8
_WINDOWS_PER_BLOCK = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Each run's text index, buffer position, window count, signature, and whether it may contain duplicate windows."""

    owner: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    signature: np.ndarray
    is_periodic: np.ndarray


def split_into_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, ngram_size: int
) -> Iterator[Runs]:
    """Split the texts delimited by ``offsets`` into runs of at most ``depth`` windows, one buffer block at a time."""
    for block_start in range(0, len(data) - depth + 1, _WINDOWS_PER_BLOCK):
        hashes = _stretch_hashes(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + depth - 1], ngram_size
        )
        signatures = _sliding_minimum(hashes, depth - ngram_size + 1)
        same_signature = signatures[1:] == signatures[:-1]
        block_end = block_start + len(signatures)

        text_starts = offsets[
            np.searchsorted(offsets, block_start) : np.searchsorted(offsets, block_end)
        ]
        starts = np.sort(
            np.concatenate(
                [
                    [block_start],
                    block_start + 1 + np.flatnonzero(~same_signature),
                    text_starts,
                ]
            )
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        counts = np.maximum(
            np.minimum(
                np.append(starts[1:], block_end), offsets[text_indices + 1] - depth + 1
            )
            - starts,
            0,
        )

        # A run can contain equal windows only if the minimizer slides out of the window without changing the signature.
        minimizer_repeats = block_start + np.flatnonzero(
            same_signature & (hashes[: len(same_signature)] == signatures[:-1])
        )
        is_periodic = np.searchsorted(minimizer_repeats, starts) < np.searchsorted(
            minimizer_repeats, starts + counts - 1
        )

        run_idx, chunk_idx = expand_group_indices(-(-counts // depth))
        positions = starts[run_idx] + chunk_idx * depth
        windows = np.minimum(counts[run_idx] - chunk_idx * depth, depth)
        yield Runs(
            text_indices[run_idx],
            positions,
            windows,
            signatures[positions - block_start].view(np.int64),
            is_periodic[run_idx],
        )


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes at ``starts`` whose first ``depth`` bytes match another suffix in the same bucket.

    Suffixes in the same bucket must be contiguous. Each pass sorts the groups by their next digit, most
    significant first, and drops singleton groups. The groups remaining after the last pass are
    exactly the groups of equal windows.
    """
    width = min(_DIGIT_BYTES, depth)
    packed_digits = _pack_radix_digits(data, width)
    active_indices = np.arange(len(starts))
    is_group_start = np.append(True, buckets[1:] != buckets[:-1])[: len(starts)]
    for byte_offset in range(0, depth, width):
        digits = packed_digits[min(byte_offset, depth - width) :][starts]
        splits = (digits[1:] != digits[:-1]) & ~is_group_start[1:]
        if byte_offset and not splits.any():
            continue
        group_ids = np.cumsum(is_group_start)
        unsorted_indices = np.flatnonzero(
            np.isin(group_ids, group_ids[1:][splits], kind="table")
        )
        sorted_indices = unsorted_indices[
            np.lexsort(
                (digits[unsorted_indices].byteswap(), group_ids[unsorted_indices])
            )
        ]
        order = np.arange(len(active_indices))
        order[unsorted_indices], digits[unsorted_indices] = (
            sorted_indices,
            digits[sorted_indices],
        )
        is_group_start[1:] |= digits[1:] != digits[:-1]
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[has_match]
        is_group_start = is_group_start[has_match]
        active_indices = active_indices[order]
        starts = starts[order]
    is_repeated = np.zeros(len(buckets), bool)
    is_repeated[active_indices] = True
    return is_repeated


def _pack_radix_digits(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes starting at each position into a little-endian integer."""
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    strided_view = np.ndarray(
        max(len(data) - width + 1, 0), "<u8", padded, strides=(1,)
    )
    return strided_view & np.uint64((1 << 8 * width) - 1)


def _stretch_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each position using prefix doubling."""
    prefix_length = min(_DIGIT_BYTES, ngram_size)
    hashes = _pack_radix_digits(data, prefix_length) * np.uint64(_HASH_MULTIPLIER)
    while prefix_length < ngram_size:
        step = min(prefix_length, ngram_size - prefix_length)
        left, right = hashes[:-step], hashes[step:]
        hashes = left >> np.uint64(29)
        hashes ^= left
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes += right
        prefix_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
