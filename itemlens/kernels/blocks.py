"""Exact top-k search between two blocks of vectors, updating both from a single matrix product."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa

from itemlens.functions.vectors import SCORE_SCALE
from itemlens.kernels.groups import VectorGroups, split_into_chunks
from itemlens.kernels.rows import DenseRows, SparseRows, runs, normalize_rows
from itemlens.kernels.scoring import (
    EXCLUDED_SCORE,
    ExclusionMask,
    Scorer,
    SparseProducts,
    estimate_top_k_cutoffs,
    screening_error_bound,
)

# Blocks are multiplied in chunks of this many rows. Each pair of chunks forms a tile.
_ROWS_AT_ONCE = 1024

# Maximum scores per batch of queries against a group, sized to fit in a CPU core's cache.
_SCORES_IN_CACHE = 1 << 17

# Up to this fraction of a chunk's rows, selecting the candidate rows first is cheaper than testing every pair.
_ROW_SUBSET_FRACTION = 1 / 4

# For terms shared by more than this fraction of row pairs, a dense product is cheaper than posting list lookups.
_COMMON_TERM_FRACTION = 1 / 500
_MAX_COMMON_TERMS = 1024

# Returns the float32 cosines of two chunks, given their start rows. The next call may overwrite the result.
ScreeningFn = Callable[[int, int], np.ndarray]


def build_block(rows: pa.Table, scorer: Scorer) -> Block:
    """Build a sparse block if ``rows`` has a ``terms`` column, otherwise a dense block."""
    return (SparseBlock if "terms" in rows.column_names else Block)(rows, scorer)


class Block:
    """A block of dense vectors. Query blocks (with ``k`` and ``floor``) also track each row's running top-k hits."""

    def __init__(self, rows: pa.Table, scorer: Scorer):
        self.rows = rows.drop_columns("vector")
        self.scoring = scorer
        self.ids = rows["id"].to_numpy()
        self._load(rows)
        self.is_asking = "k" in rows.column_names
        if self.is_asking:
            self.k = rows["k"].to_numpy().astype(np.int64)
            self.floor = rows["floor"].to_numpy().copy()
            self._own_ids = (
                rows["own_id"].to_numpy() if "own_id" in rows.column_names else self.ids
            )
            self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            self._unsettled = 0

    def meet(self, other: Block) -> None:
        """Update the top-k hits with all pairs across the two blocks, or within this one if ``other`` is ``self``."""
        if searches := self._searches_by_group(other):
            for query_block, target_block, candidate_mask in searches:
                query_block._search_groups(target_block, candidate_mask)
            return
        build_exclusions = self.scoring.barring
        forward_exclusions = build_exclusions and build_exclusions(
            self.rows, other.rows
        )
        reverse_exclusions = (
            build_exclusions
            and other.is_asking
            and build_exclusions(other.rows, self.rows)
        )
        screen_tile = self._screens(other)
        chunk_starts = [
            range(0, len(block.ids), _ROWS_AT_ONCE) for block in (self, other)
        ]
        # Visit tiles by diagonal so that all chunks progress evenly and their score thresholds rise early.
        for left_start, right_start in sorted(
            product(*chunk_starts),
            key=lambda tile: (tile[1] - tile[0])
            % (len(chunk_starts[1]) * _ROWS_AT_ONCE),
        ):
            if other is self and right_start < left_start:
                continue
            is_bidirectional = other.is_asking and (
                other is not self or right_start != left_start
            )
            search_forward, forward_mask = _get_tile_exclusions(
                forward_exclusions, left_start, right_start
            )
            search_reverse, reverse_mask = (
                _get_tile_exclusions(reverse_exclusions, right_start, left_start)
                if is_bidirectional
                else (False, None)
            )
            if not search_forward and not search_reverse:
                continue
            screen = screen_tile(left_start, right_start)
            if search_forward:
                self._consider(
                    screen,
                    left_start + np.arange(len(screen)),
                    other,
                    right_start,
                    forward_mask,
                )
            if search_reverse:
                other._consider(
                    screen.T,
                    right_start + np.arange(len(screen.T)),
                    self,
                    left_start,
                    reverse_mask,
                )

    def hits(self) -> pa.RecordBatch:
        """Return the current top-k hits for every query."""
        rows, other_ids, cosines, ranks = self._settle()
        columns = [
            self.ids[rows],
            ranks.astype(np.int32),
            other_ids,
            cosines,
            self.k[rows],
        ]
        return pa.record_batch(columns, ["id", "rank", "other_id", "similarity", "k"])

    def cone(self) -> tuple[np.ndarray, float]:
        """Return the axis and half-angle of a bounding cone that contains all vectors."""
        centre = normalize_rows(self.exact.sum(axis=0, keepdims=True))[0]
        return centre, np.arccos((self.exact @ centre).min().clip(-1, 1))

    def _load(self, rows: pa.Table) -> None:
        self.exact = normalize_rows(DenseRows.of(rows).values)
        self.rough, self.error = self.exact.astype(np.float32), screening_error_bound(
            self.exact.shape[1]
        )

    @cached_property
    def _groups(self) -> VectorGroups:
        return VectorGroups(self.rows, self.exact, self.rough)

    def _searches_by_group(self, other: Block) -> list[tuple[Block, Block, np.ndarray]]:
        """Plan (query block, target block, candidate mask) searches; empty if a full matrix product is cheaper."""
        if other is self or any(
            "group" not in block.rows.column_names for block in (self, other)
        ):
            return []
        block_pairs = (
            [(self, other), (other, self)] if other.is_asking else [(self, other)]
        )
        searches, num_pairs = [], 0
        for query_block, target_block in block_pairs:
            candidate_mask = query_block._groups.within_reach(
                target_block._groups, query_block.floor
            )
            searches.append((query_block, target_block, candidate_mask))
            for group, query_mask in zip(target_block._groups.members, candidate_mask):
                num_pairs += np.count_nonzero(query_mask) * (group.stop - group.start)
        return searches if num_pairs < len(self.ids) * len(other.ids) else []

    def _search_groups(self, other: Block, candidate_mask: np.ndarray) -> None:
        """Score each group of ``other`` against the queries whose score threshold it may meet."""
        buffer = np.empty(_SCORES_IN_CACHE, np.float32)
        for group, query_mask in zip(other._groups.members, candidate_mask):
            targets = other.rough[group]
            active_rows = np.flatnonzero(query_mask)
            max_scores = [np.empty(0, np.float32)]
            for rows in split_into_chunks(active_rows, len(buffer) // len(targets)):
                scores = buffer[: len(targets) * len(rows)].reshape(
                    len(targets), len(rows)
                )
                max_scores.append(
                    np.matmul(targets, self.rough.take(rows, axis=0).T, out=scores).max(
                        axis=0
                    )
                )
            for rows in split_into_chunks(
                active_rows[
                    ~(np.concatenate(max_scores) < self.floor[active_rows] - self.error)
                ],
                _ROWS_AT_ONCE,
            ):
                self._consider(
                    self.rough[rows] @ targets.T, rows, other, group.start, None
                )

    def _screens(self, other: Block) -> ScreeningFn:
        buffer = np.empty(_ROWS_AT_ONCE**2, np.float32)

        def screen_tile(left_start: int, right_start: int) -> np.ndarray:
            left = self.rough[_row_slice(left_start)]
            right = other.rough[_row_slice(right_start)]
            return np.matmul(
                left,
                right.T,
                out=buffer[: len(left) * len(right)].reshape(len(left), len(right)),
            )

        return screen_tile

    def _passing(
        self, screen: np.ndarray, rows: np.ndarray, other: Block, start: int
    ) -> np.ndarray:
        return screen >= (self.floor[rows] - self.error).astype(np.float32)[:, None]

    def _cosines(
        self,
        rows: np.ndarray,
        active_rows: np.ndarray,
        other: Block,
        columns: np.ndarray,
        start: int,
    ) -> np.ndarray:
        """Compute exact cosines for pairs drawn from ``active_rows`` (ascending) and the chunk or group at ``start``."""
        if len(rows) * 64 > _ROWS_AT_ONCE**2:
            scores = self.exact[active_rows] @ other.exact[start : columns.max() + 1].T
            return scores[np.searchsorted(active_rows, rows), columns - start]
        return np.einsum("ij,ij->i", self.exact[rows], other.exact[columns])

    def _consider(
        self,
        screen: np.ndarray,
        active_rows: np.ndarray,
        other: Block,
        start: int,
        exclusions: ExclusionMask | None,
    ) -> None:
        """Prune pairs using the float32 ``screen`` scores of ``active_rows``, then rescore the rest in float64."""
        has_candidates = ~(
            screen.max(axis=1)
            < (self.floor[active_rows] - self.error).astype(np.float32)
        )
        if not has_candidates.any():
            return
        if exclusions or has_candidates.mean() <= _ROW_SUBSET_FRACTION:
            active_rows = active_rows[has_candidates]
            screen = screen[has_candidates]
        if exclusions:
            screen += EXCLUDED_SCORE * exclusions(active_rows, _row_slice(start))
        candidate_mask = self._passing(screen, active_rows, other, start)
        if np.count_nonzero(candidate_mask) > 2 * self.k[active_rows].sum():
            self.floor[active_rows] = (
                estimate_top_k_cutoffs(
                    screen,
                    self.k[active_rows] + 1,
                    self.floor[active_rows] + self.error,
                )
                - self.error
            )
            candidate_mask = self._passing(screen, active_rows, other, start)
        rows, columns = _sparse_nonzero(candidate_mask)
        if not len(rows):
            return
        rows, columns = active_rows[rows], start + columns
        self._found.append(
            (
                rows,
                other.ids[columns],
                self._cosines(rows, active_rows, other, columns, start),
            )
        )
        self._unsettled += len(rows)
        if self._unsettled > 2 * self.k.sum():
            self._settle()

    def _settle(self) -> tuple[np.ndarray, ...]:
        """Truncate each query's candidates to the top ``k`` and raise the thresholds of queries with ``k`` hits."""
        rows, other_ids, cosines = map(np.concatenate, zip(*self._found))
        score_keys = np.rint(cosines * SCORE_SCALE).astype(np.int64)
        meets_threshold = score_keys >= self.floor[rows] * SCORE_SCALE - 2
        selected = np.flatnonzero(
            meets_threshold & (self._own_ids[rows] != other_ids)
            if self.scoring.skip_self
            else meets_threshold
        )
        tie_breakers = (
            ~other_ids[selected] if self.scoring.high_ids_first else other_ids[selected]
        )
        selected = selected[
            np.lexsort((tie_breakers, (rows[selected] << 32) - score_keys[selected]))
        ]
        ranks = np.arange(1, len(selected) + 1) - np.searchsorted(
            rows[selected], rows[selected]
        )
        is_top_k = ranks <= self.k[rows[selected]]
        selected = selected[is_top_k]
        ranks = ranks[is_top_k]
        kth_hits = selected[ranks == self.k[rows[selected]]]
        self.floor[rows[kth_hits]] = cosines[kth_hits]
        self._found, self._unsettled = [
            (rows[selected], other_ids[selected], cosines[selected])
        ], 0
        return *self._found[0], ranks


class SparseBlock(Block):
    """A block of non-negative sparse vectors. Common terms use a dense product; rare terms use posting lists."""

    def cone(self) -> tuple[np.ndarray, float]:
        return np.ones(1), np.pi

    def _load(self, rows: pa.Table) -> None:
        self.exact = SparseRows.of(rows).unit()
        self.terms, self.slots, self.holders = np.unique(
            self.exact.columns, return_inverse=True, return_counts=True
        )
        self.starts = np.searchsorted(self.exact.rows, np.arange(len(rows) + 1))
        self.error = screening_error_bound(np.diff(self.starts).max())
        self.tie_ranks = np.argsort(
            np.argsort(~self.ids if self.scoring.high_ids_first else self.ids)
        )

    @cached_property
    def _by_term(self) -> np.ndarray:
        """Indices that sort the entries by chunk and then term, forming posting lists for each chunk."""
        return np.argsort(
            self.exact.rows // _ROWS_AT_ONCE * len(self.terms) + self.slots
        )

    @cached_property
    def _by_row(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The stride (with a slot for unknown terms), the sorted keys ``row * stride + term``, and their weights."""
        stride = self.terms.max(initial=0) + 2
        keys = np.append(
            self.exact.rows * stride + self.exact.columns, len(self.ids) * stride
        )
        order = np.argsort(keys, kind="stable")
        return stride, keys[order], np.append(self.exact.values, 0)[order]

    def _screens(self, other: SparseBlock) -> ScreeningFn:
        _, left_slots, right_slots = np.intersect1d(
            self.terms, other.terms, assume_unique=True, return_indices=True
        )
        pair_fractions = (
            self.holders[left_slots]
            * other.holders[right_slots]
            / (len(self.ids) * len(other.ids))
        )
        is_common = pair_fractions > np.sort(pair_fractions)[:-_MAX_COMMON_TERMS].max(
            initial=_COMMON_TERM_FRACTION
        )
        left_chunks = self._split(left_slots, is_common, np.arange(len(self.slots)))
        right_chunks = other._split(right_slots, is_common, other._by_term)
        posting_offsets = {
            start: np.append(
                0, np.cumsum(np.bincount(rare.columns, minlength=len(left_slots)))
            )
            for start, (_, rare) in right_chunks.items()
        }

        def screen_tile(left_start: int, right_start: int) -> np.ndarray:
            (common, rare), (other_common, postings) = (
                left_chunks[left_start],
                right_chunks[right_start],
            )
            scores = common @ other_common.T
            list_starts = posting_offsets[right_start][rare.columns]
            sizes = posting_offsets[right_start][rare.columns + 1] - list_starts
            left_entries = np.repeat(np.arange(len(sizes)), sizes)
            right_entries = (list_starts + sizes - np.cumsum(sizes)).take(
                left_entries
            ) + np.arange(len(left_entries))
            pair_indices = (rare.rows * len(postings)).take(
                left_entries
            ) + postings.rows.take(right_entries)
            np.add.at(
                scores.ravel(),
                pair_indices,
                rare.values.take(left_entries) * postings.values.take(right_entries),
            )
            return scores

        return screen_tile

    def _split(
        self, shared_slots: np.ndarray, is_common: np.ndarray, order: np.ndarray
    ) -> dict[int, tuple[np.ndarray, SparseRows]]:
        """Split each chunk's shared terms into a dense common-term matrix and sparse rare-term entries in ``order``."""
        common_lookup = np.full(len(self.terms), -1)
        rare_lookup = np.full(len(self.terms), -1)
        chunks = {}
        (
            common_lookup[shared_slots[is_common]],
            rare_lookup[shared_slots[~is_common]],
        ) = np.arange(is_common.sum()), np.flatnonzero(~is_common)
        for start in range(0, len(self.ids), _ROWS_AT_ONCE):
            num_rows = len(self.ids[_row_slice(start)])
            entries = order[self.starts[start] : self.starts[start + num_rows]]
            rows = self.exact.rows[entries] - start
            weights = self.exact.values[entries].astype(np.float32)
            common_columns = common_lookup[self.slots[entries]]
            rare_columns = rare_lookup[self.slots[entries]]
            common = np.flatnonzero(common_columns >= 0)
            rare = np.flatnonzero(rare_columns >= 0)
            matrix = np.zeros((num_rows, is_common.sum()), np.float32)
            matrix[rows[common], common_columns[common]] = weights[common]
            chunks[start] = matrix, SparseRows(
                rows[rare],
                rare_columns[rare],
                weights[rare],
                num_rows,
                len(shared_slots),
            )
        return chunks

    def _passing(
        self, screen: np.ndarray, rows: np.ndarray, other: SparseBlock, start: int
    ) -> np.ndarray:
        thresholds = (self.floor[rows] - self.error).astype(np.float32)
        candidate_mask = (
            screen >= np.maximum(thresholds, np.finfo(np.float32).tiny)[:, None]
        )
        # Targets with no shared terms all score zero, so only the first few in tie-break order can pad the top k.
        candidate_mask[
            np.ix_(
                thresholds <= 0,
                other.tie_ranks[_row_slice(start)] <= self.k[rows].max(),
            )
        ] = True
        return candidate_mask

    def _cosines(
        self,
        rows: np.ndarray,
        active_rows: np.ndarray,
        other: SparseBlock,
        columns: np.ndarray,
        start: int,
    ) -> np.ndarray:
        sizes = other.starts[columns + 1] - other.starts[columns]
        if sizes.sum() > _ROWS_AT_ONCE**2:
            left_start = active_rows[0] - active_rows[0] % _ROWS_AT_ONCE
            left = self._exact_strip(left_start)
            right = other._exact_strip(start)
            products, offsets = SparseProducts(left, right), range(0, len(left), 128)
            scores = np.vstack(
                [
                    products.block(slice(offset, offset + 128), len(right))
                    for offset in offsets
                ]
            )
            return scores[rows - left_start, columns - start]
        (stride, keys, weights), entries = self._by_row, runs(
            other.starts[columns], sizes
        )
        lookup_keys = np.repeat(rows * stride, sizes) + np.minimum(
            other.exact.columns[entries], stride - 1
        )
        positions = np.searchsorted(keys, lookup_keys)
        products = (
            (keys[positions] == lookup_keys)
            * weights[positions]
            * other.exact.values[entries]
        )
        return np.bincount(
            np.repeat(np.arange(len(rows)), sizes), products, len(rows)
        ).astype(float, copy=False)

    def _exact_strip(self, first: int) -> SparseRows:
        num_rows = len(self.ids[_row_slice(first)])
        matrix = self.exact
        entries = slice(self.starts[first], self.starts[first + num_rows])
        return SparseRows(
            matrix.rows[entries] - first,
            matrix.columns[entries],
            matrix.values[entries],
            num_rows,
            -1,
        )


def _row_slice(first: int) -> slice:
    return slice(first, first + _ROWS_AT_ONCE)


def _get_tile_exclusions(
    exclusions: ExclusionMask | None, first: int, start: int
) -> tuple[bool, ExclusionMask | None]:
    """Return whether a tile may contain hits, and the exclusion mask to apply per pair, if one is still needed."""
    tile_excluded = (
        exclusions.throughout(_row_slice(first), _row_slice(start))
        if exclusions
        else False
    )
    return not tile_excluded, exclusions if tile_excluded is None else None


def _sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero indices of a mostly false mask, scanning eight values at a time in memory order."""
    row_major = mask if mask.flags.c_contiguous else mask.T
    packed = np.packbits(row_major)
    nonzero_bytes = np.flatnonzero(packed != 0)
    byte_indices, bit_offsets = np.divmod(
        np.flatnonzero(np.unpackbits(packed[nonzero_bytes])), 8
    )
    indices = np.divmod(
        8 * nonzero_bytes[byte_indices] + bit_offsets, row_major.shape[1]
    )
    return indices if row_major is mask else indices[::-1]
