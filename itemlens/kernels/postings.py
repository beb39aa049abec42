"""Exact cosine search over one shard of long sparse vectors, using a block-max inverted index.

Most of a shard's postings belong to a few common terms, whose posting lists are never scanned. They are
split into blocks of similar targets, each storing its maximum weight per term (Ding and Suel, 2011). A query
scans the short posting lists of its rare terms and combines them with those maxima to bound its score in every
block. It then visits blocks in descending order of upper bound and stops at the first that cannot match its k-th
score. Weights must be non-negative.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from itemlens.functions.vectors import SCORE_SCALE
from itemlens.kernels.rows import SparseRows

_TARGETS_PER_BLOCK = 32
_MAX_COMMON_TERMS = 256
_COMMON_TERM_FRACTION = 1 / 16
# Band offsets into the common terms, most frequent first. A vector's per-band norms bound its dot products.
_BAND_STARTS = np.array([0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128])
_VALUES_PER_BATCH = 1 << 20
_TIE_TOLERANCE = 2 / SCORE_SCALE

CandidateBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An index over unit-norm targets. ``pairs_scored`` counts the cosines computed across all searches."""

    def __init__(self, targets: SparseRows):
        term_order = np.argsort(targets.columns)
        term_starts = np.flatnonzero(np.diff(targets.columns[term_order], prepend=-1))
        self.terms = targets.columns[term_order[term_starts]]
        sizes = np.diff(term_starts, append=len(term_order))
        common = np.argsort(-sizes, kind="stable")[:_MAX_COMMON_TERMS]
        common = common[sizes[common] > _COMMON_TERM_FRACTION * len(targets)]

        # A sentinel slot, with no column and an empty posting list, represents terms missing from the shard.
        self.list_starts = np.append(term_starts, 0)
        self.list_sizes = np.append(sizes, 0)
        self.columns = np.full(len(sizes) + 1, -1)
        self.columns[common], self.list_sizes[common] = np.arange(len(common)), 0
        self.width = max(len(common), 1)

        posting_rows = targets.rows[term_order]
        self.weights = targets.values[term_order]
        padded_size = -(-len(targets) // _TARGETS_PER_BLOCK) * _TARGETS_PER_BLOCK
        values, band_norms = self._common_part(
            posting_rows, np.repeat(self.columns[:-1], sizes), self.weights, padded_size
        )
        self.order = np.lexsort(
            (np.square(band_norms).sum(axis=1), values.argmax(axis=1))
        )
        self.places = np.argsort(self.order)[: len(targets)]
        self.postings, self.values, self.bands = (
            self.places[posting_rows],
            values[self.order],
            band_norms[self.order],
        )
        self.peaks, self.band_peaks = (
            _reshape_to_blocks(matrix.T).max(axis=2)
            for matrix in (self.values, self.bands)
        )
        self.pairs_scored = 0

    def search(
        self, queries: SparseRows, k: np.ndarray | None, floor: np.ndarray
    ) -> Iterator[CandidateBatch]:
        """Yield (query, target, cosine) for at least the top ``k`` hits at or above ``floor``; all if ``k`` is None."""
        slots = np.searchsorted(self.terms, queries.columns)
        slots[np.append(self.terms, -1)[slots] != queries.columns] = len(self.terms)
        costs = np.bincount(queries.rows, self.list_sizes[slots], len(queries)) + len(
            self.order
        )
        batch_starts = np.flatnonzero(
            np.diff((np.cumsum(costs) - costs) // _VALUES_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(queries)]):
            entries = slice(*np.searchsorted(queries.rows, [start, end]))
            batch = SparseRows(
                queries.rows[entries] - start,
                slots[entries],
                queries.values[entries],
                end - start,
                -1,
            )
            rows, positions, cosines = self._visit_blocks(
                batch, None if k is None else k[start:end], floor[start:end]
            )
            yield rows + start, self.order[positions], cosines

    def _visit_blocks(
        self, queries: SparseRows, k: np.ndarray | None, floor: np.ndarray
    ) -> CandidateBatch:
        values, band_norms = self._common_part(
            queries.rows, self.columns[queries.columns], queries.values, len(queries)
        )
        rare_scores = self._walk_rare_lists(queries)

        # Targets with no shared terms all score zero, so only the first few can pad the top k.
        padding = self.places[: 0 if k is None else k.max()]
        rows = np.repeat(np.arange(len(queries)), len(padding))
        positions = np.tile(padding, len(queries))
        candidates = (
            rows,
            positions,
            rare_scores[rows, positions] + self._products(values, rows, positions),
        )
        rare_scores[:, padding] = -np.inf

        common_bounds = np.minimum(values @ self.peaks, band_norms @ self.band_peaks)
        bounds = _reshape_to_blocks(rare_scores).max(axis=2) + common_bounds
        block_order = np.argsort(-bounds, axis=1)
        offset = 0
        step = 1
        thresholds = np.maximum(floor - _TIE_TOLERANCE, np.finfo(float).tiny)
        while True:
            rows, ranks = np.nonzero(
                np.take_along_axis(bounds, block_order[:, offset : offset + step], 1)
                >= thresholds[:, None]
            )
            if not len(rows):
                return candidates
            blocks = block_order[rows, offset + ranks]
            offset = offset + step
            step = 4 * step
            target_band_norms = self.bands.reshape(
                len(bounds.T), _TARGETS_PER_BLOCK, -1
            )[blocks]
            target_bounds = np.minimum(
                np.einsum("vmb,vb->vm", target_band_norms, band_norms[rows]),
                common_bounds[rows, blocks, None],
            )
            pair_indices, target_offsets = np.nonzero(
                _reshape_to_blocks(rare_scores)[rows, blocks] + target_bounds
                >= thresholds[rows, None]
            )
            rows = rows[pair_indices]
            positions = blocks[pair_indices] * _TARGETS_PER_BLOCK + target_offsets
            scored = (
                rows,
                positions,
                rare_scores[rows, positions] + self._products(values, rows, positions),
            )
            candidates = _raise_thresholds(
                tuple(map(np.concatenate, zip(candidates, scored))), k, thresholds
            )

    def _common_part(
        self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense matrix of common-term weights and each row's per-band L2 norms."""
        values = np.zeros((num_rows, self.width))
        is_common = columns >= 0
        values[rows[is_common], columns[is_common]] = weights[is_common]
        return values, np.sqrt(
            np.add.reduceat(
                values * values, _BAND_STARTS[_BAND_STARTS < self.width], axis=1
            )
        )

    def _walk_rare_lists(self, queries: SparseRows) -> np.ndarray:
        """Compute the dot product of each query with each target over the rare terms."""
        sizes = self.list_sizes[queries.columns]
        num_targets = len(self.order)
        entries = np.repeat(
            self.list_starts[queries.columns] + sizes - np.cumsum(sizes), sizes
        )
        entries += np.arange(len(entries))
        pair_indices = np.repeat(
            queries.rows * num_targets, sizes
        ) + self.postings.take(entries)
        products = np.repeat(queries.values, sizes) * self.weights.take(entries)
        return (
            np.bincount(pair_indices, products, len(queries) * num_targets)
            .astype(float, copy=False)
            .reshape(-1, num_targets)
        )

    def _products(
        self, values: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the dot products of the given query-target pairs over the common terms."""
        self.pairs_scored += len(rows)
        batches = np.array_split(np.arange(len(rows)), len(rows) // 256 + 1)
        return np.concatenate(
            [
                np.vecdot(values[rows[batch]], self.values[positions[batch]])
                for batch in batches
            ]
        )


def _reshape_to_blocks(by_target: np.ndarray) -> np.ndarray:
    return by_target.reshape(len(by_target), -1, _TARGETS_PER_BLOCK)


def _raise_thresholds(
    candidates: CandidateBatch, k: np.ndarray | None, thresholds: np.ndarray
) -> CandidateBatch:
    """Raise ``thresholds`` in place to just below each query's current k-th score and prune candidates below that."""
    if k is None:
        return candidates
    order = np.lexsort((-candidates[2], candidates[0]))
    rows, positions, cosines = (column[order] for column in candidates)
    is_kth = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows) == k[rows]
    cutoffs = np.full(len(thresholds), -np.inf)
    cutoffs[rows[is_kth]] = cosines[is_kth] - _TIE_TOLERANCE
    np.maximum(thresholds, cutoffs, out=thresholds)
    keep = cosines >= cutoffs[rows]
    return rows[keep], positions[keep], cosines[keep]
