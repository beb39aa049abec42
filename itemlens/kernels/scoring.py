"""Cosine similarity kernels for one tile: a bounded set of queries against a bounded set of targets.

Queries have a ``floor`` column (the minimum similarity) and, for top-k searches, a ``k`` column. A kernel yields
candidate batches of (query row, target row, cosine). A query's candidates are never split across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itemlens.functions.vectors import SCORE_SCALE
from itemlens.kernels.postings import BlockMaxIndex
from itemlens.kernels.rows import DenseRows, SparseRows, normalize_rows

HIT_SCHEMA = "id bigint, rank int, other_id bigint, similarity double, k bigint"

CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
Kernel = Callable[[pa.Table, pa.Table, np.ndarray | None, np.ndarray], CandidateBatches]

# Added to an excluded pair's score to push it below any similarity threshold.
EXCLUDED_SCORE = np.float32(-8)

# Above this many class pairs, checking exclusions before the matrix product likely costs more than it saves.
_MAX_CLASS_PAIRS = 1 << 16

_SCORES_PER_BATCH = 1 << 19
_TIE_TOLERANCE = 2 / SCORE_SCALE

# For terms shared by more than this fraction of a tile's pairs, a dense product is cheaper than posting lookups.
_COMMON_TERM_FRACTION = 1 / 200
_MAX_COMMON_TERMS = 256

# Building an index pays off when full texts average more than this many terms.
AVG_LENGTH_THRESHOLD = 64


@dataclass(frozen=True)
class ExclusionMask:
    """Mask of excluded query-target pairs. Rows in a class are equivalent, so ``test`` needs only one of them."""

    test: Callable[[np.ndarray, np.ndarray | slice], np.ndarray]
    query_kinds: np.ndarray
    target_kinds: np.ndarray

    def __call__(self, rows: np.ndarray, columns: slice) -> np.ndarray:
        _, first_indices, inverse = np.unique(
            self.query_kinds[rows], return_index=True, return_inverse=True
        )
        return self.test(rows[first_indices], columns)[inverse]

    def throughout(self, rows: slice, columns: slice) -> bool | None:
        """Return True if all pairs are excluded, False if none are, and None if mixed or too costly to check."""
        query_rows = (
            rows.start + np.unique(self.query_kinds[rows], return_index=True)[1]
        )
        target_rows = (
            columns.start + np.unique(self.target_kinds[columns], return_index=True)[1]
        )
        if len(query_rows) * len(target_rows) > _MAX_CLASS_PAIRS:
            return None
        excluded = self.test(query_rows, target_rows)
        return bool(excluded.all()) if excluded.all() == excluded.any() else None


ExclusionRule = Callable[[pa.Table, pa.Table], ExclusionMask]


def _assign_class_ids(*keys: np.ndarray) -> np.ndarray:
    """Assign an ID to each run of consecutive rows with equal keys, treating NaNs as equal."""
    changes = [
        (key[1:] != key[:-1]) & ~(np.isnan(key[1:]) & np.isnan(key[:-1]))
        for key in keys
    ]
    return np.append(0, np.cumsum(np.any(changes, axis=0)))


def _steps(queries: int, targets: int) -> Iterator[slice]:
    batch_size = max(128, _SCORES_PER_BATCH // targets)
    return (
        slice(start, min(start + batch_size, queries))
        for start in range(0, queries, batch_size)
    )


def screening_error_bound(num_dims: int) -> float:
    """Return an upper bound on the rounding error of a float32 cosine similarity."""
    return 2 * (num_dims + 4) * float(np.finfo(np.float32).eps)


def estimate_top_k_cutoffs(
    scores: np.ndarray, k: np.ndarray | None, floor: np.ndarray
) -> np.ndarray:
    """Lower-bound each row's k-th best score using column group maxima, then clamp to at least ``floor``."""
    num_rows, num_columns = scores.shape
    if k is None:
        return floor
    num_groups = min(num_columns, max(4 * int(k.max()), num_columns // 64, 32))
    group_maxima = (
        scores[:, : num_columns // num_groups * num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    kth_best = np.sort(group_maxima, axis=1)[
        np.arange(num_rows), np.maximum(num_groups - k, 0)
    ]
    return np.where(k <= num_groups, np.maximum(kth_best, floor), floor)


def dense_kernel(
    queries: pa.Table,
    targets: pa.Table,
    k: np.ndarray | None,
    floor: np.ndarray,
    barred: ExclusionMask | None = None,
) -> CandidateBatches:
    """Prefilter pairs in float32, allowing for rounding error, then rescore the candidates in float64."""
    left = normalize_rows(DenseRows.of(queries).values)
    right = normalize_rows(DenseRows.of(targets).values)
    left_f32 = left.astype(np.float32)
    right_f32 = right.astype(np.float32).T
    error = screening_error_bound(left.shape[1])
    for batch in _steps(len(left), len(right)):
        approx_scores = left_f32[batch] @ right_f32
        has_hit = approx_scores.max(axis=1) >= floor[batch] - error
        active = np.arange(batch.start, batch.stop)[has_hit]
        if not len(active):
            continue
        approx_scores = approx_scores if has_hit.all() else approx_scores[has_hit]
        if barred:
            approx_scores += EXCLUDED_SCORE * barred(active, slice(None))
        cutoffs = (
            estimate_top_k_cutoffs(
                approx_scores, None if k is None else k[active], floor[active]
            )
            - error
        )
        rows, columns = np.divmod(
            np.flatnonzero(approx_scores >= cutoffs.astype(np.float32)[:, None]),
            len(right),
        )
        if len(rows) * 32 > approx_scores.size:
            cosines = (left[active] @ right.T)[rows, columns]
        else:
            cosines = np.einsum("ij,ij->i", left[active[rows]], right[columns])
        yield active[rows], columns, cosines


def unfit_substitutes(queries: pa.Table, targets: pa.Table) -> ExclusionMask:
    """Exclude targets with a different ``voc`` (unless the query's is blank) or a ``level`` outside its tolerance."""
    voc_values = pa.chunked_array(
        [[""], *queries["voc"].chunks, *targets["voc"].chunks], queries["voc"].type
    )
    codes = (
        voc_values.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    blank_code = codes[0]
    query_codes = codes[1 : len(queries) + 1, None]
    target_codes = codes[len(queries) + 1 :]
    query_levels, tolerances = (
        queries[name].to_numpy()[:, None] for name in ("level", "tolerance")
    )
    target_levels = targets["level"].to_numpy()

    def is_excluded(rows: np.ndarray, columns: np.ndarray | slice) -> np.ndarray:
        # Missing levels are NaN, so they never exceed the tolerance.
        exceeds_tolerance = (
            np.abs(query_levels[rows] - target_levels[columns]) > tolerances[rows]
        )
        return exceeds_tolerance | (query_codes[rows] != target_codes[columns]) & (
            query_codes[rows] != blank_code
        )

    return ExclusionMask(
        is_excluded,
        _assign_class_ids(query_codes, query_levels, tolerances),
        _assign_class_ids(target_codes, target_levels),
    )


def exclude_invalid_as_of(queries: pa.Table, targets: pa.Table) -> ExclusionMask:
    """Exclude targets whose validity interval ``[since, until)`` does not contain the query's ``moment``."""
    as_of = queries["moment"].to_numpy()[:, None]
    valid_from = targets["since"].to_numpy()
    valid_to = targets["until"].to_numpy()

    def is_excluded(rows: np.ndarray, columns: np.ndarray | slice) -> np.ndarray:
        return (as_of[rows] < valid_from[columns]) | (as_of[rows] >= valid_to[columns])

    return ExclusionMask(
        is_excluded, _assign_class_ids(as_of), _assign_class_ids(valid_from, valid_to)
    )


class SparseProducts:
    """Dot products of sparse rows, using a dense matrix product for common terms and posting lists for the rest."""

    def __init__(self, left: SparseRows, right: SparseRows):
        terms, term_ids = np.unique(
            np.concatenate([left.columns, right.columns]), return_inverse=True
        )
        left_terms, right_terms = np.split(term_ids, [len(left.columns)])
        pair_counts = np.bincount(left_terms, minlength=len(terms)) * np.bincount(
            right_terms, minlength=len(terms)
        )
        num_common = min(
            _MAX_COMMON_TERMS,
            np.count_nonzero(
                pair_counts > _COMMON_TERM_FRACTION * len(left) * len(right)
            ),
        )
        term_ranks = np.argsort(np.argsort(-pair_counts))
        left_terms = term_ranks[left_terms]
        right_terms = term_ranks[right_terms]

        self.dense_left = np.zeros((len(left), num_common))
        self.dense_right = np.zeros((len(right), num_common))
        for dense, side, term_ids in (
            (self.dense_left, left, left_terms),
            (self.dense_right, right, right_terms),
        ):
            dense[side.rows[term_ids < num_common], term_ids[term_ids < num_common]] = (
                side.values[term_ids < num_common]
            )

        num_shared = np.count_nonzero(pair_counts)
        rare = (num_common <= left_terms) & (left_terms < num_shared)
        self.askers = left.rows[rare]
        self.lists = left_terms[rare] * len(right)
        self.asked_weights = left.values[rare]
        rare = (num_common <= right_terms) & (right_terms < num_shared)
        postings = right_terms[rare] * len(right) + right.rows[rare]
        order = np.argsort(postings)
        self.postings = postings[order]
        self.held_weights = right.values[rare][order]

    def block(self, rows: slice, width: int) -> np.ndarray:
        """Compute dot products between the given left rows and the first ``width`` right rows."""
        scores = self.dense_left[rows] @ self.dense_right[:width].T
        entries = slice(*np.searchsorted(self.askers, [rows.start, rows.stop]))
        term_keys = self.lists[entries]
        ends = np.searchsorted(self.postings, term_keys + width)
        counts = ends - np.searchsorted(self.postings, term_keys)
        matches = np.arange(counts.sum()) + np.repeat(ends - np.cumsum(counts), counts)
        indices = (
            np.repeat((self.askers[entries] - rows.start) * width - term_keys, counts)
            + self.postings[matches]
        )
        np.add.at(
            scores.ravel(),
            indices,
            np.repeat(self.asked_weights[entries], counts) * self.held_weights[matches],
        )
        return scores


def sparse_kernel(
    queries: pa.Table, targets: pa.Table, k: np.ndarray | None, floor: np.ndarray
) -> CandidateBatches:
    """Score sparse vectors, pruning targets whose norm is too small to reach a query's ``floor``.

    Rows with a ``reach`` column are suffixes of unit vectors and are not renormalised. Long full texts are
    searched with a block-max index instead.
    """
    left, right = SparseRows.of(queries), SparseRows.of(targets)
    if "reach" not in queries.column_names:
        left, right = left.unit(), right.unit()
        if any(
            len(side.values) > AVG_LENGTH_THRESHOLD * len(side)
            for side in (left, right)
        ):
            yield from BlockMaxIndex(right).search(left, k, floor)
            return
    target_order = np.argsort(-right.lengths(), kind="stable")
    min_norms = (floor - _TIE_TOLERANCE) / np.maximum(left.lengths(), _TIE_TOLERANCE)
    candidate_counts = np.searchsorted(
        -right.lengths()[target_order], -min_norms, "right"
    )
    query_order = np.argsort(-candidate_counts, kind="stable")
    products = SparseProducts(
        left.reordered(query_order), right.reordered(target_order)
    )

    for batch in _steps(np.count_nonzero(candidate_counts), len(right)):
        active = query_order[batch]
        scores = products.block(batch, candidate_counts[active[0]])
        cutoffs = (
            estimate_top_k_cutoffs(
                scores, None if k is None else k[active], floor[active]
            )
            - _TIE_TOLERANCE
        )
        keep = scores > np.maximum(cutoffs, 0)[:, None]
        if k is not None:
            # Targets with no shared terms all tie at zero, so only the first k can fill an incomplete top-k list.
            keep[
                np.ix_(cutoffs < 0, target_order[: scores.shape[1]] < k[active].max())
            ] = True
        rows, columns = np.divmod(np.flatnonzero(keep), scores.shape[1])
        yield active[rows], target_order[columns], scores[rows, columns]


def links_only(
    kernel: Kernel, queries: pa.Table, targets: pa.Table, k: None, floor: np.ndarray
) -> CandidateBatches:
    """Drop redundant hits from a kernel's output while preserving connected components.

    Each target keeps an edge to one matching query, its anchor. Every other query needs only one hit per anchor.
    """
    anchors = np.full(len(targets), len(queries))
    for candidates in kernel(queries, targets, k, floor):
        is_hit = np.rint(candidates[2] * SCORE_SCALE) >= np.rint(
            floor[candidates[0]] * SCORE_SCALE
        )
        rows, columns, cosines = (values[is_hit] for values in candidates)
        is_unassigned = anchors[columns] == len(queries)
        np.minimum.at(anchors, columns[is_unassigned], rows[is_unassigned])
        keep = anchors[columns] == rows
        keep[
            np.unique(rows * len(queries) + anchors[columns], return_index=True)[1]
        ] = True
        yield rows[keep], columns[keep], cosines[keep]


@dataclass(frozen=True)
class Scorer:
    """Runs a kernel, then filters and ranks its candidates.

    ``skip_self`` excludes the target whose ID equals the query's ``own_id`` (its ``id`` by default).
    ``barring`` is an optional pair exclusion rule, supported for dense searches only.
    """

    kernel: Kernel
    skip_self: bool = True
    high_ids_first: bool = False
    barring: ExclusionRule | None = None

    def hits(
        self, queries: pa.Table, target_tiles: Iterable[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's hits per tile. A full top-k list raises the query's threshold for later tiles."""
        ids = queries["id"].to_numpy()
        floor = queries["floor"].to_numpy().copy()
        k = (
            queries["k"].to_numpy().astype(np.int64)
            if "k" in queries.column_names
            else None
        )
        own_ids = (
            queries["own_id"].to_numpy() if "own_id" in queries.column_names else ids
        )
        for tile in target_tiles:
            if not len(tile) or not len(queries):
                continue
            targets = tile.sort_by(
                [("id", "descending" if self.high_ids_first else "ascending")]
            )
            target_ids = targets["id"].to_numpy()
            masks = [self.barring(queries, targets)] if self.barring else []
            for rows, columns, cosines in self.kernel(
                queries, targets, None if k is None else k + 1, floor, *masks
            ):
                scaled_scores = np.rint(cosines * SCORE_SCALE).astype(np.int64)
                allowed = (
                    own_ids[rows] != target_ids[columns] if self.skip_self else True
                )
                selected = np.flatnonzero(
                    allowed & (scaled_scores >= np.rint(floor[rows] * SCORE_SCALE))
                )
                ranks = limits = np.zeros(len(selected), np.int64)
                if k is not None:
                    selected = selected[
                        np.lexsort(
                            (
                                columns[selected],
                                (rows[selected] << 32) - scaled_scores[selected],
                            )
                        )
                    ]
                    ranks = np.arange(1, len(selected) + 1) - np.searchsorted(
                        rows[selected], rows[selected]
                    )
                    in_top_k = ranks <= k[rows[selected]]
                    selected = selected[in_top_k]
                    ranks = ranks[in_top_k]
                    limits = k[rows[selected]]
                    floor[rows[selected[ranks == limits]]] = cosines[
                        selected[ranks == limits]
                    ]
                yield pa.record_batch(
                    {
                        "id": ids[rows[selected]],
                        "rank": ranks.astype(np.int32),
                        "other_id": target_ids[columns[selected]],
                        "similarity": cosines[selected],
                        "k": limits,
                    }
                )
