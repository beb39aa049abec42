"""MaxScore search within one shard of an inverted index, emitting only each query's top-k documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemlens.functions.vectors import SCORE_SCALE

# Exceeds any score difference caused by tie rounding or floating-point summation order.
ROUNDING_TOLERANCE = 1e-7


def best_in_shard(
    asked: pa.Table, postings: pa.Table, high_ids_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``query, k, id, score`` for each query's top ``k`` documents that score at least its ``floor``.

    ``asked`` has ``query, k, floor, term, share, reach, is_essential``; each query's terms are contiguous and in
    evaluation order. ``postings`` has ``term, id, weight``, sorted, and covers all query terms in its documents.
    """
    ids, docs = np.unique(postings["id"].to_numpy(), return_inverse=True)
    weights = postings["weight"].to_numpy()
    terms = pc.run_end_encode(postings["term"].combine_chunks())
    offsets = [0, *terms.run_ends.to_pylist()]
    matched_terms = asked.append_column(
        "list", pc.index_in(asked["term"], terms.values)
    ).drop_null()
    queries, k_values, thresholds = (
        matched_terms[name].to_numpy() for name in ("query", "k", "floor")
    )
    query_terms = [
        *zip(
            *(
                matched_terms[name].to_numpy().tolist()
                for name in ("list", "share", "reach", "is_essential")
            )
        )
    ]
    query_starts = np.sort(np.unique(queries, return_index=True)[1]).tolist()
    accumulators, hits = np.zeros(len(ids)), []

    for start, end in zip(query_starts, [*query_starts[1:], len(query_terms)]):
        k = k_values[start]
        threshold = thresholds[start]
        candidates = []
        non_essential = []
        for list_index, query_weight, upper_bound, is_essential in query_terms[
            start:end
        ]:
            entries = slice(offsets[list_index], offsets[list_index + 1])
            if not is_essential:
                non_essential.append((entries, query_weight, upper_bound))
                continue
            partial_scores = accumulators[docs[entries]]
            candidates.append(docs[entries][partial_scores == 0])
            accumulators[docs[entries]] = (
                partial_scores + query_weight * weights[entries]
            )
        if not candidates:
            continue
        candidates = np.concatenate(candidates)
        scores, accumulators[candidates] = accumulators[candidates], 0
        for entries, query_weight, upper_bound in non_essential:
            viable = np.flatnonzero(scores >= threshold - upper_bound)
            candidates = candidates[viable]
            scores = scores[viable]
            if not len(candidates):
                break
            positions = np.minimum(
                entries.start + docs[entries].searchsorted(candidates), entries.stop - 1
            )
            scores += (
                query_weight * weights[positions] * (docs[positions] == candidates)
            )
        top_k = _top_k_indices(scores, candidates, threshold, k, high_ids_first)
        hits.append((np.full(len(top_k), start), candidates[top_k], scores[top_k]))

    if hits:
        rows, candidates, scores = map(np.concatenate, zip(*hits))
        query_columns = {
            name: matched_terms[name].take(rows) for name in ("query", "k")
        }
        yield from pa.table(
            {**query_columns, "id": ids[candidates], "score": scores}
        ).to_batches()


def _top_k_indices(
    scores: np.ndarray, docs: np.ndarray, threshold: float, k: int, high_ids_first: bool
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores at or above ``threshold``."""
    indices = np.flatnonzero(scores >= threshold)
    if len(indices) <= k:
        return indices
    indices = indices[
        scores[indices] >= np.partition(scores[indices], -k)[-k] - ROUNDING_TOLERANCE
    ]
    tie_breakers = -docs[indices] if high_ids_first else docs[indices]
    return indices[
        np.lexsort((tie_breakers, -np.rint(scores[indices] * SCORE_SCALE)))[:k]
    ]
