"""Exact substring deduplication (Lee et al., 2022) using a depth-limited radix sort of all suffixes.

Suffixes are sorted most significant digit first, on their first ``min_bytes`` bytes only. A suffix
in a singleton bucket is pruned immediately, so most of a corpus is never shuffled.

1. The leading digit is a window's signature (see ``suffix_sort``). This pass shuffles positions, not text.
2. Skewed buckets, such as those for a passage shared by a third of all documents, have their runs
   deduplicated and are then split by further signatures over longer substrings.
3. Each remaining bucket fits in one task, which sorts it by its raw bytes. Hashes are therefore only
   used for partitioning; window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from itemlens.errors import InvalidInputError
from itemlens.llm.buffers import flatten_to_bytes, expand_group_indices
from itemlens.llm.rows import (
    ROW_KEY,
    join_lookup,
    column,
    row_key,
    text_or_empty,
    anti_join,
)
from itemlens.llm.suffix_sort import Runs, find_repeated_windows, split_into_runs
from itemlens.sources.scratch import Scratch
from itemlens.staging import Staged, stage

# A range covers the windows of a document that begin in ``[start, stop)``.
_RANGE_SCHEMA = "id_hash bigint, text_hash bigint, start int, stop int"
_RANGE_COLUMNS = [*ROW_KEY, "start", "stop"]
_BLOCKS_PER_BATCH = 16
_RUNS_PER_SORT = 1024


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket_runs: int = 2048,
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_bytes, spans, kept`` for every row.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another
    position, in the same or any other document. Every occurrence is removed. ``spans`` lists the maximal
    removed ``start, stop`` byte ranges. ``kept`` is binary, since a span may end inside a character.

    Null text is treated as empty. Ids may be null or duplicated; identical rows count as repeats of each other.
    Long texts are not truncated. Empty input returns no rows, and other columns are ignored, regardless of name.
    ``max_bucket_runs`` limits the runs per signature that a task sorts and affects only the execution plan.
    """
    if min_bytes < 1:
        raise InvalidInputError("A repeat needs at least one byte.")
    text_bytes = text_or_empty(text_col).cast("binary").alias("bytes")
    texts = docs.select(
        column(id_col).alias("doc_id"), *row_key(id_col, text_col), text_bytes
    )
    with Scratch(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts.drop("doc_id"), min_bytes, max_bucket_runs, scratch
        )

    with_spans = join_lookup(texts, spans, ROW_KEY).withColumn(
        "spans", expr("coalesce(spans, array())")
    )
    prev_stop_sql = "coalesce(get(spans, gap - 1).stop, 0)"
    segment_sql = f"string(substring(bytes, {prev_stop_sql} + 1, coalesce(get(spans, gap).start, length(bytes)) - {prev_stop_sql}))"
    deduplicated_sql = f"binary(array_join(transform(sequence(0, size(spans)), gap -> {segment_sql}), ''))"
    return with_spans.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        f"{deduplicated_sql} AS kept",
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, max_bucket_runs: int, scratch: Scratch
) -> Staged:
    """Return the row key and ``spans`` of each document that contains a repeated passage."""
    initial_length, *remaining_lengths = sorted(
        {max(window_size * percent // 100, 1) for percent in (25, 75, 95, 100)}
    )
    full_texts = texts.where(f"length(bytes) >= {window_size}").selectExpr(
        "*", "0 AS start", "1L AS copies"
    )
    candidates, hot_signatures = _find_candidate_ranges(
        scratch.table(
            _split_passages_into_runs(
                full_texts, window_size, initial_length, with_text=False
            )
        ),
        max_bucket_runs,
    )

    ranges = join_lookup(texts, candidates, ROW_KEY, "inner").selectExpr(
        "*", "inline(arrays_zip(starts, stops)) AS (a, b)"
    )
    passage_sql = f"substring(bytes, a + 1, b - a + {window_size - 1}) AS bytes"
    runs = _split_passages_into_runs(
        scratch.table(
            ranges.selectExpr(*ROW_KEY, passage_sql, "a AS start", "1L AS copies")
        ),
        window_size,
        initial_length,
    )
    sortable_runs = []
    while hot_signatures.rows:
        sortable_runs.append(anti_join(runs, hot_signatures, ["signature"]))
        runs = _deduplicate_runs(
            join_lookup(runs, hot_signatures, ["signature"], "inner")
        )
        if not remaining_lengths:
            break
        runs = scratch.table(
            _split_passages_into_runs(runs, window_size, remaining_lengths.pop(0))
        )
        hot_signatures = stage(
            runs.groupBy("signature").count().where(f"count > {max_bucket_runs}")
        )
    unique_ranges = _find_unique_windows(
        reduce(DataFrame.unionByName, sortable_runs, runs), window_size
    )

    # Subtract the unique ranges from the candidates by merging them in with start and stop swapped.
    candidate_ranges = candidates.frame.selectExpr(
        *ROW_KEY, "inline(arrays_zip(starts, stops)) AS (start, stop)"
    )
    repeated_ranges = _merge_ranges(
        candidate_ranges.union(unique_ranges.select(*ROW_KEY, "stop", "start"))
    ).where("size(starts) > 0")
    starts_sql = f"filter(starts, (start, i) -> i = 0 OR start >= get(stops, i - 1) + {window_size})"
    stops_sql = f"filter(stops, (stop, i) -> i = size(stops) - 1 OR get(starts, i + 1) >= stop + {window_size})"
    spans_sql = f"zip_with({starts_sql}, {stops_sql}, (a, b) -> named_struct('start', a, 'stop', b + {window_size - 1}))"
    return stage(repeated_ranges.selectExpr(*ROW_KEY, f"{spans_sql} AS spans"))


def _find_candidate_ranges(
    runs: DataFrame, max_bucket_runs: int
) -> tuple[Staged, Staged]:
    """Return each document's ranges of windows in non-singleton buckets, and the signatures of oversized buckets."""
    bucket_sizes = runs.groupBy("signature").agg(
        expr("sum(if(is_periodic, 2, 1)) AS count")
    )
    shared_signatures = stage(bucket_sizes.where("count > 1"))
    hot_signatures = stage(shared_signatures.frame.where(f"count > {max_bucket_runs}"))
    # Filter out oversized buckets first, so the join on signature has no hot keys.
    unskewed_runs = anti_join(runs, hot_signatures, ["signature"]).join(
        shared_signatures.frame, "signature", "left_semi"
    )
    candidates = (
        join_lookup(runs, hot_signatures, ["signature"], "inner")
        .select(_RANGE_COLUMNS)
        .union(unskewed_runs.select(_RANGE_COLUMNS))
    )
    return stage(_merge_ranges(candidates)), hot_signatures


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent ranges and return their sorted ``starts, stops``."""
    endpoints = ranges.groupBy(*ROW_KEY).agg(
        collect_set("start").alias("a"), collect_set("stop").alias("b")
    )
    return endpoints.selectExpr(
        *ROW_KEY,
        "sort_array(array_except(a, b)) AS starts",
        "sort_array(array_except(b, a)) AS stops",
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Collapse identical runs into one row. Location matters only for single-copy runs; the rest are entirely repeats."""
    location_aggs = (F.min(name).alias(name) for name in _RANGE_COLUMNS)
    return runs.groupBy("signature", "bytes").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _split_passages_into_runs(
    passages: DataFrame, window_size: int, signature_length: int, with_text: bool = True
) -> DataFrame:
    """Split passages (row key, ``start, bytes, copies``) into runs of windows that share a signature."""
    extra_fields = (
        {"copies": "bigint", "bytes": "binary"}
        if with_text
        else {"is_periodic": "boolean"}
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["bytes"])
            for blocks in batched(
                split_into_runs(data, offsets, window_size, signature_length),
                _BLOCKS_PER_BATCH,
            ):
                runs = Runs(*map(np.concatenate, zip(*blocks)))
                source = batch.drop_columns("bytes").take(runs.owner)
                start = source["start"].to_numpy() + runs.position - offsets[runs.owner]
                columns = [
                    *(source[name] for name in ROW_KEY),
                    np.int32(start),
                    np.int32(start + runs.windows),
                ]
                extra_columns = [runs.is_periodic]
                if with_text:
                    ends = (runs.position + runs.windows + window_size - 1).tolist()
                    run_bytes = [
                        data[a:b].tobytes()
                        for a, b in zip(runs.position.tolist(), ends)
                    ]
                    extra_columns = [source["copies"], pa.array(run_bytes, pa.binary())]
                yield pa.record_batch(
                    [*columns, runs.signature, *extra_columns],
                    [*_RANGE_COLUMNS, "signature", *extra_fields],
                )

    return passages.mapInArrow(
        split_batches,
        f"{_RANGE_SCHEMA}, signature bigint, {', '.join(map(' '.join, extra_fields.items()))}",
    )


def _find_unique_windows(runs: DataFrame, window_size: int) -> DataFrame:
    """Sort each bucket by its bytes and return the ranges of windows that occur exactly once."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            yield _find_unique_in_buckets(batch, window_size)

    return (
        runs.repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(sort_buckets, _RANGE_SCHEMA)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by signature into small batches without splitting any bucket."""
    buffered = None
    for batch in batches:
        for offset in range(0, batch.num_rows, _RUNS_PER_SORT):
            chunk = batch.slice(offset, _RUNS_PER_SORT)
            buffered = (
                chunk if buffered is None else pa.concat_batches([buffered, chunk])
            )
            signatures = buffered["signature"].to_numpy()
            if last_bucket_start := np.searchsorted(signatures, signatures[-1]):
                yield buffered.slice(0, last_bucket_start)
                buffered = buffered.slice(last_bucket_start)
    if buffered is not None:
        yield buffered


def _find_unique_in_buckets(runs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    first_idx = np.sort(np.unique(content_ids, return_index=True)[1])
    is_single_copy = (
        np.bincount(content_ids, runs["copies"].to_numpy())[content_ids[first_idx]] == 1
    )
    # Identical runs are entirely repeats. Sort one copy of each, and only in buckets with a single-copy run to check.
    signatures = runs["signature"].to_numpy()[first_idx]
    needs_sort = np.isin(signatures, signatures[is_single_copy])
    runs = runs.take(first_idx[needs_sort])
    is_single_copy = is_single_copy[needs_sort]
    signatures = signatures[needs_sort]

    data, offsets = flatten_to_bytes(runs["bytes"])
    run_idx, window_idx = expand_group_indices(np.diff(offsets) - window_size + 1)
    is_unique = is_single_copy[run_idx] & ~find_repeated_windows(
        data, offsets[run_idx] + window_idx, signatures[run_idx], window_size
    )
    extends_range = is_unique & np.roll(is_unique, 1) & (window_idx > 0)
    range_starts = np.flatnonzero(is_unique & ~extends_range)
    range_ends = np.flatnonzero(is_unique & ~np.roll(extends_range, -1))
    source = runs.select(_RANGE_COLUMNS).take(run_idx[range_starts])
    endpoints = (
        np.int32(source["start"].to_numpy() + offset)
        for offset in (window_idx[range_starts], window_idx[range_ends] + 1)
    )
    return pa.record_batch(
        [*(source[name] for name in ROW_KEY), *endpoints], _RANGE_COLUMNS
    )
