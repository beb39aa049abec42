"""Exact word-level substring deduplication using matching statistics over a compressed FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content:
passages are partitioned by anchor (see ``anchors``), which co-locates all copies of their windows.

1. Count anchors without shuffling any text. Passages whose anchor occurs only once are skipped.
2. Partition the remaining passages into shards. An anchor too frequent for one shard is lengthened
   if its passages differ, and is otherwise salted across several shards that each index all its variants.
3. Build an index per shard and query it with the shard's passages. Emit each interval where the longest
   match with another position reaches the threshold. Only these intervals cause words to be removed.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from itemlens.errors import InvalidInputError
from itemlens.functions.sql import let, literal
from itemlens.kernels.rows import flatten_list_array
from itemlens.llm.anchors import TokenizedTexts
from itemlens.llm.buffers import slice_batches, expand_group_indices
from itemlens.llm.fm_index import FmIndex
from itemlens.llm.rows import join_lookup, column, text_or_empty, anti_join
from itemlens.sources.scratch import Scratch
from itemlens.staging import Staged, stage

# The removed spans depend only on the text, so texts are keyed by a 128-bit content hash.
_TEXT_KEY = ["low", "high"]
# A range covers the windows of a text that begin at word offsets in ``[start, stop)``.
_RANGE_TYPES = {"low": "bigint", "high": "bigint", "start": "bigint", "stop": "bigint"}

# Limit each anchor to a small fraction of a shard to keep shards and tasks balanced.
_ANCHORS_PER_SHARD = 8
_PASSAGES_PER_BATCH = 16_384
# In scripts without spaces a word can be a whole paragraph, so a passage's *load* is 1, plus 1 per this many bytes.
_BYTES_PER_LOAD = 2_048

_WORD = literal(r"\S+")
_SPACED_WORD = literal(r"\G\s*+\S++")


def remove_substrings(
    docs: DataFrame,
    min_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_passages: int = 8_192,
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_words, spans, kept`` for every input row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of a
    sequence of ``min_words`` words that also starts at another position, in the same or any other document.
    All occurrences are removed. ``spans`` lists the maximal removed ``start, stop`` word ranges. ``kept`` holds
    the remaining words, each with its leading whitespace; a text with no removed words is unchanged.

    Null text is treated as empty, and malformed UTF-8 is replaced with U+FFFD. Long texts are read in full and
    their passages distributed across shards. Ids may be null or duplicated; identical rows count as duplicates
    of each other. Empty input returns no rows, and other columns are ignored regardless of their names.
    ``shard_passages`` is the approximate number of passages per index (fewer if they are long) and affects
    only the query plan.
    """
    if min(min_words, shard_passages) < 1:
        raise InvalidInputError(
            "A repeat needs at least one word, and a shard at least one passage."
        )
    cleaned_df = docs.select(
        column(id_col).alias("doc_id"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    texts = cleaned_df.selectExpr(
        "*", "xxhash64(text) AS low", "xxhash64(1, text) AS high"
    )
    with Scratch(docs.sparkSession) as scratch:
        copies_df = texts.selectExpr("* EXCEPT (doc_id)", "xxhash64(doc_id) AS copy")
        passages = _shard_passages(
            copies_df,
            min_words,
            math.ceil(shard_passages / _ANCHORS_PER_SHARD),
            scratch,
        )
        spans = _build_spans(
            _matched_ranges(passages, min_words, shard_passages), min_words
        )

    gap_start_sql = "coalesce(get(spans, gap - 1).stop, 0)"
    gap_words_sql = f"slice(words, {gap_start_sql} + 1, coalesce(get(spans, gap).start, size(words)) - {gap_start_sql})"
    deduped_sql = f"array_join(flatten(transform(sequence(0, size(spans)), gap -> {gap_words_sql})), '')"
    return join_lookup(texts, spans, _TEXT_KEY).selectExpr(
        "doc_id",
        f"bigint(regexp_count(text, {_WORD})) AS n_words",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, text, {let('words', f'regexp_extract_all(text, {_SPACED_WORD}, 0)', deduped_sql)}) AS kept",
    )


def _shard_passages(
    texts: DataFrame, window: int, most: int, scratch: Scratch
) -> DataFrame:
    """Return the text key and ``start, text, copies, anchor`` for each candidate passage.

    Each anchor's load is capped at roughly ``most``, or the load of a single passage if that is larger.
    Rows with a null ``start`` are indexed but not queried.
    """
    initial_length, *longer_lengths = sorted(
        {max(window * twelfths // 12, 1) for twelfths in (3, 9, 11, 12)}
    )
    shared_ranges = _find_shared_ranges(
        scratch.table(_compute_anchor_ranges(texts, window, initial_length))
    )
    candidates_df = join_lookup(
        texts, shared_ranges, [*_TEXT_KEY, "copy"], "inner"
    ).withColumn("start", lit(0))
    passages = scratch.table(
        _split_into_passages(candidates_df, window, initial_length)
    )
    balanced_dfs = []
    while True:
        variants_by_anchor = (
            passages.groupBy("anchor", "variant", "load").count().groupBy("anchor")
        )
        anchor_stats_df = variants_by_anchor.agg(
            F.expr("sum(count * load) AS count"),
            F.expr(
                f"sum(load) > {most} AND count(1) > 1 AND {bool(longer_lengths)} AS varied"
            ),
            F.expr(f"ceil(sum(count * load) / greatest(sum(load), {most})) AS shards"),
        )
        hot_anchors = stage(
            anchor_stats_df.where(f"count > {most}"), varied="count_if(varied)"
        )
        if not hot_anchors.rows:
            return reduce(DataFrame.unionByName, balanced_dfs, passages).drop(
                "variant", "load"
            )
        # Row positions in a materialized table are stable across reads and also distinguish identical rows.
        numbered_df = passages.withColumn("position", monotonically_increasing_id())
        skewed_df = join_lookup(numbered_df, hot_anchors, ["anchor"], "inner")
        balanced_dfs += [
            anti_join(passages, hot_anchors, ["anchor"]),
            _distribute_skewed_anchors(skewed_df.where("NOT varied")),
        ]
        if not hot_anchors.totals["varied"]:
            return reduce(DataFrame.unionByName, balanced_dfs).drop("variant", "load")
        passages = scratch.table(
            _split_into_passages(
                skewed_df.where("varied"), window, longer_lengths.pop(0)
            )
        )


def _compute_anchor_ranges(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return each passage's range and whether its anchor is known to recur.

    ``anchor`` is null except on its first occurrence in each batch.
    """
    types = {**_RANGE_TYPES, "copy": "bigint", "anchor": "bigint", "recurs": "boolean"}

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            passages = TokenizedTexts.of(batch["text"]).passages(window, anchor_length)
            _, first_indices, inverse, counts = np.unique_all(passages.anchor)
            masked_anchors = pa.array(
                passages.anchor, mask=first_indices[inverse] != np.arange(len(inverse))
            )
            low, high, copy = (
                batch.select([*_TEXT_KEY, "copy"]).take(passages.owner).columns
            )
            recurs = passages.has_anchor_twice | (counts[inverse] > 1)
            yield pa.record_batch(
                [
                    low,
                    high,
                    passages.start,
                    passages.start + passages.windows,
                    copy,
                    masked_anchors,
                    recurs,
                ],
                [*types],
            )

    return texts.mapInArrow(extract_anchors, _to_ddl(types))


def _find_shared_ranges(anchors_df: DataFrame) -> Staged:
    """Return, per text, the ``starts, stops`` of windows with a recurring anchor, one ``copy``, and ``copies`` (1 or 2)."""
    ranges = anchors_df.drop("copy")
    counts_df = ranges.where("anchor IS NOT NULL").selectExpr(
        "*", "count(1) OVER (PARTITION BY anchor) AS batches"
    )
    shared_df = (
        counts_df.where("batches > 1 AND NOT recurs")
        .drop("batches")
        .union(ranges.where("recurs"))
    )
    # Take ``copy`` only from each row's first passage, so anchors can be counted without that column.
    combined_df = shared_df.unionByName(
        anchors_df.where("start = 0").select(*_TEXT_KEY, "copy"),
        allowMissingColumns=True,
    )
    merged_df = _merge_ranges(
        combined_df, "min(copy) AS copy", "if(min(copy) = max(copy), 1L, 2L) AS copies"
    )
    return stage(merged_df.where("size(starts) > 0"))


def _merge_ranges(ranges: DataFrame, *aggregates: str) -> DataFrame:
    """Merge each text's adjacent ranges into sorted ``starts, stops`` arrays. Input ranges must not overlap."""
    agg_exprs = (
        "collect_set(start) AS starts",
        "collect_set(stop) AS stops",
        *aggregates,
    )
    boundary_exprs = {
        "starts": "array_except(starts, stops)",
        "stops": "array_except(stops, starts)",
    }
    grouped_df = ranges.groupBy(_TEXT_KEY).agg(*map(F.expr, agg_exprs))
    return grouped_df.withColumns(
        {name: F.expr(f"sort_array({expr})") for name, expr in boundary_exprs.items()}
    )


def _split_into_passages(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Split rows of text key and ``start, text, copies`` into passages, restricted to ``starts, stops`` if present."""
    types = {
        **dict.fromkeys([*_TEXT_KEY, "copies", "start", "anchor"], "bigint"),
        "text": "string",
    }

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = TokenizedTexts.of(batch["text"])
            row_indices = np.arange(len(batch))
            offsets = batch["start"].to_numpy()
            if "starts" in batch.column_names:
                (offsets, counts), stops = (
                    flatten_list_array(batch["starts"]),
                    flatten_list_array(batch["stops"])[0],
                )
                row_indices = np.repeat(row_indices, counts)
                words = words.excerpts(
                    row_indices, offsets, stops - offsets + window - 1
                )
            passages = words.passages(window, anchor_length)
            for batch_start in range(0, len(passages.owner), _PASSAGES_PER_BATCH):
                text_idx, start, windows, anchor, _ = (
                    field[batch_start : batch_start + _PASSAGES_PER_BATCH]
                    for field in passages
                )
                passthrough_cols = (
                    batch.select([*_TEXT_KEY, "copies"])
                    .take(row_indices[text_idx])
                    .columns
                )
                passage_texts = words.excerpts(
                    text_idx, start, windows + window - 1
                ).texts()
                yield pa.record_batch(
                    [
                        *passthrough_cols,
                        offsets[text_idx] + start,
                        anchor,
                        passage_texts,
                    ],
                    [*types],
                )

    load_sql = f"1 + octet_length(text) DIV {_BYTES_PER_LOAD} AS load"
    return texts.mapInArrow(extract_passages, _to_ddl(types)).selectExpr(
        "*", "xxhash64(text) AS variant", load_sql
    )


def _distribute_skewed_anchors(crowded: DataFrame) -> DataFrame:
    """Salt each anchor's passages across its ``shards``, replicating every variant to each shard for indexing."""
    salted_df = crowded.selectExpr(
        "* EXCEPT (position)", "pmod(xxhash64(position), shards) AS shard"
    )
    variants_df = crowded.groupBy("anchor", "shards", "variant", "text").agg(
        F.sum("copies").alias("copies")
    )
    replicated_df = variants_df.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    )
    combined_df = salted_df.unionByName(replicated_df, allowMissingColumns=True)
    return combined_df.withColumn("anchor", xxhash64("anchor", "shard")).drop(
        "shard", "shards", "varied"
    )


def _matched_ranges(passages: DataFrame, window: int, most: int) -> DataFrame:
    """Index each shard and return the ranges of windows whose matching statistic is at least ``window``."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_in_shard(shard, window)
            for shard in _rebatch_into_shards(batches, most)
        )

    return (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(match_partition, _to_ddl(_RANGE_TYPES))
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted passages into shards, splitting at the next anchor once the load reaches ``most``."""

    def compute_cumulative_load(passages: pa.RecordBatch) -> np.ndarray:
        return np.cumsum(
            1 + pc.binary_length(passages["text"]).to_numpy() // _BYTES_PER_LOAD
        )

    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            last_idx := np.searchsorted(compute_cumulative_load(buffer), most)
        ) < len(buffer):
            anchors = buffer["anchor"].to_numpy()
            if (end := np.searchsorted(anchors, anchors[last_idx], "right")) == len(
                anchors
            ):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None:
        yield buffer


def _match_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    encoded = shard["text"].dictionary_encode()
    words = TokenizedTexts.of(encoded.dictionary)
    variant_ids = encoded.indices.to_numpy()
    query_rows = np.flatnonzero(shard["start"].is_valid())
    is_repeated = (
        np.bincount(variant_ids[query_rows], minlength=len(encoded.dictionary)) > 1
    )
    is_repeated[variant_ids[shard["copies"].to_numpy() > 1]] = True

    index = FmIndex(words.numbers, words.offsets, len(words.vocabulary), is_repeated)
    # Every passage matches itself, so require at least two occurrences to exclude self-matches.
    match_positions = np.flatnonzero(
        index.matching_statistics(words.numbers, words.offsets, least=2) >= window
    )

    match_variants = np.searchsorted(words.offsets, match_positions, "right") - 1
    run_starts = np.flatnonzero(
        np.diff(match_positions + match_variants, prepend=-2) != 1
    )
    starts = (match_positions - words.offsets[match_variants])[run_starts]
    lengths = np.diff(run_starts, append=len(match_positions))
    interval_offsets = np.searchsorted(
        match_variants[run_starts], np.arange(len(words.offsets))
    )
    query_idx, local_idx = expand_group_indices(
        np.diff(interval_offsets)[variant_ids[query_rows]]
    )
    low, high, passage_offsets = (
        shard.select([*_TEXT_KEY, "start"]).take(query_rows[query_idx]).columns
    )
    interval_idx = interval_offsets[variant_ids[query_rows[query_idx]]] + local_idx
    start = passage_offsets.to_numpy() + starts[interval_idx]
    return pa.record_batch(
        [low, high, start, start + lengths[interval_idx]], [*_RANGE_TYPES]
    )


def _build_spans(matched_df: DataFrame, window: int) -> Staged:
    """Return the text key and the word ``spans`` covered by the matched windows."""
    starts_sql = (
        f"filter(starts, (start, i) -> i = 0 OR start >= get(stops, i - 1) + {window})"
    )
    stops_sql = f"filter(stops, (stop, i) -> coalesce(get(starts, i + 1) >= stop + {window}, true))"
    struct_sql = f"named_struct('start', int(start), 'stop', int(stop) + {window - 1})"
    spans_sql = (
        f"zip_with({starts_sql}, {stops_sql}, (start, stop) -> {struct_sql}) AS spans"
    )
    return stage(_merge_ranges(matched_df).selectExpr(*_TEXT_KEY, spans_sql))


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(map(" ".join, types.items()))
