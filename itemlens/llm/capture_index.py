"""Build a globally sorted index of the captures in many WARC files using an external merge sort.

Each task sorts its captures into runs and splits every run at the same sampled range boundaries.
All slices of a range are shuffled to one task, where a loser tree (Knuth, The Art of Computer
Programming, 5.4.1) merges them. A boundary can fall between any two captures, so even a heavily
skewed URL with a third of all captures is spread across tasks.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema

from itemlens.staging import Staged, checkpoint, stage

_SORT_COLUMNS = ("url_key", "timestamp", "_page", "file", "offset")

_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 50_000


def merge_sorted_runs(runs: Sequence[Iterable]) -> Iterator[tuple[object, int]]:
    """K-way merge sorted ``runs``, yielding ``(value, run index)`` pairs. Ties go to the earlier run.

    Each internal node of the loser tree stores the loser of its comparison. After the winner is emitted,
    the next value from its run is compared only along the path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple:
        return next(
            ((False, value, run) for value in iterators[run]), (True, None, run)
        )

    winners = [None] * len(runs) + [*map(next_entry, range(len(runs)))]
    losers = [None] * len(runs)
    for node in reversed(range(1, len(runs))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True,)
    while not winner[0]:
        _, value, run = winner
        yield value, run
        winner, node = next_entry(run), len(runs) + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def build_capture_histories(
    captures: DataFrame, range_rows: int = 200_000
) -> DataFrame:
    """Sort captures (read without payloads) by URL key and timestamp, adding ``position`` and ``capture_number``.

    ``position`` is the 0-based row number in the whole index, and ``capture_number`` is the 1-based row
    number within the URL key. Timestamp ties are broken by page id (nulls last), then by file and offset.
    Each range of about ``range_rows`` captures is merged as a unit, and its rows stay contiguous and sorted.
    """
    page_nulls_last = coalesce("page_id", lit(2**63 - 1))
    entries = stage(
        captures.drop("position", "capture_number").withColumn("_page", page_nulls_last)
    )
    sc = entries.spark.sparkContext
    schema = to_arrow_schema(entries.frame.schema)
    boundaries = sc.broadcast(_sample_range_boundaries(entries, range_rows))

    def sort_and_split_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, range_rows):
            run = batch.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
            keys, slices = list(_iter_sort_keys(run)), []
            offsets = [
                0,
                *(bisect_left(keys, boundary) for boundary in boundaries.value),
                len(keys),
            ]
            for range_id, (start, stop) in enumerate(pairwise(offsets)):
                # Count the captures before the boundary that share its URL key, so numbering continues across ranges.
                prior_count = (
                    start - bisect_left(keys, boundaries.value[range_id - 1][:1])
                    if range_id
                    else 0
                )
                if prior_count or start < stop:
                    slices.append(
                        (
                            range_id,
                            stop - start,
                            prior_count,
                            run[start:stop].serialize().to_pybytes(),
                        )
                    )
            yield pa.record_batch(
                [*map(list, zip(*slices))], ["range", "rows", "earlier", "run"]
            )

    slices = checkpoint(
        entries.frame.mapInArrow(
            sort_and_split_runs, "range long, rows long, earlier long, run binary"
        )
    )
    range_sizes = dict(slices.groupBy("range").agg(F.sum("rows")).collect())
    range_starts = [
        0,
        *accumulate(
            range_sizes.get(range_id, 0) for range_id in range(len(boundaries.value))
        ),
    ]

    def merge_range(group: pa.Table) -> pa.Table:
        range_id = group["range"][0].as_py()
        runs = [
            pa.ipc.read_record_batch(pa.py_buffer(run.as_py()), schema)
            for run in group["run"]
        ]
        cursors = [0, *accumulate(map(len, runs))]
        row_indices = []
        ordinals = []
        prev_key = boundaries.value[range_id - 1][0] if range_id else None
        ordinal = sum(group["earlier"].to_pylist())
        for (url_key, *_), run in merge_sorted_runs([*map(_iter_sort_keys, runs)]):
            prev_key, ordinal = url_key, ordinal + 1 if url_key == prev_key else 1
            ordinals.append(ordinal)
            row_indices.append(cursors[run])
            cursors[run] += 1
        merged = pa.Table.from_batches(runs, schema).take(
            pa.array(row_indices, pa.int64())
        )
        merged = merged.append_column(
            "position",
            pa.arange(
                range_starts[range_id], range_starts[range_id] + len(row_indices)
            ),
        )
        return merged.append_column("capture_number", pa.array(ordinals, pa.int64()))

    output_schema = (
        f"{entries.frame.schema.toDDL()}, position bigint, capture_number bigint"
    )
    return (
        slices.groupBy("range").applyInArrow(merge_range, output_schema).drop("_page")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``min_rows`` rows, since longer runs produce fewer slices."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_sort_keys(run: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(run[name].to_pylist() for name in _SORT_COLUMNS))


def _sample_range_boundaries(entries: Staged, range_rows: int) -> list[tuple]:
    """Return sort keys that split the captures into roughly equal ranges, using a sample of bounded size."""
    num_ranges = min(
        max(math.ceil(entries.rows / range_rows), entries.tasks), _MAX_RANGES
    )
    sample_filter = f"pmod(xxhash64(file, offset), {max(entries.rows, 1)}) < {num_ranges * _SAMPLES_PER_RANGE}"
    sample = sorted(
        _iter_sort_keys(
            entries.frame.where(sample_filter).select(*_SORT_COLUMNS).toArrow()
        )
    )
    return sorted(
        {
            sample[len(sample) * range_id // num_ranges]
            for range_id in range(1, num_ranges)
            if sample
        }
    )
