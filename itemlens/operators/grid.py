"""Block nested-loop comparison of two DataFrames, without shuffling a partition once per pair.

Partitions are checkpointed once to shared storage, and each task of a Cartesian product reads the two it compares.
Disk usage therefore scales with the number of rows; only reads and computation scale with the number of pairs.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from itemlens.staging import checkpoint

Comparison = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


def cross_join_partitions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two checkpointed DataFrames, using one task per pair of partitions."""
    return left.crossJoin(right.hint("shuffle_replicate_nl"))


def bundled(rows: DataFrame) -> DataFrame:
    """Serialise each partition into one checkpointed ``rows, part`` row. Each partition must fit in task memory."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield pa.record_batch(
                {"rows": [serialise_table(pa.Table.from_batches(partition_batches))]}
            )

    return checkpoint(
        rows.mapInArrow(serialise_partition, "rows binary").withColumn(
            "part", spark_partition_id()
        )
    )


def compare_partition_pairs(
    left: DataFrame, right: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    """Apply ``compare`` to every pair of ``bundled`` partitions. A self-join compares each unordered pair once."""
    pairs = cross_join_partitions(
        left.toDF("rows", "part"), right.toDF("other_rows", "other_part")
    )
    pairs = pairs.where("part <= other_part") if left is right else pairs

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            yield from compare(
                deserialise_table(pair["rows"]), deserialise_table(pair["other_rows"])
            )

    return pairs.mapInArrow(compare_pairs, schema)


def serialise_table(table: pa.Table) -> bytes:
    """Serialise a table to an LZ4-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialise_table(payload: bytes | pa.Buffer) -> pa.Table:
    """Read a table from the output of ``serialise_table``."""
    return pa.ipc.open_stream(payload).read_all()
