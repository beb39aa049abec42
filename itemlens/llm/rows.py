"""Helpers for computing per-document results on narrow tables and joining them back to the documents.

Ids may be null or duplicated, and a table may have arbitrary extra columns. Each row is therefore keyed
by the hashes of its id and text, and packed into a struct to avoid name collisions with working columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from itemlens.functions.sql import quoted
from itemlens.operators.joins import lookup_join, filter_by_bitmap
from itemlens.staging import Staged

ROW_KEY = ("id_hash", "text_hash")

_COUNT = "count"


def column(name: str) -> Column:
    """Return the column with exactly this name, quoting any special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Return the ``ROW_KEY`` hash columns. Rows share a key only if both id and text are equal."""
    return [
        xxhash64(column(source)).alias(name)
        for source, name in zip((id_col, text_col), ROW_KEY)
    ]


def packed(rows: DataFrame, *working_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select it alongside ``working_cols``."""
    return rows.select(struct("*").alias("row"), *working_cols)


def join_lookup(
    facts: DataFrame, lookup: Staged, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``facts``, which may be skewed and may contain full texts (``inner`` or ``left``).

    If the lookup is too large to broadcast, a bitmap filter keeps rows that cannot match out of the shuffle.
    The rest are salted by source partition, which spreads even exact duplicate rows.
    A lookup with a ``count`` of fact rows per key must list every hot key; otherwise counts come from ``facts``.
    """
    if lookup.is_small:
        return facts.join(lookup.for_join().drop(_COUNT), list(keys), how)
    counts = lookup.frame if _COUNT in lookup.frame.columns else None
    candidates = filter_by_bitmap(facts, lookup, keys).withColumn(
        "_origin", spark_partition_id()
    )
    joined = lookup_join(candidates, lookup, keys, how, counts=counts).drop(
        "_origin", _COUNT
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        filter_by_bitmap(facts, lookup, keys, passing=False), allowMissingColumns=True
    )


def anti_join(facts: DataFrame, excluded: Staged, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``facts`` whose key is not in ``excluded``, which must have unique keys."""
    lookup_cols = (name for name in excluded.frame.columns if name in (*keys, _COUNT))
    flagged = join_lookup(
        facts, excluded.select(*lookup_cols, "true AS _unwanted"), keys
    )
    return flagged.where("_unwanted IS NULL").drop("_unwanted")
