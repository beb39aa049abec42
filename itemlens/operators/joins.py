"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import IntegralType, StringType

from itemlens.functions.sql import quoted
from itemlens.settings import BROADCAST_BYTES, TASK_ROWS
from itemlens.staging import Staged, checkpoint, stage


def lookup_join(
    facts: DataFrame,
    lookup: Staged,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    share: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to ``lookup`` (``inner`` or ``left``).

    The lookup is broadcast if its measured size is small. Otherwise the fact keys are counted, each hot key
    is salted into buckets of about ``share`` rows, and only the lookup rows for those keys are replicated. This
    scans the facts twice, so they are checkpointed first if they are ``costly`` to compute. Pass ``counts`` to skip
    the extra scan and checkpoint; it must hold the ``count`` of every potentially hot key, even if not in the lookup.
    """
    keys = list(keys)
    if lookup.is_small:
        return facts.join(lookup.for_join(), keys, how)

    share = share or TASK_ROWS.of(lookup.spark)
    if counts is None:
        facts = checkpoint(facts) if costly else facts
        counts = facts.selectExpr(_key_hash_sql(keys)).groupBy("_key").count()
    else:
        counts = (
            counts.where(f"count > {share}")
            .groupBy(expr(_key_hash_sql(keys)))
            .agg(expr("sum(count) AS count"))
        )
    hot_keys = stage(
        counts.where(f"count > {share}").selectExpr(
            "_key", f"ceil(count / {share}) AS _shares"
        )
    )
    # Spark estimates the size of exploded facts from their source file, and would broadcast them without a hint.
    if not hot_keys.rows:
        return facts.join(lookup.frame.hint("merge"), keys, how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.selectExpr("*", _key_hash_sql(keys)).join(
            hot_keys.for_join(), "_key", "left"
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_key, _shares)", f"{salt_sql} AS _salt"
        )

    # The salt must be deterministic across task retries, so hash only exact types (integers and strings).
    salt_columns = (
        quoted(column.name)
        for column in facts.schema
        if isinstance(column.dataType, (IntegralType, StringType))
    )
    salted_facts = add_salt(
        facts, f"pmod(xxhash64({', '.join(salt_columns)}), coalesce(_shares, 1))"
    )
    replicated_lookup = add_salt(
        lookup.frame, "explode(sequence(0, coalesce(_shares, 1) - 1))"
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def prefilter_by_keys(df: DataFrame, lookup: Staged, keys: Sequence[str]) -> DataFrame:
    """Drop unmatched rows ahead of a shuffle with a semi join, if ``lookup`` is small enough to broadcast."""
    return (
        df.join(lookup.for_join(), list(keys), "left_semi") if lookup.is_small else df
    )


def anti_join(df: DataFrame, excluded: Staged, keys: Sequence[str]) -> DataFrame:
    """Left anti join. If ``excluded`` is too large to broadcast, rows ruled out by a bitmap filter skip the shuffle."""
    unmatched = filter_by_bitmap(df, excluded, keys).join(
        excluded.for_join(), list(keys), "left_anti"
    )
    return (
        unmatched.unionByName(filter_by_bitmap(df, excluded, keys, passing=False))
        if _can_use_bitmap_filter(excluded)
        else unmatched
    )


def _can_use_bitmap_filter(lookup: Staged) -> bool:
    """Return whether ``lookup`` is too large to broadcast but small enough for a broadcast bitmap to be selective."""
    return not lookup.is_small and lookup.rows <= 32 * _bitmap_word_count(lookup)


def filter_by_bitmap(
    df: DataFrame, lookup: Staged, keys: Sequence[str], passing: bool = True
) -> DataFrame:
    """Keep rows whose key may be in ``lookup``, without shuffling ``df``. False positives are possible.

    With ``passing=False``, keep the remaining rows, whose key is definitely absent.
    """
    if not _can_use_bitmap_filter(lookup):
        return df.where(lit(passing))
    word_sql = f"pmod(shiftright(_key, 6), {_bitmap_word_count(lookup)}) AS _word"
    bit_sql = "shiftleft(1L, int(_key & 63))"
    bitmap = (
        lookup.frame.selectExpr(_key_hash_sql(keys))
        .groupBy(expr(word_sql))
        .agg(expr(f"bit_or({bit_sql}) AS _bits"))
    )
    probed = (
        df.selectExpr("*", _key_hash_sql(keys))
        .selectExpr("*", word_sql)
        .join(broadcast(bitmap), "_word", "left")
    )
    return probed.where(f"((coalesce(_bits, 0) & {bit_sql}) != 0) = {passing}").drop(
        "_key", "_word", "_bits"
    )


def _bitmap_word_count(lookup: Staged) -> int:
    return max(BROADCAST_BYTES.of(lookup.spark) // 32, 1)


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL for a fixed-width hash of the join key, which also lets null keys be counted and salted."""
    return f"xxhash64({', '.join(map(quoted, keys))}) AS _key"
