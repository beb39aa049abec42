"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) joined on Golay-code keys.

Texts are read once and never shuffled for comparison. Fingerprints are deduplicated first, candidate
pairs are generated by joining on the keys from ``golay``, and each pair is verified by Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from itemlens.conventions import SEED
from itemlens.errors import InvalidInputError
from itemlens.llm import golay
from itemlens.llm.rows import (
    ROW_KEY,
    join_lookup,
    column,
    packed,
    row_key,
    text_or_empty,
    anti_join,
)
from itemlens.operators.graphs import connected_components
from itemlens.operators.ordering import top_per_group
from itemlens.sources.scratch import Scratch
from itemlens.staging import Staged, checkpoint, stage

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words and the maximum Hamming distance between near duplicates.

    Buckets with more than ``bucket_rows`` fingerprints use a different exact algorithm, so that
    threshold affects only the query plan, not the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_rows: int = 128

    def __post_init__(self):
        golay.build_key_layouts(self.max_distance)
        if self.shingle_words < 1:
            raise InvalidInputError("A shingle needs at least one word.")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text: the bits set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated
    as a single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value.as_py().lower().split(), shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for every input row.

    ``component_id`` is the smallest id in the row's connected component. Null and blank texts have fingerprint
    zero and are matched normally. Duplicate rows are preserved. Rows with null ids are matched too, but
    ``component_id`` is null only if every id in the component is null. Long texts are not truncated.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    hashed_df = _fingerprint_documents(docs, config, id_col, text_col)
    return join_lookup(
        hashed_df, _groups(hashed_df, config), ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by a content hash, so the result is deterministic. All columns are returned unchanged,
    regardless of their names.
    """
    hashed_df = _fingerprint_documents(docs, config, id_col, text_col)
    grouped_df = join_lookup(
        hashed_df, _groups(hashed_df, config), ["fingerprint"], "inner"
    )
    is_leader_sql = " AND ".join(f"{key_col} = leader.{key_col}" for key_col in ROW_KEY)
    key_counts_df = grouped_df.groupBy(
        *ROW_KEY, expr(f"{is_leader_sql} AS leads")
    ).count()
    duplicate_keys = stage(
        key_counts_df.where("NOT leads OR count > 1"),
        repeated_leaders="count_if(leads)",
    )

    packed_df = packed(docs, *row_key(id_col, text_col))
    deduped_df = anti_join(packed_df, duplicate_keys, ROW_KEY).select("row.*")
    if not duplicate_keys.totals["repeated_leaders"]:
        return deduped_df
    tied_df = join_lookup(packed_df, duplicate_keys.where("leads"), ROW_KEY, "inner")
    return deduped_df.union(
        top_per_group(tied_df, ", ".join(ROW_KEY), "xxhash64(to_json(row))", 1).select(
            "row.*"
        )
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build verified ``node, other`` edges between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    decoder = golay.SyndromeDecoder()
    key_layouts = golay.build_key_layouts(config.max_distance)

    def generate_join_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(decoder.keys(batch[0].to_numpy(), key_layouts)), ["node", "key"]
            )

    with Scratch(fingerprints.sparkSession) as scratch:
        keyed_df = scratch.table(
            fingerprints.select("fingerprint").mapInArrow(
                generate_join_keys, "node bigint, key bigint"
            )
        )
        shared_keys_df = keyed_df.groupBy("key").count().where("count > 1")
        buckets = stage(
            shared_keys_df.selectExpr(
                "*", f"count > {config.bucket_rows} AS is_crowded"
            )
        )
        members = stage(
            join_lookup(keyed_df, buckets, ["key"], "inner"),
            crowded="count_if(is_crowded)",
        )

    unskewed_df = members.frame.where("NOT is_crowded")
    candidates_df = (
        unskewed_df.join(unskewed_df.selectExpr("key", "node AS other"), "key")
        .where("node > other")
        .select("node", "other")
    )
    if members.totals["crowded"]:
        skewed_df = members.frame.where("is_crowded").select("node").distinct()
        candidates_df = candidates_df.union(
            _build_midpoint_edges(skewed_df, config.max_distance)
        )
    return candidates_df.where(
        f"bit_count(node ^ other) <= {config.max_distance}"
    ).distinct()


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for fingerprints in skewed buckets in linear time.

    Any two fingerprints within ``max_distance`` share a midpoint in Hamming space. Every fingerprint in that
    midpoint's neighbourhood is within ``max_distance`` of its hub, the smallest fingerprint within
    ``max_distance // 2`` of the midpoint. One edge from each to the hub therefore replaces all pairwise edges.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        bit_flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        masks = (
            np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
            .view(np.int64)
            .tolist()
        )
        exploded_df = nodes.selectExpr(
            "node", f"explode(from_json('{masks}', 'array<bigint>')) AS mask"
        )
        return exploded_df.selectExpr("node", "node ^ mask AS midpoint")

    hubs_df = (
        explode_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(expr("min(node) AS other"))
    )
    return (
        explode_midpoints(max_distance - max_distance // 2)
        .join(hubs_df, "midpoint")
        .where("node != other")
        .drop("midpoint")
    )


def _fingerprint_documents(
    docs: DataFrame, config: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty(text_col), config.shingle_words).alias(
        "fingerprint"
    )
    return checkpoint(
        docs.select(
            column(id_col).alias("doc_id"), *row_key(id_col, text_col), fingerprint_col
        )
    )


def _groups(hashed_df: DataFrame, config: SimHashConfig) -> Staged:
    """Return ``fingerprint, leader, members`` for fingerprints whose group has more than one row."""
    leader_sql = f"min(struct(doc_id IS NULL AS is_unnamed, doc_id, {', '.join(ROW_KEY)})) AS leader"
    distinct_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            expr(leader_sql), expr("count(1) AS members")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct_df, config)
    ).select("node AS fingerprint", "component")

    assigned_df = join_lookup(distinct_df, components, ["fingerprint"]).where(
        "members > 1 OR component IS NOT NULL"
    )
    assigned_df = checkpoint(
        assigned_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    totals_df = assigned_df.groupBy("component").agg(
        expr("min(leader) AS leader"), expr("sum(members) AS members")
    )
    return stage(
        join_lookup(
            assigned_df.select("fingerprint", "component"),
            stage(totals_df),
            ["component"],
        ).drop("component")
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    from xxhash import xxh64_digest

    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start : start + _SHINGLES_PER_BATCH]
            for start in range(offset, offset + width)
        )
        digests = b"".join(
            map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
