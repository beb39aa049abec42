"""Stored vectors are reused only when the ids, texts, encoder and pruning bounds are unchanged."""

import random
from dataclasses import replace

import pytest
from itemlens.operators.content_tree import (
    ContentTree,
    has_distinct_ids,
    build_leaves,
    compute_root_hash,
)
from itemlens.operators.encoders import WordVectorEncoder
from tests.support import frame, pad_vector, get_executed_plan, to_sorted_rows

TEXTS_SCHEMA = "id bigint, text string"
STORED_TEXTS = {0: "sol lua", 1: "sol lua lua", 2: "mar", 250: "mar sol"}


def build_content_tree(spark, texts: dict) -> ContentTree:
    return ContentTree.build(build_leaves(frame(spark, texts.items(), TEXTS_SCHEMA)))


def encoder(spark, weight: float = 1) -> WordVectorEncoder:
    word_vectors = [("sol", pad_vector(weight)), ("mar", pad_vector(0, 1))]
    return WordVectorEncoder(
        frame(spark, word_vectors, "word string, word_vector array<float>")
    )


def test_root_hash_depends_on_content_but_not_row_order(spark):
    leaves_df = build_leaves(frame(spark, STORED_TEXTS.items(), TEXTS_SCHEMA))
    assert (
        compute_root_hash(leaves_df)
        == compute_root_hash(leaves_df.orderBy("text_digest").repartition(3))
        == build_content_tree(spark, STORED_TEXTS).root
    )
    swapped_texts = STORED_TEXTS | {0: STORED_TEXTS[1], 1: STORED_TEXTS[0]}
    modified_dfs = [
        leaves_df.union(leaves_df.limit(1)),
        leaves_df.limit(0),
        build_leaves(frame(spark, swapped_texts.items(), TEXTS_SCHEMA)),
    ]
    assert len({compute_root_hash(df) for df in (leaves_df, *modified_dfs)}) == 4


def test_changes_match_brute_force_diff(either):
    rng = random.Random(0)
    ids = [*range(-250, 250), *range(0, 300_000, 97), -(2**63), 2**63 - 1, 10**15]
    old_texts = {item_id: f"text {item_id}" for item_id in ids}
    new_texts = old_texts | {
        item_id: "reworded"
        for item_id in [*rng.sample(ids, 5), -101, -(2**63), 2**63 - 2, 7 * 10**11]
    }
    new_texts = {
        item_id: text
        for item_id, text in new_texts.items()
        if item_id not in (-1, 99, 10**15)
    }
    expected = [
        (
            item_id,
            item_id // 100,
            (
                "added"
                if item_id not in old_texts
                else "removed" if item_id not in new_texts else "changed"
            ),
        )
        for item_id in sorted(old_texts.keys() | new_texts)
        if old_texts.get(item_id) != new_texts.get(item_id)
    ]
    old_tree = build_content_tree(either, old_texts)
    new_tree = build_content_tree(either, new_texts)
    assert old_tree.top == 1 and to_sorted_rows(old_tree.changes(new_tree)) == expected
    buckets_from_root = replace(old_tree, top=5).differing_buckets(
        replace(new_tree, top=5)
    )
    assert to_sorted_rows(buckets_from_root.frame) == sorted(
        {(bucket,) for _, bucket, _ in expected}
    )


def test_changes_against_empty_or_identical_corpus(spark):
    assert to_sorted_rows(
        build_content_tree(spark, {}).changes(build_content_tree(spark, {-5: ""}))
    ) == [(-5, -1, "added")]
    assert "LocalTableScan <empty>" in get_executed_plan(
        build_content_tree(spark, STORED_TEXTS).changes(
            build_content_tree(spark, STORED_TEXTS)
        )
    )


def test_rows_with_duplicate_or_null_ids_are_compared_as_multisets(either):
    shared_rows = [(1, f"text {n}") for n in range(300)] + [
        (2, "sol"),
        (3, "sol"),
        (None, "sol"),
    ]
    old_tree, new_tree, null_id_changed_tree = (
        ContentTree.build(
            build_leaves(frame(either, shared_rows + extra_rows, TEXTS_SCHEMA))
        )
        for extra_rows in (
            [(None, "lua"), (3, "lua")],
            [(None, "mar"), (2, "sol"), (4, "a"), (4, "a")],
            [(3, "lua")],
        )
    )
    assert to_sorted_rows(old_tree.changes(new_tree)) == [
        (None, None, "changed"),
        (2, 0, "changed"),
        (3, 0, "changed"),
        (4, 0, "added"),
    ]
    assert to_sorted_rows(old_tree.changes(null_id_changed_tree)) == [
        (None, None, "changed")
    ]


def test_has_distinct_ids_detects_null_and_duplicate_ids(spark):
    ids = [*range(-70, 70), -(2**63), 2**63 - 1]
    id_dfs = (
        frame(spark, zip(case_ids), "id bigint")
        for case_ids in ([], ids, [*ids, -1], [*ids, None])
    )
    assert list(map(has_distinct_ids, id_dfs)) == [True, True, False, False]
