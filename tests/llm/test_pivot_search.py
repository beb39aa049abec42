"""Test top-k search against brute-force scoring of all pairs."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from itemlens.errors import InvalidInputError
from itemlens.llm import jobs, jobs_sql
from itemlens.llm.pivot_search import PivotIndexConfig, PivotIndex, quantise_vectors
from tests.llm.corpora import row_counts, add_conflicting_columns
from tests.support import assert_same_rows, frame, get_executed_plan, runs

SMALL_LAYOUT = PivotIndexConfig(
    sample_rows=200, rows_per_pivot=50, rings=3, tile_rows=40
)


def vectors(spark, rows, scale=1):
    return quantise_vectors(
        add_conflicting_columns(frame(spark, rows, "vec_id bigint, x array<double>")),
        "vec_id",
        "x",
        scale,
    )


def reference_search(rows, queries, k: int) -> Counter:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return Counter(hits)


def make_clustered_vectors(count: int, spread: float) -> list:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 12))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return [
        *enumerate(
            (centres[np.arange(count) % 8] + rng.normal(0, spread, (count, 12)))
            .round()
            .tolist()
        )
    ]


@pytest.mark.parametrize("spread", [10, 900])
def test_search_matches_brute_force_with_heavily_duplicated_vector(spark, spread):
    rows = make_clustered_vectors(400, spread)
    rows += [(1000 - n, rows[0][1]) for n in range(200)]
    vectors_df = vectors(spark, rows)
    result = PivotIndex.build(vectors_df, SMALL_LAYOUT).search(
        vectors_df.where("id % 10 = 0"), k=7
    )
    assert row_counts(result) == reference_search(
        rows, [row for row in rows if row[0] % 10 == 0], 7
    )


def test_bounds_prune_most_annuli_for_clustered_vectors(spark):
    rows = make_clustered_vectors(800, 10)
    index = PivotIndex.build(vectors(spark, rows), SMALL_LAYOUT)
    min_score = min(score for *_, score in reference_search(rows, rows[:1], 10))
    num_annuli = len(index.directory.value["annulus"])
    visits_df = index.visits(
        vectors(spark, rows[:1]).withColumn("floor", lit(min_score)), 0, num_annuli
    )
    assert 0 < len(row_counts(visits_df, "annulus")) < num_annuli / 3


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, -1]),
        (2, [0, 0]),
        (3, []),
        (4, [-5]),
        (5, [1, 1, 7]),
        (5, [1, 1, 7]),
    ]
    valid_rows += [(6, [2**30 + 1, 3]), (7, [2**30 + 3, -1])]
    invalid_rows = [
        (10, None),
        (11, [1, None]),
        (12, [nan, 1]),
        (13, [1, -inf]),
        (None, [1, 1]),
    ]
    vectors_df = vectors(spark, [*valid_rows, *invalid_rows])
    assert row_counts(
        PivotIndex.build(vectors_df).search(vectors_df)
    ) == reference_search(valid_rows, valid_rows, 10)
    assert vectors(spark, [(1, [-0.0001, 0.5])], scale=1024).first().vector == [-1, 512]


def test_large_norm_vectors_are_included_with_exact_scores(spark):
    rows = [(0, [1024, 0]), (1, [512, 0]), (2, [3e6 * 1024, 0]), (100, [0, 3e6 * 1024])]
    cancelling_rows = [
        (200, [0, 0, 2**40, 2**40, 3]),
        (3, [0, 0, 2**50, -(2**50), 5]),
        (4, [0, 0, -(2.0**62)]),
    ]
    vectors_df = vectors(spark, rows + cancelling_rows)
    result = PivotIndex.build(vectors_df, SMALL_LAYOUT).search(
        vectors_df.where("id % 100 = 0"), k=5
    )
    assert row_counts(result) == reference_search(
        rows + cancelling_rows, [rows[0], rows[3], cancelling_rows[0]], 5
    )


@pytest.mark.parametrize(
    "value, what", [(1e300, "component"), (2.0**40, "score"), (-(2.0**40), "score")]
)
def test_int64_overflow_raises(spark, value, what):
    vectors_df = vectors(spark, [(1, [2**40]), (2, [value])])
    with pytest.raises(
        InvalidInputError, match=f"A {what} of vector . does not fit 64 bits"
    ):
        PivotIndex.build(vectors_df).search(vectors_df)


def test_search_shuffles_only_queries_and_takes_two_passes_for_unclustered_vectors(
    tight, monkeypatch
):
    points = np.random.default_rng(0).normal(0, 100, (900, 64)).round().tolist()
    vectors_df = vectors(tight, enumerate(points))
    plans = []
    original_hits = PivotIndex.hits
    monkeypatch.setattr(
        PivotIndex,
        "hits",
        lambda *args: plans.append(get_executed_plan(original_hits(*args)))
        or original_hits(*args),
    )
    assert (
        PivotIndex.build(vectors_df, SMALL_LAYOUT)
        .search(vectors_df.where("id < 50"))
        .count()
        == 500
    )
    assert len(plans) == 2
    for *_, sort, _, scan in (plan.strip().splitlines() for plan in plans):
        assert (
            "+- Sort [tile" in sort and "members" in scan and "Bucketed: true" in scan
        )


def test_empty_index_or_queries(spark):
    empty_df = vectors(spark, [])
    non_empty_df = vectors(spark, [(1, [1])])
    assert PivotIndex.build(empty_df).search(non_empty_df).isEmpty()
    assert PivotIndex.build(non_empty_df).search(empty_df).isEmpty()


@runs(jobs.nearest_embeddings)
def test_job(result, sql):
    assert_same_rows(result, sql(jobs_sql.HIGHEST_INNER_PRODUCTS))
