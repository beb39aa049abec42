"""Tests that neighbour search shuffles only the rows needed to handle duplicate vectors."""

import numpy as np
import pytest

from itemlens.operators import copies
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import top_per_group
from itemlens.operators.search import DENSE, neighbours
from itemlens.settings import TILE_ROWS
from tests.brute_force import cosine_similarities, top_k
from tests.support import assert_same_rows
from tests.test_search import as_rows


@pytest.mark.parametrize("crowd, shuffled", [(20, 20), (4, 0)])
def test_only_vectors_with_excess_duplicates_are_sorted_by_value(
    spark, monkeypatch, crowd, shuffled
):
    ranked_counts = []
    session = spark.newSession()
    points = np.random.default_rng(0).normal(size=(120, 8))

    def spy_top_per_group(df, *args):
        ranked_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(copies, "top_per_group", spy_top_per_group)
    session.conf.set(TILE_ROWS.key, "64")
    points[10 : 10 + crowd], points[50:54] = points[10], points[50]
    assert_same_rows(
        neighbours(as_rows(session, points, DENSE), DENSE, 3),
        top_k(cosine_similarities(points, points), 3),
    )
    assert sum(ranked_counts) == shuffled


def test_only_neighbour_lists_reused_by_duplicates_are_joined_back(tight, monkeypatch):
    lookup_row_counts = {}
    points = np.random.default_rng(1).normal(size=(120, 8))

    def spy_lookup_join(facts, lookup, keys, *args):
        lookup_row_counts[keys[0]] = lookup.rows
        return lookup_join(facts, lookup, keys, *args)

    monkeypatch.setattr(copies, "lookup_join", spy_lookup_join)
    points[10:30], points[100:110] = points[10], 0
    assert_same_rows(
        neighbours(as_rows(tight, points, DENSE), DENSE, 3),
        top_k(cosine_similarities(points, points), 3),
    )
    assert lookup_row_counts["source"] == 2 * 3
