"""Tests for the similarity matrix reports, using hand-computed results for four items with 2D vectors."""

import math
import statistics

import pytest

from itemlens.plans import similarity
from itemlens.settings import STORED_VECTOR_WIDTH
from tests.support import Dataset, assert_same_rows

# Page, class, level, text and vector.
ITEMS = [
    ("a", "Mago", "10", "aa bb", [1, 0]),
    ("a", " Mago", "40", "aa bb bb", [4, 3]),
    ("b", "Mago", None, "aa cc", [3, 4]),
    ("c", None, "10", "cc", [0, 0]),
]
COSINES = [[0.8, 0.6, 0], [0.8, 0.96, 0], [0.6, 0.96, 0], [0, 0, 0]]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data = Dataset(str(tmp_path_factory.mktemp("plane")))
    session = spark.newSession()
    session.conf.set(STORED_VECTOR_WIDTH.key, "2")
    data.add(
        "prepared_items",
        [(n, page, f"Item {n}", *rest) for n, (page, *rest, _) in enumerate(ITEMS)],
    )
    data.add("item_vectors", [(n, item[-1]) for n, item in enumerate(ITEMS)])
    return lambda job, **options: job(session, data.folder, **options)


def test_similar_pages(run):
    assert_same_rows(
        run(similarity.similar_pages, k=1),
        [("a", 1, "b", 0.78), ("b", 1, "a", 0.78), ("c", 1, "a", 0.0)],
    )


def test_row_summaries(run):
    expected = [
        (n, statistics.fmean(row), statistics.pstdev(row))
        for n, row in enumerate(COSINES)
    ]
    assert_same_rows(run(similarity.similarity_row_summary), expected)
    assert expected[0][2] == pytest.approx(math.sqrt(1 / 3 - (1.4 / 3) ** 2))


def test_method_agreement(run):
    # By text, (0, 1) and (2, 3) are mutual nearest neighbours. By vector, the neighbours of items 0-3 are 1, 2, 1 and 0.
    assert_same_rows(
        run(similarity.method_agreement, k=1),
        [(0, 1, 1, 1), (1, 1, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0)],
    )


def test_exposure(run):
    # The top-2 neighbours are (1, 2), (2, 0), (1, 0) and, for the zero vector, (0, 1).
    expected = [(0, 3, 1, 2), (1, 3, 2, 2), (2, 2, 1, 2), (3, 0, 0, 0)]
    assert_same_rows(run(similarity.recommendation_exposure, k=2), expected)
