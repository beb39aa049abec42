"""Tests for clustering and PCA projections against NumPy references computed on the full matrix."""

import re
import statistics
from collections import Counter

import numpy as np
import pytest
from itemlens.operators.matrix import ItemMatrix
from itemlens.plans import analysis, vectors_sql
from itemlens.plans.vectors import build_catalogue_term_vectors
from itemlens.settings import BROADCAST_BYTES
from itemlens.streaming.items import stream_place_new_items
from tests import brute_force
from tests.brute_force import squared_distances
from tests.support import assert_same_rows, frame, to_sorted_rows, runs_on_both_datasets


@pytest.fixture(scope="module")
def dense(data):
    return brute_force.dense_items(data)


@pytest.fixture(scope="module")
def spaced(dense):
    """Return each item's cluster label and squared distance for K-Means initialised from evenly spaced items."""
    distances = squared_distances(
        dense[1], brute_force.spaced_initial_centroids(dense[1], 6)
    )
    return distances.round(9).argmin(axis=1), distances.min(axis=1)


@pytest.fixture(scope="module")
def sparse(data, sql):
    """Return the vocabulary and a dense copy of each sparse representation, with rows ordered by item ID."""
    row_by_id = {
        item_id: row
        for row, item_id in enumerate(
            sorted(item["item_id"] for item in data.rows("prepared_items"))
        )
    }
    column_by_term = {
        term: index for term, index, *_ in to_sorted_rows(sql(vectors_sql.VOCABULARY))
    }
    matrices = {}
    for method, query in (
        ("bow", vectors_sql.TERM_COUNTS),
        ("tfidf", vectors_sql.TFIDF_WEIGHTS),
    ):
        matrices[method] = np.zeros((len(row_by_id), len(column_by_term)))
        for item_id, term, *_, value in to_sorted_rows(sql(query)):
            matrices[method][row_by_id[item_id], column_by_term[term]] = value
    return {"terms": list(column_by_term), "row_of": row_by_id, **matrices}


def column_sorted_by_item(result, column):
    return result.sort_by("item_id")[column].to_numpy()


def assert_good_clusters(points, labels, k):
    """Check nearest-centroid assignment and inertia reduction; return each item's squared distance to its centroid."""

    def compute_centroid_distances(assignments):
        unique_labels, label_indices = np.unique(assignments, return_inverse=True)
        distances = squared_distances(
            points,
            [points[assignments == label].mean(axis=0) for label in unique_labels],
        )
        return distances[np.arange(len(points)), label_indices], distances.min(axis=1)

    assert set(labels) <= set(range(k))
    assigned_distances, nearest_distances = compute_centroid_distances(labels)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.98
    total_inertia = compute_centroid_distances(np.zeros(len(points)))[0].sum()
    baseline_inertia = compute_centroid_distances(
        squared_distances(
            points, brute_force.spaced_initial_centroids(points, k)
        ).argmin(axis=1)
    )[0].sum()
    assert (
        total_inertia - assigned_distances.sum()
        >= (total_inertia - baseline_inertia) / 2
    )
    assert len(
        {(point.tobytes(), label) for point, label in zip(points, labels)}
    ) == len({p.tobytes() for p in points})
    return assigned_distances


@runs_on_both_datasets(analysis.kmeans_fixed_start)
def test_kmeans_with_fixed_initial_centroids(result, dense, spaced):
    assert_same_rows(result, zip(dense[0], *spaced))


@runs_on_both_datasets(analysis.kmeans_by_k)
def test_kmeans_for_multiple_k_values(result, dense):
    for k in (3, 4, 5, 6):
        k_result = result.filter(result["k"].to_numpy() == k)
        distances = assert_good_clusters(
            dense[1], column_sorted_by_item(k_result, "cluster"), k
        )
        np.testing.assert_allclose(
            column_sorted_by_item(k_result, "squared_distance"), distances, atol=1e-9
        )


@runs_on_both_datasets(analysis.kmeans_tfidf)
def test_kmeans_on_tfidf_vectors(result, sparse):
    distances = assert_good_clusters(
        sparse["tfidf"], column_sorted_by_item(result, "cluster"), 6
    )
    np.testing.assert_allclose(
        column_sorted_by_item(result, "squared_distance"), distances, atol=1e-9
    )


@runs_on_both_datasets(analysis.kmeans_bow)
def test_kmeans_on_term_counts(result, sparse):
    assert_good_clusters(sparse["bow"], column_sorted_by_item(result, "cluster"), 6)


@runs_on_both_datasets(analysis.analyze_items)
def test_analyze_items_end_to_end(result, dense):
    ids, points = dense
    assert column_sorted_by_item(result, "item_id").tolist() == ids.tolist()
    assert_good_clusters(points, column_sorted_by_item(result, "cluster"), 6)
    projection = (points - points.mean(axis=0)) @ brute_force.principal_axes(points)[
        1
    ].T
    np.testing.assert_allclose(
        np.column_stack(
            [column_sorted_by_item(result, "pc1"), column_sorted_by_item(result, "pc2")]
        ),
        projection,
        atol=1e-9,
    )
    is_similar = (
        brute_force.cosine_similarities(points, points).round(9) >= 0.9
    ) & ~np.eye(len(ids), dtype=bool)
    assert (
        column_sorted_by_item(result, "similar_items").tolist()
        == is_similar.sum(axis=1).tolist()
    )


@runs_on_both_datasets(analysis.cluster_profiles)
def test_cluster_profiles(result, data, dense, spaced):
    items = {item["item_id"]: item for item in data.rows("prepared_items")}
    expected = []
    for label in set(spaced[0]):
        ids, distances = dense[0][spaced[0] == label], spaced[1][spaced[0] == label]
        class_counts = Counter(
            filter(None, ((items[i]["voc"] or "").strip(" ") for i in ids))
        )
        levels = [
            float(items[i]["lvl"])
            for i in ids
            if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", items[i]["lvl"] or "")
        ]
        top_class = min(
            class_counts, key=lambda name: (-class_counts[name], name), default=None
        )
        summary = (
            len({items[i]["url_origem"] for i in ids}),
            top_class,
            statistics.median(levels) if levels else None,
        )
        expected.append(
            (
                label,
                len(ids),
                *summary,
                ids[distances.round(9).argmin()],
                distances.sum(),
            )
        )
    assert_same_rows(result, expected)


@runs_on_both_datasets(analysis.cluster_top_terms)
def test_cluster_top_terms(result, dense, spaced, sparse):
    weights = sparse["tfidf"][[sparse["row_of"][item_id] for item_id in dense[0]]]
    expected = []
    for label in set(spaced[0]):
        means = weights[spaced[0] == label].mean(axis=0)
        excess = np.where(means > 0, means - weights.mean(axis=0), np.nan)
        top_terms = brute_force.top_k(excess[None], 10, skip_self=False)
        expected += [
            (label, rank, sparse["terms"][term], means[term], value)
            for _, rank, term, value in top_terms
        ]
    assert_same_rows(result, expected)


@runs_on_both_datasets(analysis.cluster_silhouette)
def test_silhouette_scores_match_pairwise_reference(result, dense, spaced):
    (ids, points), labels, expected = dense, spaced[0], []
    for item_id, point, cluster in zip(ids, points, labels):
        distances, peer_count = (
            squared_distances(points, [point])[:, 0],
            np.sum(labels == cluster) - 1,
        )
        a = distances[labels == cluster].sum() / max(peer_count, 1)
        b, neighbour_cluster = min(
            (distances[labels == label].mean(), label)
            for label in np.unique(labels)
            if label != cluster
        )
        expected.append(
            (
                item_id,
                cluster,
                neighbour_cluster,
                (b - a) / max(a, b) if peer_count else 0.0,
            )
        )
    assert_same_rows(result, expected)


@runs_on_both_datasets(analysis.pca_axes)
def test_dense_pca_axes_match_reference(result, dense):
    (variances, axes), mean = brute_force.principal_axes(dense[1]), dense[1].mean(
        axis=0
    )
    expected = [
        (
            axis + 1,
            dim,
            loading,
            mean[dim],
            variances[axis],
            variances[axis] / variances.sum(),
        )
        for (axis, dim), loading in np.ndenumerate(axes)
    ]
    assert_same_rows(result, expected)


@runs_on_both_datasets(analysis.pca_tfidf, analysis.pca_bow)
def test_sparse_pca_explained_variance_is_near_optimal(job, result, sparse):
    projection = np.column_stack(
        [column_sorted_by_item(result, "pc1"), column_sorted_by_item(result, "pc2")]
    )
    assert_optimal_projection(projection, sparse[job.__name__.removeprefix("pca_")])


def assert_optimal_projection(projection, points):
    optimal_variances = brute_force.principal_axes(points)[0][:2]
    np.testing.assert_allclose(projection.mean(axis=0), 0, atol=1e-9)
    variance_ratios = (
        projection.var(axis=0, ddof=1).cumsum() / optimal_variances.cumsum()
    )
    assert (variance_ratios >= 0.99).all() and (variance_ratios <= 1 + 1e-9).all()


@runs_on_both_datasets(stream_place_new_items)
def test_updates_are_clustered_and_projected_with_fixed_model(result, data, dense):
    points = dense[1]
    centroids = brute_force.spaced_initial_centroids(points, 6)
    axes = brute_force.principal_axes(points)[1]
    changelog = sorted(
        data.rows("item_updates"),
        key=lambda update: (update["changed_at"], update["update_id"]),
    )
    expected = []
    for item_id, update in {update["item_id"]: update for update in changelog}.items():
        if not update["is_removed"] and brute_force.is_usable(update["embedding"]):
            vector = np.array(update["embedding"])
            label = squared_distances(vector[None], centroids).round(9).argmin()
            expected.append(
                (
                    item_id,
                    update["update_id"],
                    label,
                    *axes @ (vector - points.mean(axis=0)),
                )
            )
    assert_same_rows(result, expected)


def test_seeded_clusters_do_not_depend_on_partitioning(spark, tight):
    points = list(enumerate(np.random.default_rng(1).normal(size=(9_000, 4)).tolist()))
    dfs = [
        frame(session, points, "id bigint, vector array<double>")
        for session in (spark, tight)
    ]
    first, second = (
        analysis.fit_clusters(ItemMatrix.dense(df))
        for df in (dfs[0].coalesce(1), dfs[1].repartition(13))
    )
    np.testing.assert_allclose(first.anchors, second.anchors, atol=1e-12)
