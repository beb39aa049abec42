"""Tests for the Spark ML stages against a NumPy reference: standalone, in pipelines, and after save and load."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer, Tokenizer, VectorAssembler
from pyspark.ml.linalg import Vectors

from itemlens.errors import InvalidInputError, MissingInputError
from itemlens.ml import (
    Clusterer,
    ClusterModel,
    PlaneProjector,
    TermModel,
    TermVectorizer,
    load_model,
    save_model,
)
from itemlens.plans.saved_model import apply_saved_model, build_clustering_pipeline
from itemlens.sources import filesystem
from tests import brute_force
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    to_sorted_rows,
    runs_on_both_datasets,
)

TEXTS = [
    "arco fogo fogo",
    "arco fogo",
    "elmo gelo",
    "elmo gelo raro",
    None,
    "fogo gelo",
    "arco arco elmo",
    "x",
]
TEXTS += ["aa bb cc dd ee", "aa bb cc dd ee ee"]
CLUSTER_MAP_COLUMNS = ("item_id", "cluster", "squared_distance", "pc1", "pc2")


def items(spark):
    df = frame(spark, enumerate(TEXTS), "item_id bigint, lemmas string")
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in ("id", "row", "text", "terms", "vector", "dots")
        ),
    )


@pytest.fixture(scope="module")
def fitted(spark) -> PipelineModel:
    return build_clustering_pipeline().fit(items(spark))


@runs_on_both_datasets(apply_saved_model)
def test_predictions_for_items_and_updates_match_reference(result, data):
    changelog = sorted(
        data.rows("item_updates"),
        key=lambda update: (update["changed_at"], update["update_id"]),
    )
    updates = [
        row
        for _, row in sorted({row["item_id"]: row for row in changelog}.items())
        if not row["is_removed"]
    ]
    catalog = sorted(data.rows("prepared_items"), key=lambda item: item["item_id"])
    term_counts = [
        Counter(re.findall(r"\w\w+", (row["lemmas"] or "").lower()))
        for row in catalog + updates
    ]
    doc_freqs = Counter(
        term for counts in term_counts[: len(catalog)] for term in counts
    )
    idf = {
        term: np.log((1 + len(catalog)) / (1 + freq)) + 1
        for term, freq in doc_freqs.items()
        if 2 <= freq <= 0.95 * len(catalog)
    }
    points = np.array(
        [
            [counts[term] * weight for term, weight in idf.items()]
            for counts in term_counts
        ]
    )
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)

    train_points = points[: len(catalog)]
    nonzero_points = train_points[train_points.any(axis=1)]
    centroids = nonzero_points[[index * len(nonzero_points) // 6 for index in range(6)]]
    for _ in range(10):
        labels = (
            brute_force.squared_distances(train_points, centroids)
            .round(9)
            .argmin(axis=1)
        )
        centroids = [
            train_points[labels == j].mean(axis=0) if j in labels else centroid
            for j, centroid in enumerate(centroids)
        ]
    sq_distances = brute_force.squared_distances(points, centroids).round(9)
    keys = [
        (source, row["item_id"])
        for source, rows in (("catalogue", catalog), ("update", updates))
        for row in rows
    ]
    expected = [
        (*key, np.count_nonzero(x), dists.argmin(), dists.min())
        for key, x, dists in zip(keys, points, sq_distances)
    ]
    assert_same_rows(result.drop_columns(["pc1", "pc2"]), expected)

    projected = np.array([row[-2:] for row in to_sorted_rows(result)])
    centred = points - train_points.mean(axis=0)
    np.testing.assert_allclose(
        centred @ np.linalg.lstsq(centred, projected)[0], projected, atol=1e-8
    )
    top_variances = brute_force.principal_axes(train_points)[0][:2]
    variance_ratios = (
        projected[: len(catalog)].var(axis=0, ddof=1).cumsum() / top_variances.cumsum()
    )
    assert (variance_ratios >= 0.99).all() and (variance_ratios <= 1 + 1e-9).all()


@pytest.mark.parametrize("measured_bytes", [1, 1 << 40], ids=["broadcast", "joined"])
def test_loaded_model_matches_fitted_model(spark, fitted, tmp_path, measured_bytes):
    save_model(spark, fitted, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    for stage in loaded.stages:
        stage.table = replace(stage.table, size=measured_bytes)
    result_df = loaded.transform(items(spark))
    expected_df = fitted.transform(items(spark))
    assert result_df.columns == [
        *items(spark).columns,
        "features",
        *CLUSTER_MAP_COLUMNS[1:],
    ]
    assert_same_rows(
        result_df.drop("features").toArrow(), expected_df.drop("features").toArrow()
    )


def test_small_model_transforms_without_shuffle(spark, fitted):
    assert "Exchange" not in get_executed_plan(fitted.transform(items(spark)))


def test_stages_work_standalone_and_in_pipelines(spark, tmp_path):
    TermVectorizer(
        inputCol="words", outputCol="counts", method="bow", minDocuments=3
    ).save(str(tmp_path / "unfitted"))
    stages = [
        Tokenizer(inputCol="lemmas", outputCol="words"),
        TermVectorizer.load(str(tmp_path / "unfitted")),
    ]
    stages += [
        Normalizer(inputCol="counts", outputCol="features"),
        Clusterer(k=2, predictionCol="group"),
    ]
    df = items(spark).fillna("")
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "chain"))
    first, second, third = (
        PipelineModel.load(str(tmp_path / "chain"))
        .transform(df)
        .orderBy("item_id")
        .take(3)
    )
    assert (
        first.counts == Vectors.sparse(4, {0: 1, 2: 2})
        and first.group == second.group != third.group
    )

    model.stages[1].save(str(tmp_path / "terms"))
    vocabulary = TermModel.load(str(tmp_path / "terms")).vocabulary
    assert to_sorted_rows(vocabulary.select("term_idx", "term")) == [
        *enumerate(["arco", "elmo", "fogo", "gelo"])
    ]


def test_handles_dense_and_null_vectors_from_upstream_stage(spark):
    points = np.random.default_rng(0).normal(size=(40, 3)) * [5, 2, 1] + 7
    points_df = frame(
        spark,
        ((n, *point) for n, point in enumerate(points)),
        "item_id int, a double, b double, c double",
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(points_df)
    input_df = assembled_df.unionByName(
        spark.sql("SELECT 40 AS item_id"), allowMissingColumns=True
    )
    model = Pipeline(stages=[Clusterer(k=3, initMode="spaced"), PlaneProjector()]).fit(
        input_df
    )
    sq_distances = brute_force.squared_distances(
        points, brute_force.spaced_initial_centroids(points, 3)
    )
    projected = (points - points.mean(axis=0)) @ brute_force.principal_axes(points)[1].T
    expected = [
        *zip(
            range(40),
            sq_distances.argmin(axis=1),
            sq_distances.min(axis=1),
            *projected.T,
        ),
        (40, None, None, None, None),
    ]
    assert_same_rows(model.transform(input_df).select(*CLUSTER_MAP_COLUMNS), expected)


def test_model_exceeding_memory_limit_fits_and_transforms_with_joins(
    spark, tight, fitted
):
    result_df = build_clustering_pipeline().fit(items(tight)).transform(items(tight))
    assert_same_rows(
        result_df.select(*CLUSTER_MAP_COLUMNS),
        fitted.transform(items(spark)).select(*CLUSTER_MAP_COLUMNS),
    )


def test_handles_empty_vocabulary(spark):
    model = build_clustering_pipeline().fit(items(spark).limit(1))
    assert {
        row[1:]
        for row in to_sorted_rows(
            model.transform(items(spark)).select(*CLUSTER_MAP_COLUMNS)
        )
    } == {(0, 0.0, 0.0, 0.0)}


def test_loading_missing_or_partially_written_model_raises(
    spark, fitted, tmp_path, monkeypatch
):
    with pytest.raises(MissingInputError):
        load_model(spark, str(tmp_path / "absent"))
    monkeypatch.setattr(filesystem, "mark_complete", lambda *_: None)
    save_model(spark, fitted.stages[1], str(tmp_path / "stopped"))
    with pytest.raises(MissingInputError):
        load_model(spark, str(tmp_path / "stopped"))
    fitted.stages[1].table.frame.write.parquet(str(tmp_path / "half" / "data"))
    with pytest.raises(MissingInputError, match="no metadata"):
        ClusterModel.load(str(tmp_path / "half"))


def test_rejects_invalid_params_and_columns(spark, fitted):
    for stage in (
        TermVectorizer(method="dense"),
        Clusterer(initMode="random"),
        PlaneProjector(featuresCol="lemmas"),
    ):
        with pytest.raises(InvalidInputError):
            stage.fit(items(spark))
    with pytest.raises(InvalidInputError, match="already exist"):
        fitted.transform(items(spark).selectExpr("*", "1 AS PC1"))
