"""K-Means clustering and 2D PCA projections of the catalogue."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from itemlens.conventions import SIMILARITY_THRESHOLDS
from itemlens.functions import vectors
from itemlens.operators import clustering, projection
from itemlens.operators.matrix import ItemMatrix
from itemlens.operators.search import DENSE, neighbours, find_similar_pairs
from itemlens.plans.reporting import quarantine_rows
from itemlens.plans.similarity import save_named_pairs
from itemlens.plans.vectors import (
    build_catalogue_term_vectors,
    invalid_vector_reason_sql,
)
from itemlens.settings import STORED_VECTOR_WIDTH
from itemlens.sources.formats import SEMICOLON_CSV
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs, Table
from itemlens.staging import Staged, checkpoint, run_concurrently, spread, stage

log = logging.getLogger(__name__)


class AnalysisFiles(NamedTuple):
    """The semicolon-delimited CSV outputs of an analysis."""

    labels: Table
    plane: Table

    @classmethod
    def under(cls, outputs: Outputs) -> "AnalysisFiles":
        return cls(
            *(
                outputs.table(name, file_format=SEMICOLON_CSV)
                for name in ("cluster_labels", "cluster_pca2d")
            )
        )


def fit_clusters(matrix: ItemMatrix, count: int | None = None) -> clustering.Clustering:
    """Fit seeded K-Means. The default number of clusters depends on the catalogue size."""
    return clustering.fit_kmeans(
        matrix, [count or clustering.default_cluster_count(matrix.height)]
    )[0]


def fit_deterministic_clusters(matrix: ItemMatrix) -> clustering.Clustering:
    """Fit the K-Means model used by the cluster reports, with reproducible labels."""
    return clustering.refine_from_spaced_items(
        matrix, clustering.default_cluster_count(matrix.height)
    )


def run_analysis(
    matrix: ItemMatrix,
    names_df: DataFrame,
    outputs: Outputs,
    num_clusters: int | None = None,
) -> DataFrame:
    """Run K-Means and PCA on any vectors, save both results, and return ``item_id, nome, cluster, pc1, pc2``."""
    model, axes = run_concurrently(
        outputs.spark,
        lambda: fit_clusters(matrix, num_clusters),
        lambda: projection.principal_axes(matrix),
    )
    projected_df = _with_item_names(
        projection.project(matrix, axes, model.centres),
        names_df,
        "cluster",
        "pc1",
        "pc2",
    )
    labels_table, pca_table = AnalysisFiles.under(outputs)
    run_concurrently(
        outputs.spark,
        lambda: labels_table.replace(projected_df.drop("pc1", "pc2")),
        lambda: pca_table.replace(projected_df),
    )
    return projected_df


def _with_item_names(df: DataFrame, names_df: DataFrame, *columns: str) -> DataFrame:
    return checkpoint(
        df.join(names_df, "id").selectExpr("id AS item_id", "nome", *columns)
    )


def _analyze_stored(
    items_df: DataFrame,
    embeddings_df: DataFrame,
    points_df: DataFrame,
    width: int,
    outputs: Outputs,
    paired_ids: Staged | None = None,
) -> DataFrame:
    """Analyze the valid embeddings in ``points_df``, save the results, and quarantine items without a valid embedding.

    ``paired_ids``, if provided, contains the ``id`` of every point that belongs to a similar pair.
    """
    vector_status_df = embeddings_df.selectExpr(
        "item_id", f"coalesce({invalid_vector_reason_sql(width)}, 'ok') AS reason"
    )
    item_status_df = items_df.join(vector_status_df, "item_id", "left").fillna(
        "no_vector", ["reason"]
    )
    invalid_df = item_status_df.where("reason != 'ok'").select(
        "item_id", "nome", "reason"
    )
    matrix, staged_names, _ = run_concurrently(
        outputs.spark,
        lambda: ItemMatrix.dense(points_df),
        lambda: stage(items_df.selectExpr("item_id AS id", "nome")),
        lambda: quarantine_rows(
            outputs.table("items_without_vector"),
            invalid_df,
            "items have no usable vector",
        ),
    )

    def save_similar_pairs() -> DataFrame:
        vectors_df = matrix.points.frame.select("id", "vector")
        vectors_df = (
            vectors_df.join(paired_ids.for_join(), "id", "left_semi")
            if paired_ids
            else vectors_df
        )
        return save_named_pairs(
            find_similar_pairs(vectors_df, DENSE, SIMILARITY_THRESHOLDS["dense"]),
            staged_names,
            outputs,
            "dense",
        )

    projected_df, pairs_df = run_concurrently(
        outputs.spark,
        lambda: run_analysis(matrix, staged_names.for_join(), outputs),
        save_similar_pairs,
    )
    pair_counts_df = (
        pairs_df.selectExpr("explode(array(item_id, other_id)) AS item_id")
        .groupBy("item_id")
        .count()
    )
    joined_df = projected_df.join(pair_counts_df, "item_id", "left")
    return joined_df.selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS similar_items"
    )


def analyze_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run clustering, 2D PCA and similar-pair search on the catalogue's stored dense vectors."""
    inputs = Inputs(spark, data_dir)
    items_df = inputs.table("prepared_items")
    embeddings_df = inputs.table("item_vectors")
    return _analyze_stored(
        items_df,
        embeddings_df,
        inputs.item_vectors(),
        STORED_VECTOR_WIDTH.of(spark),
        Outputs(spark, output_dir),
    )


def analyze_embeddings(
    items_df: DataFrame, embeddings_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Analyze ``item_id, embedding`` rows of any width like ``analyze_items``, adding each item's nearest neighbour.

    ``width`` is the most common embedding length. Items without a finite embedding of that length are quarantined.
    """
    width_counts_df = (
        embeddings_df.where("size(embedding) > 0")
        .groupBy(size("embedding").alias("width"))
        .count()
    )
    width = width_counts_df.selectExpr("max(struct(count, width)).width").first()[
        0
    ] or STORED_VECTOR_WIDTH.of(outputs.spark)
    valid_df = (
        spread(embeddings_df, "item_id")
        .where(vectors.is_valid_vector("embedding", width))
        .join(items_df, "item_id", "left_semi")
    )
    points_df = valid_df.selectExpr("item_id AS id", "embedding AS vector")
    nearest_df = checkpoint(neighbours(points_df, DENSE, 1))
    # Prefilter: an item can only belong to a similar pair if its nearest neighbour meets the threshold.
    paired_ids = stage(
        nearest_df.where(
            f"similarity >= {SIMILARITY_THRESHOLDS['dense']}D - 1e-8"
        ).select("id")
    )
    analysis_df = _analyze_stored(
        items_df, embeddings_df, points_df, width, outputs, paired_ids
    )
    nearest_df = nearest_df.selectExpr(
        "id AS item_id", "other_id AS nearest_id", "similarity AS nearest_similarity"
    )
    joined_df = analysis_df.join(nearest_df, "item_id", "left")
    return joined_df.selectExpr(
        "item_id", "nome", f"{width} AS width", "* EXCEPT (item_id, nome)"
    )


def label_clusters(
    matrix: ItemMatrix,
    names_df: DataFrame,
    outputs: Outputs,
    num_clusters: int | None = None,
) -> DataFrame:
    """Cluster any vectors, save the labels, and return ``item_id, nome, cluster, squared_distance``.

    Distance is measured to the cluster centroid. A small group of outliers gets its own cluster.
    """
    labels_df = clustering.assign(matrix, fit_clusters(matrix, num_clusters))
    named_labels_df = _with_item_names(
        labels_df, names_df, "cluster", "squared_distance"
    )
    AnalysisFiles.under(outputs).labels.replace(
        named_labels_df.drop("squared_distance")
    )
    return named_labels_df


def _cluster_by_terms(inputs: Inputs, outputs: Outputs, method: str) -> DataFrame:
    return label_clusters(
        ItemMatrix.sparse(build_catalogue_term_vectors(inputs), method),
        inputs.items("nome"),
        outputs,
    )


def kmeans_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the catalogue by TF-IDF and save the labels. Distance is measured to the cluster centroid."""
    return _cluster_by_terms(
        Inputs(spark, data_dir), Outputs(spark, output_dir), "tfidf"
    )


def kmeans_bow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the catalogue by its raw term counts and save the labels."""
    return _cluster_by_terms(
        Inputs(spark, data_dir), Outputs(spark, output_dir), "bow"
    ).drop("squared_distance")


def kmeans_by_k(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (3, 4, 5, 6)
) -> DataFrame:
    """Cluster the dense vectors for several values of k using shared scans, and log each model's inertia."""
    matrix = ItemMatrix.dense(Inputs(spark, data_dir).item_vectors())
    cost_exprs = {f"cost_{k}": f"sum(if(k = {k}, squared_distance, 0))" for k in counts}
    staged_labels = stage(
        clustering.assign(matrix, *clustering.fit_kmeans(matrix, counts)), **cost_exprs
    )
    for k in counts:
        log.info(
            "k = %d: summed squared distance %s", k, staged_labels.totals[f"cost_{k}"]
        )
    return staged_labels.frame.selectExpr(
        "k", "id AS item_id", "cluster", "squared_distance"
    )


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten K-Means iterations on the dense vectors, initialized from evenly spaced items for reproducible labels."""
    matrix = ItemMatrix.dense(Inputs(spark, data_dir).item_vectors())
    labels_df = clustering.assign(matrix, fit_deterministic_clusters(matrix))
    return labels_df.selectExpr("id AS item_id", "cluster", "squared_distance")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cluster's size, source pages, most common class, median level and most representative item."""
    labels_df = kmeans_fixed_start(spark, data_dir).withColumnRenamed("item_id", "id")
    return clustering.profiles(
        labels_df.join(Inputs(spark, data_dir).items("url_origem", "voc", "lvl"), "id")
    )


def cluster_top_terms(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the TF-IDF terms that best distinguish each dense-vector cluster from the rest of the catalogue."""
    labels_df, term_vectors = run_concurrently(
        spark,
        lambda: kmeans_fixed_start(spark, data_dir),
        lambda: build_catalogue_term_vectors(Inputs(spark, data_dir)),
    )
    return clustering.telling_terms(
        labels_df.withColumnRenamed("item_id", "id"), term_vectors.weights(), count
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's silhouette score to evaluate the clustering and find borderline items."""
    matrix = ItemMatrix.dense(Inputs(spark, data_dir).item_vectors())
    return clustering.silhouettes(
        matrix, fit_deterministic_clusters(matrix)
    ).withColumnRenamed("id", "item_id")


def pca_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the dense vectors' first two principal components.

    The result is empty if there are fewer than three items.
    """
    matrix = ItemMatrix.dense(Inputs(spark, data_dir).item_vectors())
    pca = projection.principal_axes(matrix)
    axis, dim = np.indices(pca.axes.shape, np.int32).reshape(2, -1)
    loadings = pa.table(
        {
            "axis": axis + 1,
            "dim": dim,
            "loading": pca.axes.ravel(),
            "dim_mean": pca.mean[dim],
            "axis_variance": pca.variances[axis],
        }
    )
    variance_ratio_sql = (
        f"try_divide(axis_variance, {pca.total_variance}D) AS variance_share"
    )
    return (
        spark.createDataFrame(loadings)
        .where(f"{matrix.height} > {projection.AXES}")
        .selectExpr("*", variance_ratio_sql)
    )


def _project_terms(inputs: Inputs, outputs: Outputs, method: str) -> DataFrame:
    matrix = ItemMatrix.sparse(build_catalogue_term_vectors(inputs), method)
    projected_df = _with_item_names(
        projection.project(matrix, projection.principal_axes(matrix)),
        inputs.items("nome"),
        "pc1",
        "pc2",
    )
    AnalysisFiles.under(outputs).plane.replace(projected_df)
    return projected_df


def pca_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the catalogue's TF-IDF vectors onto their first two principal components and save the result."""
    return _project_terms(Inputs(spark, data_dir), Outputs(spark, output_dir), "tfidf")


def pca_bow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the catalogue's raw term counts onto their first two principal components and save the result."""
    return _project_terms(Inputs(spark, data_dir), Outputs(spark, output_dir), "bow")
