"""Estimators and their models. Options are ``Param`` values that follow Spark ML naming and are passed as keywords."""

from functools import cached_property

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasMaxIter,
    HasOutputCol,
    HasOutputCols,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from itemlens.conventions import SEED
from itemlens.errors import InvalidInputError
from itemlens.functions import vectors
from itemlens.functions.sql import once, quoted
from itemlens.ml.features import to_item_matrix, with_dot_products, with_term_vectors
from itemlens.ml.persistence import TableModel
from itemlens.operators import clustering, projection
from itemlens.operators.directions import (
    DistributedDirections,
    to_dataframe,
    gram_matrix,
    stack_directions,
)
from itemlens.operators.term_vectors import (
    DEFAULT_PRUNING,
    TERM_VALUES,
    Pruning,
    TermVectors,
    column_text_sql,
)


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _select_output_columns(
    dataset: DataFrame, transformed: DataFrame, output_exprs: dict[str, str]
) -> DataFrame:
    """Select the original columns from the ``row`` struct, followed by ``output_exprs`` (SQL over ``transformed``)."""
    if conflicts := {name.lower() for name in output_exprs} & {
        name.lower() for name in dataset.columns
    }:
        raise InvalidInputError(
            f"The output columns {sorted(conflicts)} already exist."
        )
    return transformed.selectExpr(
        "row.*", *(f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items())
    )


class _Stage(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _choice(self, param: Param, *allowed: str) -> str:
        if (value := self.getOrDefault(param)) not in allowed:
            raise InvalidInputError(
                f"Unknown {param.name} {value!r}; choose one of {', '.join(allowed)}."
            )
        return value


class _TermParams(HasInputCol, HasOutputCol):
    method = _make_param(
        "method",
        "tfidf for unit-length weights, bow for counts",
        TypeConverters.toString,
    )
    minDocuments = _make_param(
        "minDocuments", "the fewest texts that hold a kept term", TypeConverters.toInt
    )
    maxShare = _make_param(
        "maxShare",
        "the greatest share of the texts that hold a kept term",
        TypeConverters.toFloat,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="lemmas", outputCol="features", method="tfidf")
        self._setDefault(
            minDocuments=DEFAULT_PRUNING.min_documents,
            maxShare=DEFAULT_PRUNING.max_share,
        )


class TermModel(TableModel, _TermParams):
    """Converts text or token arrays to sparse vectors. Unknown terms are ignored, and null text gives a zero vector."""

    @property
    def vocabulary(self) -> DataFrame:
        """The fitted vocabulary: ``term, df, occurrences, idf`` and the feature index ``term_idx``."""
        return self.table.frame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectorized = with_term_vectors(
            dataset, self.getInputCol(), self.table, self.getOrDefault(self.method)
        )
        return _select_output_columns(
            dataset, vectorized, {self.getOutputCol(): "features"}
        )


class TermVectorizer(_Stage, _TermParams):
    """Learns the pruned, alphabetically indexed vocabulary of a text column, with inverse document frequencies."""

    def _fit(self, dataset: DataFrame) -> TermModel:
        self._choice(self.method, *TERM_VALUES)
        pruning = Pruning(
            self.getOrDefault(self.minDocuments), self.getOrDefault(self.maxShare)
        )
        fitted = TermVectors.fit(
            dataset.selectExpr(
                f"{column_text_sql(dataset, self.getInputCol())} AS text"
            ),
            pruning,
        )
        return self._copyValues(TermModel(fitted.indexed().vocabulary.frame))


class _ProjectionModel(TableModel):
    """Base model for a few direction vectors, stored as ``key, line``: a feature index and its weight in each."""

    @cached_property
    def _products(self) -> np.ndarray:
        return gram_matrix(
            DistributedDirections(self.table.frame, len(self.table.frame.first().line))
        )

    def _dots(self, dataset: DataFrame, features_col: str) -> DataFrame:
        return with_dot_products(dataset, features_col, self.table, len(self._products))


class _ClusterParams(HasFeaturesCol, HasPredictionCol, HasMaxIter, HasSeed):
    k = _make_param(
        "k",
        "the number of clusters; 0 lets the number of rows decide",
        TypeConverters.toInt,
    )
    idCol = _make_param(
        "idCol",
        "the whole-number ids by which starting rows are chosen",
        TypeConverters.toString,
    )
    distanceCol = _make_param(
        "distanceCol",
        "the squared distance to the nearest centre",
        TypeConverters.toString,
    )
    initMode = _make_param("initMode", "k-means|| or spaced", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(
            k=0, idCol="item_id", initMode="k-means||", maxIter=10, seed=SEED
        )
        self._setDefault(predictionCol="cluster", distanceCol="squared_distance")


class ClusterModel(_ProjectionModel, _ClusterParams):
    """Assigns each vector to its nearest centroid.

    Distances are compared to nine decimal places, and ties go to the lowest index. Null vectors give null outputs.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        distance_sql = vectors.ranking_key(
            "greatest(squared_length - 2 * dot + square, 0D)"
        )
        distances_sql = f"zip_with(dots, {vectors.matrix_literal([self._products.diagonal()])}[0], (dot, square) -> {distance_sql})"
        dot_products = self._dots(dataset, self.getFeaturesCol())
        distances = dot_products.selectExpr(
            "row", once(gaps=f"if(squared_length IS NULL, NULL, {distances_sql})")
        )
        output_exprs = {
            self.getPredictionCol(): "int(array_position(gaps, array_min(gaps))) - 1",
            self.getOrDefault(
                self.distanceCol
            ): f"array_min(gaps) / {vectors.SCORE_SCALE}D",
        }
        return _select_output_columns(dataset, distances, output_exprs)


class Clusterer(_Stage, _ClusterParams):
    """K-Means that is deterministic regardless of row order or partitioning.

    With ``k-means||`` initialization it runs to convergence. ``spaced`` initialization picks non-zero vectors
    evenly spaced by id as the initial centroids and runs ``maxIter`` iterations.
    """

    def _fit(self, dataset: DataFrame) -> ClusterModel:
        use_spaced_init = self._choice(self.initMode, "k-means||", "spaced") == "spaced"
        matrix = to_item_matrix(
            dataset, self.getFeaturesCol(), col(quoted(self.getOrDefault(self.idCol)))
        )
        num_clusters = self.getOrDefault(self.k) or clustering.default_cluster_count(
            matrix.height
        )
        if use_spaced_init:
            fitted = clustering.refine_from_spaced_items(
                matrix, num_clusters, self.getMaxIter(), skip_zero=True
            )
        else:
            [fitted] = clustering.fit_kmeans(matrix, [num_clusters], self.getSeed())
        return self._copyValues(
            ClusterModel(to_dataframe(dataset.sparkSession, fitted.centres))
        )


class _PCAParams(HasFeaturesCol, HasOutputCols):
    def __init__(self):
        super().__init__()
        self._setDefault(outputCols=["pc1", "pc2"])


class PlaneModel(_ProjectionModel, _PCAParams):
    """Subtracts the fitted mean and projects each vector onto two principal axes. Null vectors give null outputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *projected_mean, _ = self._products[-1]
        coordinates = (
            f"if(squared_length IS NULL, NULL, dots[{axis}] - ({offset}D))"
            for axis, offset in enumerate(projected_mean)
        )
        output_exprs = dict(zip(self.getOutputCols(), coordinates, strict=True))
        return _select_output_columns(
            dataset, self._dots(dataset, self.getFeaturesCol()), output_exprs
        )


class PlaneProjector(_Stage, _PCAParams):
    """Learns the mean and the two principal axes of dense or sparse vectors, without densifying them."""

    def _fit(self, dataset: DataFrame) -> PlaneModel:
        matrix = to_item_matrix(
            dataset, self.getFeaturesCol(), monotonically_increasing_id()
        )
        axes = projection.principal_axes(matrix).axes
        row_weight = 1 / max(matrix.height, 1)
        mean, _ = matrix.mix(
            axes, lambda dots, _: np.full((len(dots), 1), row_weight), 1
        )
        return self._copyValues(
            PlaneModel(to_dataframe(dataset.sparkSession, stack_directions(axes, mean)))
        )
