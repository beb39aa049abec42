"""Build and transform ``VectorUDT`` columns using a model table of any size.

Small model tables are broadcast and applied map-side; larger ones are joined. In both cases the caller's
columns are nested in the ``row`` struct, so they need no id and cannot collide with intermediate columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type

from itemlens.errors import InvalidInputError
from itemlens.functions import vectors
from itemlens.functions.sql import quoted
from itemlens.kernels.rows import SparseRows, to_list_array, flatten_list_array
from itemlens.operators.joins import lookup_join
from itemlens.operators.matrix import ItemMatrix
from itemlens.operators.term_vectors import (
    TERM_VALUES,
    TermVectors,
    count_terms,
    column_text_sql,
)
from itemlens.staging import Staged, checkpoint, stage


def with_term_vectors(
    dataset: DataFrame, text_col: str, vocabulary: Staged, method: str
) -> DataFrame:
    """Return ``row, features``: term counts (``bow``) or L2-normalized weights (``tfidf``), indexed by ``term_idx``."""
    texts = dataset.select(
        struct("*").alias("row"), expr(column_text_sql(dataset, text_col)).alias("text")
    )
    num_features = max(vocabulary.rows, 1)

    def build_features(rows: SparseRows) -> pa.Array:
        return _to_feature_array(rows.unit() if method == "tfidf" else rows)

    if not vocabulary.is_small:

        @arrow_udf(VectorUDT())
        def to_features(terms: pa.Array, values: pa.Array) -> pa.Array:
            return build_features(
                SparseRows.of(
                    pa.record_batch({"terms": terms, "vector": values}), num_features
                )
            )

        with_ids = _with_row_ids(texts)
        model = TermVectors(count_terms(with_ids.drop("row")), vocabulary, 0)
        sparse_vectors = model.packed(
            vocabulary.select("term", "idf", "term_idx AS key"), raw=TERM_VALUES[method]
        )
        return with_ids.join(sparse_vectors, "id").select(
            "row", to_features("terms", "raw").alias("features")
        )

    vocab_table = vocabulary.frame.toArrow().sort_by("term_idx")
    broadcast_vocab = vocabulary.spark.sparkContext.broadcast(
        (vocab_table["term"], vocab_table["idf"].to_numpy())
    )

    @arrow_udf(VectorUDT())
    def vectorize_terms(terms: pa.Array, counts: pa.Array) -> pa.Array:
        (vocab_terms, idf), (counts, sizes) = broadcast_vocab.value, flatten_list_array(
            counts
        )
        col_idx = pc.index_in(terms.flatten(), vocab_terms).fill_null(-1).to_numpy()
        row_idx, col_idx, counts = (
            x[col_idx >= 0]
            for x in (np.repeat(np.arange(len(sizes)), sizes), col_idx, counts)
        )
        values = counts * (idf[col_idx] if method == "tfidf" else 1.0)
        return build_features(
            SparseRows(row_idx, col_idx, values, len(sizes), num_features)
        )

    return count_terms(texts).select(
        "row", vectorize_terms("terms.term", "terms.term_count").alias("features")
    )


def with_dot_products(
    dataset: DataFrame, features_col: str, components: Staged, num_directions: int
) -> DataFrame:
    """Return ``row, squared_length, dots``: each vector's dot products with directions stored as ``key, line`` rows."""
    rows = _unpack_vectors(dataset, features_col, struct("*").alias("row"))
    if not components.is_small:
        with_ids = _with_row_ids(rows)
        entries = with_ids.selectExpr(
            "id", "inline(arrays_zip(terms, vector)) AS (key, value)"
        )
        products = expr(
            f"{vectors.weighted_sum('line', 'value', num_directions)} AS dots"
        )
        sums = lookup_join(entries, components, ["key"]).groupBy("id").agg(products)
        dots_sql = f"coalesce(dots, array_repeat(0D, {num_directions})) AS dots"
        return with_ids.join(sums, "id", "left").selectExpr(
            "row", "squared_length", dots_sql
        )

    component_table = components.frame.toArrow()
    keys = component_table["key"].to_numpy()
    # The last column is zero padding for feature indices outside the model's range.
    directions = np.zeros((num_directions, keys.max(initial=0) + 2))
    directions[:, keys] = (
        flatten_list_array(component_table["line"])[0].reshape(-1, num_directions).T
    )
    broadcast_directions = components.spark.sparkContext.broadcast(directions)

    @arrow_udf("array<double>")
    def compute_dot_products(terms: pa.Array, values: pa.Array) -> pa.Array:
        (col_idx, sizes), pad_idx = (
            flatten_list_array(terms),
            broadcast_directions.value.shape[1] - 1,
        )
        row_idx = np.repeat(np.arange(len(sizes)), sizes)
        batch = SparseRows(
            row_idx,
            np.minimum(col_idx, pad_idx),
            flatten_list_array(values)[0],
            len(sizes),
            pad_idx + 1,
        )
        return to_list_array(batch.dots(broadcast_directions.value))

    return rows.select(
        "row", "squared_length", compute_dot_products("terms", "vector").alias("dots")
    )


def to_item_matrix(dataset: DataFrame, features_col: str, ids: Column) -> ItemMatrix:
    """Build an ``ItemMatrix`` from a column's non-null vectors. The matrix is dense if all the vectors are."""
    rows = _unpack_vectors(dataset, features_col, ids.cast("bigint").alias("id"))
    aggregates = {
        "vectors": "count(vector)",
        "width": "max(width)",
        "dense": "bool_and(is_dense)",
    }
    points = stage(rows, energy="sum(squared_length)", **aggregates)
    is_dense = points.totals["dense"] and points.totals["width"] > 1
    non_null = points.frame.where("vector IS NOT NULL").drop(
        "width", "is_dense", *(["terms"] if is_dense else [])
    )
    staged = Staged(non_null, points.totals["vectors"], points.size, points.totals)
    return ItemMatrix(staged, max(points.totals["width"] or 0, 2))


def _unpack_vectors(
    dataset: DataFrame, features_col: str, passthrough: Column
) -> DataFrame:
    """Unpack vectors into ``terms, vector, squared_length, width, is_dense``, keeping the ``passthrough`` column."""
    if not isinstance(
        dataset.select(quoted(features_col)).schema[0].dataType, VectorUDT
    ):
        raise InvalidInputError(
            f"The column {features_col!r} does not hold Spark ML vectors."
        )
    unwrapped = dataset.select(
        passthrough, unwrap_udt(col(quoted(features_col))).alias("given")
    )
    return unwrapped.selectExpr(
        "* EXCEPT (given)",
        "CAST(coalesce(given.indices, transform(given.values, (_, i) -> i)) AS array<bigint>) AS terms",
        "given.values AS vector",
        f"{vectors.squared_length('given.values')} AS squared_length",
        "coalesce(given.size, array_size(given.values)) AS width",
        "given.type = 1 AS is_dense",
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    # The ids depend on row order, so checkpoint to ensure every consumer sees the same ids.
    return checkpoint(df.withColumn("id", monotonically_increasing_id()))


def _to_feature_array(rows: SparseRows) -> pa.Array:
    sizes = np.bincount(rows.rows, minlength=len(rows))
    type_codes = np.zeros(len(rows), np.int8)
    widths = np.full(len(rows), rows.width, np.int32)
    fields = [
        type_codes,
        widths,
        to_list_array(rows.columns.astype(np.int32), sizes),
        to_list_array(rows.values, sizes),
    ]
    arrow_type = to_arrow_type(VectorUDT())
    return pa.StructArray.from_arrays(fields, arrow_type.names).cast(arrow_type)
