"""Scalable representations of the similarity matrix: similar pairs, nearest neighbours and summaries."""

from pyspark.sql import DataFrame, SparkSession

from itemlens.conventions import SIMILARITY_THRESHOLDS, TOP_K
from itemlens.operators import similarity_summaries
from itemlens.operators.joins import lookup_join
from itemlens.operators.matrix import ItemMatrix
from itemlens.operators.search import (
    DENSE,
    SPARSE,
    find_families,
    neighbours,
    find_similar_pairs,
    with_shared_terms,
)
from itemlens.operators.term_vectors import sparse_vectors
from itemlens.plans.vector_run import VectorRun, run_vectors, saved_pairs
from itemlens.plans.vectors import build_catalogue_term_vectors
from itemlens.settings import STORED_VECTOR_WIDTH
from itemlens.sources.formats import SEMICOLON_CSV, Format
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import Staged, checkpoint, run_concurrently, stage

# Without a custom nullValue, the CSV reader also parses quoted empty strings as null.
_CSV_KEEP_EMPTY_STRINGS = Format("csv", {**SEMICOLON_CSV.options, "nullValue": "\0"})


def with_pair_names(pairs: DataFrame, names: Staged) -> DataFrame:
    """Add ``nome`` and ``other_nome`` to each pair from an ``id, nome`` lookup table."""
    other_names = names.select("id AS other_id", "nome AS other_nome")
    return lookup_join(
        lookup_join(pairs, names, ["id"], costly=True),
        other_names,
        ["other_id"],
        costly=True,
    )


def save_named_pairs(
    pairs: DataFrame, names: Staged, outputs: Outputs, method: str
) -> DataFrame:
    """Write pairs with both item names as semicolon-delimited CSV, and read them back."""
    named_df = with_pair_names(pairs, names).selectExpr(
        "id AS item_id", "other_id", "nome", "other_nome", "similarity"
    )
    outputs.table(f"similarity_{method}", file_format=SEMICOLON_CSV).replace(named_df)
    return outputs.table(
        f"similarity_{method}", named_df.schema, _CSV_KEEP_EMPTY_STRINGS
    ).read()


def similar_pairs_dense(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLDS["dense"],
) -> DataFrame:
    """Save all item pairs whose dense vector similarity meets ``threshold``, with both item names."""
    inputs = Inputs(spark, data_dir)
    pairs, names = run_concurrently(
        spark,
        lambda: find_similar_pairs(inputs.item_vectors(), DENSE, threshold),
        lambda: stage(inputs.items("nome")),
    )
    return save_named_pairs(pairs, names, Outputs(spark, output_dir), "dense")


def similar_pairs_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLDS["tfidf"],
) -> DataFrame:
    """Save the TF-IDF vectors and all item pairs whose TF-IDF similarity meets ``threshold``."""
    outputs = Outputs(spark, output_dir)
    run = VectorRun(
        "lemmas",
        representations=("tfidf",),
        similarity="tfidf",
        threshold=threshold,
        needs_terms=False,
    )
    run_vectors(spark, Inputs(spark, data_dir).path("prepared_items"), outputs, run)
    return saved_pairs(outputs, "tfidf").read()


def similar_pairs_bow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = SIMILARITY_THRESHOLDS["bow"],
) -> DataFrame:
    """Save all item pairs whose bag-of-words similarity meets ``threshold``, with their shared term count."""
    bow_vectors = stage(
        sparse_vectors(
            build_catalogue_term_vectors(Inputs(spark, data_dir)).for_search(), "bow"
        )
    )
    pairs = with_shared_terms(
        find_similar_pairs(bow_vectors.frame, SPARSE, threshold), bow_vectors
    )
    schema = "item_id bigint, other_id bigint, similarity double, shared_terms bigint"
    pairs_table = Outputs(spark, output_dir).table(
        "similarity_bow", schema, SEMICOLON_CSV
    )
    return pairs_table.replace(pairs.withColumnRenamed("id", "item_id")).read()


def neighbours_dense(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Find each item's exact k nearest neighbours by its stored dense vector."""
    return neighbours(
        Inputs(spark, data_dir).item_vectors(), DENSE, k
    ).withColumnRenamed("id", "item_id")


def _neighbours_by_terms(inputs: Inputs, method: str, k: int) -> DataFrame:
    vectors_df = sparse_vectors(
        build_catalogue_term_vectors(inputs).for_search(), method
    )
    return neighbours(vectors_df, SPARSE, k).withColumnRenamed("id", "item_id")


def neighbours_tfidf(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Find each item's exact k nearest neighbours by TF-IDF, padding with zero-similarity items if needed."""
    return _neighbours_by_terms(Inputs(spark, data_dir), "tfidf", k)


def neighbours_bow(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Find each item's exact k nearest neighbours by term counts, padding with zero-similarity items if needed."""
    return _neighbours_by_terms(Inputs(spark, data_dir), "bow", k)


def method_agreement(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Count each item's top-k neighbour overlap for every pair of methods, to help choose a method."""
    inputs = Inputs(spark, data_dir)
    dense = inputs.item_vectors()

    def find_sparse_knn() -> list[DataFrame]:
        sparse = checkpoint(build_catalogue_term_vectors(inputs).for_search())
        searches = (
            lambda name=name: neighbours(sparse_vectors(sparse, name), SPARSE, k)
            for name in ("bow", "tfidf")
        )
        return run_concurrently(spark, *searches)

    (bow, tfidf), dense_knn = run_concurrently(
        spark, find_sparse_knn, lambda: checkpoint(neighbours(dense, DENSE, k))
    )
    overlaps = similarity_summaries.list_overlaps(
        {"bow": bow, "tfidf": tfidf, "dense": dense_knn}
    )
    items = inputs.items().join(
        dense.selectExpr("id", "true AS has_vector"), "id", "left"
    )
    return items.join(overlaps, "id", "left").selectExpr(
        "id AS item_id",
        "coalesce(bow_tfidf, 0) AS bow_tfidf",
        *(
            f"if(has_vector, coalesce({name}, 0), NULL) AS {name}"
            for name in ("bow_dense", "tfidf_dense")
        ),
    )


def similarity_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of each item's cosine similarity to all others, to find generic or outlier items."""
    matrix = ItemMatrix.dense(Inputs(spark, data_dir).item_vectors())
    return similarity_summaries.row_summaries(matrix).withColumnRenamed("id", "item_id")


def similar_pages(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the top-k related pages for each source page, ranked by mean pairwise item similarity."""
    items = Inputs(spark, data_dir).item_vectors("url_origem")
    related_pages = similarity_summaries.related_groups(
        items, "url_origem", STORED_VECTOR_WIDTH.of(spark), k
    )
    return related_pages.withColumnRenamed("other", "other_url")


def item_families(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SIMILARITY_THRESHOLDS["dense"],
) -> DataFrame:
    """Group items into variant families: the connected components of the dense vector similarity graph."""
    return find_families(
        Inputs(spark, data_dir).item_vectors(), DENSE, threshold
    ).withColumnRenamed("id", "item_id")


def recommendation_exposure(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Count how often each item is a top-k neighbour of other items, to find hubs and items never recommended."""
    items = Inputs(spark, data_dir).item_vectors("url_origem")
    knn_df = neighbours(items.select("id", "vector"), DENSE, k)
    return similarity_summaries.exposure(
        knn_df, items.select("id", "url_origem")
    ).withColumnRenamed("id", "item_id")
