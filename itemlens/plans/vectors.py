"""Jobs that build the catalogue's vocabulary and each of its sparse and dense vector representations."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from itemlens.conventions import VECTOR_DIM
from itemlens.functions import text, vectors
from itemlens.functions.sql import array_of, quoted
from itemlens.operators import term_matrix
from itemlens.operators.encoders import WordVectorEncoder, learn_word_vectors
from itemlens.operators.ordering import sort_for_write
from itemlens.operators.skip_gram import SkipGram, train_skip_gram
from itemlens.operators.term_vectors import TermVectors, select_texts
from itemlens.plans.reporting import quarantine_rows
from itemlens.settings import STORED_VECTOR_WIDTH
from itemlens.sources.exports import MATRIX_NAMES
from itemlens.sources.files import with_positions
from itemlens.sources.formats import CSV, SEMICOLON_CSV
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import run_concurrently, stage


def invalid_vector_reason_sql(expected_dim: int) -> str:
    """Return SQL for the reason a stored ``embedding`` is invalid, or null if it is valid."""
    return f"""CASE
        WHEN embedding IS NULL THEN 'no_vector'
        WHEN size(embedding) != {expected_dim} THEN 'wrong_size'
        WHEN NOT {vectors.all_finite("embedding")} THEN 'not_finite' END"""


def load_catalogue_texts(inputs: Inputs, *extra_columns: str) -> DataFrame:
    """Load ``id, text`` and any extra columns for every catalogue item."""
    return select_texts(
        inputs.table("prepared_items", spread_by="item_id"),
        "item_id",
        "lemmas",
        *extra_columns,
    )


def build_catalogue_term_vectors(inputs: Inputs, *extra_columns: str) -> TermVectors:
    """Compute the catalogue's term counts and pruned vocabulary."""
    return TermVectors.fit(load_catalogue_texts(inputs, *extra_columns))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms found in at least two and at most 95% of the items, with their index and IDF."""
    vocabulary = (
        build_catalogue_term_vectors(Inputs(spark, data_dir))
        .require_terms()
        .indexed()
        .vocabulary
    )
    return vocabulary.frame.select("term", "term_idx", "df", "occurrences", "idf")


def bow_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each item."""
    counts = build_catalogue_term_vectors(Inputs(spark, data_dir)).indexed().counts()
    return counts.selectExpr("id AS item_id", "term", "term_idx", "term_count")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each item, L2-normalized per item."""
    return (
        build_catalogue_term_vectors(Inputs(spark, data_dir))
        .weights()
        .selectExpr("id AS item_id", "term", "weight")
    )


def top_terms_per_page(
    spark: SparkSession, data_dir: str, num_terms: int = 10
) -> DataFrame:
    """Return the terms with the highest mean TF-IDF weight for each source page."""
    return build_catalogue_term_vectors(
        Inputs(spark, data_dir), "url_origem"
    ).top_terms("url_origem", num_terms)


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each item's text as the L2-normalized sum of its lexicon word vectors."""
    inputs = Inputs(spark, data_dir)
    encoded = WordVectorEncoder(inputs.table("lexicon")).encode(
        load_catalogue_texts(inputs)
    )
    return encoded.selectExpr("id AS item_id", "posexplode(vector) AS (dim, component)")


def hashed_dense_vectors(
    spark: SparkSession, data_dir: str, num_buckets: int = 256
) -> DataFrame:
    """Apply signed feature hashing to the TF-IDF vectors, producing fixed-size vectors without an encoder."""
    return (
        build_catalogue_term_vectors(Inputs(spark, data_dir))
        .hashed(num_buckets)
        .withColumnRenamed("id", "item_id")
    )


def learned_item_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn word vectors from the catalogue text, store them, and average them into item vectors."""
    texts = load_catalogue_texts(Inputs(spark, data_dir))
    vectors_table = Outputs(spark, output_dir).table(
        "word_vectors", "word string, word_vector array<double>"
    )
    vectors_table.replace(learn_word_vectors(texts, TermVectors.fit(texts)))
    encoded = WordVectorEncoder(
        vectors_table.read(), "learned-word-vectors", VECTOR_DIM, text.terms
    ).encode(texts)
    return encoded.selectExpr(
        "id AS item_id", "known_words AS terms_used", "vector AS embedding"
    )


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: SkipGram = SkipGram(),
) -> DataFrame:
    """Train skip-gram word vectors, and store them along with the per-epoch loss.

    The stored table can be passed directly to ``WordVectorEncoder`` or the ``--word-vectors`` option.
    """
    texts = load_catalogue_texts(Inputs(spark, data_dir))
    outputs = Outputs(spark, output_dir)
    word_vectors, losses = train_skip_gram(texts, TermVectors.fit(texts), training)
    loss_history = pa.table(
        {
            "epoch": pa.arange(1, len(losses) + 1),
            "mean_loss": pa.array(losses, pa.float64()),
        }
    )
    vectors_table, _ = run_concurrently(
        spark,
        lambda: outputs.table("word_vectors", word_vectors.schema).replace(
            word_vectors
        ),
        lambda: outputs.table("training_loss", file_format=SEMICOLON_CSV).replace(
            spark.createDataFrame(loss_history)
        ),
    )
    return vectors_table.read()


def write_term_matrices(
    model: TermVectors, outputs: Outputs, num_terms: int = 500
) -> list[str]:
    """Write count and TF-IDF matrices of the top terms by document frequency as semicolon CSV; return the terms."""
    terms = term_matrix.widespread_terms(model.require_terms(), num_terms)
    lines = stage(term_matrix.matrix_lines(model, terms))

    def write_matrix(method: str) -> None:
        # Lines contain no commas or quotes, so a single-column comma-delimited CSV writes them verbatim.
        sorted_df = sort_for_write(lines, ["id"]).select(method).toDF(";".join(terms))
        outputs.table(MATRIX_NAMES[method], file_format=CSV).replace(sorted_df)

    run_concurrently(
        outputs.spark, lambda: write_matrix("bow"), lambda: write_matrix("tfidf")
    )
    return terms


def read_term_matrix(outputs: Outputs, method: str, terms: Sequence[str]) -> DataFrame:
    """Eagerly read a saved matrix as a 1-based ``line no`` (a name no term can have) and one column per term."""
    # Read columns by position, because a term may collide with one of Spark's hidden file metadata columns.
    schema = ", ".join(
        f"_{index} {'bigint' if method == 'bow' else 'double'}"
        for index in range(len(terms))
    )
    matrix_table = outputs.table(MATRIX_NAMES[method], schema, SEMICOLON_CSV)
    lines = with_positions(matrix_table.read(), "place", "array(*) AS cells")
    term_columns = (
        f"cells[{index}] AS {quoted(term)}" for index, term in enumerate(terms)
    )
    return lines.frame.selectExpr("place + 1 AS `line no`", *term_columns)


def export_top_term_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_terms: int = 500,
) -> DataFrame:
    """Export count and TF-IDF matrices of the top terms by document frequency; read back the count matrix lines."""
    outputs = Outputs(spark, output_dir)
    terms = write_term_matrices(
        build_catalogue_term_vectors(Inputs(spark, data_dir)), outputs, num_terms
    )
    counts, _ = run_concurrently(
        spark,
        *(partial(read_term_matrix, outputs, name, terms) for name in ("bow", "tfidf")),
    )
    line_expr = f"array_join(CAST({array_of(terms)} AS array<string>), ';') AS line"
    data_lines = counts.selectExpr("`line no` AS line_no", line_expr)
    return data_lines.union(
        spark.sql("SELECT 0L, :header", {"header": ";".join(terms)})
    )


def export_dense_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """L2-normalize the stored vectors, export them as semicolon-delimited CSV, and read back their components."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    dims = [f"`{dim}`" for dim in range(STORED_VECTOR_WIDTH.of(spark))]
    table = outputs.table(
        MATRIX_NAMES["dense"],
        f"item_id bigint, {' double, '.join(dims)} double",
        SEMICOLON_CSV,
    )
    normalized_df = inputs.stored_vectors().selectExpr(
        "id AS item_id", f"{vectors.unit('vector')} AS vector"
    )
    wide_df = normalized_df.selectExpr(
        "item_id", *(f"vector[{index}] AS {name}" for index, name in enumerate(dims))
    )
    reasons = inputs.table("item_vectors").selectExpr(
        "item_id", f"{invalid_vector_reason_sql(len(dims))} AS reason"
    )
    run_concurrently(
        spark,
        lambda: table.replace(wide_df),
        lambda: quarantine_rows(
            outputs.table("left_out"),
            reasons.where("reason IS NOT NULL"),
            "vectors were left out",
        ),
    )
    return table.read().selectExpr(
        "item_id", f"posexplode(array({', '.join(dims)})) AS (dim, component)"
    )


def audit_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored vectors against the catalogue before downstream use, returning a status per item."""
    inputs = Inputs(spark, data_dir)
    dim = STORED_VECTOR_WIDTH.of(spark)
    checks = inputs.table("item_vectors").selectExpr(
        "item_id",
        f"{invalid_vector_reason_sql(dim)} AS defect",
        f"if({vectors.is_valid_vector('embedding', dim)}, {vectors.length('embedding')}, NULL) AS vector_length",
    )
    status_expr = """CASE
        WHEN is_item IS NULL THEN 'no_item'
        WHEN vector_length IS NULL THEN coalesce(defect, 'no_vector')
        WHEN vector_length = 0 THEN 'zero'
        WHEN abs(vector_length - 1) > 0.001 THEN 'not_unit'
        ELSE 'ok' END"""
    joined_df = (
        inputs.table("prepared_items")
        .selectExpr("item_id", "true AS is_item")
        .join(checks, "item_id", "full")
    )
    return joined_df.selectExpr("item_id", f"{status_expr} AS status", "vector_length")
