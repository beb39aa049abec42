"""Free-text search. Phrases have the columns ``id, text, phrase, k, uses``; a query is a phrase with its vector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions import text, vectors
from itemlens.operators.encoders import Encoder
from itemlens.operators.joins import lookup_join
from itemlens.operators.requests import MALFORMED_REASON, SearchCatalogue
from itemlens.operators.search import find_nearest
from itemlens.operators.term_vectors import TermVectors, count_terms, sparse_vectors
from itemlens.operators.text_preparation import Lexicon
from itemlens.staging import Staged, checkpoint, stage


def distinct_phrases(requests: DataFrame) -> DataFrame:
    """Deduplicate free-text requests by phrase, using the largest requested result count (``wanted``) as ``k``."""
    valid_requests = requests.where(
        "kind = 'query' AND phrase IS NOT NULL AND wanted > 0"
    )
    aggregations = (
        expr("min(request_id) AS id"),
        expr("max(wanted) AS k"),
        expr("count(1) AS uses"),
    )
    return (
        valid_requests.groupBy("phrase")
        .agg(*aggregations)
        .selectExpr("id", "phrase AS text", "phrase", "k", "uses")
    )


def lemmatize_phrases(phrases: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lemmatise each phrase's ``text`` in the same way as item text. Token order is not preserved."""
    tokens = phrases.selectExpr(
        "id", f"explode({text.tokens(text.normalize_text('text'))}) AS token"
    )
    non_stopwords = lexicon.look_up(tokens).where("NOT is_stopword")
    lemmas = non_stopwords.groupBy("id").agg(
        expr("array_join(collect_list(lemma), ' ') AS text")
    )
    return lemmas.join(phrases.drop("text"), "id")


def build_dense_queries(phrases: DataFrame, encoder: Encoder) -> Staged:
    """Encode phrases as dense vectors, keeping only those with a non-zero vector."""
    encoded = encoder.encode(phrases).where(vectors.is_nonzero("vector"))
    return stage(
        encoded.select("id", "phrase", "k", "uses", "vector"),
        longest="max(k)",
        uses="sum(uses)",
    )


def build_tfidf_queries(phrases: DataFrame, model: TermVectors) -> Staged:
    """Encode phrases as TF-IDF vectors, dropping those with no term in the catalogue's vocabulary."""
    term_counts = checkpoint(count_terms(phrases))
    encoded = sparse_vectors(model.applied_to(term_counts).for_search(), "tfidf")
    return stage(
        encoded.where("size(terms) > 0").join(term_counts.drop("terms"), "id"),
        longest="max(k)",
    )


def search_phrases(
    queries: Staged, catalogue: SearchCatalogue, high_ids_first: bool = True
) -> Staged:
    """Return the top ``k`` items for each query's ``phrase``. By default, ties are broken by descending item id."""
    query_vectors = queries.select("* EXCEPT (phrase)")
    hits = find_nearest(
        query_vectors,
        catalogue.vectors,
        catalogue.space,
        skip_self=False,
        high_ids_first=high_ids_first,
    )
    return catalogue.describe(
        hits.join(queries.select("id", "phrase").for_join(), "id").drop("id")
    )


def answer_queries(requests: Staged, hits: Staged) -> DataFrame:
    """Join each free-text request to the top ``wanted`` hits for its phrase."""
    return lookup_join(requests.frame.where("kind = 'query'"), hits, ["phrase"]).where(
        "rank <= wanted"
    )


def get_rejected_queries(requests: Staged, queries: Staged) -> DataFrame:
    """Return ``request_id, kind, phrase, reason`` for free-text requests that are malformed or not in ``queries``."""
    joined = lookup_join(
        requests.frame.where("kind = 'query'"),
        queries.select("phrase", "id"),
        ["phrase"],
        "left",
    )
    reason_sql = (
        f"coalesce({MALFORMED_REASON}, if(id IS NULL, 'no_known_word', NULL)) AS reason"
    )
    return joined.selectExpr("request_id", "kind", "phrase", reason_sql).where(
        "reason IS NOT NULL"
    )
