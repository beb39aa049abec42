"""DuckDB reference queries for the jobs built on the vectorization run."""

from itemlens.plans.shared_sql import (
    CATALOGUE_TERMS,
    CURRENT_ITEMS,
    encoded,
    length,
    ranked_cte,
    sparse_scores_sql,
    term_ctes,
)
from itemlens.plans.vectors_sql import ENCODED_ITEMS_CTES

_SUMMARIES_CTE = """summaries AS (
    SELECT id AS item_id, count(term) AS kept_terms, coalesce(sum(term_count), 0)::BIGINT AS bow_sum,
        coalesce(sum(weight), 0) AS tfidf_sum, any_value(magnitude) AS dense_abs_sum
    FROM (SELECT id, list_sum(list_transform(u, lambda x: abs(x))) AS magnitude FROM encoded)
    LEFT JOIN tfidf USING (id) GROUP BY id)"""

ENCODED_PHRASES = encoded(
    "phrases", "SELECT DISTINCT phrase, phrase FROM user_requests WHERE kind = 'query'"
)

ITEM_VECTOR_SUMMARIES = f"WITH {CATALOGUE_TERMS}, {ENCODED_ITEMS_CTES}, {_SUMMARIES_CTE} SELECT * FROM summaries"

_CURRENT_TEXTS = "SELECT item_id, lemmas FROM current_items"

CURRENT_VECTOR_SUMMARIES = f"""WITH {CURRENT_ITEMS}, {term_ctes(_CURRENT_TEXTS)},
{encoded("encoded", _CURRENT_TEXTS)}, {_SUMMARIES_CTE},
earlier AS (SELECT item_id, coalesce(lemmas, '') AS old_text FROM prepared_items)
SELECT summaries.*, CASE WHEN coalesce(lemmas, '') = old_text THEN 'kept'
        WHEN coalesce(lemmas, '') IN (SELECT old_text FROM earlier) THEN 'copied' ELSE 'encoded' END AS origin
FROM summaries JOIN current_items USING (item_id) LEFT JOIN earlier USING (item_id)"""


def phrase_ranks(table: str) -> str:
    """Build the ``phrase_ranks`` CTE, ranking all items in ``table`` for each query phrase with a nonzero vector."""
    scores = f"SELECT q.id, i.id, list_dot_product(q.u, i.u) FROM phrases q, {table} i WHERE {length('q.v')} > 0"
    return f"{ENCODED_PHRASES}, {ranked_cte('phrase_ranks', scores, ties='DESC')}"


ENCODED_SEARCH_HITS = f"""WITH {ENCODED_ITEMS_CTES}, {phrase_ranks("encoded")}
SELECT id AS phrase, rank, item_id, similarity, nome, url_origem
FROM phrase_ranks JOIN prepared_items ON item_id = other_id WHERE rank <= 5"""

DOCUMENT_WEIGHTS = f"""WITH {term_ctes("SELECT doc_id, text FROM documents")}
SELECT id AS doc_id, term, term_count, weight FROM tfidf"""

NEAREST_DOCUMENTS = f"""WITH {term_ctes("SELECT doc_id, text FROM documents")},
{ranked_cte("ranks", sparse_scores_sql("tfidf"))},
held AS (SELECT id, list(term) AS terms FROM tfidf GROUP BY id)
SELECT ranks.id AS doc_id, rank, other_id, similarity,
    coalesce(len(list_intersect(a.terms, b.terms)), 0) AS shared_terms
FROM ranks LEFT JOIN held a USING (id) LEFT JOIN held b ON b.id = other_id WHERE rank <= 5"""

CHANGED_ITEMS = f"""WITH {CURRENT_ITEMS}
SELECT item_id, floor(item_id / 100)::BIGINT AS bucket,
    CASE WHEN old.item_id IS NULL THEN 'added' WHEN new.item_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM prepared_items old FULL JOIN current_items new USING (item_id)
WHERE change != 'changed' OR coalesce(old.lemmas, '') != coalesce(new.lemmas, '')"""
