"""DuckDB reference queries for the recommendation jobs, using brute-force ranking of all items."""

from itemlens.plans.shared_sql import (
    CATALOGUE_TERMS,
    CURRENT_ITEMS,
    DENSE_RANKS,
    POINTS,
    dense_scores_sql,
    fits,
    length,
    number,
    ranked_cte,
    sparse_scores_sql,
    term_weights_cte,
)
from itemlens.plans.text_sql import is_stopword, normalize_text_sql
from itemlens.plans.vector_run_sql import ENCODED_PHRASES, phrase_ranks

_REQUESTS = f"""items AS (SELECT *, {number("lvl")} AS level FROM prepared_items),
requests AS (
    SELECT DISTINCT request_id, kind, phrase, top_k, lvl_tolerance, lower(coalesce(vector_method, 'dense')) AS method,
        coalesce(top_k, CASE kind WHEN 'substitutes' THEN 10 ELSE 5 END)::BIGINT AS k,
        (SELECT min(item_id) FROM items WHERE nome = phrase) AS base_id
    FROM user_requests)"""

_ANSWER_COLUMNS = "rank, b.item_id, b.nome, b.voc, b.lvl, similarity, b.url_origem"

_DENSE = f"{_REQUESTS}, {DENSE_RANKS}, ranks AS (SELECT *, 'dense' AS vector_method FROM dense_ranks)"

_SPARSE = f"""{_REQUESTS}, {CATALOGUE_TERMS},
{ranked_cte("bow_ranks", sparse_scores_sql("bow"))}, {ranked_cte("tfidf_ranks", sparse_scores_sql("tfidf"))},
ranks AS (SELECT *, 'bow' AS vector_method FROM bow_ranks UNION ALL SELECT *, 'tfidf' FROM tfidf_ranks)"""

_CANDIDATES = """FROM requests JOIN ranks ON id = base_id AND vector_method = method
    JOIN items a ON a.item_id = base_id JOIN items b ON b.item_id = other_id"""

_NEAREST = f"{_ANSWER_COLUMNS} {_CANDIDATES} WHERE kind = 'name' AND rank <= k"

_COMPATIBLE_SUBSTITUTES = f"""{_ANSWER_COLUMNS} {_CANDIDATES}
WHERE kind = 'substitutes' AND rank <= 3 * k AND {fits("coalesce(lvl_tolerance, 20)")}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) <= k"""

DENSE_NAME_ANSWERS = f"WITH {_DENSE} SELECT request_id, {_NEAREST}"

DENSE_SUBSTITUTE_ANSWERS = f"WITH {_DENSE} SELECT request_id, {_COMPATIBLE_SUBSTITUTES}"

PREFILTERED_SUBSTITUTE_ANSWERS = f"""WITH {_DENSE},
fitting AS (SELECT request_id, {_ANSWER_COLUMNS}, k, row_number() OVER (PARTITION BY request_id ORDER BY rank) AS place
    {_CANDIDATES} WHERE kind = 'substitutes' AND {fits("coalesce(lvl_tolerance, 20)")})
SELECT * EXCLUDE (k, place) REPLACE (place::INT AS rank) FROM fitting WHERE place <= k"""

SPARSE_NAME_ANSWERS = f"WITH {_SPARSE} SELECT request_id, vector_method, {_NEAREST}"

SPARSE_SUBSTITUTE_ANSWERS = (
    f"WITH {_SPARSE} SELECT request_id, vector_method, {_COMPATIBLE_SUBSTITUTES}"
)

DENSE_QUERY_ANSWERS = f"""WITH {_REQUESTS}, {POINTS}, {phrase_ranks("points")}
SELECT request_id, {_ANSWER_COLUMNS} FROM requests JOIN phrase_ranks ON id = phrase JOIN items b ON b.item_id = other_id
WHERE kind = 'query' AND rank <= k"""

_QUERY_LEMMAS = f"""SELECT request_id, string_agg(coalesce(nullif(lower(lemma), ''), token), ' ')
    FROM (SELECT request_id, unnest(string_split({normalize_text_sql("phrase")}, ' ')) AS token
        FROM requests WHERE kind = 'query')
    LEFT JOIN lexicon ON word = token WHERE NOT {is_stopword("token")} GROUP BY request_id"""


def _query_answers_sql(items_table: str, weights_table: str) -> str:
    scores_sql = f"SELECT q.id, i.id, sum(q.weight * i.weight) FROM asked q JOIN {weights_table} i USING (term) GROUP BY ALL"
    return f"""{term_weights_cte("asked", _QUERY_LEMMAS)}, {ranked_cte("ranks", scores_sql, ties="DESC")}
SELECT request_id, rank, item_id, nome, similarity, url_origem
FROM requests JOIN ranks ON id = request_id JOIN {items_table} ON item_id = other_id WHERE rank <= k"""


TFIDF_QUERY_ANSWERS = (
    f"WITH {_REQUESTS}, {CATALOGUE_TERMS}, {_query_answers_sql('items', 'tfidf')}"
)

CURRENT_TFIDF_QUERY_ANSWERS = f"""WITH {_REQUESTS}, {CATALOGUE_TERMS}, {CURRENT_ITEMS},
{term_weights_cte("current_weights", "SELECT item_id, lemmas FROM current_items")},
{_query_answers_sql("current_items", "current_weights")}"""

REQUEST_STATUSES = f"""WITH {_REQUESTS}, {POINTS}
SELECT request_id, CASE
        WHEN coalesce(kind, '') NOT IN ('name', 'substitutes', 'query') THEN 'bad_kind'
        WHEN phrase IS NULL THEN 'no_phrase'
        WHEN top_k < 1 THEN 'bad_top_k'
        WHEN kind = 'query' THEN 'ok'
        WHEN method NOT IN ('dense', 'tfidf', 'bow') THEN 'bad_method'
        WHEN base_id IS NULL THEN 'unknown_name'
        WHEN method = 'dense' AND base_id NOT IN (SELECT id FROM points) THEN 'no_vector'
        ELSE 'ok' END AS status,
    CASE WHEN kind IN ('name', 'substitutes') THEN base_id END AS base_item_id,
    CASE WHEN kind IN ('name', 'substitutes') THEN (SELECT count(*) FROM items WHERE nome = phrase) END AS name_matches
FROM requests"""

TOP_QUERY_SCORES = f"""WITH {POINTS}, {ENCODED_PHRASES},
favourite AS (
    SELECT phrase, u FROM user_requests JOIN phrases ON id = phrase WHERE kind = 'query' AND {length("v")} > 0
    GROUP BY phrase, u ORDER BY count(DISTINCT request_id) DESC, phrase LIMIT 1)
SELECT id AS item_id, phrase, list_dot_product(points.u, favourite.u) AS similarity FROM points, favourite"""

COMPATIBLE_NEIGHBOURS = f"""WITH {POINTS}, {ranked_cte("ranks", dense_scores_sql(condition=fits("20")))}
SELECT id AS item_id, rank, other_id, similarity FROM ranks WHERE rank <= 10"""

SUBSTITUTE_YIELDS = f"""WITH {DENSE_RANKS},
passed AS (
    SELECT a.id, least(count(*), 10) AS found FROM dense_ranks JOIN points a USING (id) JOIN points b ON b.id = other_id
    WHERE rank <= 30 AND {fits("20")} GROUP BY a.id)
SELECT trim(voc, ' ') AS voc, count(*) AS item_count, count(*) FILTER (coalesce(found, 0) < 10) AS short_items,
    count(*) FILTER (found IS NULL) AS empty_items, avg(coalesce(found, 0)) AS mean_yield
FROM points LEFT JOIN passed USING (id) GROUP BY 1"""
