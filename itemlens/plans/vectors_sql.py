"""DuckDB reference queries for the vocabulary and vector jobs."""

from itemlens.plans.shared_sql import (
    CATALOGUE_TERMS,
    encoded,
    length,
    unit_vectors_cte,
    is_valid_vector_sql,
)

ENCODED_ITEMS_CTES = encoded("encoded", "SELECT item_id, lemmas FROM prepared_items")

VOCABULARY = f"WITH {CATALOGUE_TERMS} SELECT * FROM vocabulary"

TERM_COUNTS = (
    f"WITH {CATALOGUE_TERMS} SELECT id AS item_id, term, term_idx, term_count FROM bow"
)

TFIDF_WEIGHTS = f"WITH {CATALOGUE_TERMS} SELECT id AS item_id, term, weight FROM tfidf"

ENCODED_COMPONENTS = f"""WITH {ENCODED_ITEMS_CTES}
SELECT id AS item_id, unnest(range(64))::INT AS dim, unnest(u) AS component FROM encoded"""

HASHED_COMPONENTS = f"""WITH {CATALOGUE_TERMS},
sums AS (
    SELECT id, (('0x' || md5(term)[1:8])::BIGINT % 256)::INT AS dim,
        sum(CASE WHEN ('0x' || md5(term)[9])::INT % 2 = 0 THEN weight ELSE -weight END) AS total
    FROM tfidf GROUP BY ALL HAVING abs(total) >= 1e-9)
SELECT id AS item_id, dim, total / sqrt(sum(total ** 2) OVER (PARTITION BY id)) AS component FROM sums"""

PAGE_TOP_TERMS = f"""WITH {CATALOGUE_TERMS},
items AS (SELECT item_id AS id, url_origem, count(*) OVER (PARTITION BY url_origem) AS size FROM prepared_items),
means AS (SELECT url_origem, term, sum(weight) / any_value(size) AS mean_weight, count(*) AS item_count
    FROM tfidf JOIN items USING (id) GROUP BY ALL)
SELECT url_origem, (row_number() OVER (PARTITION BY url_origem ORDER BY round(mean_weight, 9) DESC, term))::INT AS rank,
    term, mean_weight, item_count
FROM means QUALIFY rank <= 10"""

TOP_TERM_MATRIX_LINES = f"""WITH {CATALOGUE_TERMS},
chosen AS (SELECT term FROM vocabulary ORDER BY df DESC, term LIMIT 500)
SELECT 0::BIGINT AS line_no, string_agg(term, ';' ORDER BY term) AS line FROM chosen
UNION ALL
SELECT row_number() OVER (ORDER BY id), string_agg(coalesce(term_count, 0), ';' ORDER BY term)
FROM (SELECT id, term FROM corpus, chosen) LEFT JOIN bow USING (id, term) GROUP BY id"""

_VALID_STORED_VECTORS = f"SELECT item_id, embedding::DOUBLE[] AS v FROM item_vectors WHERE {is_valid_vector_sql('embedding')}"

STORED_UNIT_COMPONENTS = f"""WITH {unit_vectors_cte("scaled", _VALID_STORED_VECTORS)}
SELECT item_id, unnest(range(64))::INT AS dim, unnest(u) AS component FROM scaled"""

VECTOR_AUDIT = f"""SELECT item_id, CASE
    WHEN url_origem IS NULL THEN 'no_item'
    WHEN embedding IS NULL THEN 'no_vector'
    WHEN len(embedding) != 64 THEN 'wrong_size'
    WHEN vector_length IS NULL THEN 'not_finite'
    WHEN vector_length = 0 THEN 'zero'
    WHEN abs(vector_length - 1) > 0.001 THEN 'not_unit'
    ELSE 'ok' END AS status, vector_length
FROM (SELECT *, CASE WHEN {is_valid_vector_sql("embedding")} THEN {length("embedding")} END AS vector_length
    FROM prepared_items FULL JOIN item_vectors USING (item_id))"""
