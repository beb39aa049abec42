"""DuckDB reference queries for the refresh jobs, recomputing every result from scratch."""

from itemlens.plans.shared_sql import (
    CATALOGUE_TERMS,
    CURRENT_ITEMS,
    DENSE_RANKS,
    dense_scores_sql,
    encoded,
    ranked_cte,
    terms,
    unit_vectors_cte,
    is_valid_vector_sql,
    term_weights_cte,
)

MERGED_CATALOGUE = f"WITH {CURRENT_ITEMS} SELECT * FROM current_items"

UPDATE_WEIGHTS = f"""WITH {CATALOGUE_TERMS}, {CURRENT_ITEMS},
{term_weights_cte("updated", "SELECT item_id, lemmas FROM deciding WHERE NOT is_removed")}
SELECT id AS item_id, term, weight FROM updated"""

VOCABULARY_CHANGES = f"""WITH {CURRENT_ITEMS},
frequencies AS (
    SELECT term, count(*) FILTER (NOT is_current) AS old_df, count(*) FILTER (is_current) AS new_df
    FROM (SELECT is_current, unnest(list_distinct({terms("lemmas")})) AS term FROM (
        SELECT lemmas, false AS is_current FROM prepared_items UNION ALL SELECT lemmas, true FROM current_items))
    GROUP BY term),
pruned AS (
    SELECT *, old_df BETWEEN 2 AND 0.95 * (SELECT count(*) FROM prepared_items) AS was_kept,
        new_df BETWEEN 2 AND 0.95 * (SELECT count(*) FROM current_items) AS is_kept FROM frequencies)
SELECT term, CASE WHEN NOT was_kept THEN 'entered' WHEN NOT is_kept THEN 'left' ELSE 'stayed' END AS status,
    old_df, new_df,
    CASE WHEN is_kept THEN ln((1 + (SELECT count(*) FROM current_items)) / (1 + new_df)) + 1 END AS new_idf
FROM pruned WHERE was_kept OR is_kept"""

CURRENT_ENCODINGS = f"""WITH {CURRENT_ITEMS}, {encoded("encoded", "SELECT item_id, lemmas FROM current_items")}
SELECT c.item_id, CASE WHEN p.item_id IS NULL THEN 'added'
        WHEN coalesce(c.lemmas, '') != coalesce(p.lemmas, '') THEN 'encoded_again' ELSE 'reused' END AS status,
    u[1] AS first_component, list_sum(list_transform(u, lambda x: abs(x))) AS abs_sum
FROM current_items c JOIN encoded ON id = c.item_id LEFT JOIN prepared_items p ON p.item_id = c.item_id"""

_CURRENT_VECTORS = f"""SELECT id, v FROM points WHERE id NOT IN (SELECT item_id FROM deciding)
    UNION ALL SELECT item_id, embedding::DOUBLE[] FROM deciding WHERE NOT is_removed AND {is_valid_vector_sql("embedding")}"""

CURRENT_NEIGHBOURS = f"""WITH {CURRENT_ITEMS}, {DENSE_RANKS}, {unit_vectors_cte("current_points", _CURRENT_VECTORS)},
{ranked_cte("ranks", dense_scores_sql("current_points"))}
SELECT id AS item_id, rank, other_id, similarity, was_listed IS NULL AS is_new
FROM ranks LEFT JOIN (SELECT id, other_id, true AS was_listed FROM dense_ranks WHERE rank <= 5) USING (id, other_id)
WHERE rank <= 5"""
