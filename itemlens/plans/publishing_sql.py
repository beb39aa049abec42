"""DuckDB reference query for lookups in a published item store, run against the store's source tables."""

from itemlens.plans.shared_sql import length, is_valid_vector_sql

ITEMS_OF_REQUESTED_NAMES = f"""
SELECT phrase, if(item_id IS NULL, 0, row_number() OVER (PARTITION BY phrase ORDER BY item_id)) AS match_no,
    item_id, voc, lvl, url_origem, CASE WHEN {is_valid_vector_sql("embedding")} THEN {length("embedding")} END AS vector_length
FROM (SELECT DISTINCT phrase FROM user_requests WHERE kind IN ('name', 'substitutes') AND phrase IS NOT NULL)
LEFT JOIN prepared_items ON nome = phrase LEFT JOIN item_vectors USING (item_id)"""
