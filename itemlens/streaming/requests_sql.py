"""DuckDB reference queries that compute the final output of the request streams from the full input tables."""

from itemlens.plans.recommendation_sql import (
    DENSE_NAME_ANSWERS,
    DENSE_QUERY_ANSWERS,
    DENSE_SUBSTITUTE_ANSWERS,
)

ALL_DENSE_RESPONSES = f"""SELECT request_id, kind, rank, item_id, nome, similarity FROM (
    SELECT *, 'name' AS kind FROM ({DENSE_NAME_ANSWERS})
    UNION ALL SELECT *, 'query' FROM ({DENSE_QUERY_ANSWERS})
    UNION ALL SELECT *, 'substitutes' FROM ({DENSE_SUBSTITUTE_ANSWERS}))"""

DAILY_UNKNOWN_NAMES = """SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, phrase,
    count(DISTINCT request_id) AS requests,
    (SELECT min(item_id) FROM prepared_items WHERE lower(trim(nome, ' ')) = lower(trim(phrase, ' '))) AS near_item_id
FROM user_requests
WHERE kind IN ('name', 'substitutes') AND phrase IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM prepared_items WHERE nome = phrase)
GROUP BY request_day, phrase"""
