"""DuckDB reference queries for the similarity jobs, using brute-force pairwise comparison."""

from itemlens.plans.shared_sql import (
    CATALOGUE_TERMS,
    DENSE_RANKS,
    POINTS,
    dense_scores_sql,
    ranked_cte,
    sparse_scores_sql,
)

_SCORES = f"{POINTS}, scores(id, other_id, similarity) AS ({dense_scores_sql()})"

SIMILAR_DENSE_PAIRS = f"""WITH {_SCORES}
SELECT a.id AS item_id, other_id, a.nome, b.nome AS other_nome, similarity
FROM scores JOIN points a USING (id) JOIN points b ON b.id = other_id
WHERE a.id < b.id AND round(similarity, 9) >= 0.9"""

SIMILAR_TFIDF_PAIRS = f"""WITH {CATALOGUE_TERMS}
SELECT a.id AS item_id, b.id AS other_id, sum(a.weight * b.weight) AS similarity
FROM tfidf a JOIN tfidf b USING (term) WHERE a.id < b.id GROUP BY ALL HAVING round(similarity, 9) >= 0.8"""

SIMILAR_BOW_PAIRS = f"""WITH {CATALOGUE_TERMS}
SELECT a.id AS item_id, b.id AS other_id, sum(a.weight * b.weight) AS similarity, count(*) AS shared_terms
FROM bow a JOIN bow b USING (term) WHERE a.id < b.id GROUP BY ALL HAVING round(similarity, 9) >= 0.9"""

DENSE_NEIGHBOURS = f"""WITH {DENSE_RANKS}
SELECT id AS item_id, rank, other_id, similarity FROM dense_ranks WHERE rank <= 5"""

TFIDF_NEIGHBOURS = f"""WITH {CATALOGUE_TERMS}, {ranked_cte("ranks", sparse_scores_sql("tfidf"))}
SELECT id AS item_id, rank, other_id, similarity FROM ranks WHERE rank <= 5"""

BOW_NEIGHBOURS = f"""WITH {CATALOGUE_TERMS}, {ranked_cte("ranks", sparse_scores_sql("bow"))}
SELECT id AS item_id, rank, other_id, similarity FROM ranks WHERE rank <= 5"""

NEIGHBOUR_OVERLAPS = f"""WITH {CATALOGUE_TERMS}, {DENSE_RANKS},
{ranked_cte("bow_ranks", sparse_scores_sql("bow"))}, {ranked_cte("tfidf_ranks", sparse_scores_sql("tfidf"))},
lists AS (
    SELECT id AS item_id, id IN (SELECT id FROM points) AS has_vector,
        ARRAY(SELECT other_id FROM bow_ranks r WHERE r.id = corpus.id AND rank <= 5) AS by_counts,
        ARRAY(SELECT other_id FROM tfidf_ranks r WHERE r.id = corpus.id AND rank <= 5) AS by_weights,
        ARRAY(SELECT other_id FROM dense_ranks r WHERE r.id = corpus.id AND rank <= 5) AS by_vector
    FROM corpus)
SELECT item_id, len(list_intersect(by_counts, by_weights))::INT AS bow_tfidf,
    CASE WHEN has_vector THEN len(list_intersect(by_counts, by_vector))::INT END AS bow_dense,
    CASE WHEN has_vector THEN len(list_intersect(by_weights, by_vector))::INT END AS tfidf_dense
FROM lists"""

SIMILARITY_ROW_MOMENTS = f"""WITH {_SCORES}
SELECT id AS item_id, avg(similarity) AS mean_similarity, stddev_pop(similarity) AS sd_similarity
FROM points LEFT JOIN scores USING (id) GROUP BY id"""

_PAGE_SCORES = """SELECT a.url_origem, b.url_origem, avg(list_dot_product(a.u, b.u))
    FROM points a, points b WHERE a.url_origem != b.url_origem GROUP BY ALL"""

RELATED_PAGES = f"""WITH {POINTS}, {ranked_cte("ranks", _PAGE_SCORES)}
SELECT id AS url_origem, rank, other_id AS other_url, similarity AS mean_similarity FROM ranks WHERE rank <= 3"""

FAMILIES = f"""WITH RECURSIVE {_SCORES},
links AS MATERIALIZED (SELECT id, other_id FROM scores WHERE round(similarity, 9) >= 0.9),
reached(item_id, id) AS (SELECT id, id FROM points UNION SELECT item_id, other_id FROM reached JOIN links USING (id))
SELECT item_id, min(id) AS family_id, count(*) AS family_size FROM reached GROUP BY item_id"""

LIST_EXPOSURE = f"""WITH {DENSE_RANKS},
entries AS (SELECT other_id, rank, url_origem AS owner_page FROM dense_ranks JOIN points USING (id) WHERE rank <= 5)
SELECT id AS item_id, count(rank) AS times_listed, count(*) FILTER (rank = 1) AS times_first,
    count(*) FILTER (owner_page != url_origem) AS from_other_pages
FROM points LEFT JOIN entries ON other_id = id GROUP BY id"""
