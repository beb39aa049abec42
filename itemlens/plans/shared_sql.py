"""DuckDB expressions and CTEs shared by the reference queries of several jobs."""

NULL_MARKERS = "('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"


def terms(text: str) -> str:
    """Return SQL that tokenizes a text into a list of terms."""
    return (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
    )


def is_valid_vector_sql(vector: str) -> str:
    """Return a SQL predicate that checks a list contains exactly 64 finite numbers."""
    return f"coalesce(len({vector}) = 64 AND len(list_filter({vector}, lambda x: isfinite(x))) = 64, false)"


def length(vector: str) -> str:
    """Return SQL for the L2 norm of a vector."""
    return f"sqrt(list_sum(list_transform({vector}, lambda x: x::DOUBLE * x::DOUBLE)))"


def number(column: str) -> str:
    """Return SQL that casts a plain, optionally signed integer or decimal to DOUBLE, and anything else to null."""
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN {column}::DOUBLE END"


def unit_vectors_cte(name: str, vectors_query: str) -> str:
    """Build a CTE that adds ``u``, the L2-normalized form of vector ``v``, to ``vectors_query``."""
    return f"""{name} AS (
    SELECT * EXCLUDE (norm), list_transform(v, lambda x: CASE WHEN norm = 0 THEN 0 ELSE x / norm END) AS u
    FROM (SELECT *, {length("v")} AS norm FROM ({vectors_query})))"""


def term_ctes(corpus_query: str) -> str:
    """Build the ``vocabulary``, ``bow`` and ``tfidf`` CTEs from a query returning ``id, text``."""
    return f"""corpus(id, text) AS ({corpus_query}),
counts AS (SELECT id, term, count(*) AS term_count
    FROM (SELECT id, unnest({terms("text")}) AS term FROM corpus) GROUP BY ALL),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx, count(*) AS df,
        sum(term_count)::BIGINT AS occurrences, ln((1 + (SELECT count(*) FROM corpus)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term HAVING count(*) BETWEEN 2 AND 0.95 * (SELECT count(*) FROM corpus)),
bow AS (SELECT id, term, term_idx, term_count, idf,
        term_count / sqrt(sum(term_count ** 2) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN vocabulary USING (term)),
tfidf AS (SELECT id, term, term_count,
        term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight FROM bow)"""


def term_weights_cte(name: str, texts_query: str) -> str:
    """Build a TF-IDF CTE (``id, term, weight``) for new texts (``id, text``) using the existing ``vocabulary``."""
    return f"""{name} AS (
    SELECT id, term, count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, unnest({terms("text")}) AS term FROM ({texts_query}) t(id, text)) JOIN vocabulary USING (term)
    GROUP BY id, term, idf)"""


def encoded(name: str, texts_query: str) -> str:
    """Build a CTE (``id, v, u``) of summed lexicon word vectors from a query returning ``id, text``."""
    sums_query = rf"""
    WITH texts(id, text) AS ({texts_query}),
    words AS (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+')) AS word FROM texts),
    parts AS (SELECT id, unnest(range(64)) AS dim, unnest(word_vector)::DOUBLE AS x
        FROM words JOIN lexicon USING (word) WHERE {is_valid_vector_sql("word_vector")}
        UNION ALL SELECT id, unnest(range(64)), 0 FROM texts)
    SELECT id, list(x ORDER BY dim) AS v FROM (SELECT id, dim, sum(x) AS x FROM parts GROUP BY ALL) GROUP BY id"""
    return unit_vectors_cte(name, sums_query)


def ranked_cte(name: str, scores_query: str, ties: str = "ASC") -> str:
    """Build a CTE that adds ``rank`` to a query returning ``id, other_id, similarity``."""
    return f"""{name} AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, other_id {ties}))::INT AS rank
    FROM ({scores_query}) t(id, other_id, similarity))"""


def dense_scores_sql(vectors_table: str = "points", condition: str = "true") -> str:
    """Return SQL for the cosine similarity of each pair of distinct items ``a``, ``b`` matching ``condition``."""
    return f"""SELECT a.id, b.id, list_dot_product(a.u, b.u)
        FROM {vectors_table} a, {vectors_table} b WHERE a.id != b.id AND {condition}"""


def sparse_scores_sql(method: str) -> str:
    """Return SQL for the cosine similarity of each pair of distinct items, using ``bow`` or ``tfidf`` weights."""
    return f"""SELECT a.id, b.id, coalesce(product, 0) FROM corpus a JOIN corpus b ON a.id != b.id LEFT JOIN (
        SELECT x.id AS one, y.id AS two, sum(x.weight * y.weight) AS product
        FROM {method} x JOIN {method} y USING (term) GROUP BY ALL) ON one = a.id AND two = b.id"""


def fits(level_tolerance: str) -> str:
    """Return a SQL predicate that checks candidate ``b`` passes the class and level filters of base item ``a``."""
    return f"""((trim(a.voc, ' ') IS NOT DISTINCT FROM '') OR (trim(a.voc, ' ') IS NOT DISTINCT FROM trim(b.voc, ' ')))
        AND coalesce(abs(a.level - b.level) <= {level_tolerance}, true)"""


CATALOGUE_TERMS = term_ctes("SELECT item_id, lemmas FROM prepared_items")

POINTS = unit_vectors_cte(
    "points",
    f"""SELECT item_id AS id, url_origem, nome, voc, {number("lvl")} AS level, embedding::DOUBLE[] AS v
        FROM prepared_items JOIN item_vectors USING (item_id) WHERE {is_valid_vector_sql("embedding")}""",
)

DENSE_RANKS = f"{POINTS}, {ranked_cte('dense_ranks', dense_scores_sql())}"

CURRENT_ITEMS = """deciding AS (
    SELECT * FROM item_updates
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, update_id DESC) = 1),
current_items AS (
    SELECT item_id, url_origem, nome, voc, lvl, lemmas, update_id FROM deciding WHERE NOT is_removed
    UNION ALL SELECT item_id, url_origem, nome, voc, lvl, lemmas, NULL
    FROM prepared_items WHERE item_id NOT IN (SELECT item_id FROM deciding))"""
