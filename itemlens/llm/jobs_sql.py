"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from itemlens.llm.jobs import URL_RULES

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

URL_VERDICTS = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path,
    CASE WHEN rules.path != '' THEN rules.host || rules.path END AS rule,
    coalesce(rules.verdict, 'allow') AS verdict,
    CASE WHEN rules.path = '' THEN rules.host END AS listed_site
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY rules.path = '', length(rules.host || rules.path) DESC) = 1
"""

FILTER_STEPS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, quality, toxic,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents LEFT JOIN labels USING (doc_id)
), verdicts AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_filter(range(1, 6), lambda i: contains(fails, filter_order[i]))[1], 6) AS removed_at
    FROM verdicts, orders, (SELECT unnest(range(1, 6))::INT AS step)
), steps AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(fails, letter)) AS redundant,
        count(*) FILTER (fails = letter) AS unique_fails,
        count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM steps
"""

REPEATED_WORD_RUNS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), uses AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM uses WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS is_repeated FROM windows
), fates AS (
    SELECT *, bool_or(is_repeated) OVER (own ROWS 34 PRECEDING) AS goes,
        bool_or(is_repeated) OVER (own ROWS BETWEEN 35 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM repeats WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256,
    count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans
FROM texts LEFT JOIN fates USING (doc_id) GROUP BY doc_id
"""

INFILLED_DIGESTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
        list_transform(range(4), lambda i: ('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT) AS h
    FROM documents
), cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS one, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS other,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(units[1:one], ''), '') AS prefix,
        coalesce(array_to_string(units[one + 1:other], ''), '') AS middle,
        coalesce(array_to_string(units[other + 1:n], ''), '') AS suffix
    FROM cuts
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle) ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM parts
"""
