"""DuckDB reference queries for the text preprocessing jobs."""

from itemlens.plans.shared_sql import NULL_MARKERS, number

_SPACE = r"\t-\r\x{85}\p{Z}"
_PAGE_COLUMNS = "* EXCLUDE (row_id, tabela_origem, url_origem)"


def normalize_text_sql(text: str) -> str:
    """Return SQL that normalizes a text to lowercase tokens separated by single spaces."""
    return rf"trim(regexp_replace(lower(coalesce({text}, '')), '[^\p{{L}}\p{{N}}%+\-]+', ' ', 'g'), ' ')"


def is_stopword(token: str) -> str:
    """Return a SQL predicate that checks whether a token is a stopword."""
    return f"""({token} IN (SELECT lower(word) FROM lexicon WHERE is_stopword)
        OR {token} IN ('nenhum', 'nenhuma', 'desconhecido', 'ninguém', 'min', 'oz'))"""


_CELLS_CTES = rf"""cells AS (
    SELECT row_id, url_origem, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no,
        unnest(contents) AS cell
    FROM (SELECT row_id, url_origem, list_value(*COLUMNS({_PAGE_COLUMNS})) AS contents FROM raw_items),
        (SELECT list(column_name) AS names FROM (DESCRIBE SELECT {_PAGE_COLUMNS} FROM raw_items))),
column_kinds AS (
    SELECT column_name, column_no,
        count(*) FILTER (regexp_full_match(cell, '[{_SPACE}]*[+-]?[0-9]+([.,][0-9]+)?[{_SPACE}]*')) AS numeric_cells,
        count(*) - numeric_cells AS other_cells, other_cells > 0 AS is_text
    FROM cells GROUP BY column_name, column_no)"""


def prepared_text_ctes(column_is_used: str = "is_text") -> str:
    """Build the ``uses`` (token occurrences), ``dictionary`` and ``prepared`` CTEs from the raw items."""
    return f"""{_CELLS_CTES},
texts AS (
    SELECT row_id, url_origem, coalesce(string_agg(cell, ' ' ORDER BY column_no) FILTER (
        {column_is_used} AND cell NOT IN {NULL_MARKERS} AND regexp_matches(cell, '[^{_SPACE}]')), '') AS unified
    FROM cells JOIN column_kinds USING (column_no) GROUP BY ALL),
uses AS (
    SELECT * FROM (SELECT row_id, url_origem, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, string_split({normalize_text_sql("unified")}, ' ') AS pieces FROM texts)) WHERE token != ''),
dictionary AS (
    SELECT token, occurrences, item_count, word IS NOT NULL AS in_lexicon, {is_stopword("token")} AS is_dropped,
        coalesce(nullif(lower(lemma), ''), token) AS lemma,
        coalesce((SELECT arg_max(left(token, length(token) - length(suffix)) || replacement, length(suffix))
            FROM suffix_rules WHERE ends_with(token, suffix) AND length(token) - length(suffix) >= min_stem),
            token) AS stem
    FROM (SELECT token, count(*) AS occurrences, count(DISTINCT row_id) AS item_count FROM uses GROUP BY token)
    LEFT JOIN lexicon ON word = token),
prepared AS (
    SELECT row_id, unified AS texto_unificado, {normalize_text_sql("unified")} AS texto_normalizado,
        coalesce(string_agg(token, ' ' ORDER BY place), '') AS tokens,
        coalesce(string_agg(token, ' ' ORDER BY place) FILTER (NOT is_dropped), '') AS tokens_sem_stopwords,
        coalesce(string_agg(lemma, ' ' ORDER BY place) FILTER (NOT is_dropped), '') AS lemmas,
        coalesce(string_agg(stem, ' ' ORDER BY place) FILTER (NOT is_dropped), '') AS stems
    FROM texts LEFT JOIN (uses JOIN dictionary USING (token)) USING (row_id) GROUP BY row_id, unified)"""


PREPARED_TEXTS = f"WITH {prepared_text_ctes()} SELECT * FROM prepared"

COLUMN_KINDS = f"WITH {_CELLS_CTES} SELECT * FROM column_kinds"

COLUMN_TYPES = f"""WITH {_CELLS_CTES}
SELECT url_origem, column_name, count(*) AS value_count, count(number) AS number_count,
    CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
        WHEN count(number) = count(*) THEN 'double' ELSE 'string' END AS inferred_type,
    min(number) AS min_number, max(number) AS max_number
FROM (SELECT *, {number("cell")} AS number FROM cells WHERE cell NOT IN {NULL_MARKERS} AND trim(cell, ' ') != '')
GROUP BY url_origem, column_name"""

TOKEN_DICTIONARY = f"""WITH {prepared_text_ctes()}
SELECT token, occurrences, item_count, in_lexicon, is_dropped AS is_stopword,
    CASE WHEN NOT is_dropped THEN lemma END AS lemma, CASE WHEN NOT is_dropped THEN stem END AS stem
FROM dictionary"""

TEXT_REDUCTION = f"""WITH {prepared_text_ctes()}
SELECT texts.url_origem, count(DISTINCT row_id) AS item_count,
    count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (NOT is_dropped) AS empty_items,
    count(token) AS token_count, count(*) FILTER (NOT is_dropped) AS kept_count,
    count(DISTINCT token) FILTER (NOT is_dropped) AS distinct_kept,
    count(DISTINCT lemma) FILTER (NOT is_dropped) AS distinct_lemmas,
    count(DISTINCT stem) FILTER (NOT is_dropped) AS distinct_stems
FROM texts LEFT JOIN (uses JOIN dictionary USING (token)) USING (row_id) GROUP BY texts.url_origem"""
