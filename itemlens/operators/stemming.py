"""Stem a DataFrame of distinct tokens using a suffix rule table or the Snowball algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions.sql import literal, literals, once

# Character classes and suffixes from the published Portuguese Snowball stemmer. As in the reference
# algorithm, the nasal vowels ã and õ are encoded as a~ and o~ during stemming.
_VOWEL = "[aeiouáéíóúâêô]"
_NON_VOWEL = "[^aeiouáéíóúâêô]"
NOUN_SUFFIXES = """eza ezas ico ica icos icas ismo ismos ável ível ista istas oso osa osos osas amento amentos
    imento imentos adora ador aça~o adoras adores aço~es ante antes ância"""
VERB_SUFFIXES = """ada ida ia aria eria iria ará ara erá era irá ava asse esse isse aste este iste ei arei erei
    irei am iam ariam eriam iriam aram eram iram avam em arem erem irem assem essem issem ado ido ando endo indo
    ara~o era~o ira~o ar er ir as adas idas ias arias erias irias arás aras erás eras irás avas es ardes erdes
    irdes ares eres ires asses esses isses astes estes istes is ais eis íeis aríeis eríeis iríeis áreis areis
    éreis ereis íreis ireis ásseis ésseis ísseis áveis ados idos ámos amos áramos éramos íramos ávamos íamos
    aríamos eríamos iríamos emos aremos eremos iremos ássemos êssemos íssemos imos armos ermos irmos eu iu ou
    ira iras"""
_RESIDUAL_SUFFIXES = "os a i o á í ó"

# Patterns for the prefix before each Snowball region (R1, R2, RV) in which suffixes may be stripped.
_REGION_PREFIX_PATTERNS = {
    "r1": f"{_NON_VOWEL}*+{_VOWEL}++{_NON_VOWEL}",
    "r2": f"(?:{_NON_VOWEL}*+{_VOWEL}++{_NON_VOWEL}){{2}}",
    "rv": f".{_NON_VOWEL}++{_VOWEL}|{_VOWEL}{{2,}}+{_NON_VOWEL}|{_NON_VOWEL}{_VOWEL}.",
}


def _suffix_pattern(suffixes: str) -> str:
    """Return a SQL regex literal matching the longest of ``suffixes``, which is the leftmost match."""
    return literal(rf"(?:{'|'.join(suffixes.split())})\z")


def _strip_suffix_sql(word: str, region: str, suffixes: str) -> str:
    """Return SQL that strips from ``word`` the longest of ``suffixes`` that falls within ``region``."""
    return f"concat(left({word}, {region}), regexp_replace(substr({word}, {region} + 1), {_suffix_pattern(suffixes)}, ''))"


# Derivational rules: (suffixes, region they must fall within, SQL that rewrites the remaining root).
_DERIVATIONS = (
    (NOUN_SUFFIXES, "r2", "root"),
    ("logia logias", "r2", "root || 'log'"),
    ("uça~o uço~es", "r2", "root || 'u'"),
    ("ência ências", "r2", "root || 'ente'"),
    ("amente", "r1", _strip_suffix_sql("root", "r2", "ativ iv os ic ad")),
    ("mente", "r2", _strip_suffix_sql("root", "r2", "ante avel ível")),
    ("idade idades", "r2", _strip_suffix_sql("root", "r2", "abil ic iv")),
    ("iva ivo ivas ivos", "r2", _strip_suffix_sql("root", "r2", "at")),
    ("ira iras", "rv", "if(endswith(root, 'e'), root || 'ir', NULL)"),
)


def with_snowball_stems(tokens: DataFrame) -> DataFrame:
    """Add the Portuguese ``stem`` of each lower-case ``token``, without a shuffle."""
    derivation_cases = " ".join(
        f"WHEN substr(word, length(root) + 1) IN ({literals(suffixes.split())}) AND length(root) >= {region} "
        f"THEN {replacement}"
        for suffixes, region, replacement in _DERIVATIONS
    )
    derivation_pattern = _suffix_pattern(
        " ".join(suffixes for suffixes, _, _ in _DERIVATIONS)
    )
    region_offsets = {
        name: f"length(regexp_extract(word, {literal(f'(?s)^(?:{prefix_pattern}|.*)')}, 0))"
        for name, prefix_pattern in _REGION_PREFIX_PATTERNS.items()
    }
    steps = (
        once(word="replace(replace(token, 'ã', 'a~'), 'õ', 'o~')"),
        once(root=f"regexp_replace(word, {derivation_pattern}, '')", **region_offsets),
        once(
            altered=f"coalesce(CASE {derivation_cases} END, nullif({_strip_suffix_sql('word', 'rv', VERB_SUFFIXES)}, word))"
        ),
        once(
            bare=f"""CASE WHEN altered IS NULL THEN {_strip_suffix_sql("word", "rv", _RESIDUAL_SUFFIXES)}
                WHEN endswith(altered, 'ci') THEN {_strip_suffix_sql("altered", "rv", "i")} ELSE altered END"""
        ),
        once(shorn=_strip_suffix_sql("bare", "rv", "e é ê")),
    )
    stem_sql = f"""CASE WHEN shorn = bare THEN regexp_replace(bare, {_suffix_pattern("ç")}, 'c')
        WHEN shorn RLIKE {_suffix_pattern("gu ci")} THEN {_strip_suffix_sql("shorn", "rv", "u i")} ELSE shorn END"""

    df = tokens
    for step in steps:
        df = df.selectExpr("*", step)
    return df.selectExpr(
        *tokens.columns, f"replace(replace({stem_sql}, 'a~', 'ã'), 'o~', 'õ') AS stem"
    )


def with_rule_stems(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``stem`` by replacing the longest matching ``suffix`` that leaves at least ``min_stem`` characters."""
    max_suffix_length = rules.selectExpr("coalesce(max(length(suffix)), 0)").collect()[
        0
    ][0]
    suffixes_sql = f"transform(sequence(0, least(length(token), {max_suffix_length})), n -> right(token, n))"
    candidates = tokens.selectExpr("*", f"explode({suffixes_sql}) AS suffix").join(
        rules, "suffix", "left"
    )
    root_length = "length(token) - length(suffix)"
    stem_sql = f"max_by(left(token, {root_length}) || replacement, length(suffix)) FILTER (WHERE {root_length} >= min_stem)"
    return candidates.groupBy(*tokens.columns).agg(
        expr(f"coalesce({stem_sql}, token) AS stem")
    )
