"""Cell and text expressions for missing-value handling, normalisation and tokenisation."""

from itemlens.functions.sql import let, literal, literals

# Unicode whitespace, including the non-breaking space.
SPACE = r"\p{IsWhite_Space}"

# Strings that represent missing values in input files.
NULL_MARKERS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_SURROUNDING_WHITESPACE = literal(rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z")
_NON_WHITESPACE = literal(rf"[^{SPACE}]")
_NUMERIC_CELL = literal(rf"\A{SPACE}*+[+-]?[0-9]++(?:[.,][0-9]++)?{SPACE}*+\z")
_TOKEN_SEPARATOR = literal(r"[^\p{L}\p{N}%+\-]+")
_WORD = literal(r"[\p{L}\p{N}]+")
_TERM = literal(r"[\p{L}\p{N}_]{2,}+")


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {_SURROUNDING_WHITESPACE}, '')"


def is_present(cell: str) -> str:
    """Check that a cell is neither null nor a null marker."""
    return f"({cell} IS NOT NULL AND {cell} NOT IN ({literals(NULL_MARKERS)}))"


def missing_to_empty(cell: str) -> str:
    """Replace nulls and null markers with an empty string."""
    return f"if({is_present(cell)}, {cell}, '')"


def is_numeric(cell: str) -> str:
    """Check whether a cell is a plain number with an optional decimal point or comma. False for blank or null."""
    return f"coalesce({cell} RLIKE {_NUMERIC_CELL}, false)"


def unified(cells: str) -> str:
    """Join an array's non-missing, non-blank cells with single spaces, without trimming them."""
    return f"array_join(filter({cells}, cell -> {is_present('cell')} AND cell RLIKE {_NON_WHITESPACE}), ' ')"


def normalize_text(text: str) -> str:
    """Lowercase text and keep only runs of letters, numbers, ``%``, ``+`` and ``-``, separated by single spaces."""
    return f"trim(regexp_replace(lower(coalesce({text}, '')), {_TOKEN_SEPARATOR}, ' '))"


def tokens(text: str) -> str:
    """Split ``text`` on spaces, dropping empty tokens."""
    return f"array_remove(split({text}, ' '), '')"


def words(text: str) -> str:
    """Extract lowercase runs of letters and numbers for word-vector lookup."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {_WORD}, 0)"


def terms(text: str) -> str:
    """Extract terms for the vectorisers: lowercase runs of two or more letters, numbers or underscores."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {_TERM}, 0)"


def counted(values: str) -> str:
    """Count each distinct string in a row's array, returning ``(term, term_count)`` structs.

    The sorted array is run-length encoded: each count is the difference between consecutive run end indices.
    """
    run_ends = "filter(transform(sorted, (_, i) -> i), i -> NOT sorted[i] <=> get(sorted, i + 1))"
    term_counts = """transform(ends, (last, run) -> named_struct(
        'term', sorted[last], 'term_count', bigint(last - coalesce(get(ends, run - 1), -1))))"""
    return let("sorted", f"sort_array({values})", let("ends", run_ends, term_counts))


def deduplicate_names(names: str) -> str:
    """Make column names unique by giving each duplicate the first unused suffix (``.1``, ``.2``, etc.)."""
    unique_name = (
        "array_except(transform(taken, (_, n) -> concat(name, '.', n + 1)), taken)[0]"
    )
    renamed = f"""aggregate(names, cast(array() AS array<string>), (taken, name) ->
        concat(taken, array(if(array_contains(taken, name), {unique_name}, name))))"""
    return let(
        "names",
        names,
        f"if(size(array_distinct(names)) = size(names), names, {renamed})",
    )
