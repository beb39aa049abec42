"""Expressions that extract anchors and table cells from stored HTML.

The patterns avoid backtracking, so multi-megabyte pages do not overflow the stack. They assume
tables are not nested; use ``nesting`` to flatten them first.
"""

import json
import re
from html.entities import html5

from itemlens.functions.sql import let, literal
from itemlens.functions.text import SPACE

_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ATTRIBUTE = r"""[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""


def _until_tag_pattern(tag: str) -> str:
    """Build a regex matching everything before the next tag whose name matches ``tag``."""
    return rf"(?:[^<]++|<(?!{tag}{_NAME_END}))*+"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a regex matching an opening tag up to the value of ``attribute``."""
    other_attributes = rf"(?:(?![\s/]*+{attribute}[\s/>=]){_ATTRIBUTE})*+"
    return rf"<{tag}{_NAME_END}{other_attributes}[\s/]*+{attribute}\s*+=\s*+"


_HIDDEN_MARKUP = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*+>|\z))"
)
_ATTRIBUTE_VALUE = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
_HREF, _BASE_HREF = (
    "(?i)" + _attribute_prefix_pattern(tag, "href") + _ATTRIBUTE_VALUE
    for tag in ("a", "base")
)
_ANCHOR = rf"{_HREF}{_TAG_REST}({_until_tag_pattern('/?a')})"
_ANY_TAG = rf"</?[A-Za-z]{_TAG_REST}"
_INLINE_TAG = rf"(?i)</?+(?!(?:t[dhr]|br){_NAME_END})[a-z]{_TAG_REST}"
_BLANK_MARKUP = rf"(?i)\A(?:\s++|</?+(?!br{_NAME_END})[a-z]{_TAG_REST})*+\z"
_LINE_BREAK = rf"(?i) ?</?br{_NAME_END}{_TAG_REST} ?"
_COLLAPSIBLE_WHITESPACE = rf"{SPACE}(?:{SPACE}++|(?<! ))"
_ROW = rf"(?i)<tr{_NAME_END}{_TAG_REST}({_until_tag_pattern('/?tr')})"
_DATA_CELL = rf"(?i)<td{_NAME_END}"
_ENTITY_OR_TEXT = (
    r"[^&]++|&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alpha}\p{Alnum}*+(?:;|(?!=))|&"
)

# Spark map lookups are linear scans, so put the most common entities first.
_NAMED_ENTITIES = {
    name: html5[name] for name in ("amp;", "quot;", "nbsp;", "lt;", "gt;", *html5)
}

# HTML interprets numeric character references 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def strip_hidden_markup(html: str) -> str:
    """Remove comments, scripts and styles from a page."""
    return f"regexp_replace({html}, {literal(_HIDDEN_MARKUP)}, '')"


def decoded(text: str) -> str:
    """Decode named and numeric HTML entities in the column ``text``."""
    entity_map = f"from_json({literal(json.dumps(_NAMED_ENTITIES, ensure_ascii=False))}, 'map<string,string>')"
    decoded_token = f"""CASE
        WHEN NOT startswith(piece, '&') THEN piece
        WHEN startswith(piece, '&#') THEN {_decode_numeric_entity("piece")}
        ELSE coalesce(try_element_at({entity_map}, substr(piece, 2)), piece) END"""
    tokens = f"regexp_extract_all({text}, {literal(_ENTITY_OR_TEXT)}, 0)"
    return f"if(contains({text}, '&'), array_join(transform({tokens}, piece -> {decoded_token}), ''), {text})"


def _decode_numeric_entity(entity: str) -> str:
    # Eight significant digits already exceed the Unicode range in both decimal and hex.
    digits = f"regexp_extract({entity}, '&#[xX]?0*([0-9a-fA-F]{{1,8}})', 1)"
    code_point = f"bigint(conv({digits}, if({entity} RLIKE '[xX]', 16, 10), 10))"
    character = f"""CASE
        WHEN code = 0 OR code > {0x10FFFF} OR code BETWEEN {0xD800} AND {0xDFFF} THEN '�'
        WHEN code BETWEEN 128 AND 159 THEN substr({literal(_WINDOWS_1252)}, int(code) - 127, 1)
        ELSE decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32') END"""
    return let("code", code_point, character)


def hrefs(markup: str) -> str:
    """Extract the undecoded ``href`` of every anchor that has one."""
    return f"regexp_extract_all({markup}, {literal(_HREF)}, 1)"


def extract_base_href(markup: str) -> str:
    """Return the undecoded ``href`` of the first ``base`` tag that has one, or an empty string."""
    return f"regexp_extract({markup}, {literal(_BASE_HREF)}, 1)"


def anchors(markup: str) -> str:
    """Extract every anchor with an ``href`` as a ``(href, label)`` struct. Both fields are raw markup."""
    group_template = f"regexp_extract_all(page, {literal(_ANCHOR)}, %d)"
    return let(
        "page",
        markup,
        f"zip_with({group_template % 1}, {group_template % 2}, (href, label) -> struct(href, label))",
    )


def strip_tags(markup: str) -> str:
    """Remove all tags, leaving entities undecoded."""
    return f"regexp_replace({markup}, {literal(_ANY_TAG)}, '')"


def slice_from_table(markup: str, table_id: str) -> str:
    """Return the markup starting at the first table whose ID is exactly ``table_id``, or an empty string."""
    escaped_id = re.escape(table_id)
    id_pattern = rf"""(?-i:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    return f"regexp_extract({markup}, {literal('(?is)' + _attribute_prefix_pattern('table', 'id') + id_pattern + _TAG_REST + '.*+')}, 0)"


def extract_flat_table(markup: str) -> str:
    """Return the table at the start of ``markup`` if the next ``table`` tag closes it, otherwise an empty string."""
    return f"regexp_extract({markup}, {literal(rf'(?i)\A<{_until_tag_pattern("/?table")}(?=</)')}, 0)"


def split_before_tags(markup: str, tags: str) -> str:
    """Split markup before every opening or closing tag matching ``tags``. The markup must start with a tag."""
    other_tag = rf"<(?!/?(?:{tags}){_NAME_END})(?:/?[a-z]{_TAG_REST})?+"
    return f"regexp_extract_all({markup}, {literal(rf'(?i)\G<(?:{_TAG_REST})?+(?:[^<]++|{other_tag})*+')}, 0)"


def replace_tags_with_spaces(markup: str, tags: str) -> str:
    """Replace every opening or closing tag whose name matches ``tags`` with a space."""
    return f"regexp_replace({markup}, {literal(f'(?i)</?(?:{tags}){_NAME_END}{_TAG_REST}')}, ' ')"


def has_visible_content(markup: str) -> str:
    """Check whether markup contains a ``br`` or anything other than tags and whitespace."""
    return f"NOT {markup} RLIKE {literal(_BLANK_MARKUP)}"


def has_data_cell(row: str) -> str:
    """Check whether a row contains a ``td`` cell."""
    return f"{row} RLIKE {literal(_DATA_CELL)}"


def extract_data_rows(table: str) -> str:
    """Extract the markup of each row that contains a ``td`` cell."""
    return f"filter(regexp_extract_all({table}, {literal(_ROW)}, 1), tr -> {has_data_cell('tr')})"


def count_data_cells(row: str) -> str:
    """Count the ``td`` cells in a row, ignoring ``colspan`` and ``rowspan``."""
    return f"regexp_count({row}, {literal(_DATA_CELL)})"


def extract_cell_texts(markup: str, tag: str) -> str:
    """Extract the text of every ``tag`` cell (``td`` or ``th``) as a browser would render it.

    Strip tags, decode entities, collapse whitespace and convert ``br`` to newlines. Only cells that
    contain entities need per-cell decoding; the other cleanup runs once over the whole markup.
    """
    cleaned = _collapse_whitespace(
        f"regexp_replace({markup}, {literal(_INLINE_TAG)}, '')"
    )
    with_newlines = f"regexp_replace({cleaned}, {literal(_LINE_BREAK)}, '\\n')"
    pattern = rf"(?i)<{tag}{_NAME_END}{_TAG_REST}({_until_tag_pattern('/?t[dhr]')})"
    lines = f"transform(split(raw, '\\n'), line -> trim({_collapse_whitespace(decoded('line'))}))"
    text = f"btrim(if(contains(raw, '&'), array_join({lines}, '\\n'), raw), ' \\n')"
    return f"transform(regexp_extract_all({with_newlines}, {literal(pattern)}, 1), raw -> {text})"


def extract_header_texts(table: str) -> str:
    """Extract the text of a table's ``th`` cells, isolating them first to avoid cleaning the table body."""
    pattern = rf"(?i)<th{_NAME_END}{_TAG_REST}{_until_tag_pattern('/?t[dhr]')}"
    return extract_cell_texts(
        f"array_join(regexp_extract_all({table}, {literal(pattern)}, 0), '')", "th"
    )


def _collapse_whitespace(text: str) -> str:
    return f"regexp_replace({text}, {literal(_COLLAPSIBLE_WHITESPACE)}, ' ')"
