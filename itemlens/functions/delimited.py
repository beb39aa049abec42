"""Expressions that parse CSV text stored in a column.

Spark's CSV reader requires one schema for all files and ``from_csv`` one for all rows,
but each input item file has its own header.
"""

from itemlens.functions.sql import literal

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"

_WHOLE_FILE = literal(rf"\A{_BYTE_ORDER_MARK}(?:{_FIELD}(?:,|\r?\n))*+{_FIELD}\z")
_NEXT_RECORD = literal(rf"\G{_BYTE_ORDER_MARK}({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)")
_NEXT_FIELD = literal(rf"\G({_FIELD}),")
_QUOTED_FIELD = literal(rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)')


def ends_inside_quotes(text: str) -> str:
    """Check whether CSV text ends with an unterminated quoted field."""
    return f"NOT {text} RLIKE {_WHOLE_FILE}"


def records(text: str) -> str:
    """Parse CSV text into records, each an array of unquoted fields. Skip empty lines and any byte-order mark."""
    lines = f"array_remove(regexp_extract_all({text}, {_NEXT_RECORD}, 1), '')"
    unquoted = f"""concat(replace(regexp_extract(field, {_QUOTED_FIELD}, 1), '""', '"'),
        regexp_extract(field, {_QUOTED_FIELD}, 2))"""
    fields = f"""transform(regexp_extract_all(concat(line, ','), {_NEXT_FIELD}, 1),
        field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"transform({lines}, line -> {fields})"
