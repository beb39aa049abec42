"""Helpers for safely embedding literals, identifiers and shared subexpressions in SQL."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Escape ``text`` as a string literal that round-trips through the SQL parser."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(text) for text in texts)


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_of(columns: Iterable[str]) -> str:
    """Build an array expression from column names."""
    return f"array({', '.join(quoted(name) for name in columns)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def once(**columns: str) -> str:
    """Wrap column expressions in a generator so that each is evaluated once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter pushed below it.
    Filters on a generator's output cannot be pushed down, so expensive expressions are not recomputed.
    """
    fields = ", ".join(f"{literal(name)}, {value}" for name, value in columns.items())
    return f"inline(array(named_struct({fields})))"
