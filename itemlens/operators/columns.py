"""Column profiling and type inference for wide item tables with only string columns."""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.conventions import PROVENANCE_COLUMNS
from itemlens.functions import attributes, text
from itemlens.functions.sql import array_of, literals, quoted


def page_columns(items_df: DataFrame, id_column: str) -> list[str]:
    """Return the columns extracted from page tables, in order, excluding the id and provenance columns."""
    return [
        name
        for name in items_df.columns
        if name not in (id_column, *PROVENANCE_COLUMNS)
    ]


def deduplicate_column_names(
    names: Sequence[str],
    reserved: Sequence[str] = (),
    normalize: Callable[[str], str] = str.lower,
) -> list[str]:
    """Make names unique by appending ``.1``, ``.2``, etc. as needed. Case-insensitive by default, like Spark."""
    seen = set(map(normalize, reserved))
    unique_names = []
    for name in names:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if normalize(candidate) not in seen
            )
        )
        seen.add(normalize(unique_names[-1]))
    return unique_names


def unpivot_columns(
    items_df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Return one row per non-null value: the ``id_columns``, its ``position`` in ``columns`` and its ``cell`` text."""
    values_sql = (
        ", ".join(f"string({quoted(name)})" for name in columns) or "string(NULL)"
    )
    return items_df.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (position, cell)"
    ).where("cell IS NOT NULL")


def column_name_sql(columns: Sequence[str]) -> str:
    """Build SQL that maps the ``position`` from ``unpivot_columns`` to ``column_name``."""
    return f"string(array({literals(columns)})[position]) AS column_name"


def text_columns(items_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at least one non-numeric value. Blanks count as non-numeric.

    The first row is enough to classify most columns as text. Only the rest need a full scan,
    so a columnar source reads a small part of the table.
    """
    if not columns:
        return []
    numeric_flags_sql = (
        f"transform({array_of(columns)}, cell -> {text.is_numeric('cell')})"
    )
    first_row = items_df.selectExpr(numeric_flags_sql).first()
    if first_row is None:
        return []
    numeric_candidates = [
        name for name, is_numeric in zip(columns, first_row[0]) if is_numeric
    ]
    check_exprs = [
        f"bool_and({text.is_numeric(quoted(name))})" for name in numeric_candidates
    ]
    check_results = (
        items_df.selectExpr(*check_exprs).collect()[0] if check_exprs else ()
    )
    numeric_columns = {
        name
        for name, all_numeric in zip(numeric_candidates, check_results)
        if all_numeric
    }
    return [name for name in columns if name not in numeric_columns]


def count_numeric_cells(
    items_df: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Count the numeric values in each column and flag columns with any non-numeric value."""
    positions = pa.table({"position": pa.array(range(len(columns)), pa.int32())})
    numeric_df = unpivot_columns(items_df, columns).where(text.is_numeric("cell"))
    counts_df = (
        numeric_df.unionByName(
            items_df.sparkSession.createDataFrame(positions), allowMissingColumns=True
        )
        .groupBy("position")
        .agg(expr("count(cell) AS numeric_cells"))
    )
    return counts_df.selectExpr(
        column_name_sql(columns),
        "position + 1 AS column_no",
        "numeric_cells",
        f"{row_count} - numeric_cells AS other_cells",
        f"numeric_cells < {row_count} AS is_text",
    )


def infer_column_types(
    items_df: DataFrame, columns: Sequence[str], *group_columns: str
) -> DataFrame:
    """Infer each column's type and numeric range, optionally grouped by ``group_columns``."""
    values_df = unpivot_columns(items_df, columns, *group_columns).where(
        f"{text.is_present('cell')} AND trim(cell) != ''"
    )
    summary_df = (
        values_df.selectExpr("*", f"{attributes.number('cell')} AS number")
        .groupBy(*group_columns, "position")
        .agg(
            expr("count(1) AS value_count"),
            expr("count(number) AS number_count"),
            expr("bool_or(contains(cell, '.')) AS has_fraction"),
            expr("min(number) AS min_number"),
            expr("max(number) AS max_number"),
        )
    )
    type_sql = "CASE WHEN number_count < value_count THEN 'string' WHEN has_fraction THEN 'double' ELSE 'integer' END"
    return summary_df.selectExpr(
        *group_columns,
        column_name_sql(columns),
        "value_count",
        "number_count",
        f"{type_sql} AS inferred_type",
        "min_number",
        "max_number",
    )


def with_inferred_types(items_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast fully numeric columns to their inferred types and replace missing values with null in all ``columns``."""
    numeric_types = {}
    for stats in (
        infer_column_types(items_df, columns)
        .where("inferred_type != 'string'")
        .collect()
    ):
        fits_bigint = (
            stats.inferred_type == "integer"
            and max(-stats.min_number, stats.max_number) < 2**63
        )
        numeric_types[stats.column_name] = "bigint" if fits_bigint else "double"
    return cast_columns(items_df, dict.fromkeys(columns, "string") | numeric_types)


def cast_columns(items_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types, replacing missing values with null."""

    def cast_sql(name: str) -> str:
        return f"try_cast(nullif({text.missing_to_empty(quoted(name))}, '') AS {types[name]}) AS {quoted(name)}"

    return items_df.selectExpr(
        *(
            cast_sql(name) if name in types else quoted(name)
            for name in items_df.columns
        )
    )
