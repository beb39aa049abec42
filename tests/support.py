"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemlens.conventions import VECTOR_DIM
from itemlens.sources.inputs import SCHEMAS


def runs(*jobs):
    """Parametrise a test over ``jobs``, with ``result`` holding each job's output on the sample tables."""
    return pytest.mark.parametrize("job", jobs)


def runs_on_both_datasets(*jobs):
    """Parametrise a test like ``runs``, over both the sample tables and the synthetic catalogue."""
    return lambda test: runs(*jobs)(
        pytest.mark.parametrize("data", ["sample", "made-up"], indirect=True)(test)
    )


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day_offset)


def pad_vector(*components: float) -> list[float]:
    """Return the given components zero-padded to ``VECTOR_DIM``."""
    return [*map(float, components), *[0.0] * (VECTOR_DIM - len(components))]


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, excluding floating-point values from the sort key."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = (
        zip(*table.to_pydict().values())
        if isinstance(table, pa.Table)
        else map(tuple, table)
    )
    return sorted(
        rows,
        key=lambda row: [
            (0, 0) if x is None or isinstance(x, float) else (1, x) for x in row
        ],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that rows match in any order; two Arrow tables must also match in column names and types."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            x == y
            or isinstance(x, float)
            and y is not None
            and math.isclose(x, y, abs_tol=tolerance)
            for x, y in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class Dataset:
    """A directory of Parquet tables."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def add(
        self, name: str, rows: Iterable[Sequence] | pa.Table, schema: str | None = None
    ) -> None:
        """Append one part file to a table, simulating new data arriving in a streaming source."""
        table_dir = Path(self.folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows
            if isinstance(rows, pa.Table)
            else arrow_table(rows, schema or SCHEMAS[name])
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )

    def copy_from(self, source: "Dataset", *names: str) -> None:
        for name in names:
            self.add(name, pq.read_table(f"{source.folder}/{name}.parquet"))

    def register(self, connection) -> None:
        """Register each table as a DuckDB view."""
        for path in Path(self.folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)


def make_item_page(headers: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build the HTML for a category page with an unrelated table before the item table."""
    head = "".join(f"<th>{header}\n</th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<table><tr><td>Aviso</td></tr></table><table id="tabelaDPL"><thead><tr>{head}</tr></thead>{body}</table>'
