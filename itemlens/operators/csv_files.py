"""Parse and merge raw CSV files. Each ``file_id, csv_text`` row holds a whole file with its own header."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.conventions import PROVENANCE_COLUMNS
from itemlens.functions import attributes, delimited, text
from itemlens.functions.sql import literals, once
from itemlens.operators.ordering import with_offsets
from itemlens.staging import Staged, checkpoint, run_concurrently, stage


class MergedFiles(NamedTuple):
    """Merged ``item_no, file_id, cells`` rows and each column's SQL type. ``cells`` is a map of non-empty values."""

    items: DataFrame
    types: dict[str, str]


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``file_id, reason, csv_text, column_names, records``.

    Rejected files have a ``reason`` and keep their raw text. Valid files have column names and records.
    """
    split_df = files_df.selectExpr(
        "file_id", "csv_text", once(lines=delimited.records("csv_text"))
    )
    reason_sql = f"""CASE
        WHEN csv_text IS NULL THEN 'no_text'
        WHEN {delimited.ends_inside_quotes("csv_text")} THEN 'ends_inside_quotes'
        WHEN size(lines) = 0 THEN 'no_record'
        WHEN exists(lines, line -> size(line) > size(lines[0])) THEN 'record_too_wide' END"""
    header_sql = "transform(lines[0], (title, i) -> if(title = '', concat('Unnamed: ', i), title))"
    return split_df.selectExpr("*", once(reason=reason_sql)).selectExpr(
        "file_id",
        "reason",
        "if(reason IS NULL, NULL, csv_text) AS csv_text",
        f"if(reason IS NULL, {text.deduplicate_names(header_sql)}, NULL) AS column_names",
        "if(reason IS NULL, slice(lines, 2, size(lines)), NULL) AS records",
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their raw text and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select("file_id", "reason", "csv_text")


def with_text_columns(parsed_df: DataFrame) -> DataFrame:
    """Add ``text_columns``: the positions of a file's page columns that contain any non-numeric value."""
    is_text_sql = f"""column_names[i] NOT IN ({literals(PROVENANCE_COLUMNS)})
        AND exists(records, record -> NOT {text.is_numeric("get(record, i)")})"""
    return parsed_df.selectExpr(
        "*",
        f"filter(transform(column_names, (_, i) -> i), i -> {is_text_sql}) AS text_columns",
    )


def explode_records(parsed: Staged) -> DataFrame:
    """Return one row per data record, with a 1-based ``record_no`` and ``fields`` padded to the header width.

    Absent fields and missing-value markers become empty strings.
    """
    records_df = parsed.frame.selectExpr(
        "* EXCEPT (reason, csv_text, records)", "posexplode(records) AS (place, record)"
    )
    fields_sql = f"transform(column_names, (_, i) -> {text.missing_to_empty('get(record, i)')}) AS fields"
    balanced_df = parsed.balance(records_df, "file_id", "place")
    return balanced_df.selectExpr(
        "* EXCEPT (place, record)", "place + 1 AS record_no", fields_sql
    )


def unite(parsed: Staged) -> MergedFiles:
    """Merge all records into one item table and infer its schema.

    Items are numbered from 0 by file and record, and columns are ordered by first appearance.
    A column is ``bigint`` if all its non-empty values are integers in range, ``double`` if all are
    numeric, and ``string`` otherwise.
    """
    record_counts = stage(
        parsed.frame.where("size(records) > 0").selectExpr(
            "file_id", "size(records) AS records"
        )
    )
    file_offsets = with_offsets(
        record_counts, ["file_id"], "first_item", "records"
    ).select("file_id", "first_item")
    cells_sql = "map_filter(map_from_arrays(column_names, fields), (_, cell) -> cell != '') AS cells"
    records_df = explode_records(parsed).join(file_offsets.for_join(), "file_id")
    items_df = checkpoint(
        records_df.selectExpr(
            "first_item + record_no - 1 AS item_no", "file_id", cells_sql
        )
    )

    type_sql = f"""CASE
        WHEN {attributes.number("cell")} IS NULL THEN 'string'
        WHEN try_cast(cell AS bigint) IS NULL THEN 'double'
        ELSE 'bigint' END"""
    # The type names sort alphabetically from narrowest to widest, so max() picks the widest.
    widest_types_df = (
        items_df.selectExpr("explode(cells) AS (name, cell)")
        .groupBy("name")
        .agg(expr(f"max({type_sql})"))
    )
    headers_df = parsed.frame.selectExpr(
        "file_id", "posexplode(column_names) AS (place, name)"
    )
    first_seen_df = (
        headers_df.groupBy("name")
        .agg(expr("min(struct(file_id, place)) AS first"))
        .select("first", "name")
    )
    types, column_order = run_concurrently(
        parsed.spark,
        lambda: dict(widest_types_df.collect()),
        lambda: sorted(first_seen_df.collect()),
    )
    return MergedFiles(
        items_df, {name: types.get(name, "string") for _, name in column_order}
    )
