"""CSV import and export jobs for item tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from itemlens.conventions import PROVENANCE_COLUMNS
from itemlens.functions import attributes, text
from itemlens.functions.sql import literals, once, quoted
from itemlens.operators import columns, csv_files
from itemlens.operators.encoders import Encoder, WordVectorEncoder
from itemlens.operators.page_tables import widen
from itemlens.operators.recommend import substitutes_by_name
from itemlens.operators.requests import SearchCatalogue, select_item_details
from itemlens.operators.search import DENSE
from itemlens.operators.text_preparation import TEXT_COLUMNS, Lexicon, with_unified_text
from itemlens.plans.reporting import quarantine_rows
from itemlens.plans.text import load_lexicon
from itemlens.plans.vector_run import VectorRun, vectorize
from itemlens.sources.files import read_csv_deliveries
from itemlens.sources.formats import CSV
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import Staged, run_concurrently, spread, stage

log = logging.getLogger(__name__)

_PREPARED_RECORDS_SCHEMA = ", ".join(
    [
        "file_id bigint, record_no int, cells map<string,string>",
        *(f"{name} string" for name in TEXT_COLUMNS),
    ]
)

# Columns used to display and filter results. They are compared verbatim, so they remain strings.
_DISPLAY_COLUMNS = ("Nome", "Voc", "Lvl")


def _quarantine(parsed_files: Staged, outputs: Outputs) -> None:
    quarantine_rows(
        outputs.table("rejected_files"),
        csv_files.rejected_files(parsed_files.frame),
        "files could not be read",
    )


def read_item_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV files with different headers into string cells, quarantining malformed files."""
    parsed_files = stage(
        csv_files.parse_files(
            Inputs(spark, data_dir).table("csv_exports", spread_by="file_id")
        )
    )
    _quarantine(parsed_files, Outputs(spark, output_dir))
    cells_sql = "inline(arrays_zip(column_names, fields)) AS (column_name, cell_text)"
    return csv_files.explode_records(parsed_files).selectExpr(
        "file_id", "record_no", cells_sql
    )


def preprocess_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the text of multiple CSV files in one batch, selecting text columns per file."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files_df = csv_files.with_text_columns(
        csv_files.parse_files(inputs.table("csv_exports", spread_by="file_id"))
    )
    parsed_files = stage(
        files_df, without_text="count_if(array_size(text_columns) = 0)"
    )
    if parsed_files.totals["without_text"]:
        log.warning(
            "%d files have no text column and pass through unchanged.",
            parsed_files.totals["without_text"],
        )

    records_df = csv_files.explode_records(parsed_files).selectExpr(
        "file_id",
        "record_no",
        "map_from_arrays(column_names, fields) AS cells",
        "size(text_columns) > 0 AS has_text",
        once(texto_unificado=text.unified("transform(text_columns, i -> fields[i])")),
    )
    output_table = outputs.table("preprocessed_records", _PREPARED_RECORDS_SCHEMA)

    def write_prepared_records() -> None:
        prepared_df = load_lexicon(inputs).prepare(records_df, ["file_id", "record_no"])
        text_exprs = (f"if(has_text, {name}, NULL) AS {name}" for name in TEXT_COLUMNS)
        output_table.replace(
            prepared_df.selectExpr("file_id", "record_no", "cells", *text_exprs)
        )

    run_concurrently(
        spark, write_prepared_records, lambda: _quarantine(parsed_files, outputs)
    )
    return output_table.read().select(
        "file_id", "record_no", "texto_unificado", "lemmas", "stems"
    )


def _merge_files(files: DataFrame | str, outputs: Outputs) -> csv_files.MergedFiles:
    files = (
        files
        if isinstance(files, DataFrame)
        else read_csv_deliveries(outputs.spark, str(files))
    )
    parsed_files = stage(csv_files.parse_files(spread(files, "file_id")))
    return run_concurrently(
        outputs.spark,
        lambda: csv_files.unite(parsed_files),
        lambda: _quarantine(parsed_files, outputs),
    )[0]


def load_catalogue(files: DataFrame | str, outputs: Outputs) -> DataFrame:
    """Save CSV files from a directory or a ``file_id, csv_text`` DataFrame as one typed catalogue, and read it back.

    The result has ``item_no, file_id`` and the union of all file columns, matched by exact name. Missing cells are
    null. Names that would be ambiguous in Spark get a suffix; each column's ``header`` metadata keeps the original.
    """
    items_df, column_types = _merge_files(files, outputs)
    wide_df = widen(items_df, list(column_types), carry=("item_no", "file_id"))
    header_by_column = dict(zip(wide_df.columns[2:], column_types))
    typed_df = columns.cast_columns(
        wide_df,
        {name: column_types[header] for name, header in header_by_column.items()},
    )
    annotated_columns = (
        typed_df[quoted(name)].alias(name, metadata={"header": header})
        for name, header in header_by_column.items()
    )
    return (
        outputs.table("catalogue")
        .replace(typed_df.select("item_no", "file_id", *annotated_columns))
        .read()
    )


def load_csv_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with different headers into one typed catalogue, and return its non-null cells."""
    catalogue_df = load_catalogue(
        Inputs(spark, data_dir).table("csv_exports"), Outputs(spark, output_dir)
    )
    headers = [field.metadata["header"] for field in catalogue_df.schema.fields[2:]]
    type_literals = literals(
        dtype.replace("bigint", "integer") for _, dtype in catalogue_df.dtypes[2:]
    )
    cells_df = columns.unpivot_columns(
        catalogue_df, catalogue_df.columns[2:], "item_no", "file_id"
    )
    return cells_df.selectExpr(
        "*", f"string(array({type_literals})[position]) AS column_type"
    ).selectExpr(
        "item_no",
        "file_id",
        columns.column_name_sql(headers),
        "column_type",
        f"if(column_type = 'string', {attributes.number('cell')}, double(cell)) AS number_value",
        "if(column_type = 'string', cell, NULL) AS text_value",
    )


def substitutes_from_csv(
    files: DataFrame | str,
    outputs: Outputs,
    lexicon: Lexicon | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Recommend ten substitutes for every item name in a directory or DataFrame of CSV files.

    Merges the files, preprocesses their text and writes it to ``prepared_csv``, saves all three
    vector representations under ``vectors``, and searches the dense vectors.
    """
    items_df, column_types = _merge_files(files, outputs)
    leading_columns = (*PROVENANCE_COLUMNS, *_DISPLAY_COLUMNS)
    headers = list(dict.fromkeys([*leading_columns, *column_types]))
    wide_df = widen(items_df, headers, carry=["item_no"], taken=TEXT_COLUMNS)
    column_by_header = dict(zip(headers, wide_df.columns[1:]))
    text_columns = columns.text_columns(
        wide_df,
        [
            column_by_header[header]
            for header in column_types
            if header not in PROVENANCE_COLUMNS
        ],
    )
    prepared_df = (lexicon or Lexicon.portuguese(outputs.spark)).prepare(
        with_unified_text(wide_df, text_columns), ["item_no"]
    )
    prepared_table = outputs.table("prepared_csv", prepared_df.schema, CSV).replace(
        prepared_df
    )

    numeric_types = {
        column_by_header[header]: dtype
        for header, dtype in column_types.items()
        if dtype != "string" and header not in leading_columns
    }
    catalogue_df = columns.cast_columns(prepared_table.read(), numeric_types)
    run_config = VectorRun(id_column="item_no", encoder=encoder, needs_terms=False)
    dense_vectors = (
        vectorize(
            catalogue_df, prepared_table.path, outputs.folder("vectors"), run_config
        )
        .load()
        .dense
    )
    substitutes_df = substitutes_by_name(
        SearchCatalogue(
            select_item_details(catalogue_df, "item_no"),
            dense_vectors.select("id", "vector"),
            DENSE,
        )
    )
    return substitutes_df.selectExpr(
        "id AS item_no",
        "phrase AS nome",
        "rank",
        "item_id AS other_no",
        "nome AS other_nome",
        "voc AS other_voc",
        f"{attributes.number('lvl')} AS other_level",
        "similarity",
    )


def csv_files_to_substitutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the input CSV files, preprocess and vectorize their text, and list substitutes for every item name."""
    inputs = Inputs(spark, data_dir)
    encoder = WordVectorEncoder(inputs.table("lexicon"))
    return substitutes_from_csv(
        inputs.table("csv_exports"),
        Outputs(spark, output_dir),
        load_lexicon(inputs),
        encoder,
    )


def export_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw items to CSV and read back the non-empty cells, preserving their text exactly."""
    items_df = Inputs(spark, data_dir).table("raw_items", spread_by="row_id")
    value_columns = [name for name in items_df.columns if name != "row_id"]
    schema = ", ".join(
        f"{quoted(name)} {'bigint' if name == 'row_id' else 'string'}"
        for name in items_df.columns
    )
    export_table = (
        Outputs(spark, output_dir).table("items_csv", schema, CSV).replace(items_df)
    )
    cells_df = columns.unpivot_columns(
        export_table.read(), value_columns, "row_id"
    ).where(f"{text.missing_to_empty('cell')} != ''")
    return cells_df.selectExpr(
        "row_id", columns.column_name_sql(value_columns), "cell AS cell_text"
    )
