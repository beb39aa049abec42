"""Tests for CSV ingestion and export, using the standard library's CSV reader as the reference."""

import csv
import gzip
import io
import re
from random import Random

import pyarrow.parquet as pq
from itemlens.plans import csv_exchange
from tests import brute_force
from tests.support import assert_same_rows, runs


def expected_cells(data):
    return [
        (file["file_id"], record_no, *cell)
        for file in data.rows("csv_exports")
        for record_no, record in enumerate(
            brute_force.parse_csv_records(file["csv_text"]) or [], 1
        )
        for cell in record.items()
    ]


@runs(csv_exchange.read_item_csv_files)
def test_parsed_cells_match_reference(result, data):
    assert_same_rows(result, expected_cells(data))


@runs(csv_exchange.preprocess_csv_files)
def test_text_columns_are_selected_per_file(result, data):
    language = brute_force.Language(data)
    expected = []
    for file in data.rows("csv_exports"):
        records = brute_force.parse_csv_records(file["csv_text"]) or []
        for record_no, text in enumerate(
            brute_force.unified_texts(records) or [None] * len(records), 1
        ):
            forms = (
                (None, None)
                if text is None
                else (language.lemmas(text), language.stems(text))
            )
            expected.append((file["file_id"], record_no, text, *forms))
    assert_same_rows(result, expected)


def test_edge_case_files_are_parsed_or_quarantined(spark, own_data, tmp_path):
    # Synthetic files; the last five are intentionally malformed.
    valid_files = [
        '\ufeff"a",,a,a\r\n"x,""y""\r\nz", 5" nail ,NA,\\\r\n\r\n"N/A"\r\n,,,',
        'a\n""\n\n"' + 'long, ""text""\n' * 5_000 + '"\n',
        "header,only\n",
    ]
    malformed_files = {
        None: "no_text",
        "\n\n": "no_record",
        "a\n1,2": "record_too_wide",
    }
    malformed_files |= {
        'a\n"cut': "ends_inside_quotes",
        'a\n"cut""': "ends_inside_quotes",
    }
    own_data.add("csv_exports", enumerate([*valid_files, *malformed_files]))
    assert_same_rows(
        csv_exchange.read_item_csv_files(spark, own_data.folder, tmp_path),
        expected_cells(own_data),
    )
    rejected = pq.read_table(tmp_path / "rejected_files").to_pylist()
    assert {file["csv_text"]: file["reason"] for file in rejected} == malformed_files


def test_read_and_export_preserve_random_records(spark, own_data):
    rng = Random(0)
    fragments = ["a", " ", ",", '"', "\\", "\n", "\r\n", "é", "NA", ";", "#"]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3_000)
    ]
    files = [io.StringIO() for _ in range(500)]
    for index, file in enumerate(files):
        csv.writer(file, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            records[index :: len(files)]
        )
    own_data.add("csv_exports", enumerate(file.getvalue() for file in files))
    assert_same_rows(
        csv_exchange.read_item_csv_files(spark, own_data.folder),
        expected_cells(own_data),
    )

    indexed = list(enumerate(records))
    own_data.add(
        "raw_items",
        [(i, *cells) for i, cells in indexed],
        "row_id bigint, a string, b string, c string",
    )
    expected = [
        (i, name, cell)
        for i, cells in indexed
        for name, cell in zip("abc", cells)
        if cell not in ("", "NA")
    ]
    assert_same_rows(csv_exchange.export_items_csv(spark, own_data.folder), expected)


def test_export_preserves_special_characters(spark, own_data):
    # Synthetic values that exercise CSV writer edge cases.
    cells = [
        " ",
        "\t",
        " a ",
        '"',
        '""',
        '"a"',
        'a"',
        "\\",
        '\\"',
        "a,b",
        "\n",
        "a\r\nb",
        "a\rb",
        "\r",
        "#x",
        "1.50",
    ]
    cells += ["e\u0301", "\ufeffa", "a\x00b", " NA", "\xa0", 'x",\n"y']
    schema = "row_id bigint, a string, b string, c string, `d.e` string"
    own_data.add(
        "raw_items",
        [(i, cell, None, "NA", cell) for i, cell in enumerate(cells)],
        schema,
    )
    expected = [
        (i, name, cell) for i, cell in enumerate(cells) for name in ("a", "d.e")
    ]
    assert_same_rows(csv_exchange.export_items_csv(spark, own_data.folder), expected)


def delivered_items(data) -> list[tuple[int, dict]]:
    files = sorted(
        (file["file_id"], file["csv_text"]) for file in data.rows("csv_exports")
    )
    records = (
        (file_id, record)
        for file_id, text in files
        for record in brute_force.parse_csv_records(text) or []
    )
    return [
        (file_id, {name: cell for name, cell in record.items() if cell})
        for file_id, record in records
    ]


def typed_cells(data) -> list[tuple]:
    cells = [
        (item_no, file_id, *cell)
        for item_no, (file_id, item) in enumerate(delivered_items(data))
        for cell in item.items()
    ]
    types = {}
    for name in {cell[2] for cell in cells}:
        values = [text for *_, column, text in cells if column == name]
        is_integer = all(
            re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
            for text in values
        )
        types[name] = (
            "integer"
            if is_integer
            else "string" if None in map(brute_force.number, values) else "double"
        )
    return [
        (
            item_no,
            file_id,
            name,
            types[name],
            brute_force.number(text),
            text if types[name] == "string" else None,
        )
        for item_no, file_id, name, text in cells
    ]


@runs(csv_exchange.load_csv_catalog)
def test_catalog_infers_column_types(result, data):
    assert_same_rows(result, typed_cells(data))


def test_catalog_handles_edge_case_column_names_and_numbers(spark, own_data):
    files = [
        f"a,A,item_no,b c;{{}}\n +7 ,{2**63},1.0, \n",
        f"A,a,void\n1,{2**63 - 1},NA\n",
        None,
    ]
    own_data.add("csv_exports", enumerate(files))
    assert_same_rows(
        csv_exchange.load_csv_catalog(spark, own_data.folder), typed_cells(own_data)
    )


@runs(csv_exchange.csv_files_to_substitutes)
def test_finds_substitutes_for_every_item_name(result, data):
    language = brute_force.Language(data)
    items = [item for _, item in delivered_items(data)]
    vectors = {
        i: language.vector(language.lemmas(text))
        for i, text in enumerate(brute_force.unified_texts(items))
    }
    catalog = {
        i: {name.lower(): item.get(name) for name in ("Nome", "Voc", "Lvl")}
        for i, item in enumerate(items)
    }
    first_id_by_name = {
        item["nome"]: i for i, item in reversed(catalog.items()) if item["nome"]
    }
    expected = [
        (
            base_id,
            name,
            rank,
            i,
            catalog[i]["nome"],
            catalog[i]["voc"],
            brute_force.number(catalog[i]["lvl"]),
            cosine,
        )
        for name, base_id in first_id_by_name.items()
        for rank, i, cosine in brute_force.answer(
            {"kind": "substitutes", "phrase": name}, catalog, vectors, language
        )
    ]
    assert_same_rows(result, expected)
