"""Tests for job side outputs: user-facing files and rejected rows."""

import csv
import logging
import math
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from itemlens.plans import analysis, similarity, vectors
from itemlens.streaming.pages import stream_upsert_page_items
from itemlens.streaming.requests import stream_answer_requests
from tests.support import (
    Dataset,
    assert_same_rows,
    timestamp_for_day,
    make_item_page,
    pad_vector,
    to_sorted_rows,
)

ITEMS = [
    (0, 'Elmo; "azul"', "_metadata bb", pad_vector(1)),
    (1, "Capa", "_metadata _metadata bb", pad_vector(1, 0.1)),
    (2, "Anel", "bb cc", pad_vector(0, 1)),
    (3, "Bota", "cc", pad_vector(-1, 0, 1)),
    (4, "Curto", "", [1.0]),
    (5, "Infinito", None, pad_vector(math.inf)),
    (6, "Nulo", "dd", None),
]

NAMES = ("?", "Nulo")

# (kind, phrase, method, top_k) tuples, indexed by request ID.
REQUESTS = [
    *(
        (kind, name, method, None)
        for kind, method, name in product(("name", "substitutes"), (None, "bow"), NAMES)
    ),
    ("name", "Capa", "lsa", None),
    ("substitutes", "Capa", None, 0),
    ("name", "Capa", None, None),
    (None, "Capa", None, None),
    ("query", None, None, None),
    ("query", "zz", None, None),
]
EXPECTED_REASONS = {
    0: "unknown_name",
    1: "no_vector",
    2: "unknown_name",
    4: "unknown_name",
    5: "no_vector",
    6: "unknown_name",
}
EXPECTED_REASONS |= {8: "bad_method", 9: "bad_top_k", 11: "bad_kind", 12: "no_phrase"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data = Dataset(str(tmp_path_factory.mktemp("small")))
    data.add(
        "prepared_items",
        [(item_id, "page", name, None, None, text) for item_id, name, text, _ in ITEMS],
    )
    data.add("item_vectors", [(item_id, vector) for item_id, *_, vector in ITEMS])
    data.add(
        "user_requests",
        [
            (n, timestamp_for_day(0), *request, None)
            for n, request in enumerate(REQUESTS)
        ]
        * 2,
    )
    data.add("lexicon", [("bb", False, "bb", pad_vector(1))])
    pages = [
        None,
        "<p>Erro</p>",
        make_item_page(["Nome"], []),
        make_item_page(["Nome"], [["a", "b"]]),
        make_item_page([], [["a"]]),
    ]
    data.add(
        "category_pages",
        [(n, f"page{n}", timestamp_for_day(0), html) for n, html in enumerate(pages)]
        * 2,
    )
    return data.folder


def read_semicolon_csv(table_path: Path) -> tuple[list[str], list[tuple]]:
    """Return the header and records of a CSV output in sorted file order, with numeric cells parsed."""

    def parse_cell(cell: str):
        return (
            int(cell)
            if cell.isdigit()
            else float(cell) if re.fullmatch(r"-?\d+\.\d+(E-?\d+)?", cell) else cell
        )

    texts = (
        file.read_text(encoding="utf-8") for file in sorted(table_path.glob("*/*.csv"))
    )
    files = [list(csv.reader(text.splitlines(), delimiter=";")) for text in texts]
    return files[0][0], [
        tuple(map(parse_cell, record)) for lines in files for record in lines[1:]
    ]


def assert_file_matches_result(table_path: Path, result_df, *columns: str) -> None:
    header, records = read_semicolon_csv(table_path)
    assert header == list(columns) and records
    assert_same_rows(records, result_df.select(*columns))


def test_stream_records_unanswered_requests(spark, folder, tmp_path):
    assert {
        request_id
        for request_id, *_ in to_sorted_rows(
            stream_answer_requests(spark, folder, tmp_path)
        )
    } == {10}
    reasons = (
        EXPECTED_REASONS
        | dict.fromkeys([2, 3, 6, 7], "bad_method")
        | {13: "no_known_word"}
    )
    assert to_sorted_rows(
        pq.read_table(tmp_path / "unanswered").select(["request_id", "reason"])
    ) == sorted(reasons.items())


def test_stream_records_failed_fetches(spark, folder, tmp_path):
    stream_upsert_page_items(spark, folder, tmp_path)
    reasons = enumerate(["no_html", "no_table", "no_rows", "ragged"])
    assert to_sorted_rows(pq.read_table(tmp_path / "failed_fetches")) == [
        (n, f"page{n}", reason) for n, reason in reasons
    ]


def test_analysis_writes_side_outputs(spark, folder, tmp_path):
    result_df = analysis.analyze_items(spark, folder, tmp_path)
    assert_file_matches_result(
        tmp_path / "cluster_labels", result_df, "item_id", "nome", "cluster"
    )
    assert_file_matches_result(
        tmp_path / "cluster_pca2d",
        result_df,
        "item_id",
        "nome",
        "cluster",
        "pc1",
        "pc2",
    )
    assert_same_rows(
        read_semicolon_csv(tmp_path / "similarity_dense")[1],
        [(0, 1, ITEMS[0][1], "Capa", 1.01**-0.5)],
    )
    expected_rejected = [
        (4, "Curto", "wrong_size"),
        (5, "Infinito", "not_finite"),
        (6, "Nulo", "no_vector"),
    ]
    assert (
        to_sorted_rows(pq.read_table(tmp_path / "items_without_vector"))
        == expected_rejected
    )


@pytest.mark.parametrize(
    ("job", "output", "columns"),
    [
        (
            similarity.similar_pairs_dense,
            "similarity_dense",
            "item_id other_id nome other_nome similarity",
        ),
        (analysis.kmeans_tfidf, "cluster_labels", "item_id nome cluster"),
        (analysis.kmeans_bow, "cluster_labels", "item_id nome cluster"),
        (analysis.pca_tfidf, "cluster_pca2d", "item_id nome pc1 pc2"),
        (analysis.pca_bow, "cluster_pca2d", "item_id nome pc1 pc2"),
    ],
)
def test_output_file_matches_result(spark, folder, tmp_path, job, output, columns):
    assert_file_matches_result(
        tmp_path / output, job(spark, folder, tmp_path), *columns.split()
    )


def test_saved_pairs_preserve_edge_case_names(spark, own_data):
    names = [None, "", " a\r\n;b "]
    own_data.add("prepared_items", enumerate(names), "item_id bigint, nome string")
    own_data.add("item_vectors", [(item_id, pad_vector(1)) for item_id in range(3)])
    expected = [(i, j, names[i], names[j], 1) for i, j in ((0, 1), (0, 2), (1, 2))]
    assert (
        to_sorted_rows(similarity.similar_pairs_dense(spark, own_data.folder))
        == expected
    )


def test_export_records_rejected_vectors(spark, folder, tmp_path):
    vectors.export_dense_vectors(spark, folder, tmp_path)
    assert to_sorted_rows(pq.read_table(tmp_path / "left_out")) == [
        (4, "wrong_size"),
        (5, "not_finite"),
        (6, "no_vector"),
    ]


def test_term_matrices_handle_term_named_like_metadata_column(spark, folder, tmp_path):
    lines = ["_metadata;bb;cc", "1;1;0", "2;1;0", "0;1;1", "0;0;1", *["0;0;0"] * 3]
    assert to_sorted_rows(
        vectors.export_top_term_matrix(spark, folder, tmp_path)
    ) == list(enumerate(lines))
    header, weights = read_semicolon_csv(tmp_path / "tfidf_matrix")
    rare_idf = math.log(8 / 3) + 1
    common_idf = math.log(8 / 4) + 1
    raw_weights = [
        (rare_idf, common_idf, 0),
        (2 * rare_idf, common_idf, 0),
        (0, common_idf, rare_idf),
        (0, 0, rare_idf),
        *[(0, 0, 0)] * 3,
    ]
    assert header == ["_metadata", "bb", "cc"]
    assert weights == [
        pytest.approx([value / (math.hypot(*row) or 1) for value in row])
        for row in raw_weights
    ]


def test_logs_kmeans_cost_for_each_k(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "itemlens"):
        analysis.kmeans_by_k(spark, folder, counts=(3, 4))
    assert dict(record.args for record in caplog.records) == pytest.approx(
        {3: 2 * 0.05**2, 4: 0}, abs=1e-8
    )
