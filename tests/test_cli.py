"""End-to-end CLI tests covering each pipeline stage, from saved pages to recommendations."""

from urllib.parse import quote

import pyarrow.parquet as pq
import pytest

from itemlens.cli import main
from tests.support import timestamp_for_day, frame, make_item_page


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_pipeline_stages_read_upstream_output_files(command, tmp_path):
    names = [
        "Botas de fogo",
        "Botas de gelo",
        "Capa de fogo",
        "Capa de gelo",
        "Botas leves de fogo",
    ]
    html_by_url = {
        "https://wiki.example/wiki/Itens": '<a href="/wiki/Roupas">Roupas</a> <a href="/wiki/Ajuda">Ajuda</a>',
        "https://wiki.example/wiki/Roupas": make_item_page(
            ["Nome", "Mod. de Defesa"], [[name, "1"] for name in names]
        ),
    }
    for url, html in html_by_url.items():
        (tmp_path / f"{quote(url, safe='')}.html").write_text(html)
    (tmp_path / "categories.txt").write_text("Roupas\n")

    crawl_args = (
        "--pages",
        tmp_path,
        "--base-url",
        "https://wiki.example",
        "--output-dir",
        tmp_path,
    )
    assert "wiki/Roupas" in command(
        "links", *crawl_args, "--categories", tmp_path / "categories.txt"
    )
    command("extract", *crawl_args, "--links", tmp_path / "links")
    command(
        "preprocess",
        "--dataset",
        tmp_path / "items_csv",
        "--output",
        tmp_path / "prepared",
        "--format",
        "csv",
    )

    dataset_args = ("--dataset", tmp_path / "prepared")
    vectors_dir = tmp_path / "vectors"
    output = command(
        "vectorize",
        *dataset_args,
        "--output-dir",
        vectors_dir,
        "--query",
        "gelo capa",
        "--top-k",
        1,
    )
    assert "Capa de gelo" in output
    tfidf_args = (*dataset_args, "--vectors-dir", vectors_dir, "--method", "TFIDF")
    assert "Botas leves de fogo" in command(
        "recommend", *tfidf_args, "--name", "Botas de fogo", "--top-k", 1
    )
    output = command(
        "recommend",
        *dataset_args,
        "--vectors-dir",
        vectors_dir,
        "--query",
        "gelo capa",
        "--top-k",
        1,
    )
    assert "Capa de gelo" in output
    assert "pc2" in command(
        "analyze", *tfidf_args, "--output-dir", tmp_path / "analysis"
    )
    output_tables = {path.name for path in (tmp_path / "analysis").iterdir()}
    assert output_tables == {"cluster_labels", "cluster_pca2d", "similarity_tfidf"}


def test_null_class_is_consistent_across_csv_and_parquet_and_all_results_are_shown(
    command, spark, tmp_path
):
    rows = [
        (n, f"Capa{n}", "Mago" if n % 2 else None, f"capa{n % 3} azul{n % 5}")
        for n in range(140)
    ]
    items_df = frame(
        spark, rows, "item_id int, Nome string, Voc string, lemmas string"
    ).coalesce(1)
    items_df.write.parquet(str(tmp_path / "parquet"))
    items_df.write.csv(str(tmp_path / "csv"), header=True)
    recommend_args = (
        "recommend",
        "--method",
        "bow",
        "--substitutes",
        "Capa0",
        "--top-k",
        100,
    )
    parquet_output, csv_output = (
        command(*recommend_args, "--dataset", tmp_path / fmt)
        for fmt in ("parquet", "csv")
    )
    assert (
        parquet_output == csv_output
        and csv_output.count("Capa") == 69
        and "Mago" not in csv_output
    )


def test_builds_and_applies_models_and_stores_with_user_supplied_files(
    command, tmp_path
):
    (tmp_path / "raw.csv").write_text(
        "Nome,Peso\nArco de fogo,12oz\nBesta de fogo,5g\nElmo gelo,3un\nCapa gelo,12oz\n"
    )
    (tmp_path / "later.csv").write_text("item_id,lemmas\n1,besta gelo\n")
    rule_args = ("--split-units", "un", "--exceptions", "5g", "ca|pa")
    command(
        "preprocess",
        "--dataset",
        tmp_path / "raw.csv",
        "--output",
        tmp_path / "prepared",
        *rule_args,
    )
    lemmas = (
        pq.read_table(next((tmp_path / "prepared").iterdir()))
        .sort_by("item_id")["lemmas"]
        .to_pylist()
    )
    assert lemmas == [
        "arco fogo 12",
        "besta fogo 5g",
        "elmo gelo 3 un",
        "ca pa gelo 12",
    ]

    dataset_args = ("--dataset", tmp_path / "prepared")
    update_args = ("--dataset", tmp_path / "later.csv")
    command(
        "train",
        *dataset_args,
        "--output",
        tmp_path / "words",
        "--width",
        4,
        "--epochs",
        1,
    )
    vector_args = (
        "--word-vectors",
        tmp_path / "words",
        "--width",
        4,
        "--similarity",
        "dense",
        "--neighbours",
        2,
    )
    command(
        "vectorize", *dataset_args, *vector_args, "--output-dir", tmp_path / "vectors"
    )
    assert list(tmp_path.glob("vectors/neighbours_dense/*/_SUCCESS"))
    changes = command("changes", *update_args, "--vectors-dir", tmp_path / "vectors")
    assert (changes.count("changed"), changes.count("removed")) == (1, 3)

    command(
        "publish",
        *dataset_args,
        "--vectors",
        tmp_path / "vectors" / "dense",
        "--store",
        tmp_path / "store",
    )
    assert "elmo gelo 3 un" in command(
        "find", "--store", tmp_path / "store", "--name", "Elmo gelo"
    )
    assert "Capa gelo" in command(
        "find",
        "--store",
        tmp_path / "store",
        "--name",
        "Elmo gelo",
        "--show",
        "similar",
    )
    command(
        "vectorize",
        *update_args,
        *vector_args[:4],
        "--run",
        "dense",
        "--incremental",
        "--output-dir",
        tmp_path / "vectors",
    )
    assert "removed" not in command(
        "changes", *update_args, "--vectors-dir", tmp_path / "vectors"
    )
    command("index", *dataset_args, "--index-dir", tmp_path / "index")
    assert "|   1|  2|" in command(
        "search", "--index-dir", tmp_path / "index", "--query", "Gelo", "--top-k", 1
    )
    command("index", *update_args, "--index-dir", tmp_path / "index", "--incremental")
    assert "|   1|  1|" in command(
        "search", "--index-dir", tmp_path / "index", "--query", "Gelo", "--top-k", 1
    )
    command("fit", *dataset_args, "--model-dir", tmp_path / "model", "--clusters", 2)
    assert "pc2" in command(
        "place",
        *update_args,
        "--model-dir",
        tmp_path / "model",
        "--output",
        tmp_path / "placed",
    )


def test_shows_nested_table_rows_and_historical_items(command, own_data, tmp_path):
    page = make_item_page(["Nome"], [["Elmo<table><tr><td>raro</td></tr></table>"]])
    (tmp_path / "page.html").write_text(page)
    assert "[raro]" in command(
        "rows", "--pages", tmp_path, "--output-dir", tmp_path / "rows"
    )
    own_data.add("category_pages", [(1, "page", timestamp_for_day(1), page)])
    command(
        "run", "item_history", own_data.folder, "--output-dir", tmp_path / "history"
    )
    outputs = (
        command(
            "as-of", "--history-dir", tmp_path / "history", "--time", f"2024-03-0{n}"
        )
        for n in (1, 2)
    )
    assert ["Elmo raro" in output for output in outputs] == [False, True]


def test_jobs_are_listed_and_run_by_name(command, data, tmp_path):
    assert "build_vocabulary: List the terms" in command("jobs")
    assert "vector_length" in command(
        "run", "audit_stored_vectors", data.folder, "--result", tmp_path / "audit"
    )
    assert list((tmp_path / "audit").glob("*/_SUCCESS"))
    with pytest.raises(SystemExit, match="Input not found"):
        command("run", "build_vocabulary", tmp_path)
