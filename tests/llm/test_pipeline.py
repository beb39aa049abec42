"""Test each stage of the corpus pipeline on a corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from itemlens.llm.__main__ import main
from itemlens.sources.tables import Outputs, Table
from tests.llm.corpora import (
    row_counts,
    documents,
    check_filtered_rows,
    edge_case_rows,
    generate_text,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu", "sha", "é", "pol"),
    "bb": ("zug", "bex", "dy", "quo", "fj", "wv"),
}
METADATA_SCHEMA = "lang string, source string, n_chars bigint"


def write_and_read_documents(spark, data, rows):
    documents(spark, rows, METADATA_SCHEMA).write.parquet(
        f"{data.folder}/documents.parquet"
    )
    data.add("benchmark", [(1, generate_text(777, 30))], "item_id bigint, text string")
    return spark.read.parquet(f"{data.folder}/documents.parquet")


def test_each_stage_removes_only_its_target_defects(
    spark, own_data, tmp_path, monkeypatch
):
    clean_rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang, "abc"[n % 3], 0)
        for n, lang in enumerate([*SYLLABLES] * 45)
    ]
    # The password is a dummy test value.
    bad_rows = [
        (200, clean_rows[0][1].replace("k", "K")),
        (201, f"{generate_text(201, 40)} {generate_text(777, 30)}"),
    ]
    bad_rows += [(202, f"{generate_text(202, 60)} password=hunter2hunter2")]
    input_df = write_and_read_documents(
        spark,
        own_data,
        [
            *clean_rows,
            *((*row, None, None, None) for row in [*bad_rows, *edge_case_rows()]),
        ],
    )

    mixed_df = corpus_pipeline.run(spark, own_data.folder, str(tmp_path / "out"))
    tables = (
        Outputs(spark, str(tmp_path / "out")).table(name).read()
        for name, _ in corpus_pipeline.STAGES
    )
    raw, lang_filtered, deduplicated, decontaminated, redacted, final = (
        check_filtered_rows(table, input_df) for table in (input_df, *tables)
    )

    assert {text for _, text in raw - lang_filtered} - {
        "Word",
        "日本語のテキスト 😀",
    } == {None, "", " \t\r\n", "12 + 34"}
    assert sorted(
        doc_id for doc_id, _ in (lang_filtered - deduplicated).elements()
    ) == [200, 950]
    assert deduplicated - decontaminated == {bad_rows[1]: 1}
    assert (decontaminated - redacted, redacted - decontaminated) == (
        {bad_rows[2]: 1},
        {(202, f"{generate_text(202, 60)} password=[REDACTED]"): 1},
    )
    assert set(final) <= set(redacted) and max(final.values()) == 2

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert row_counts(
        corpus_pipeline.run(spark, own_data.folder, str(tmp_path / "out"))
    ) == row_counts(mixed_df)


def test_empty_corpus_produces_empty_mix(spark, own_data):
    input_df = write_and_read_documents(spark, own_data, [])
    assert (
        check_filtered_rows(corpus_pipeline.run(spark, own_data.folder), input_df)
        == Counter()
    )


def test_cli_runs_single_job(spark, data, tmp_path):
    main(["secret_findings", data.folder, str(tmp_path)])
    assert Table(spark, str(tmp_path)).read().count() == len(data.rows("documents"))
