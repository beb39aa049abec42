"""Tests that streaming jobs produce the same result regardless of input batching and restarts."""

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from itemlens.settings import COMPACT_AFTER
from itemlens.sources.formats import Format
from itemlens.streaming import items, pages, requests, searches
from itemlens.streaming.runner import Schedule
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_for_day,
    make_item_page,
    pad_vector,
    to_sorted_rows,
    runs,
)

STATIC_TABLES = (
    "category_names",
    "lexicon",
    "suffix_rules",
    "prepared_items",
    "item_vectors",
    "user_requests",
)


@contextmanager
def stopped_at(table, once_written: bool):
    """Inject a failure during or just after the next write to ``table`` and assert that the enclosed job raises it."""
    original_write = Format.write

    def failing_write(self, df, path):
        if not path.startswith(f"{table}/"):
            return original_write(self, df, path)
        original_write(self, df, path if once_written else f"{path}/_temporary")
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Format, "write", failing_write)
        yield


@pytest.mark.parametrize(
    ("job", "log", "output", "once_written"),
    [
        (pages.stream_collect_links, "index_pages", "links", True),
        (pages.stream_upsert_page_items, "category_pages", "page_items", False),
        (searches.stream_pages_to_search, "category_pages", "page_items", False),
        (items.stream_preprocess_items, "raw_items", "preprocessed_items", True),
        (items.stream_document_frequencies, "item_updates", "catalogue", False),
        (items.stream_place_new_items, "item_updates", "placements", True),
        (requests.stream_answer_requests, "user_requests", "answers", True),
        (requests.stream_unknown_names, "user_requests", "unknown_names", False),
    ],
)
def test_result_is_unaffected_by_late_data_duplicates_and_restart(
    spark, data, own_data, tmp_path, result, job, log, output, once_written
):
    rows = pq.read_table(f"{data.folder}/{log}.parquet")
    own_data.copy_from(data, *(name for name in STATIC_TABLES if name != log))
    own_data.add(log, rows[-len(rows) // 3 :])
    job(spark, own_data.folder, tmp_path)

    own_data.add(
        log,
        pa.concat_tables(
            [rows[: -len(rows) // 3], rows[len(rows) if log == "raw_items" else -5 :]]
        ),
    )
    with stopped_at(tmp_path / output, once_written):
        job(spark, own_data.folder, tmp_path)
    assert_same_rows(job(spark, own_data.folder, tmp_path).toArrow(), result)


@runs(items.stream_document_frequencies)
def test_multiple_batches_in_one_run_are_compacted(
    spark, data, own_data, tmp_path, job, result
):
    session = spark.newSession()
    session.conf.set(COMPACT_AFTER.key, "2")
    rows = pq.read_table(f"{data.folder}/item_updates.parquet")
    own_data.copy_from(data, "prepared_items")
    for batch_indices in np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 3
    ):
        own_data.add("item_updates", rows.take(batch_indices))
    assert_same_rows(
        job(session, own_data.folder, tmp_path, Schedule(files_per_batch=1)).toArrow(),
        result,
    )
    assert len(list(tmp_path.glob("frequencies/*-full*"))) == 2


@runs(searches.stream_pages_to_search)
def test_saved_searches_match_brute_force_on_current_items(result, data):
    language = brute_force.Language(data)
    latest_fetches = [
        (url, fetches[-1])
        for url, fetches in sorted(brute_force.valid_fetches_by_url(data).items())
    ]
    rows = [
        (url, row_number, fetch["fetch_id"], row)
        for url, fetch in latest_fetches
        for row_number, row in enumerate(fetch["page"].items, 1)
    ]
    texts = (
        " ".join(cell for cell in row.values() if cell not in brute_force.NULL_MARKERS)
        for *_, row in rows
    )
    vectors = {
        index: language.vector(language.lemmas(text))
        for index, text in enumerate(texts)
    }
    expected = [
        (phrase, rank, *rows[index][:3], rows[index][3].get("Nome"), cosine)
        for phrase in {
            request["phrase"]
            for request in data.rows("user_requests")
            if request["kind"] == "query"
        }
        for rank, index, cosine in brute_force.answer(
            {"kind": "query", "phrase": phrase}, {}, vectors, language
        )
    ]
    assert_same_rows(result, expected)


def test_full_search_runs_only_when_reserve_candidates_are_exhausted(
    spark, own_data, tmp_path, monkeypatch
):
    # Higher-numbered words are less similar to the query.
    own_data.add(
        "lexicon",
        [(f"w{n}", False, f"w{n}", pad_vector(1, n / 50)) for n in range(100)],
    )
    own_data.add(
        "user_requests", [(1, timestamp_for_day(0), "query", "w0", None, None, None)]
    )
    candidate_counts, current_pages, original_best_items = [], {}, searches._best_items

    def spy_best_items(queries_df, candidates_df):
        candidate_counts.extend([candidates_df.count()] * queries_df.count())
        return original_best_items(queries_df, candidates_df)

    monkeypatch.setattr(searches, "_best_items", spy_best_items)
    batches = [
        ({"a": [0, 1, 2]}, [3]),
        ({"b": range(3, 19), "c": range(19, 40)}, [37]),
        ({"a": [1, 90]}, [2]),
        ({"b": [91]}, [1, 24]),
    ]
    for day, (fetched_pages, expected_counts) in enumerate(batches):
        current_pages |= fetched_pages
        html = {
            url: make_item_page(["Nome"], [[f"w{n}"] for n in word_ids])
            for url, word_ids in fetched_pages.items()
        }
        own_data.add(
            "category_pages",
            [
                (10 * day + n, url, timestamp_for_day(day), html[url])
                for n, url in enumerate(html)
            ],
        )
        candidate_counts.clear()
        hits_df = searches.stream_pages_to_search(
            spark, own_data.folder, tmp_path
        ).select("rank", "nome")
        top_word_ids = sorted(
            word_id for word_ids in current_pages.values() for word_id in word_ids
        )[:5]
        assert (to_sorted_rows(hits_df), candidate_counts) == (
            [(rank, f"w{n}") for rank, n in enumerate(top_word_ids, 1)],
            expected_counts,
        )
