"""Tests for the published item store and item version history."""

import re
from itertools import groupby, pairwise

import duckdb
import pytest
from itemlens.errors import InvalidInputError, MissingInputError
from itemlens.plans import publishing, recommendation_sql
from itemlens.sources import item_store
from itemlens.sources.item_store import ItemStore
from itemlens.sources.tables import Outputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_for_day,
    frame,
    make_item_page,
    get_executed_plan,
    to_sorted_rows,
    runs,
)

# A third of the items share one name.
NAMES = [
    None if n % 50 == 1 else "Comum" if n % 3 == 0 else f"Item {n % 400:03d}"
    for n in range(900)
]
NAMES += ["", "É", "E\u0301", "～", "😀", "it's"]


@pytest.fixture(scope="module")
def store(tight, tmp_path_factory):
    items_df = frame(tight, enumerate(NAMES), "item_id int, nome string").selectExpr(
        "*", "1 AS `Mod. de Defesa`"
    )
    vectors_df = tight.range(5, 1_000).selectExpr(
        "id AS item_id", "array(float(id)) AS embedding"
    )
    store_dir = tmp_path_factory.mktemp("item store")
    ItemStore.publish(items_df, vectors_df, Outputs(tight, store_dir), buckets=16)
    return ItemStore(Outputs(tight, store_dir))


def matches(name: str) -> list[tuple]:
    ids = [item_id for item_id, item_name in enumerate(NAMES) if item_name == name]
    return [
        (match_number, item_id, name, 1, [item_id] if item_id >= 5 else None)
        for match_number, item_id in enumerate(ids, 1)
    ]


def test_items_join_vectors_without_shuffle(store, tight):
    assert "SortMergeJoin" in get_executed_plan(
        store.paired()
    ) and "Exchange" not in get_executed_plan(store.paired())
    assert (store.paired().count(), store.vectors.count()) == (len(NAMES), 995)
    assert not tight.catalog.listTables()


def test_name_lookup_reads_one_file_per_table(store):
    result_df = store.named("Item 200")
    assert (
        to_sorted_rows(result_df)
        == matches("Item 200")
        == [(1, 200, "Item 200", 1, [200])]
    )
    assert set(
        re.findall(
            r"SelectedBucketsCount: (\d+) out of 16", get_executed_plan(result_df)
        )
    ) == {"1"}
    assert (
        len(store.index_entries(["Item 200"]).inputFiles())
        == 1
        < 10
        < len(store.index_entries(None).inputFiles())
    )
    assert (
        not store.index_entries(["😀😀"]).inputFiles() and store.named("😀😀").isEmpty()
    )


def test_first_match_for_common_name_reads_one_bucket(store, tight):
    result_df = store.first_named(
        frame(tight, zip(["Comum", "Comum", "comum", None]), "phrase string")
    )
    assert to_sorted_rows(result_df) == [matches("Comum")[0][1:]]
    assert set(
        re.findall(
            r"SelectedBucketsCount: (\d+) out of 16", get_executed_plan(result_df)
        )
    ) == {"1"}


def test_bloom_filters_exclude_missing_name_within_file_range(store):
    probe = f"FROM parquet_bloom_probe('{store.folder.path}/names/*/*.parquet', 'nome', 'Item 200 and a half')"
    assert any(excludes for *_, excludes in duckdb.sql(probe).fetchall())


@pytest.mark.parametrize("most_spelt_out", [1_000, 2])
def test_batch_name_lookup(store, tight, monkeypatch, most_spelt_out):
    monkeypatch.setattr(item_store, "_MOST_SPELT_OUT", most_spelt_out)
    lookup_names = ["Comum", "Item 002", "item 002", "Item 002 ", *NAMES[-6:]]
    result_df = store.look_up(
        frame(tight, zip([*lookup_names, "Comum", None]), "phrase string")
    )
    assert_same_rows(
        result_df,
        [
            (name, *row)
            for name in lookup_names
            for row in matches(name) or [(0, None, None, None, None)]
        ],
    )


def test_only_successful_publish_replaces_store(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    vectors_df = frame(spark, [], "item_id bigint, embedding array<float>")
    old_df, new_df = (
        frame(spark, [(1, name)], "item_id bigint, nome string")
        for name in ("Old", "New")
    )
    with pytest.raises(MissingInputError):
        ItemStore(outputs)
    with pytest.raises(InvalidInputError, match="no nome column"):
        ItemStore.publish(old_df.drop("nome"), vectors_df, outputs)
    ItemStore.publish(old_df, vectors_df, outputs)
    failing_df = spark.range(1).selectExpr(
        "id AS item_id", "int(raise_error('stopped on purpose')) AS embedding"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        ItemStore.publish(new_df, failing_df, outputs)
    assert ItemStore(outputs).named("Old").count() == 1
    assert (
        ItemStore.publish(new_df.limit(0), vectors_df, outputs).named("Old").isEmpty()
    )


@runs(publishing.publish_item_store)
def test_first_matches_equal_request_base_items(result, sql):
    base_items = sql(
        f"""SELECT DISTINCT phrase, base_item_id FROM ({recommendation_sql.REQUEST_STATUSES})
        JOIN user_requests USING (request_id) WHERE base_item_id IS NOT NULL"""
    )
    assert to_sorted_rows(base_items) == [
        (phrase, item_id)
        for phrase, match_number, item_id, *_ in to_sorted_rows(result)
        if match_number == 1
    ]


def reference_history(data) -> list[tuple]:
    versions = []
    for url, fetches in brute_force.valid_fetches_by_url(data).items():
        items_by_fetch = (
            [
                {k: v for k, v in item.items() if v}
                for item in reversed(fetch["page"].items)
            ]
            for fetch in fetches
        )
        snapshots = [
            {item["Nome"]: item for item in items if "Nome" in item}
            for items in items_by_fetch
        ]
        for name in set().union(*snapshots):
            starts = [
                next(run)[0]
                for _, run in groupby(
                    enumerate(snapshots), lambda entry: entry[1].get(name)
                )
            ]
            intervals = [
                (start, end)
                for start, end in pairwise([*starts, len(snapshots)])
                if name in snapshots[start]
            ]
            for version, (start, end) in enumerate(intervals, 1):
                start_fields = (
                    fetches[start]["fetch_id"],
                    fetches[start]["fetched_at"],
                )
                cells = snapshots[start][name]
                end_fields = end < len(snapshots) and (
                    fetches[end]["fetched_at"],
                    "changed" if name in snapshots[end] else "removed",
                )
                versions.append(
                    (
                        url,
                        name,
                        version,
                        *start_fields,
                        *(end_fields or (None, None)),
                        end - start,
                        cells,
                    )
                )
    return versions


@runs(publishing.item_history)
def test_versions_match_reference_history(result, data):
    assert_same_rows(
        result,
        [
            (*row, cells.get("Voc"), cells.get("Lvl"))
            for *row, cells in reference_history(data)
        ],
    )


def test_history_supports_point_in_time_queries(either, own_data, tmp_path):
    def make_page(*rows):
        return make_item_page(["Nome", "Lvl"], rows)

    fetches = [
        (
            1,
            "a",
            timestamp_for_day(1),
            make_page(["Elmo", "1"], ["Capa", ""], ["Elmo", "9"], ["", "5"]),
        ),
        (
            2,
            "a",
            timestamp_for_day(2),
            make_item_page(
                ["Lvl", "Nome", "Arm"], [["", "Capa", ""], ["2", "Elmo", ""]]
            ),
        ),
        (3, "a", timestamp_for_day(2), make_page(["Elmo", "3"])),
        (4, "a", timestamp_for_day(3), None),
        (0, "a", timestamp_for_day(4), make_page(["Elmo", "3"], ["Capa", ""])),
        *(
            (10 + n, "b", timestamp_for_day(5 + n), make_page(["Elmo", str(n // 2)]))
            for n in range(150)
        ),
    ]
    own_data.add("category_pages", fetches + fetches[:2])
    assert publishing.item_history(either, own_data.folder, tmp_path).count() == 80
    stored_versions = Outputs(either, tmp_path).table("item_versions").read().toArrow()
    assert_same_rows(
        stored_versions,
        [(*row, sorted(cells.items())) for *row, cells in reference_history(own_data)],
    )

    def read_as_of(timestamp):
        return to_sorted_rows(
            publishing.items_as_of(either, tmp_path, timestamp).selectExpr(
                "nome", "cells['Lvl'] AS lvl"
            )
        )

    assert [
        read_as_of(timestamp_for_day(0)),
        read_as_of(timestamp_for_day(1)),
        read_as_of(timestamp_for_day(2)),
    ] == [[], [("Capa", None), ("Elmo", "1")], [("Elmo", "3")]]
    assert read_as_of("2024-03-05 12:00") == [("Capa", None), ("Elmo", "3")]
    assert to_sorted_rows(
        Outputs(either, tmp_path).table("skipped_fetches").read()
    ) == [(4, "a", "no_html")]
