"""Tests for staging, versioned tables, joins, row offsets and graph operators."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from itemlens.errors import MissingInputError, SetupError
from itemlens.functions.sql import literal
from itemlens.operators.graphs import connected_components, compute_hop_distances
from itemlens.operators.joins import lookup_join, filter_by_bitmap
from itemlens.operators.ordering import with_offsets
from itemlens.settings import BROADCAST_BYTES
from itemlens.sources.tables import Outputs
from itemlens.staging import get_shared_folder, stage
from tests.support import frame, get_executed_plan, to_sorted_rows


def test_literals_round_trip_through_sql_parser(spark):
    text = "it's \\ ${spark.app.name} \\u0041 100% \n`"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_size_is_measured_in_bytes(spark):
    row = ("é" * 500, ["x" * 1_000], {"k": "y" * 1_000})
    staged = stage(
        frame(spark, [row], "a string, b array<string>, c map<string,string>"),
        longest="max(length(a))",
    )
    assert (staged.rows, staged.totals) == (1, {"longest": 500})
    assert 3_000 < staged.size < 3_200


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )


def test_checkpoint_directory_falls_back_to_shared_warehouse():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/warehouse"}
    )
    assert get_shared_folder(session) == "hdfs:/warehouse/checkpoints"


def test_outputs_default_to_unique_path_under_shared_directory(spark):
    first = Path(Outputs(spark).path)
    second = Path(Outputs(spark).path)
    assert first != second
    assert (
        first.parent
        == second.parent
        == Path(spark.conf.get("spark.checkpoint.dir", get_shared_folder(spark)))
    )


def test_lookup_join_salts_hot_and_null_keys_and_avoids_large_broadcasts(spark, tight):
    def build_join(session):
        facts_df = session.range(900).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
        )
        return lookup_join(
            facts_df,
            stage(session.range(500).selectExpr("id AS key", "-id AS value")),
            ["key"],
            "left",
        )

    assert "_salt" in get_executed_plan(
        build_join(tight)
    ) and "SortMergeJoin" in get_executed_plan(build_join(tight))
    assert "SortMergeJoin" not in get_executed_plan(build_join(spark))
    assert to_sorted_rows(build_join(tight)) == to_sorted_rows(build_join(spark))


def test_bitmap_filter_has_few_false_positives_and_no_false_negatives(tight):
    filter_keys = stage(tight.range(0, 6_000, 100))
    retained_ids = {
        row_id
        for (row_id,) in to_sorted_rows(
            filter_by_bitmap(tight.range(6_000), filter_keys, ["id"])
        )
    }
    assert retained_ids >= set(range(0, 6_000, 100)) and len(retained_ids) < 1_000


def test_offsets_are_running_totals(either):
    weights = np.random.default_rng(0).integers(5, size=500)
    staged = stage(
        frame(
            either, enumerate(weights.tolist()), "key bigint, weight int"
        ).repartition(3)
    )
    offsets_df = with_offsets(staged, ["key"], "start", "weight").frame
    assert [start for *_, start in to_sorted_rows(offsets_df)] == (
        weights.cumsum() - weights
    ).tolist()


def test_hop_distances_on_chain_with_cycles(either):
    edges = [
        (f"n{i}", target) for i in range(8) for target in (f"n{i + 1}", f"n{i}", "n0")
    ] + [("island", "n3")]
    distances_df = compute_hop_distances(
        stage(frame(either, edges, "source string, target string")), "n0"
    )
    assert to_sorted_rows(distances_df) == [(f"n{i}", i) for i in range(9)]


def test_connected_components_on_long_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, leaf) for leaf in range(101, 150)]
    component_by_node = dict(
        to_sorted_rows(
            connected_components(frame(spark, edges, "node bigint, other bigint")).frame
        )
    )
    assert component_by_node == {
        node: component_by_node[0 if node < 100 else 100]
        for edge in edges
        for node in edge
    }
    assert component_by_node[0] != component_by_node[100]


def test_replace_supersedes_previous_version_and_failed_write_is_ignored(
    spark, tmp_path
):
    table = Outputs(spark, tmp_path).table("numbers", "id bigint")
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(3)).replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert to_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.read(as_of=table.first_version()).count() == 3


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers", "id bigint")
    for batch_id in (0, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert to_sorted_rows(table.read()) == [(0,), (1,)]


def test_appends_use_tiered_compaction(tight, tmp_path):
    table = Outputs(tight, tmp_path).table("numbers", "id bigint")
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.append(tight.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert [version.tier for version in table.versions()] == [2, 0]
    assert to_sorted_rows(table.read()) == list(zip(range(5))) and to_sorted_rows(
        table.read(as_of=2)
    ) == [(0,), (1,)]


def test_small_upserts_are_compacted_without_rewriting_large_table(tight, tmp_path):
    table = Outputs(tight, tmp_path).keyed_table(
        "values", "id bigint, value bigint", "id"
    )
    table.replace(tight.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    for key in range(4):
        table.upsert(
            frame(tight, [(key, -key)], table.schema),
            delete=tight.range(key + 1, key + 2),
        )
    assert [(version.is_full, version.tier) for version in table.versions()] == [
        (True, 0),
        (False, 2),
    ]
    assert to_sorted_rows(table.read().where("id < 5")) == [
        (key, -key) for key in range(4)
    ]


def test_upsert_replaces_all_rows_for_key(either, tmp_path):
    schema = "key string, value int"
    table = Outputs(either, tmp_path).keyed_table("values", schema, "key")
    table.replace(
        frame(either, [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)], schema)
    )
    table.upsert(
        frame(either, [("a", 3), ("e", 1)], schema),
        delete=frame(either, [("b",), ("c",)], "key string"),
    )
    table.upsert(frame(either, [("b", 4), ("b", 5), ("e", 2)], schema))
    assert to_sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 4),
        ("b", 5),
        ("d", 1),
        ("e", 2),
    ]


@pytest.mark.parametrize("share", [10, 1_000])
def test_exploded_facts_are_not_broadcast_to_a_large_lookup(spark, share):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "4096")
    facts_df = session.range(100).selectExpr("id", "explode(sequence(1L, 50L)) AS key")
    joined_df = lookup_join(
        facts_df, stage(session.range(1_000).toDF("key")), ["key"], share=share
    )
    assert "SortMergeJoin" in get_executed_plan(
        joined_df
    ) and "Inner, Build" not in get_executed_plan(joined_df)
    assert joined_df.count() == 5_000
