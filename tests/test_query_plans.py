"""Tests for physical plan properties that only matter at scale, where regressions would otherwise go unnoticed."""

import re

import pytest

from itemlens.operators.links import extract_category_links
from itemlens.operators.term_vectors import TermVectors
from itemlens.plans import vectors
from itemlens.settings import BROADCAST_BYTES
from itemlens.sources.inputs import Inputs
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def inputs(spark, data):
    return Inputs(spark, data.folder)


def test_tfidf_with_broadcast_vocabulary_avoids_shuffle(spark, data):
    assert not re.search(
        "Sort|Window|Exchange hashpartitioning",
        get_executed_plan(vectors.tfidf_vectors(spark, data.folder)),
    )


def test_link_extraction_prunes_unused_columns(inputs):
    plan = get_executed_plan(
        extract_category_links(
            inputs.table("index_pages"), inputs.table("category_names")
        ).select("url")
    )
    assert "ReadSchema: struct<html:string>" in plan
    assert plan.count("(script|style)") == 1


def test_large_catalogue_joins_vectors_without_sorting(spark, data):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "4096")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in get_executed_plan(
        Inputs(session, data.folder).item_vectors()
    )


@pytest.mark.parametrize("common", ["ficha", ""])
def test_pruned_terms_and_blank_texts_are_salted_as_hot_keys(tight, common):
    rare_term_expr = "if(id < 40, concat(' t', id DIV 2), '')"
    model = TermVectors.fit(
        tight.range(200).selectExpr(
            "id", f"concat('{common}', {rare_term_expr}) AS text"
        )
    )
    assert model.vocabulary.rows == 20 and "_salt" in get_executed_plan(
        model.for_search()
    )


def test_large_vocabulary_avoids_broadcast_and_single_partition(tight, data):
    plan = get_executed_plan(vectors.bow_vectors(tight, data.folder))
    assert "SortMergeJoin" in plan
    assert "SinglePartition" not in plan and "Coalesce" not in plan
