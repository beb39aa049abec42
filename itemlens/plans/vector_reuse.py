"""Staleness checks, change detection and incremental updates for a catalogue's stored vectors."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from itemlens.functions import vectors
from itemlens.operators.content_tree import BUCKET, ContentTree, build_leaves
from itemlens.operators.encoders import WordVectorEncoder
from itemlens.operators.term_vectors import select_texts
from itemlens.plans.refresh import merge_item_updates
from itemlens.plans.vector_run import (
    VectorRun,
    item_summaries,
    load_or_compute,
    run_vectors,
    saved_revisions,
    vectorize,
)
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.sources.vector_store import VectorStore
from itemlens.staging import run_concurrently

_CHANGE_TYPES = ("added", "removed", "changed")

# Maps each representation to (output column, expression to sum).
_VECTOR_AGGREGATES = {
    "bow": ("bow_sum", "term_count"),
    "tfidf": ("tfidf_sum", "weight"),
    "dense": ("dense_abs_sum", vectors.abs_sum("vector")),
}


def build_reuse_report(
    store: VectorStore, texts: DataFrame, run: VectorRun
) -> DataFrame:
    """Load or compute the vectors for ``id, text`` rows, and summarize the result per bucket of 100 ids.

    Each row has the ``origin`` from ``load_or_compute``, the number of ids ``added``, ``removed`` and ``changed``
    since the store was written, and the sums of the resulting vectors. The store is not modified.
    """
    result, origin = load_or_compute(store, texts, run)
    stored_tree = store.content()
    changes = stored_tree.changes(
        stored_tree if origin == "stored" else ContentTree.build(build_leaves(texts))
    )
    aggregates = {
        method: spec
        for method, spec in _VECTOR_AGGREGATES.items()
        if method in result.present()
    }
    values = (
        result.of(method).selectExpr("id", f"{expr} AS {name}")
        for method, (name, expr) in aggregates.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [texts.select("id"), changes, *values],
    )
    return (
        unioned.withColumn("bucket", F.expr(BUCKET))
        .groupBy("bucket")
        .agg(
            lit(origin).alias("origin"),
            *(
                F.expr(f"count_if(change = '{change_type}') AS {change_type}")
                for change_type in _CHANGE_TYPES
            ),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name, _ in aggregates.values()
            ),
        )
    )


def _load_stale_store(
    inputs: Inputs, outputs: Outputs
) -> tuple[VectorStore, VectorRun, DataFrame]:
    """Return the vector store (built from the prepared items if needed), its run config and the updated catalogue."""
    store = VectorStore(outputs)
    run = VectorRun(
        "lemmas", encoder=WordVectorEncoder(inputs.table("lexicon")), needs_terms=False
    )
    current_items, _ = run_concurrently(
        inputs.spark,
        lambda: merge_item_updates(inputs.spark, inputs.folder, outputs.path),
        lambda: store.complete_run(())
        or run_vectors(inputs.spark, inputs.path("prepared_items"), outputs, run),
    )
    return store, run, current_items


def stale_item_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the items that were added, removed or had their text changed since the vectors were stored."""
    store, _, current_items = _load_stale_store(
        Inputs(spark, data_dir), Outputs(spark, output_dir)
    )
    changes = store.content().changes(
        ContentTree.build(
            build_leaves(select_texts(current_items, "item_id", "lemmas"))
        )
    )
    return changes.withColumnRenamed("id", "item_id")


def vectorize_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored vectors with the updated catalogue by comparing content, encoding only unseen texts.

    Each item's ``origin`` shows whether its dense vector was ``kept``, ``copied`` from identical text or ``encoded``.
    """
    store, run, current_items = _load_stale_store(
        Inputs(spark, data_dir), Outputs(spark, output_dir)
    )
    vectorize(
        current_items,
        f"{store.folder.path}/catalogue",
        store.folder,
        replace(run, incremental=True),
    )
    summaries = item_summaries(store.load())
    origins = saved_revisions(store.folder).read()
    joined_df = summaries.join(
        origins.withColumnRenamed("id", "item_id"), "item_id", "left"
    )
    return joined_df.selectExpr(
        *summaries.columns, "coalesce(origin, 'kept') AS origin"
    )
