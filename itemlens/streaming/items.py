"""Streaming jobs for raw items and item updates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from itemlens.functions import vectors
from itemlens.functions.sql import let
from itemlens.operators import columns, projection, updates
from itemlens.operators.matrix import ItemMatrix
from itemlens.operators.text_preparation import TEXT_COLUMNS, with_unified_text
from itemlens.plans.analysis import fit_deterministic_clusters
from itemlens.plans.refresh import StoredFrequencies
from itemlens.plans.text import load_lexicon
from itemlens.settings import STORED_VECTOR_WIDTH
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs, Table
from itemlens.staging import Staged, run_concurrently, stage
from itemlens.streaming.runner import AVAILABLE_NOW, Schedule, run_stream


def stream_preprocess_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Preprocess item text as raw rows arrive. Uses all columns, since a stream cannot know which stay numeric."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    schema = ", ".join(
        [
            "row_id bigint, url_origem string",
            *(f"{name} string" for name in TEXT_COLUMNS),
        ]
    )
    table = outputs.table("preprocessed_items", schema)
    lexicon = load_lexicon(inputs)
    items = inputs.stream("raw_items", "row_id", schedule.files_per_batch)
    texts = with_unified_text(items, columns.page_columns(items, "row_id"))

    def append_batch(batch: Staged, batch_id: int) -> None:
        table.append(lexicon.prepare(batch.frame, ["row_id"]), batch_id)

    run_stream(
        texts.select("row_id", "url_origem", "texto_unificado"),
        outputs,
        schedule,
        append_batch,
    )
    return table.read_or_empty().select(
        "row_id", "texto_normalizado", "lemmas", "stems"
    )


def stream_document_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the vocabulary and its inverse document frequencies as items change."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    frequencies = StoredFrequencies(outputs)
    frequencies.start_from(inputs)
    updates_df = inputs.stream(
        "item_updates", files_per_batch=schedule.files_per_batch
    ).drop("embedding")
    run_stream(
        updates_df, outputs, schedule, lambda batch, _: frequencies.update(batch.frame)
    )
    return frequencies.terms().where("is_kept").drop("is_kept")


def _store_map_model(table: Table, inputs: Inputs) -> None:
    matrix = ItemMatrix.dense(inputs.item_vectors())
    clusters, pca = run_concurrently(
        inputs.spark,
        lambda: fit_deterministic_clusters(matrix),
        lambda: projection.principal_axes(matrix),
    )
    model_params = {"centres": clusters.centres, "mean": pca.mean, "axes": pca.axes}
    table.replace(
        inputs.spark.createDataFrame(
            pa.table({name: [values.tolist()] for name, values in model_params.items()})
        )
    )


def _cluster_and_project_sql(
    vector: str, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray
) -> str:
    """Build SQL that computes a vector's ``cluster, pc1, pc2`` from a fitted model."""
    distance = vectors.ranking_key(
        vectors.squared_length(vectors.subtract_vectors(vector, "centre"))
    )
    nearest_cluster = f"array_min(transform({vectors.matrix_literal(centroids)}, (centre, label) -> struct({distance}, label))).label"
    coordinates = [
        vectors.dot("centred", f"{vectors.matrix_literal(axes)}[{axis}]")
        for axis in range(projection.AXES)
    ]
    placement_sql = f"named_struct('cluster', {nearest_cluster}, 'pc1', {coordinates[0]}, 'pc2', {coordinates[1]})"
    return let(
        "centred",
        vectors.subtract_vectors(vector, f"{vectors.matrix_literal([mean])}[0]"),
        placement_sql,
    )


def stream_place_new_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Assign clusters and 2D PCA coordinates to new and changed items without refitting the model."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = outputs.table(
        "model",
        "centres array<array<double>>, mean array<double>, axes array<array<double>>",
    )
    if not model.exists():
        _store_map_model(model, inputs)
    placement_sql = _cluster_and_project_sql("embedding", *model.read().collect()[0])

    # An item that is removed or loses its vector keeps a tombstone (null place), so late, older updates are ignored.
    schema = "item_id bigint, changed_at timestamp, update_id bigint, place struct<cluster:int, pc1:double, pc2:double>"
    table = outputs.keyed_table("placements", schema, "item_id")
    has_placement = f"NOT is_removed AND {vectors.is_valid_vector('embedding', STORED_VECTOR_WIDTH.of(spark))}"
    placements_df = inputs.stream(
        "item_updates", "update_id", schedule.files_per_batch
    ).selectExpr(
        "item_id",
        *updates.UPDATE_ORDER,
        f"if({has_placement}, {placement_sql}, NULL) AS place",
    )

    def upsert_batch(batch: Staged, batch_id: int) -> None:
        latest = stage(updates.deciding_updates(batch.frame))
        table.upsert(
            updates.superseding(
                latest, table.read_or_empty(), "item_id", updates.UPDATE_ORDER
            ),
            batch=batch_id,
        )

    run_stream(placements_df, outputs, schedule, upsert_batch)
    return (
        table.read_or_empty()
        .where("place IS NOT NULL")
        .select("item_id", "update_id", "place.*")
    )
