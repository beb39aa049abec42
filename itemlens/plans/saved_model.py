"""A persisted pipeline model that assigns any item text to a catalogue cluster and projects it to 2D."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, unwrap_udt

from itemlens.ml import (
    Clusterer,
    PlaneProjector,
    TermVectorizer,
    load_model,
    save_model,
)
from itemlens.operators.updates import UPDATE_ORDER, deciding_updates
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs


def build_clustering_pipeline(
    text_column: str = "lemmas", id_column: str = "item_id", k: int | None = None
) -> Pipeline:
    """Build a pipeline of TF-IDF, K-Means with deterministic labels, and a 2D projection."""
    clusterer = Clusterer(idCol=id_column, k=k or 0, initMode="spaced")
    return Pipeline(
        stages=[TermVectorizer(inputCol=text_column), clusterer, PlaneProjector()]
    )


def apply_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the pipeline, then reload it and apply it to the text of catalogue items and their updates."""
    inputs = Inputs(spark, data_dir)
    model_path = Outputs(spark, output_dir).folder("model").path
    items = inputs.table("prepared_items", spread_by="item_id").select(
        "item_id", "lemmas"
    )
    save_model(spark, build_clustering_pipeline().fit(items), model_path)

    updates = inputs.table("item_updates").select(
        "item_id", "lemmas", "is_removed", *UPDATE_ORDER
    )
    upserts = (
        deciding_updates(updates)
        .where("NOT is_removed")
        .selectExpr("'update' AS source", "item_id", "lemmas")
    )
    scored = load_model(spark, model_path).transform(
        items.selectExpr("'catalogue' AS source", "*").union(upserts)
    )
    kept_terms = (
        size(unwrap_udt("features")["indices"]).cast("bigint").alias("kept_terms")
    )
    return scored.select(
        "source", "item_id", kept_terms, "cluster", "squared_distance", "pc1", "pc2"
    )
