"""Streaming jobs that process recommendation and search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from itemlens.operators import recommend, text_search
from itemlens.operators.encoders import WordVectorEncoder
from itemlens.operators.joins import lookup_join
from itemlens.operators.requests import (
    IS_ITEM_REQUEST,
    deduplicate_requests,
    resolve_base_items,
)
from itemlens.plans.recommendation import dense_catalogue
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import Staged, run_concurrently, stage
from itemlens.streaming.runner import AVAILABLE_NOW, Schedule, run_stream

_RESPONSE_COLUMNS = ("request_id", "kind", "rank", "item_id", "nome", "similarity")


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Answer each name, search and substitute request exactly once, using the stored dense vectors."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    schema = "request_id bigint, kind string, rank int, item_id bigint, nome string, similarity double"
    answers = outputs.table("answers", schema)
    unanswered = outputs.table(
        "unanswered", "request_id bigint, kind string, phrase string, reason string"
    )
    catalogue = dense_catalogue(inputs)
    encoder = WordVectorEncoder(inputs.table("lexicon"))

    def answer_item_requests(requests: Staged) -> tuple[DataFrame, DataFrame]:
        resolution = resolve_base_items(
            requests.where("NOT kind <=> 'query'"), catalogue, methods=("dense",)
        )
        return (
            recommend.recommend(resolution, catalogue).select(*_RESPONSE_COLUMNS),
            resolution.refused(),
        )

    def answer_text_queries(requests: Staged) -> tuple[DataFrame, DataFrame]:
        queries = text_search.build_dense_queries(
            text_search.distinct_phrases(requests.frame), encoder
        )
        responses = text_search.answer_queries(
            requests, text_search.search_phrases(queries, catalogue)
        )
        return responses.select(*_RESPONSE_COLUMNS), text_search.get_rejected_queries(
            requests, queries
        )

    def process_batch(batch: Staged, batch_id: int) -> None:
        requests = deduplicate_requests(batch.frame)
        results = run_concurrently(
            spark,
            lambda: answer_item_requests(requests),
            lambda: answer_text_queries(requests),
        )
        responses, rejected = (
            item_result.union(text_result) for item_result, text_result in zip(*results)
        )
        run_concurrently(
            spark,
            lambda: answers.append(responses, batch_id),
            lambda: unanswered.append(rejected, batch_id),
        )

    request_stream = inputs.stream(
        "user_requests", files_per_batch=schedule.files_per_batch
    )
    run_stream(
        request_stream.dropDuplicates(["request_id"]), outputs, schedule, process_batch
    )
    return answers.read_or_empty()


def stream_unknown_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count requests per UTC day for each name missing from the catalogue, with a near-match item if one exists."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    schema = "request_day date, phrase string, requests bigint, near_item_id bigint"
    table = outputs.keyed_table("unknown_names", schema, "request_day", "phrase")
    names = stage(
        inputs.items("nome").groupBy(expr("nome AS phrase")).agg(expr("min(id) AS id"))
    )
    normalized_key = "lower(trim(phrase)) AS loose"
    near_matches = names.derive(
        names.frame.groupBy(expr(normalized_key)).agg(expr("min(id) AS near_item_id"))
    )

    request_stream = inputs.stream(
        "user_requests", files_per_batch=schedule.files_per_batch
    )
    item_requests = request_stream.where(f"{IS_ITEM_REQUEST} AND phrase IS NOT NULL")
    if names.is_small:
        # Keep known names out of the state store. A shuffle join here would be skewed by popular names.
        item_requests = item_requests.join(names.for_join(), "phrase", "left").where(
            "id IS NULL"
        )
    day_expr = "date_from_unix_date(int(floor(unix_seconds(requested_at) / 86400))) AS request_day"
    unique_requests = item_requests.selectExpr(
        "request_id", day_expr, "phrase"
    ).dropDuplicates(["request_id"])
    daily_counts = unique_requests.groupBy("request_day", "phrase").agg(
        expr("count(1) AS requests")
    )

    def process_batch(batch: Staged, batch_id: int) -> None:
        unknown_names = batch.frame.join(
            names.for_join(), "phrase", "left_anti"
        ).selectExpr("*", normalized_key)
        table.upsert(
            lookup_join(unknown_names, near_matches, ["loose"], "left").drop("loose"),
            batch=batch_id,
        )

    run_stream(daily_counts, outputs, schedule, process_batch, "update")
    return table.read_or_empty()
