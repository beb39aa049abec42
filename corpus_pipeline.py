"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the SparkSession, the previous stage's output and the data directory. Every stage
preserves its input columns, including extra ones, and returns an empty DataFrame for empty input.
IDs may be null or duplicated at any stage.
"""

from pyspark.sql import DataFrame, SparkSession

from itemlens.llm.decontamination import drop_contaminated
from itemlens.llm.jobs import HOLDOUT_CONDITION, TRAINING_MIX
from itemlens.llm.language import LanguageModel, filter_by_language_score
from itemlens.llm.mixing import mix
from itemlens.llm.secrets import mask_secrets
from itemlens.llm.simhash import SimHashConfig, drop_near_duplicates
from itemlens.sources.inputs import Inputs
from itemlens.sources.tables import Outputs
from itemlens.staging import spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one of the corpus's labelled languages.

    Long texts are scored without truncation. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(
        spread(docs, "doc_id"),
        LanguageModel.fit(docs.where(f"NOT {HOLDOUT_CONDITION}")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Null and blank texts form one group, as do exact duplicates.

    The row with the smallest ID is kept, with ties broken by content hash. Long texts are hashed without truncation.
    """
    return drop_near_duplicates(
        spread(docs, "doc_id"), SimHashConfig(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of any length. Null and empty texts are kept.

    Long texts are searched in full, in chunks. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        spread(docs, "doc_id"), Inputs(spark, sf_dir).table("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in texts of any length and update ``n_chars``. All rows are kept and nulls are preserved."""
    return mask_secrets(spread(docs, "doc_id"), length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that each source, including the null source, approaches its target.

    Texts with no words are dropped, long texts are never truncated, and duplicate rows count as separate documents.
    """
    return mix(spread(docs, "doc_id"), TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, checkpointing each stage's output as Parquet.

    An interrupted run resumes after its last completed stage when given the same ``output_dir``.
    """
    docs = Inputs(spark, sf_dir).table("documents")
    outputs = Outputs(spark, output_dir)
    for name, stage in STAGES:
        stage_table = outputs.table(name)
        docs = (
            stage_table
            if stage_table.exists()
            else stage_table.replace(stage(spark, docs, sf_dir))
        ).read()
    return docs
