"""Jobs that run each corpus operator on a full table in a data directory, using production parameters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from itemlens.functions.sql import literals
from itemlens.llm.capture_index import build_capture_histories
from itemlens.llm.decontamination import find_contamination
from itemlens.llm.filter_audit import audit_filters
from itemlens.llm.infilling import fill_in_middle, restore_original_text
from itemlens.llm.language import LanguageModel, identify_languages
from itemlens.llm.mixing import MixConfig, Source, plan_mix
from itemlens.llm.pivot_search import PivotIndex, quantise_vectors
from itemlens.llm.repeats import remove_repeats
from itemlens.llm.secrets import SECRET_PATTERNS, Scanner, find_secrets
from itemlens.llm.simhash import find_near_duplicate_groups
from itemlens.llm.substrings import remove_substrings
from itemlens.llm.tokens import Vocabulary, count_by_section
from itemlens.llm.urls import evaluate_url_rules
from itemlens.llm.warc import read_captures, write_archive
from itemlens.sources import filesystem
from itemlens.sources.inputs import Inputs
from itemlens.sources.scratch import new_scratch_path

# Hold out one third of the documents from language model training for evaluation.
HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 3 <=> 1)"

# (host, path, verdict) rules that take precedence over any site-level blocklist.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# A sentence ends at terminal punctuation followed by whitespace, or at a newline.
SENTENCE_END = r"[.!?]\s+|\n\s*"


def alternating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return [(5, 2, 1)[i % 3] for i in range(len(sources))]


TRAINING_MIX = MixConfig(alternating_weights, volume=1.5, max_epochs=2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for each embedding whose id is divisible by 100."""
    vectors = quantise_vectors(
        Inputs(spark, data_dir).table("embeddings"), "vec_id", "embedding", scale=1024
    )
    return (
        PivotIndex.build(vectors)
        .search(vectors.where("id % 100 = 0"), k=10)
        .withColumnRenamed("id", "vec_id")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching path ``rule``, falling back to a ``host`` blocklist.

    ``blocklist`` defaults to the ``blocked_sites`` table in ``data_dir``. Without one, only the path rules apply.
    """
    inputs = Inputs(spark, data_dir)
    rules = spark.createDataFrame(
        pa.table([*map(list, zip(*URL_RULES))], ["host", "path", "verdict"])
    )
    if blocklist is None and filesystem.exists(
        spark, f"{inputs.folder}/blocked_sites.parquet"
    ):
        blocklist = inputs.table("blocked_sites")
    if blocklist is not None:
        rules = rules.union(blocklist.selectExpr("host", "''", "'block'"))
    return evaluate_url_rules(inputs.table("pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(rule_path != '', concat(rule_host, rule_path), NULL) AS rule",
        "verdict",
        "if(rule_path = '', rule_host, NULL) AS listed_site",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return each document's removal counts and a hash of the remaining text."""
    return remove_repeats(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, with counts and a hash of those that match a known pattern."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    return find_secrets(
        _load_documents(spark, data_dir), Scanner(whole_matches=True)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN ({literals(kinds)}))')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and sentence; a token spanning a boundary counts towards the sentence it overlaps most."""
    vocabulary = Vocabulary.load(folder=tokenizer_dir)
    return count_by_section(
        _load_documents(spark, data_dir), vocabulary, SENTENCE_END
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "bigint(size(sections)) AS n_sentences",
        "CAST(sections.tokens AS array<int>) AS sentence_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    return plan_mix(_load_documents(spark, data_dir), TRAINING_MIX).selectExpr(
        "doc_id",
        "size",
        "sources[0].source_size AS source_size",
        "sources[0].target AS target",
        "aggregate(draws, 0L, (sum, draw) -> sum + draw.words) AS taken",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    return find_contamination(
        _load_documents(spark, data_dir), Inputs(spark, data_dir).table("benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents outside the holdout set."""
    model = LanguageModel.fit(
        Inputs(spark, data_dir).table("documents").where(f"NOT {HOLDOUT_CONDITION}")
    )
    predictions = identify_languages(_load_documents(spark, data_dir), model)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "byte_share"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each capture with its position in the merged index."""
    pages = Inputs(spark, data_dir).table("pages", spread_by="page_id")
    files = write_archive(pages, output_dir or new_scratch_path(spark, "archive"))
    return build_capture_histories(read_captures(files, with_payload=False)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_number"),
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated word 35-grams; return each document's removal counts and a hash of the remaining words."""
    return remove_substrings(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed",
        r"sha2(trim(regexp_replace(kept, '\\s{2,}+|[\\t-\\r]', ' ')), 256) AS kept_sha256",
        "bigint(size(spans)) AS n_spans",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source removal statistics for five quality filters, under every filter ordering."""
    return audit_filters(
        _load_documents(spark, data_dir), Inputs(spark, data_dir).table("labels")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split lengths, with hashes of the output and restored text."""
    return fill_in_middle(_load_documents(spark, data_dir)).select(
        *("doc_id", col("units").alias("n"), "form", "prefix_chars", "middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_original_text(col("text"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("documents", spread_by="doc_id")
