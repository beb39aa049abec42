"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id_hash",
    "text_hash",
    "fingerprint",
    "score",
    "size",
    "spans",
    "words",
    "length",
    "bytes",
    "count",
    "start",
    "pattern",
    "carried",
    "masked",
    "host",
    "path",
    "verdict",
    "digest",
    "payload",
    "id",
    "vector",
    "_key",
    "_salt",
    "_origin",
    "_unwanted",
    "a.b `c`",
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "pol"),
) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 900) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, very long and non-Latin text, null and duplicate IDs, and a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 34",
        "Word",
        "日本語のテキスト 😀",
        generate_text(first_id, 40_000),
    ]
    duplicate_row = (first_id + 50, generate_text(first_id + 1, 80))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text(first_id + 2, 80)),
        (None, generate_text(first_id + 3, 80)),
        (None, None),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        frame(
            spark,
            rows,
            ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
        )
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(zip(*df.select(*columns or "*").toArrow().to_pydict().values()))


def check_filtered_rows(result_df: DataFrame, input_df: DataFrame) -> Counter:
    """Assert that a filter preserved the schema and passthrough columns, then return ``(doc_id, text)`` counts."""
    table = result_df.toArrow()
    assert result_df.dtypes == input_df.dtypes
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return Counter(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
