"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample and shipped to the executors, where it predicts language
probabilities for every byte. These are mean-pooled into document-level probabilities.
Texts are split into segments and batched, so one very long text costs no more than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, when

from itemlens.conventions import SEED
from itemlens.errors import InvalidInputError
from itemlens.functions.sql import once
from itemlens.llm.buffers import flatten_to_bytes, expand_group_indices
from itemlens.llm.byte_gru import PADDING, ByteGru, train
from itemlens.llm.rows import column, packed, text_or_empty
from itemlens.operators.ordering import top_per_group
from itemlens.staging import collect_at_most

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 512

_LETTER = r"\p{L}"
_SEGMENT_BYTES = 256
_LANES = 512
# Minimum fraction of a language's training bytes that a script must cover to be associated with it.
_MIN_SCRIPT_FRACTION = 0.005


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``rows_per_language`` rows per language.

    Each step uses segments of ``unrolled_bytes`` bytes, sampled at random offsets from the full text of those rows.
    """

    rows_per_language: int = 500
    units: int = 12
    steps: int = 150
    lanes_per_language: int = 16
    unrolled_bytes: int = 48
    learning_rate: float = 0.04
    seed: int = SEED


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its labels. ``network`` is None if there was no training data.

    ``foreign_bytes`` maps each UTF-8 lead byte of a script that no trained language uses to its character's byte length.
    """

    languages: tuple[str, ...]
    network: ByteGru | None
    foreign_bytes: np.ndarray | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        training: TrainingConfig = TrainingConfig(),
    ) -> LanguageModel:
        """Train on labelled rows whose text contains a letter. Row order and partitioning do not affect the model."""
        sample = _sample_training_data(labelled_df, text_col, lang_col, training)
        if not sample.num_rows:
            return cls((), None, None)
        languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
        rng = np.random.default_rng(training.seed)
        network = ByteGru.random(len(languages), training.units, rng)
        learning_rates = training.learning_rate * np.minimum(
            1, np.linspace(2, 0, training.steps, endpoint=False)
        )
        segments = sample["stretch"].combine_chunks()
        train(
            network,
            _iter_balanced_batches(segments, counts, training, rng),
            learning_rates,
        )
        return cls(
            tuple(languages), network, _build_foreign_byte_table(segments, counts)
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred, score, byte_share, foreign_share`` for a text column.

        ``score`` is the mean probability of ``lang_pred`` over all bytes. ``byte_share`` is the fraction
        of bytes classified as that language, which is low for multilingual texts. ``foreign_share`` is the fraction
        of bytes in scripts that no trained language uses, where predictions are unreliable. The result is
        ``und`` and zeros if the text is null or has no letters, or if the model has no languages.
        """

        @arrow_udf(
            "lang_pred string, score double, byte_share double, foreign_share double"
        )
        def predict_udf(texts: pa.Array) -> pa.Array:
            return self._pool(texts)

        return predict_udf(when(text.rlike(_LETTER), text))

    def _pool(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = flatten_to_bytes(texts)
        lengths = np.diff(offsets)
        # Column 0 is the "undetermined" class. It stays zero, so argmax selects it only if no byte was classified.
        prob_sums, votes = np.zeros((2, len(texts), 1 + len(self.languages)))
        foreign_counts = np.zeros(len(texts))
        text_indices, segment_indices = expand_group_indices(
            -(-lengths // _SEGMENT_BYTES)
        )
        for start in range(0, len(text_indices) if self.languages else 0, _LANES):
            text_idx = text_indices[start : start + _LANES]
            segment_idx = segment_indices[start : start + _LANES]
            symbols = _encode_segments(
                data,
                offsets[text_idx] + segment_idx * _SEGMENT_BYTES,
                offsets[text_idx + 1],
                _SEGMENT_BYTES,
            )
            probabilities = self.network.probabilities(symbols)
            is_text = symbols != PADDING
            np.add.at(
                votes[:, 1:],
                text_idx,
                ((probabilities == probabilities.max(0)) & is_text).sum(1, np.int16).T,
            )
            np.add.at(prob_sums[:, 1:], text_idx, (probabilities * is_text).sum(1).T)
            np.add.at(
                foreign_counts,
                text_idx,
                self.foreign_bytes.take(symbols).sum(0, np.int16),
            )
        class_ids = prob_sums.argmax(1)
        means = (
            (
                totals[np.arange(len(class_ids)), class_ids] / np.maximum(lengths, 1)
            ).round(4)
            for totals in (prob_sums, votes)
        )
        labels = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(class_ids)
        columns = [
            labels,
            *means,
            np.minimum(foreign_counts / np.maximum(lengths, 1), 1).round(4),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "byte_share", "foreign_share"]
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, byte_share, foreign_share`` for every row, predicted from its text alone.

    Null texts and texts without letters get ``und``. Long texts are not truncated, ties are broken by language name, and
    duplicate rows are preserved. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    predictions = docs.select(
        column(id_col).alias("doc_id"),
        model.predict(text_or_empty(text_col)).alias("prediction"),
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a trained language, preserving all columns.

    The score is scaled by the fraction of the text in a trained language's script. Null texts and texts
    without letters are dropped. A model with no languages cannot score the remaining rows, so all are kept.
    """
    if not model.languages:
        return docs.where(text_or_empty(text_col).rlike(_LETTER))
    scored_df = packed(docs, model.predict(text_or_empty(text_col)).alias("prediction"))
    score = col("prediction.score")
    foreign_share = col("prediction.foreign_share")
    return scored_df.where(
        (score > 0) & (score * (1 - foreign_share) >= min_score)
    ).select("row.*")


def _sample_training_data(
    labelled_df: DataFrame, text_col: str, lang_col: str, training: TrainingConfig
) -> pa.Table:
    """Sample segments from each language's lowest-hash texts and return a sorted ``lang, stretch`` table."""
    texts_df = labelled_df.select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    texts_df = texts_df.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    texts_df = texts_df.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({training.seed}, text), 1) AS draw"
    )
    text_counts = collect_at_most(
        texts_df.groupBy("lang").agg(expr("approx_count_distinct(draw) AS texts")),
        MAX_LANGUAGES,
    )
    if text_counts is None:
        raise InvalidInputError(
            f"{lang_col!r} has more than {MAX_LANGUAGES} values; it cannot be a language label."
        )

    # Downsample first to avoid skew from a frequent language or a heavily duplicated text.
    with_counts_df = texts_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(text_counts)), "lang"
    )
    downsampled_df = with_counts_df.where(
        f"draw / pow(2, 63) * texts <= {2 * training.rows_per_language}"
    )
    target_segments = 2 * training.steps * training.lanes_per_language
    segment_size = training.unrolled_bytes
    indices_expr = f"sequence(1, int(ceil({target_segments} / least(texts, {training.rows_per_language}))))"
    segment_expr = f"substring(bytes, 1 + int(pmod(xxhash64(draw, n), greatest(length(bytes) - {segment_size - 1}, 1))), {segment_size})"
    # Deduplicate texts map-side, before extracting their segments.
    deduped_df = top_per_group(downsampled_df, "lang, draw", "text", 1).selectExpr(
        "*", once(bytes="binary(text)")
    )
    segments_df = deduped_df.selectExpr(
        "lang", "draw", f"transform({indices_expr}, n -> {segment_expr}) AS stretches"
    )
    sampled_df = top_per_group(segments_df, "lang", "draw", training.rows_per_language)
    segments = sampled_df.selectExpr(
        "lang", "rank", "posexplode(stretches) AS (number, stretch)"
    ).toArrow()
    return segments.sort_by(
        [(name, "ascending") for name in ("lang", "rank", "number")]
    )


def _build_foreign_byte_table(segments: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Build ``LanguageModel.foreign_bytes``, using the UTF-8 lead byte as a proxy for script. ASCII is never foreign."""
    data, offsets = flatten_to_bytes(segments)
    symbols = np.arange(PADDING + 1)
    char_lengths = np.select(
        [symbols >> 5 == 0b110, symbols >> 4 == 0b1110, symbols >> 3 == 0b11110],
        [2, 3, 4],
    )
    bytes_by_language = (
        data[start:stop] for start, stop in pairwise(offsets[[0, *counts.cumsum()]])
    )
    script_fractions = [
        np.bincount(text, minlength=len(symbols)) * char_lengths / len(text)
        for text in bytes_by_language
    ]
    return np.where(
        np.max(script_fractions, axis=0) < _MIN_SCRIPT_FRACTION, char_lengths, 0
    ).astype(np.uint8)


def _iter_balanced_batches(
    segments: pa.Array,
    counts: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, with the same number of segments per language."""
    data, offsets = flatten_to_bytes(segments)
    labels = np.repeat(np.arange(len(counts)), training.lanes_per_language)
    while True:
        indices = (np.cumsum(counts) - counts)[labels] + rng.integers(counts[labels])
        yield _encode_segments(
            data, offsets[indices], offsets[indices + 1], training.unrolled_bytes
        ), labels


def _encode_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Encode ``length`` bytes from each start as a (time, batch) array, lowercasing A-Z and padding from each end offset."""
    positions = starts + np.arange(length)[:, None]
    symbols = np.frombuffer(
        data.take(positions, mode="clip").tobytes().lower(), np.uint8
    ).reshape(positions.shape)
    return np.where(positions < ends, symbols, np.int16(PADDING))
