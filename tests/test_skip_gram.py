"""Tests for skip-gram training against reference co-occurrence counts and a full-matrix loss."""

import re
from collections import Counter

import numpy as np
import pytest
from itemlens.kernels.skip_gram import EmbeddingBlock, gradient_and_loss
from itemlens.operators import skip_gram
from itemlens.operators.grid import deserialise_table
from itemlens.operators.skip_gram import SkipGram, count_pairs, train_skip_gram
from itemlens.operators.term_vectors import TermVectors
from itemlens.plans import vectors
from itemlens.settings import TASK_ROWS, TILE_ROWS
from itemlens.staging import stage
from tests.support import frame, to_sorted_rows, runs_on_both_datasets

BEST_CONSTANT_LOSS = np.log(6) + 5 * np.log(6 / 5)
TEXTS_SCHEMA = "id bigint, text string"


def pair_counts(sequences, terms: list[str], window: int = 5) -> np.ndarray:
    counts = np.zeros((len(terms), len(terms)))
    term_to_index = {term: index for index, term in enumerate(terms)}
    for sequence in (
        [term_to_index[term] for term in tokens if term in term_to_index]
        for tokens in sequences
    ):
        for offset in range(1, window + 1):
            np.add.at(counts, (sequence[:-offset], sequence[offset:]), 1)
    return counts + counts.T


def summed_loss(scores: np.ndarray, counts: np.ndarray, noise: np.ndarray) -> float:
    return (counts * np.logaddexp(0, -scores) + noise * np.logaddexp(0, scores)).sum()


def make_two_topic_corpus(count: int = 120) -> list[tuple[int, str]]:
    rng = np.random.default_rng(0)
    topics = [[f"{topic}_{i}" for i in range(20)] for topic in ("fogo", "gelo")]
    return [
        (doc_id, " ".join(rng.choice(topics[doc_id % 2], 12)))
        for doc_id in range(count)
    ]


def test_gradient_matches_finite_difference_of_full_loss():
    rng = np.random.default_rng(0)
    word_block, context_block = (
        EmbeddingBlock(rng.normal(size=(num_rows, 4)), rng.random(num_rows), None)
        for num_rows in (2_100, 7)
    )
    counts = rng.poisson(0.4, (2_100, 7))
    pairs = (*np.nonzero(counts), counts[counts > 0])
    gradient, loss = gradient_and_loss(
        word_block, context_block, pairs, np.arange(7), context_block.noise
    )

    def reference_loss(word_vectors: np.ndarray) -> float:
        return summed_loss(
            word_vectors @ context_block.vectors.T,
            counts,
            np.outer(word_block.noise, context_block.noise),
        )

    step = 1e-6 * rng.normal(size=gradient.shape)
    assert loss == pytest.approx(reference_loss(word_block.vectors))
    assert (
        reference_loss(word_block.vectors + step)
        - reference_loss(word_block.vectors - step)
    ) / 2 == pytest.approx((gradient * step).sum(), 1e-4)


def test_pairs_are_counted_after_dropping_out_of_vocabulary_terms(either):
    texts = ["aa x zz AA bb", "bb cc aa aa bb cc aa bb", "cc", "", None]
    terms = ["aa", "bb", "cc"]
    vocabulary = stage(frame(either, enumerate(terms), "key bigint, term string"))
    expected = pair_counts([(text or "").lower().split() for text in texts], terms, 2)
    counts_df = count_pairs(
        frame(either, enumerate(texts), TEXTS_SCHEMA), vocabulary, 2
    )
    assert to_sorted_rows(counts_df) == [
        (*pair, count) for pair, count in np.ndenumerate(expected) if count
    ]


@runs_on_both_datasets(vectors.train_word_vectors)
def test_trained_loss_is_closer_to_minimum_than_to_baseline(result, data):
    sequences = [
        re.findall(r"\w\w+", (item["lemmas"] or "").lower())
        for item in data.rows("prepared_items")
    ]
    doc_freqs, term_counts = (
        Counter(term for tokens in sequences for term in container(tokens))
        for container in (set, list)
    )
    terms = result["term"].to_pylist()
    occurrences = result["occurrences"].to_numpy()
    assert dict(zip(terms, occurrences)) == {
        t: term_counts[t]
        for t in term_counts
        if 2 <= doc_freqs[t] <= 0.95 * len(sequences)
    }

    counts = pair_counts(sequences, terms)
    noise = (
        5 * np.outer(counts.sum(axis=1), occurrences**0.75) / (occurrences**0.75).sum()
    )
    words, contexts = (
        np.array(result[name].to_pylist()) for name in ("word_vector", "context_vector")
    )
    optimal_scores = np.log((counts + 1e-30) / (noise + 1e-30))
    loss, min_loss = (
        summed_loss(scores, counts, noise) / counts.sum()
        for scores in (words @ contexts.T, optimal_scores)
    )
    assert words.shape == contexts.shape == (len(terms), 64)
    assert BEST_CONSTANT_LOSS - loss > 0.5 * (BEST_CONSTANT_LOSS - min_loss)


@pytest.mark.parametrize(
    "texts, terms", [([], 0), (["aa", "aa", ""], 1), (["aa aa", "aa", ""], 1)]
)
def test_training_handles_empty_and_single_term_corpora(
    spark, own_data, tmp_path, texts, terms
):
    own_data.add("prepared_items", enumerate(texts), "item_id bigint, lemmas string")
    embeddings = vectors.train_word_vectors(
        spark, own_data.folder, tmp_path, SkipGram(epochs=1)
    ).collect()
    assert len(embeddings) == terms and all(
        np.isfinite([row.word_vector, row.context_vector]).all() for row in embeddings
    )
    assert (
        next(tmp_path.glob("training_loss/*/*.csv"))
        .read_text()
        .startswith("epoch;mean_loss")
    )


def test_more_vocabulary_blocks_do_not_add_training_passes(spark, monkeypatch):
    written_counts, tables = [], []

    def spy_stage(rows, **aggregates):
        staged = stage(rows, **aggregates)
        if "loss" in aggregates:
            rows = staged.frame.toArrow().to_pylist()
            written_counts.extend(
                len(deserialise_table(row["rows"])) if "rows" in row else 1
                for row in rows
            )
        return staged

    monkeypatch.setattr(skip_gram, "stage", spy_stage)
    for tile_rows in (5, 3):
        session = spark.newSession()
        session.conf.set(TILE_ROWS.key, str(tile_rows))
        texts_df = frame(session, make_two_topic_corpus(), TEXTS_SCHEMA)
        written_counts.clear()
        tables.append(
            train_skip_gram(texts_df, TermVectors.fit(texts_df))
            .table.toArrow()
            .sort_by("term")
        )
        # 4 epochs x 4 diagonal passes, each writing the word and context vectors of 40 terms.
        assert sum(written_counts) == 4 * 4 * 2 * 40

    for table in tables:
        counts = pair_counts(
            [text.split() for _, text in make_two_topic_corpus()],
            table["term"].to_pylist(),
        )
        noise_weights = table["occurrences"].to_numpy() ** 0.75
        noise = 5 * np.outer(counts.sum(axis=1), noise_weights) / noise_weights.sum()
        words, contexts = (
            np.array(table[name].to_pylist())
            for name in ("word_vector", "context_vector")
        )
        score_matrices = words @ contexts.T, np.log((counts + 1e-30) / noise)
        loss, min_loss = (
            summed_loss(scores, counts, noise) / counts.sum()
            for scores in score_matrices
        )
        assert BEST_CONSTANT_LOSS - loss > 0.5 * (BEST_CONSTANT_LOSS - min_loss)


def test_cells_split_across_tasks_handle_empty_blocks_and_shards(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, "1")
    texts_df = frame(
        session, enumerate(["aa bb cc dd ee", "ee dd cc bb aa", None]), TEXTS_SCHEMA
    )
    embeddings_df, losses = train_skip_gram(
        texts_df, TermVectors.fit(texts_df), SkipGram(width=4, epochs=1)
    )
    assert [row[:2] for row in to_sorted_rows(embeddings_df)] == [
        (letter * 2, 2) for letter in "abcde"
    ]
    assert (
        np.isfinite([row[2:] for row in to_sorted_rows(embeddings_df)]).all()
        and 0 < losses[0] < 2 * BEST_CONSTANT_LOSS
    )
