"""Dictionary lookups for a batch of texts. Each distinct word is looked up once per batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemlens.functions.vectors import SCORE_SCALE
from itemlens.kernels.rows import runs

SentenceModel = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class WordForms:
    """Stopwords, lemmas and stemming rules that map a suffix to its replacement and minimum stem length."""

    stopwords: frozenset[str]
    lemmas: Mapping[str, str]
    suffixes: Mapping[str, tuple[str, int]]

    def reduce(self, texts: pa.Array) -> pa.Array:
        """Remove stopwords and return each text's tokens, lemmas and stems as space-separated strings."""
        tokens = pc.split_pattern(texts, " ")
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        codes = encoded.indices.to_numpy()
        keep_mask = np.array(
            [token != "" and token not in self.stopwords for token in vocabulary], bool
        )[codes]
        offsets = np.append(0, np.cumsum(keep_mask))[tokens.offsets.to_numpy()].astype(
            np.int32
        )
        max_suffix_length = max(map(len, self.suffixes), default=0)
        forms = {
            "tokens_sem_stopwords": vocabulary,
            "lemmas": [self.lemmas.get(token, token) for token in vocabulary],
            "stems": [self._stem(token, max_suffix_length) for token in vocabulary],
        }
        form_arrays = (
            pa.array(words, pa.string()).take(codes[keep_mask])
            for words in forms.values()
        )
        joined = [
            pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
            for words in form_arrays
        ]
        return pa.StructArray.from_arrays(joined, list(forms))

    def _stem(self, token: str, max_suffix_length: int) -> str:
        for stem_length in range(
            max(len(token) - max_suffix_length, 0), len(token) + 1
        ):
            rule = self.suffixes.get(token[stem_length:])
            if rule and stem_length >= rule[1]:
                return token[:stem_length] + rule[0]
        return token


def map_word_forms(texts: pa.Array, forms: pa.Table) -> list[pa.Array]:
    """For each column of ``forms``, return the texts with tokens mapped to that form and unknown tokens dropped."""
    tokens = pc.split_pattern(texts.fill_null(""), " ")
    indices = _lookup_indices(tokens.flatten(), forms["token"])
    return [
        _join_tokens(tokens, indices >= 0, words.take(indices[indices >= 0]))
        for words in forms.columns
    ]


def select_best_lemmas(
    texts: pa.Array, candidates: pa.Table, features: pa.Table, suffix_length: int
) -> pa.Array:
    """Select each token's highest-scoring lemma and return one space-separated string per token list.

    A candidate (``token, lemma, inflection, weight``) scores its own weight plus those of the ``features``
    (``inflection, context, weight``) matching the last ``suffix_length`` characters of the previous token (prefixed
    ``<``) and the next token (prefixed ``>``). Ties go to the lemma that sorts last. Unknown tokens are dropped.
    """
    candidates = candidates.sort_by([("token", "ascending"), ("lemma", "ascending")])
    tokens = texts.flatten()
    offsets = np.unique(texts.offsets.to_numpy())
    first_rows = _lookup_indices(tokens, candidates["token"])
    matched = np.flatnonzero(first_rows >= 0)
    counts = np.bincount(_lookup_indices(candidates["token"], candidates["token"]))[
        first_rows[matched]
    ]
    positions = np.repeat(matched, counts)
    rows = runs(first_rows[matched], counts)
    starts = np.cumsum(counts) - counts

    def encode_inflections(table: pa.Table) -> np.ndarray:
        return _lookup_indices(table["inflection"], features["inflection"]) * (
            len(features) + 1
        )

    feature_keys = pa.array(
        encode_inflections(features)
        + _lookup_indices(features["context"], features["context"])
    )
    scores = candidates["weight"].to_numpy()[rows]
    suffixes = pc.utf8_slice_codeunits(tokens, -suffix_length)
    for prefix, shift, boundaries in (
        ("<", 1, offsets[:-1]),
        (">", -1, offsets[1:] - 1),
    ):
        contexts = np.roll(
            _lookup_indices(
                pc.binary_join_element_wise(prefix, suffixes, ""), features["context"]
            ),
            shift,
        )
        contexts[boundaries] = _lookup_indices(pa.array([prefix]), features["context"])
        feature_ids = _lookup_indices(
            pa.array(encode_inflections(candidates)[rows] + contexts[positions]),
            feature_keys,
        )
        scores += np.append(features["weight"].to_numpy(), 0)[feature_ids]
    scores = np.rint(SCORE_SCALE * scores)
    is_best = scores == np.repeat(np.maximum.reduceat(scores, starts), counts)
    return _join_tokens(
        texts,
        first_rows >= 0,
        candidates["lemma"].take(np.maximum.reduceat(rows * is_best, starts)),
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _join_tokens(
    texts: pa.Array, keep_mask: np.ndarray, words: pa.ChunkedArray
) -> pa.Array:
    """Join ``words``, one per token selected by ``keep_mask``, into a space-separated string for each text."""
    offsets = np.append(0, np.cumsum(keep_mask))[texts.offsets.to_numpy()].astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.combine_chunks()), " "
    )


def sum_word_vectors(
    texts: pa.Array, vocabulary: pa.Array, vectors_by_dim: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum and count of the in-vocabulary words in each token list."""
    word_ids = pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))[
        word_ids >= 0
    ]
    word_ids = word_ids[word_ids >= 0].astype(np.intp)
    sums = np.array(
        [
            np.bincount(text_ids, values[word_ids], len(texts))
            for values in vectors_by_dim
        ],
        np.float64,
    )
    return sums.T, np.bincount(text_ids, minlength=len(texts))


def compute_weighted_norms(
    texts: pa.Array, counts: pa.Array, vocabulary: pa.ChunkedArray, weights: np.ndarray
) -> np.ndarray:
    """Compute the L2 norm of the weighted counts for each list of distinct words, ignoring unknown words."""
    word_ids = pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
    values = np.append(weights, 0)[word_ids] * counts.flatten().to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
    return np.sqrt(np.bincount(text_ids, values * values, len(texts)))


def sum_passage_embeddings(
    texts: list[str], model: SentenceModel, passage_words: int, batch_size: int
) -> np.ndarray:
    """Sum each text's passage embeddings, weighted by word count. Blank texts produce a zero vector."""
    passages = [
        (text_id, words[start : start + passage_words])
        for text_id, words in enumerate(map(str.split, texts))
        for start in range(0, max(len(words), 1), passage_words)
    ]
    passages.sort(key=lambda passage: len(passage[1]))
    sums = None
    for start in range(0, len(passages), batch_size):
        text_ids, batch = zip(*passages[start : start + batch_size])
        embeddings = np.asarray(model([" ".join(words) for words in batch]), np.float64)
        sums = np.zeros((len(texts), embeddings.shape[1])) if sums is None else sums
        np.add.at(sums, list(text_ids), embeddings * [[len(words)] for words in batch])
    return sums
