"""Encoders that convert ``id, text`` rows to L2-normalized dense vectors. Other columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from itemlens.conventions import VECTOR_DIM
from itemlens.functions import text, vectors
from itemlens.kernels.rows import to_list_array, flatten_list_array, normalize_rows
from itemlens.kernels.words import (
    SentenceModel,
    sum_passage_embeddings,
    sum_word_vectors,
)
from itemlens.operators.content_tree import compute_root_hash
from itemlens.operators.joins import lookup_join
from itemlens.operators.term_vectors import TermVectors, count_terms
from itemlens.settings import DICTIONARY_ROWS, STORED_VECTOR_WIDTH
from itemlens.staging import checkpoint, collect_at_most, stage


class Encoder(Protocol):
    """Interface for encoders that replace the ``text`` column with a ``vector`` column."""

    name: str

    def encode(self, texts_df: DataFrame) -> DataFrame: ...


def get_encoder_signature(encoder: Encoder) -> str:
    """Return a key that distinguishes encoders with different outputs: ``signature`` if defined, otherwise ``name``."""
    return getattr(encoder, "signature", encoder.name)


class WordVectorEncoder:
    """Encodes a text as the L2-normalized sum of its word vectors, looked up in a ``word, word_vector`` table.

    Also adds ``known_words``, the number of in-vocabulary words. If there are none, the vector is zero.
    A table keyed by ``term`` instead of ``word``, as written by training, is looked up by the text's terms.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        name: str | None = None,
        width: int | None = None,
        tokenizer: Callable[[str], str] | None = None,
    ):
        width = width or STORED_VECTOR_WIDTH.of(word_vectors.sparkSession)
        is_trained = "word" not in word_vectors.columns
        valid_df = word_vectors.where(vectors.is_valid_vector("word_vector", width))
        self.word_vectors = valid_df.selectExpr(
            "term AS word" if is_trained else "word", "word_vector"
        )
        self.name = name or (
            "trained-word-vectors" if is_trained else "lexicon-word-vectors"
        )
        self.width = width
        self.split = tokenizer or (text.terms if is_trained else text.words)

    @cached_property
    def signature(self) -> str:
        """The encoder name plus a hash of the word vectors and the tokenizer expression."""
        return f"{self.name}/{compute_root_hash(self.word_vectors.withColumn('split', lit(self.split('text'))))}"

    def encode(self, texts_df: DataFrame) -> DataFrame:
        """Encode map-side if the word vectors are small enough to broadcast, otherwise use a join."""
        tokenized_df = texts_df.selectExpr(
            "* EXCEPT (text)", f"{self.split('text')} AS words"
        )
        broadcast_vectors = self._shared
        if broadcast_vectors is None:
            return self._encode_by_join(checkpoint(tokenized_df))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums, known_counts = sum_word_vectors(
                    batch["words"], *broadcast_vectors.value
                )
                output_batch = batch.drop_columns("words").append_column(
                    "known_words", pa.array(known_counts)
                )
                yield output_batch.append_column(
                    "vector", to_list_array(normalize_rows(sums))
                )

        schema = StructType(tokenized_df.schema.fields[:-1]).add(
            "known_words", LongType()
        )
        return tokenized_df.mapInArrow(
            encode_batches, schema.add("vector", ArrayType(DoubleType()))
        )

    @cached_property
    def _shared(self) -> Broadcast | None:
        spark = self.word_vectors.sparkSession
        table = collect_at_most(self.word_vectors, DICTIONARY_ROWS.of(spark))
        if table is None:
            return None
        matrix = flatten_list_array(table["word_vector"])[0].reshape(
            len(table), self.width
        )
        return spark.sparkContext.broadcast(
            (table["word"].combine_chunks(), np.ascontiguousarray(matrix.T))
        )

    def _encode_by_join(self, tokenized_df: DataFrame) -> DataFrame:
        word_counts_df = tokenized_df.selectExpr(
            "id", f"inline({text.counted('words')}) AS (word, uses)"
        )
        known_words_by_id = lookup_join(
            word_counts_df, stage(self.word_vectors), ["word"]
        ).groupBy("id")
        weighted_sum_sql = vectors.weighted_sum("word_vector", "uses", self.width)
        sums_df = known_words_by_id.agg(
            expr("sum(uses) AS _known"), expr(f"{weighted_sum_sql} AS _sum")
        )
        return tokenized_df.join(sums_df, "id", "left").selectExpr(
            *tokenized_df.columns[:-1],
            "coalesce(_known, 0) AS known_words",
            f"coalesce({vectors.unit('_sum')}, array_repeat(0D, {self.width})) AS vector",
        )


@dataclass(frozen=True)
class HashedEncoder:
    """Applies signed feature hashing to a text's TF-IDF vector. Needs a fitted vocabulary but no embedding model."""

    model: TermVectors
    buckets: int = 256
    name: str = "hashed-tfidf"

    @property
    def signature(self) -> str:
        return f"{self.name}/{self.buckets}"

    def encode(self, texts_df: DataFrame) -> DataFrame:
        term_counts_df = checkpoint(count_terms(texts_df))
        components_by_id = (
            self.model.applied_to(term_counts_df).hashed(self.buckets).groupBy("id")
        )
        sparse_df = components_by_id.agg(
            expr("sort_array(collect_list(struct(dim, component))) AS _filled")
        )
        zero_fill_sql = (
            "array_repeat(0D, part.dim - coalesce(get(_filled, i - 1).dim, -1) - 1)"
        )
        dense_prefix_sql = f"flatten(transform(_filled, (part, i) -> concat({zero_fill_sql}, array(part.component))))"
        padded_sql = f"concat(coalesce({dense_prefix_sql}, array()), array_repeat(0D, {self.buckets}))"
        vector_sql = f"slice({padded_sql}, 1, {self.buckets}) AS vector"
        return (
            term_counts_df.drop("terms")
            .join(sparse_df, "id", "left")
            .selectExpr("* EXCEPT (_filled)", vector_sql)
        )


@dataclass(frozen=True)
class ModelEncoder:
    """Encodes texts with a user-supplied sentence model. ``load`` is called once per task and returns the model.

    Sentence models truncate long input, so each text is split into passages whose embeddings are averaged.
    """

    load: Callable[[], SentenceModel]
    name: str
    batch_size: int = 256
    passage_words: int = 48

    @property
    def signature(self) -> str:
        return f"{self.name}/{self.passage_words}"

    def encode(self, texts_df: DataFrame) -> DataFrame:
        """Encode map-side, batching passages of similar length to minimize padding."""
        load_model = self.load
        batch_size = self.batch_size
        passage_words = self.passage_words

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = None
            for batch in batches:
                model = load_model() if model is None else model
                sums = sum_passage_embeddings(
                    batch["text"].fill_null("").to_pylist(),
                    model,
                    passage_words,
                    batch_size,
                )
                yield batch.drop_columns("text").append_column(
                    "vector", to_list_array(normalize_rows(sums))
                )

        schema = StructType(
            [field for field in texts_df.schema if field.name != "text"]
        )
        return texts_df.mapInArrow(
            encode_batches, schema.add("vector", ArrayType(DoubleType()))
        )


def learn_word_vectors(
    texts_df: DataFrame, model: TermVectors, window: int = 2
) -> DataFrame:
    """Learn a 64-dimensional embedding for each vocabulary term from co-occurrences, as ``word, word_vector``.

    Each term is represented by its positive pointwise mutual information (PPMI) with its context terms,
    projected onto 64 dimensions using the bits of each context term's hash (random indexing). Unlike
    word2vec, this takes two aggregations and holds no model in memory. Each vector's norm is its term's
    IDF, so rare terms dominate a text's mean vector.
    """
    window_pairs_sql = f"transform(slice(terms, i + 2, {window}), near -> array(least(term, near), greatest(term, near)))"
    tokenized_df = texts_df.selectExpr(f"{text.terms('text')} AS terms")
    cooccurrences_df = tokenized_df.selectExpr(
        f"explode(flatten(transform(terms, (term, i) -> {window_pairs_sql}))) AS pair"
    )
    pair_counts_df = cooccurrences_df.groupBy(
        expr("pair[0] AS one"), expr("pair[1] AS two")
    ).count()
    pairs_df = pair_counts_df.selectExpr(
        "stack(2, one, two, two, one) AS (word, context)", "count"
    )

    vocabulary = model.vocabulary
    total_occurrences = vocabulary.frame.selectExpr(
        "coalesce(sum(occurrences), 0)"
    ).collect()[0][0]
    for join_key, *extra_columns in (["word", "idf"], ["context"]):
        term_counts = vocabulary.select(
            f"term AS {join_key}", f"occurrences AS {join_key}_uses", *extra_columns
        )
        pairs_df = lookup_join(pairs_df, term_counts, [join_key], costly=True)
    ppmi_sql = f"greatest(ln(count / word_uses / context_uses * {total_occurrences / (2 * window)}D), 0D) AS strength"

    # Add each term as its own context, so terms with no in-vocabulary neighbours still get a non-zero vector.
    contexts_df = pairs_df.selectExpr(
        "word", "idf", "xxhash64(context) AS signs", ppmi_sql
    ).union(vocabulary.frame.selectExpr("term", "idf", "xxhash64(term)", "idf"))
    projection_sql = ", ".join(
        f"sum(strength * (2 * getbit(signs, {dim}) - 1))" for dim in range(VECTOR_DIM)
    )
    projected_df = contexts_df.groupBy("word", "idf").agg(
        expr(f"array({projection_sql}) AS direction")
    )
    return projected_df.selectExpr(
        "word", f"transform({vectors.unit('direction')}, x -> x * idf) AS word_vector"
    )
