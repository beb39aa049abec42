"""Bag-of-words and TF-IDF vectors over a pruned vocabulary of any size.

MLlib's ``CountVectorizer`` and ``IDF`` are not used: they hold the vocabulary on one machine, order
it by frequency, and lack the ``+ 1`` that gives a non-zero weight to a term found in every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType

from itemlens.errors import InvalidInputError
from itemlens.functions import text, vectors
from itemlens.functions.sql import once, quoted
from itemlens.kernels.words import compute_weighted_norms
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import top_per_group, with_offsets
from itemlens.settings import BROADCAST_BYTES
from itemlens.staging import Staged, stage

TEXT_COLUMN_FALLBACKS = ("lemmas", "texto_normalizado")

# SQL for a term's value in each sparse representation, before normalisation.
TERM_VALUES = {"bow": "double(term_count)", "tfidf": "term_count * idf"}


@dataclass(frozen=True)
class Pruning:
    """Keep the terms found in at least ``min_documents`` and at most ``max_share`` of the documents."""

    min_documents: int = 2
    max_share: float = 0.95

    def keeps(self, doc_freq: str, num_documents: int) -> str:
        """Return a SQL predicate that checks whether ``doc_freq`` is within the pruning bounds."""
        return f"({doc_freq} BETWEEN {self.min_documents} AND {math.floor(Fraction(str(self.max_share)) * num_documents)})"


DEFAULT_PRUNING = Pruning()


def idf(doc_freq: str, num_documents: int) -> str:
    """Return SQL for the smoothed inverse document frequency."""
    return f"(ln({num_documents + 1}D / (1 + {doc_freq})) + 1)"


def choose_text_column(rows: DataFrame, requested: str | None) -> str:
    """Return the requested column name if present, falling back to ``lemmas`` and then ``texto_normalizado``."""
    candidates = [name for name in (requested, *TEXT_COLUMN_FALLBACKS) if name]
    for name in candidates:
        if name in rows.columns:
            return name
    raise InvalidInputError(
        f"The dataset has none of the text columns {candidates}; it has {rows.columns}."
    )


def column_text_sql(rows: DataFrame, column: str) -> str:
    """Return SQL that casts a column to text. Nulls become empty strings; arrays are joined with spaces."""
    value = quoted(column)
    if isinstance(rows.schema[column].dataType, ArrayType):
        value = f"array_join(cast({value} AS array<string>), ' ')"
    return f"coalesce(string({value}), '')"


def select_texts(
    rows: DataFrame, id_column: str, text_column: str, *carry: str
) -> DataFrame:
    """Select ``id``, ``text`` (converted by ``column_text_sql``) and the pass-through columns in ``carry``."""
    return rows.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"{column_text_sql(rows, text_column)} AS text",
        *carry,
    )


def count_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``terms``, an array of ``(term, term_count)``, without a shuffle."""
    return texts.selectExpr(
        "* EXCEPT (text)", once(terms=text.counted(text.terms("text")))
    )


def document_frequencies(corpus: DataFrame) -> DataFrame:
    """Return ``term, df, occurrences`` for every term in a corpus produced by ``count_terms``."""
    postings = corpus.selectExpr("inline(terms)")
    return postings.groupBy("term").agg(
        expr("count(1) AS df"), expr("sum(term_count) AS occurrences")
    )


@dataclass(frozen=True)
class TermVectors:
    """Per-document term counts (``id, terms``) and the vocabulary (``term, df, occurrences, idf``) to weight them.

    ``postings``, if known, holds the posting count of each potential hot key, including pruned and null terms.
    """

    corpus: DataFrame
    vocabulary: Staged
    documents: int
    postings: DataFrame | None = None

    @classmethod
    def fit(cls, texts: DataFrame, pruning: Pruning = DEFAULT_PRUNING) -> TermVectors:
        """Tokenise ``id, text`` once and build the vocabulary. Texts without terms count as documents."""
        corpus = stage(count_terms(texts), blank="count_if(size(terms) = 0)")
        pruning_filter = pruning.keeps("df", corpus.rows)
        terms = document_frequencies(corpus.frame).where(
            f"df >= {pruning.min_documents}"
        )
        terms = stage(
            terms.selectExpr("*", f"{idf('df', corpus.rows)} AS idf"),
            kept=f"count_if({pruning_filter})",
        )
        null_postings = corpus.spark.sql(f"SELECT NULL, {corpus.totals['blank']}L")
        postings = terms.frame.selectExpr("term", "df AS count").union(null_postings)
        return cls(
            corpus.frame,
            replace(terms.where(pruning_filter), rows=terms.totals["kept"]),
            corpus.rows,
            postings,
        )

    def require_terms(self) -> TermVectors:
        """Raise ``InvalidInputError`` if the vocabulary is empty after pruning."""
        if not self.vocabulary.rows:
            raise InvalidInputError(
                f"No term is kept from {self.documents} documents: each is too rare or too widespread."
            )
        return self

    def indexed(self) -> TermVectors:
        """Add ``term_idx``, the index of each term in code-point order, to the vocabulary."""
        return replace(
            self, vocabulary=with_offsets(self.vocabulary, ["term"], "term_idx")
        )

    def applied_to(self, corpus: DataFrame) -> TermVectors:
        """Return a copy that applies the fitted vocabulary to another corpus of term counts."""
        return replace(self, corpus=corpus, postings=None)

    def counts(self) -> DataFrame:
        """Return one row per document and in-vocabulary term, with ``term_count`` and the vocabulary's columns."""
        return self._look_up(
            self.corpus.selectExpr("* EXCEPT (terms)", "inline(terms)"), self.vocabulary
        )

    def weights(self) -> DataFrame:
        """Return ``counts`` with ``weight``, the TF-IDF value L2-normalised per document.

        If the vocabulary can be broadcast, each document's norm is computed within its row to avoid a shuffle.
        """
        if not self.vocabulary.is_small:
            return self._weights_by_window()
        idf_table = self.vocabulary.frame.select("term", "idf").toArrow()
        broadcast_idf = self.vocabulary.spark.sparkContext.broadcast(
            (idf_table["term"], idf_table["idf"].to_numpy())
        )

        @arrow_udf("double")
        def compute_norms(terms: pa.Array, counts: pa.Array) -> pa.Array:
            return pa.array(compute_weighted_norms(terms, counts, *broadcast_idf.value))

        with_norms = replace(
            self,
            corpus=self.corpus.withColumn(
                "_length", compute_norms("terms.term", "terms.term_count")
            ),
        )
        return with_norms.counts().selectExpr(
            "* EXCEPT (_length)", f"{TERM_VALUES['tfidf']} / _length AS weight"
        )

    def _weights_by_window(self) -> DataFrame:
        tfidf_sql = TERM_VALUES["tfidf"]
        norm_sql = f"sqrt(sum(pow({tfidf_sql}, 2)) OVER (PARTITION BY id))"
        return self.counts().selectExpr("*", f"{tfidf_sql} / {norm_sql} AS weight")

    def _look_up(
        self, uses: DataFrame, vocabulary: Staged, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(uses, vocabulary, ["term"], how, counts=self.postings)

    def _look_up_common_first(self, uses: DataFrame, vocabulary: Staged) -> DataFrame:
        """Left-join the vocabulary, shuffling only rows with rare terms; a few frequent terms cover most rows."""
        if vocabulary.is_small or "df" not in vocabulary.frame.columns:
            return self._look_up(uses, vocabulary, "left")
        frequent_terms = _most_frequent_terms(vocabulary)
        if not frequent_terms.rows or not frequent_terms.is_small:
            return self._look_up(uses, vocabulary, "left")
        rare_postings = uses.join(
            frequent_terms.select("term").for_join(), "term", "left_anti"
        )
        return uses.join(frequent_terms.for_join(), "term").unionByName(
            self._look_up(rare_postings, vocabulary, "left")
        )

    def packed(self, keyed_vocabulary: Staged, **values: str) -> DataFrame:
        """Return one row per document, including empty ones, with its in-vocabulary terms as parallel arrays.

        ``terms`` holds the vocabulary's integer ``key`` in ascending order; each of ``values`` is
        an expression over ``term_count`` and the vocabulary's columns.
        """
        postings = self._look_up_common_first(
            self.corpus.selectExpr("id", "inline_outer(terms)"), keyed_vocabulary
        )
        entry = f"struct(key, {', '.join(f'{sql} AS {name}' for name, sql in values.items())})"
        grouped = postings.groupBy("id").agg(
            expr(f"sort_array(collect_list(if(key IS NULL, NULL, {entry}))) AS entries")
        )
        return grouped.selectExpr(
            "id",
            "entries.key AS terms",
            *(f"entries.{name} AS {name}" for name in values),
        )

    def for_search(self) -> DataFrame:
        """Return ``id, terms, bow, tfidf`` with the rarest terms first, as sparse similarity search requires.

        A term's key is the cumulative posting count of all rarer terms, so equal-width key ranges
        contain roughly the same number of postings.
        """
        return self.packed(
            with_offsets(self.vocabulary, ["df", "term"], "key", weight="df"),
            **TERM_VALUES,
        )

    def hashed(self, buckets: int = 256) -> DataFrame:
        """Return ``id, dim, component``: TF-IDF after signed MD5 feature hashing and L2 normalisation."""
        hashed_vocabulary = self.vocabulary.select(
            "term",
            "idf",
            f"int(bigint(conv(left(md5(term), 8), 16, 10)) % {buckets}) AS dim",
            "1 - 2 * (int(conv(substr(md5(term), 9, 1), 16, 10)) % 2) AS sign",
        )
        # The per-bucket aggregation reuses the window's partitioning, so the window adds no extra shuffle.
        weights = replace(self, vocabulary=hashed_vocabulary)._weights_by_window()
        sums = weights.groupBy("id", "dim").agg(expr("sum(sign * weight) AS total"))
        component_sql = (
            "total / sqrt(sum(total * total) OVER (PARTITION BY id)) AS component"
        )
        return sums.where("abs(total) >= 1e-9").selectExpr("id", "dim", component_sql)

    def top_terms(self, group: str, limit: int) -> DataFrame:
        """Return the top ``limit`` terms by mean TF-IDF weight for each value of the corpus column ``group``."""
        sizes = stage(self.corpus.groupBy(group).agg(expr("count(1) AS group_size")))
        aggregations = expr("sum(weight) AS total"), expr("count(1) AS item_count")
        sums = self.weights().groupBy(group, "term").agg(*aggregations)
        means = lookup_join(sums, sizes, [group], costly=True).selectExpr(
            "*", "total / group_size AS mean_weight"
        )
        ranked = top_per_group(
            means, group, f"{vectors.ranking_key('mean_weight')} DESC, term", limit
        )
        return ranked.select(group, "rank", "term", "mean_weight", "item_count")


def _most_frequent_terms(vocabulary: Staged) -> Staged:
    """Return the most frequent terms, using the lowest power-of-two ``df`` cutoff that fits half the broadcast limit."""
    max_terms = (
        vocabulary.rows * BROADCAST_BYTES.of(vocabulary.spark) // (2 * vocabulary.size)
    )
    histogram = (
        vocabulary.frame.where("df > 0")
        .groupBy(expr("floor(log2(df))"))
        .count()
        .collect()
    )
    cutoffs = (
        cutoff
        for cutoff, _ in histogram
        if sum(count for level, count in histogram if level >= cutoff) <= max_terms
    )
    return stage(
        vocabulary.frame.where(f"floor(log2(df)) >= {min(cutoffs, default=64)}")
    )


def sparse_vectors(search_vectors: DataFrame, method: str) -> DataFrame:
    """Select one representation from the output of ``TermVectors.for_search`` as the ``vector`` column."""
    return search_vectors.selectExpr(
        f"* EXCEPT ({', '.join(TERM_VALUES)})", f"{method} AS vector"
    )


def vocabulary_estimates(texts: DataFrame, group: str) -> DataFrame:
    """Count items, term occurrences and approximate distinct terms, per group and overall.

    The row with a null ``group`` covers all texts. Only HyperLogLog sketches are shuffled, never the
    terms; the overall estimate merges the per-group sketches.
    """
    occurrences = texts.selectExpr(
        group, f"posexplode_outer({text.terms('text')}) AS (place, term)"
    )
    sketches = occurrences.groupBy(group).agg(
        expr("count_if(coalesce(place, 0) = 0) AS item_count"),
        expr("count(term) AS occurrences"),
        expr("hll_sketch_agg(term, 14) AS sketch"),
    )
    group_stats = stage(sketches).frame
    totals = (
        "coalesce(sum(item_count), 0)",
        "coalesce(sum(occurrences), 0)",
        "hll_union_agg(sketch)",
    )
    return group_stats.union(group_stats.selectExpr("NULL", *totals)).selectExpr(
        "* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS distinct_terms"
    )
