"""Exact top-k search over a stored term index using MaxScore (Turtle and Flood, 1995).

Query terms are processed rarest first. Each term has an upper bound (``reach``) on the cosine similarity of a document
that contains none of the preceding terms. It is the smaller of two values over that term and the ones after it: the sum
of their maximum score contributions, and the L2 norm of their query weights.

1. The highest-weighted documents in the first few posting lists are fully scored, and the k-th score becomes the
   query's score threshold (``floor``).
2. Only the essential posting lists, whose upper bound meets the threshold, are scanned. This skips most of the long
   lists of common terms.
3. A document found in an essential list remains a candidate if the other terms could raise its score to the threshold,
   and is then looked up in their posting lists.

For the last two steps, postings are sharded by document and every query group is evaluated against every shard (see
``grid``). Each shard emits only its top k results per query, which avoids shuffling a row for every query-document pair
in a scanned list.

This works best for queries of a few words, against documents of any length. A long query has a low threshold relative
to its upper bounds and scans most of its posting lists; use ``search.neighbours`` to compare whole documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from itemlens.functions import vectors
from itemlens.kernels.max_score import ROUNDING_TOLERANCE, best_in_shard
from itemlens.operators.grid import bundled, compare_partition_pairs
from itemlens.operators.joins import lookup_join, filter_by_bitmap
from itemlens.operators.ordering import top_per_group
from itemlens.operators.term_vectors import TERM_VALUES, count_terms
from itemlens.sources.term_index import TermIndex
from itemlens.staging import Staged, run_concurrently, stage

# Threshold estimation (step 1) selects posting lists until it has this many postings per requested hit.
_INITIAL_POSTINGS_PER_HIT = 4
# Approximate input size of a task: postings per shard, and total terms per query group.
_SHARD_POSTINGS, _GROUP_TERMS = 1 << 21, 1 << 16

_RAREST_FIRST_WINDOW = "PARTITION BY query ORDER BY df, term"
_REMAINING_TERMS_WINDOW = (
    "OVER (PARTITION BY query ORDER BY df DESC, term DESC ROWS UNBOUNDED PRECEDING)"
)


def search_index(
    index: TermIndex, queries: DataFrame, high_ids_first: bool = True
) -> DataFrame:
    """Return the top ``k`` indexed documents for each query by TF-IDF cosine similarity.

    ``queries`` has columns ``id, text, k``, and the result has columns ``id, rank, other_id, similarity``.

    Only documents that share an indexed term with the query match, so a query may have fewer than ``k`` results or
    none. Similarities are compared at nine decimal places, and by default ties go to the higher document ID.
    """
    searcher = MaxScore.prepare(index, queries)
    scores = searcher.best_by_shard(searcher.floors(), high_ids_first)
    order_by = (
        f"{vectors.ranking_key('score')} DESC, id {'DESC' if high_ids_first else 'ASC'}"
    )
    return searcher.best(scores, order_by).selectExpr(
        "query AS id", "rank", "id AS other_id", "score AS similarity"
    )


@dataclass(frozen=True)
class MaxScore:
    """MaxScore search state for a batch of queries.

    ``asked`` has one row per query and in-vocabulary term, with the term's position in rarest-first order (``turn``),
    its weight in the L2-normalized query (``share``), its score upper bound (``reach``), and the total number of
    postings of the preceding terms (``before``). ``postings`` and ``counts`` hold the postings and document
    frequencies of those terms.
    """

    asked: Staged
    postings: DataFrame
    counts: DataFrame

    @classmethod
    def prepare(cls, index: TermIndex, queries: DataFrame) -> MaxScore:
        """Compute TF-IDF query weights from the index vocabulary and order each query's terms rarest first."""
        term_counts = count_terms(
            queries.selectExpr("id AS query", "k", "text").where("k > 0")
        )
        query_terms = stage(term_counts.selectExpr("query", "k", "inline(terms)")).frame
        postings, index_terms = index.restricted(
            stage(query_terms.select("term").distinct())
        )
        vocabulary = stage(index_terms)
        tfidf_expr = TERM_VALUES["tfidf"]
        weight_expr = f"{tfidf_expr} / sqrt(sum(pow({tfidf_expr}, 2)) OVER (PARTITION BY query)) AS share"
        weighted_terms = (
            lookup_join(query_terms, vocabulary, ["term"])
            .selectExpr("*", weight_expr)
            .selectExpr(
                *("query", "k", "term", "df", "share"),
                f"row_number() OVER ({_RAREST_FIRST_WINDOW}) AS turn",
                f"sum(df) OVER ({_RAREST_FIRST_WINDOW}) - df AS before",
                f"least(sum(share * peak) {_REMAINING_TERMS_WINDOW}, sqrt(sum(share * share) {_REMAINING_TERMS_WINDOW})) AS reach",
            )
        )
        return cls(
            stage(weighted_terms, longest="max(k)"),
            postings,
            vocabulary.frame.selectExpr("term", "df AS count"),
        )

    def floors(self) -> Staged:
        """Return a lower bound on each query's k-th highest score as ``query, floor``.

        Queries with fewer than ``k`` initial candidates are omitted.
        """
        scores_by_query = self.completed(
            stage(self.best(self.likely_texts(), "score DESC, id"))
        ).groupBy("query", "k")
        thresholds = scores_by_query.agg(
            expr("count(1) AS texts"),
            expr(f"min(score) - {ROUNDING_TOLERANCE}D AS floor"),
        )
        return stage(thresholds.where("texts = k").select("query", "floor"))

    def essential(self, thresholds: Staged) -> DataFrame:
        """Return the query terms whose posting lists must be scanned. Every hit contains at least one of them."""
        return self._with_floors(thresholds).where("is_essential")

    def best_by_shard(self, thresholds: Staged, high_ids_first: bool) -> DataFrame:
        """Return up to ``k`` documents per query and shard that meet the threshold, as ``query, k, id, score``."""
        spark, [posting_count] = (
            self.asked.spark,
            self.counts.selectExpr("coalesce(sum(count), 0)").first(),
        )
        shard_count = math.ceil(posting_count / _SHARD_POSTINGS) or 1
        group_count = math.ceil(
            max(self.asked.rows / _GROUP_TERMS, self.asked.tasks / shard_count)
        )
        query_terms = (
            self._with_floors(thresholds)
            .repartition(group_count, "query")
            .sortWithinPartitions("query", "turn")
        )
        query_groups, shards = run_concurrently(
            spark,
            lambda: bundled(
                query_terms.select(
                    "query", "k", "floor", "term", "share", "reach", "is_essential"
                )
            ),
            lambda: bundled(
                self.postings.repartition(shard_count, "id").sortWithinPartitions(
                    "term", "id"
                )
            ),
        )
        schema = (
            StructType([query_terms.schema["query"], query_terms.schema["k"]])
            .add("id", "long")
            .add("score", "double")
        )
        return compare_partition_pairs(
            query_groups,
            shards,
            partial(best_in_shard, high_ids_first=high_ids_first),
            schema,
        )

    def _with_floors(self, thresholds: Staged) -> DataFrame:
        query_terms = self.asked.frame.join(
            thresholds.for_join(), "query", "left"
        ).fillna({"floor": 0})
        return query_terms.selectExpr("*", "reach >= floor AS is_essential")

    def likely_texts(self) -> DataFrame:
        """Return initial candidates with partial scores as ``query, k, id, score``.

        Selects the ``k`` highest-weighted postings in each of a query's initial lists and scores using only those.
        """
        initial_terms = stage(
            self.asked.frame.where(f"before < {_INITIAL_POSTINGS_PER_HIT}L * k"),
            longest="max(k)",
        )
        postings = filter_by_bitmap(self.postings, initial_terms, ["term"])
        top_postings = stage(
            top_per_group(
                postings,
                "term",
                "weight DESC, id",
                initial_terms.totals["longest"] or 1,
            )
        )
        matches = lookup_join(
            initial_terms.frame.select("query", "k", "term", "share"),
            top_postings,
            ["term"],
        ).where("rank <= k")
        return matches.groupBy("query", "k", "id").agg(
            expr("sum(share * weight) AS score")
        )

    def completed(self, texts: Staged) -> DataFrame:
        """Score the ``query, k, id`` candidates using all query terms and return ``query, k, id, score``."""
        query_terms = self.asked.select("query", "term", "share")
        probes = stage(
            lookup_join(texts.frame.select("query", "k", "id"), query_terms, ["query"])
        )
        matches = filter_by_bitmap(self.postings, probes, ["term", "id"]).join(
            probes.for_join(), ["term", "id"]
        )
        return matches.groupBy("query", "k", "id").agg(
            expr("sum(share * weight) AS score")
        )

    def best(self, scores: DataFrame, order_by: str) -> DataFrame:
        """Return the top ``k`` rows per query, with a ``rank`` column."""
        return top_per_group(
            scores, "query", order_by, self.asked.totals["longest"] or 1
        ).where("rank <= k")
