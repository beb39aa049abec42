"""Context-aware lemmatisation using Viterbi decoding over a bigram model.

A token's candidates are the lemmas of all lexicon words with the same root. The transition from lemma a to b scores
``ln((c(a,b) / c(a) + (c(b) + 1) / (N + 1)) / 2)``, where c is a training corpus count and N is the total token count.
Counts are kept as DataFrames. Each distinct token bigram is scored once using joins, and a fold over each
text's scores then finds its best path.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from itemlens.functions import text
from itemlens.functions.sql import let, once
from itemlens.operators.joins import lookup_join
from itemlens.operators.text_preparation import Lexicon
from itemlens.sources.tables import Outputs, Table
from itemlens.staging import Staged, checkpoint, run_concurrently, stage

# Words and tokens are never empty, so the empty string is a safe sentinel for "no token".
_EMPTY_TOKEN = "''"

# Spark copies a fold's accumulator at every step, so paths are built in segments of this many lemmas.
_SEGMENT_LENGTH = 256


@dataclass(frozen=True)
class BigramModel:
    """Bigram counts as ``before, word, count``. Rows with an empty ``before`` hold unigram counts."""

    counts: DataFrame

    @classmethod
    def learn(cls, texts: DataFrame, folder: Outputs) -> BigramModel:
        """Compute and save unigram and bigram counts for the lower-cased, space-separated words in ``text``."""
        token_rows = _with_previous_token(
            texts.selectExpr(f"{text.tokens('lower(text)')} AS tokens")
        )
        ngrams = token_rows.selectExpr(
            f"explode(array_distinct(array(before, {_EMPTY_TOKEN}))) AS before",
            "token AS word",
        )
        return cls(
            _bigram_table(folder)
            .replace(ngrams.groupBy("before", "word").count())
            .read()
        )

    @classmethod
    def load(cls, folder: Outputs) -> BigramModel:
        """Load the counts most recently saved to ``folder`` by ``learn``."""
        return cls(_bigram_table(folder).read())

    def lemmatise(self, texts: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Return ``id, lemmas, score, ambiguous_tokens`` per ``id, tokens`` row; empty texts get no lemmas and zeros."""
        texts = checkpoint(texts.select("id", "tokens"))
        token_rows = _with_previous_token(texts)
        token_bigrams, unigram_counts = run_concurrently(
            texts.sparkSession,
            lambda: stage(token_rows.groupBy("before", "token").count()),
            lambda: stage(
                self.counts.where(f"before = {_EMPTY_TOKEN}").drop("before"),
                total="coalesce(sum(count), 0)",
            ),
        )
        transitions = self._steps(token_bigrams.frame, unigram_counts, lexicon)
        scored = lookup_join(
            token_rows, transitions, ["before", "token"], counts=token_bigrams.frame
        )
        steps_sql = "collect_list(struct(place, lemmas, scores)) FILTER (WHERE place IS NOT NULL)"
        lattices = scored.unionByName(
            texts.select("id"), allowMissingColumns=True
        ).groupBy("id")
        decoded = lattices.agg(expr(f"sort_array({steps_sql}) AS steps")).selectExpr(
            "*", once(paths=_viterbi_sql("steps"))
        )
        return decoded.selectExpr(
            "id",
            "array_join(paths.lemmas, ' ') AS lemmas",
            "aggregate(paths, 0D, (sum, path) -> sum + path.score) AS score",
            "size(filter(steps, step -> size(step.lemmas) > 1)) AS ambiguous_tokens",
        )

    def _steps(
        self, token_bigrams: DataFrame, unigram_counts: Staged, lexicon: Lexicon
    ) -> Staged:
        """Return the candidate ``lemmas`` and their transition ``scores`` for each ``before, token`` bigram."""
        token_lemmas = candidate_lemmas(
            token_bigrams.select("token").distinct(), lexicon
        )
        lemma_counts = token_lemmas.join(
            unigram_counts.select("word AS lemma", "count").for_join(), "lemma", "left"
        ).fillna(0, ["count"])
        candidates = stage(
            lemma_counts.groupBy("token").agg(
                expr("collect_list(struct(lemma, count)) AS options")
            )
        )
        with_candidates = lookup_join(
            token_bigrams.drop("count"), candidates, ["token"]
        )
        with_previous = lookup_join(
            with_candidates,
            candidates.select("token AS before", "options AS earlier"),
            ["before"],
            "left",
        )
        edges = with_previous.selectExpr(
            "before", "token", "explode_outer(earlier) AS a", "explode(options) AS b"
        )

        # Use a sort-merge join: the stored counts are many times larger in memory than their file size suggests.
        bigram_counts = self.counts.toDF("first", "second", "together").hint("merge")
        joined = edges.join(
            bigram_counts,
            expr("coalesce(a.lemma, ' ') = first AND b.lemma = second"),
            "left",
        )
        score_sql = f"ln((coalesce(together / a.count, 0) + (b.count + 1) / {unigram_counts.totals['total'] + 1}D) / 2)"
        edge_sql = f"struct(b.lemma AS lemma, a.lemma AS earlier, {score_sql} AS score)"
        grouped = joined.groupBy("before", "token").agg(
            expr(f"sort_array(collect_list({edge_sql})) AS edges")
        )
        step_exprs = ("array_distinct(edges.lemma) AS lemmas", "edges.score AS scores")
        return stage(grouped.selectExpr("before", "token", *step_exprs))


def candidate_lemmas(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``token, lemma`` by joining to the lexicon on accent-insensitive stems; unmatched tokens map to themselves."""

    @arrow_udf("string")
    def strip_accents(stems: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(stems, "NFD"), r"\p{M}", "")

    lexicon_entries = lexicon.words.where("lemma != ''").selectExpr(
        "word AS token", "lower(lemma) AS lemma"
    )
    token_roots, lexicon_roots = (
        lexicon.stem(df).withColumn("root", strip_accents("stem"))
        for df in (tokens, lexicon_entries)
    )
    joined = token_roots.join(
        lexicon_roots.select("root", "lemma").distinct(), "root", "left"
    )
    return joined.selectExpr("token", "coalesce(lemma, token) AS lemma")


def _bigram_table(folder: Outputs) -> Table:
    return folder.table("word_sequences", "before string, word string, count bigint")


def _with_previous_token(texts: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per token, with its position (``place``) and previous token (``before``)."""
    token_sql = f"struct(place, coalesce(get(tokens, place - 1), {_EMPTY_TOKEN}) AS before, token)"
    return texts.selectExpr(
        "* EXCEPT (tokens)", f"inline(transform(tokens, (token, place) -> {token_sql}))"
    )


def _viterbi_sql(steps: str) -> str:
    """Build SQL returning ``(score, lemmas)`` for the best path through each independent span of a text's steps.

    All paths converge at a token with a single candidate. A new span starts after it, which keeps the paths short.
    Within a segment, a path stores only its new lemmas and ``origin``, a backpointer to the earlier path it extends.
    """
    step = f"{steps}[i]"
    span_starts = f"filter(transform({steps}, (_, i) -> i), i -> size({step}.scores) = size({step}.lemmas))"
    incoming_scores = f"transform(paths, (path, a) -> struct(path.score + {step}.scores[b * size(paths) + a] AS score, a))"
    lemmas = "concat_ws(' ', paths[best.a].lemmas, lemma) AS lemmas"
    extended_path = (
        f"struct(best.score AS score, paths[best.a].origin AS origin, {lemmas})"
    )
    next_paths = f"transform({step}.lemmas, (lemma, b) -> {let('best', f'array_max({incoming_scores})', extended_path)})"

    span_end = f"coalesce(get(starts, n + 1), size({steps})) - 1"
    segment_init = "transform(earlier, (path, a) -> struct(path.score AS score, a AS origin, string(NULL) AS lemmas))"
    merged_path = "struct(path.score AS score, concat_ws(' ', earlier[path.origin].lemmas, path.lemmas) AS lemmas)"
    positions = f"sequence(leg, least(leg + {_SEGMENT_LENGTH - 1}, {span_end}))"
    segment_paths = f"aggregate({positions}, {segment_init}, (paths, i) -> {next_paths}, paths -> transform(paths, path -> {merged_path}))"
    span_init = "array(struct(0D AS score, string(NULL) AS lemmas))"
    span_paths = f"aggregate(sequence(start, {span_end}, {_SEGMENT_LENGTH}), {span_init}, (earlier, leg) -> {segment_paths})"
    return let(
        "starts",
        span_starts,
        f"transform(starts, (start, n) -> array_max({span_paths}))",
    )
