"""Item text preprocessing: concatenation, normalisation, tokenisation, stopword removal, lemmatisation and stemming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, struct, xxhash64

from itemlens.functions import text
from itemlens.functions.sql import array_of, literals, once, quoted
from itemlens.kernels.words import WordForms, map_word_forms
from itemlens.operators.joins import lookup_join
from itemlens.operators.parts import PartitionedRows
from itemlens.operators.stemming import with_rule_stems, with_snowball_stems
from itemlens.operators.tokenizing import RuleTokenizer
from itemlens.settings import DICTIONARY_ROWS
from itemlens.staging import checkpoint, collect_at_most, run_concurrently, stage

# Missing-value placeholders and units found in item tables; always removed, regardless of the lexicon.
DOMAIN_STOPWORDS = ("nenhum", "nenhuma", "desconhecido", "ninguém", "min", "oz")

REDUCED_COLUMNS = ("tokens_sem_stopwords", "lemmas", "stems")
TEXT_COLUMNS = ("texto_unificado", "texto_normalizado", "tokens", *REDUCED_COLUMNS)


class Lexicon:
    """A language's word list (``word, is_stopword, lemma``) and its stemmer.

    ``suffix_rules`` has the columns ``suffix, replacement, min_stem``; if omitted, the Snowball stemmer is
    used. Without a ``tokenizer``, the normalised text is split on spaces.
    """

    def __init__(
        self,
        words: DataFrame,
        suffix_rules: DataFrame | None = None,
        extra_stopwords: Iterable[str] = (),
        tokenizer: RuleTokenizer | None = None,
    ):
        self.words = words
        self.suffix_rules = suffix_rules
        self.tokenizer = tokenizer
        self.added_stopwords = (
            *DOMAIN_STOPWORDS,
            *(word.lower() for word in extra_stopwords),
        )

    @classmethod
    def portuguese(
        cls, spark: SparkSession, extra_stopwords: Iterable[str] = ()
    ) -> Lexicon:
        """Build a lexicon without a word list: Spark's Portuguese stopwords, tokens as lemmas, Snowball stems."""
        stopwords = pa.table(
            {"word": sorted(set(StopWordsRemover.loadDefaultStopWords("portuguese")))}
        )
        words = spark.createDataFrame(stopwords).selectExpr(
            "word", "true AS is_stopword", "word AS lemma"
        )
        return cls(words, None, extra_stopwords)

    def look_up(self, tokens: DataFrame) -> DataFrame:
        """Add ``in_lexicon, is_stopword, lemma`` for each ``token``. An unknown token is its own lemma."""
        entries = self.words.selectExpr(
            "word AS token", "true AS _listed", "nullif(lower(lemma), '') AS _lemma"
        )
        stopwords = (
            self.words.where("is_stopword")
            .selectExpr("lower(word) AS token", "true AS _stop")
            .distinct()
        )
        return (
            tokens.join(entries, "token", "left")
            .join(stopwords, "token", "left")
            .selectExpr(
                "* EXCEPT (_listed, _lemma, _stop)",
                "_listed IS NOT NULL AS in_lexicon",
                f"_stop IS NOT NULL OR token IN ({literals(self.added_stopwords)}) AS is_stopword",
                "coalesce(_lemma, token) AS lemma",
            )
        )

    def annotate(self, tokens: DataFrame) -> DataFrame:
        """Add ``is_stopword`` and ``lemma`` (null for stopwords) to rows that may be skewed on ``token``."""
        case_variants = self.words.selectExpr(
            "explode(array(word, lower(word))) AS token"
        ).distinct()
        entries = stage(self.look_up(case_variants).drop("in_lexicon"))
        is_stopword = (
            f"coalesce(is_stopword, token IN ({literals(self.added_stopwords)}))"
        )
        return lookup_join(tokens, entries, ["token"], "left").selectExpr(
            *tokens.columns,
            f"{is_stopword} AS is_stopword",
            f"if({is_stopword}, NULL, coalesce(lemma, token)) AS lemma",
        )

    def stem(self, tokens: DataFrame) -> DataFrame:
        """Add the ``stem`` of each distinct ``token``."""
        return (
            with_snowball_stems(tokens)
            if self.suffix_rules is None
            else with_rule_stems(tokens, self.suffix_rules)
        )

    def describe(self, tokens: DataFrame) -> DataFrame:
        """Add ``stem`` and the columns of ``look_up`` for each distinct ``token``."""
        return self.look_up(self.stem(tokens))

    def prepare(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Derive the other five text columns from ``texto_unificado``. ``keys`` identify a row.

        A small lexicon is broadcast and applied without a shuffle. A larger lexicon, or the Snowball
        stemmer, is applied to the distinct tokens, and the resulting word forms are sent to the
        partitions that contain those tokens.
        """
        normalized = df.selectExpr(
            "*", f"{text.normalize_text('texto_unificado')} AS texto_normalizado"
        )
        tokens_sql = (
            self.tokenizer.spaced("texto_normalizado")
            if self.tokenizer
            else "texto_normalizado"
        )
        normalized = normalized.selectExpr("*", f"{tokens_sql} AS tokens")
        broadcast_forms = self._forms
        if broadcast_forms is None:
            return self._reduce_in_parts(normalized, keys)

        @arrow_udf(", ".join(f"{name} string" for name in REDUCED_COLUMNS))
        def reduce_tokens(texts: pa.Array) -> pa.Array:
            return WordForms(**broadcast_forms.value).reduce(texts)

        return normalized.withColumn("_reduced", reduce_tokens("tokens")).selectExpr(
            "* EXCEPT (_reduced)", "_reduced.*"
        )

    @cached_property
    def _forms(self) -> Broadcast | None:
        if self.suffix_rules is None:
            return None
        spark = self.words.sparkSession
        limit = DICTIONARY_ROWS.of(spark)
        entries = self.words.selectExpr(
            "word",
            "if(is_stopword, lower(word), NULL) AS stop",
            "lower(lemma) AS lemma",
        )
        words, rules = run_concurrently(
            spark,
            lambda: collect_at_most(entries, limit),
            lambda: collect_at_most(self.suffix_rules, limit),
        )
        if words is None or rules is None:
            return None
        lemmas = zip(words["word"].to_pylist(), words["lemma"].to_pylist())
        forms = dict(
            stopwords=frozenset(
                [*words["stop"].drop_null().to_pylist(), *self.added_stopwords]
            ),
            lemmas={word: lemma for word, lemma in lemmas if lemma and lemma != word},
            suffixes={
                rule["suffix"]: (rule["replacement"], rule["min_stem"])
                for rule in rules.to_pylist()
            },
        )
        return spark.sparkContext.broadcast(forms)

    def _reduce_in_parts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        keyed_rows = df.select(
            struct("*").alias("row"),
            xxhash64(*map(quoted, keys), "tokens").alias("key"),
        )
        partitions = PartitionedRows.of(stage(keyed_rows), "key")
        words = checkpoint(partitions.needs(text.tokens("row.tokens"), "token"))
        annotated = self.describe(words.select("token").distinct())
        dictionary = stage(
            annotated.where("NOT is_stopword").select("token", "lemma", "stem")
        )
        schema = partitions.frame.selectExpr(
            "row", *(f"'' AS {name}" for name in REDUCED_COLUMNS)
        ).schema

        def reduce_tokens(rows: pa.Table, forms: pa.Table) -> pa.Table:
            row_structs = rows["row"].combine_chunks()
            reduced_columns = map_word_forms(
                row_structs.field("tokens"), forms.select(["token", "lemma", "stem"])
            )
            return pa.table([row_structs, *reduced_columns], schema.names)

        forms = words.join(dictionary.for_join(), "token")
        return partitions.apply(forms, reduce_tokens, schema).select(
            "row.*", *REDUCED_COLUMNS
        )


def with_unified_text(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``texto_unificado``: the non-blank values of ``columns``, concatenated in order with spaces."""
    return items.selectExpr(
        "*", once(texto_unificado=text.unified(array_of(columns)) if columns else "''")
    )


def token_counts(texts: DataFrame) -> DataFrame:
    """Return ``token, occurrences, item_count`` aggregated over ``texto_unificado``."""
    per_row_counts = texts.selectExpr(
        f"inline({text.counted(text.tokens(text.normalize_text('texto_unificado')))})"
    )
    return per_row_counts.groupBy(expr("term AS token")).agg(
        expr("sum(term_count) AS occurrences"), expr("count(1) AS item_count")
    )


def token_reduction_stats(prepared: DataFrame, group: str) -> DataFrame:
    """Count the items, tokens and distinct non-stopwords, lemmas and stems in each group of prepared items."""
    token_count = f"size({text.tokens('tokens')}) AS token_count"
    texts = checkpoint(prepared.selectExpr(group, token_count, *REDUCED_COLUMNS))
    totals = texts.groupBy(group).agg(
        expr("count(1) AS item_count"),
        expr("count_if(tokens_sem_stopwords = '') AS empty_items"),
        expr("sum(token_count) AS token_count"),
        expr(f"sum(size({text.tokens('tokens_sem_stopwords')})) AS kept_count"),
    )
    forms = texts.selectExpr(
        group, f"posexplode({array_of(REDUCED_COLUMNS)}) AS (form, joined)"
    )
    entries = forms.selectExpr(
        group, "form", f"explode({text.tokens('joined')}) AS entry"
    )
    bitmasks = entries.groupBy(group, "entry").agg(
        expr("bit_or(shiftleft(1, form)) AS forms")
    )
    names = ("distinct_kept", "distinct_lemmas", "distinct_stems")
    distinct_counts = bitmasks.groupBy(group).agg(
        *(expr(f"sum(getbit(forms, {i})) AS {name}") for i, name in enumerate(names))
    )
    return totals.join(distinct_counts, group, "left").fillna(0, list(names))
