"""Context-aware lemmatisation using either a tagger trained on the corpus or a pretrained one.

Both take ``id, text`` with normalised text and return ``id, tokens, lemmas``. Stopwords are used as
context but are not lemmatised.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.functions import text
from itemlens.functions.sql import once
from itemlens.kernels.words import select_best_lemmas
from itemlens.operators.joins import lookup_join
from itemlens.operators.parts import PART_COLUMN, PartitionedRows
from itemlens.operators.text_preparation import Lexicon
from itemlens.staging import Staged, checkpoint, run_concurrently, stage

# Returns the (token, lemma) pairs for each text.
Tagger = Callable[[list[str]], Iterable[list[tuple[str, str]]]]

_MAX_SUFFIX_LENGTH = 6
_CONTEXT_LETTERS = 2

# Odds multiplier for an inflection that produces a known lemma.
_KNOWN_LEMMA_ODDS = 20

# Prior odds of a candidate that the lexicon only implies, relative to one that it lists explicitly.
_UNLISTED_READING_ODDS = 0.75

# Additive smoothing: a context needs about this many observations to carry significant weight.
_CONTEXT_SMOOTHING = 5


def lemmas_in_context(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lemmatise with a naive Bayes tagger trained on the occurrences of lexicon words in ``texts``.

    Each tag is an inflection: a suffix to remove and a suffix to add. The candidates for a lexicon word
    are its listed lemmas, plus the word itself if it is another word's lemma. Candidates for
    out-of-vocabulary words are inferred from their suffixes. The suffixes of the previous and next
    tokens disambiguate the candidates, so the same word can have different lemmas in different contexts.
    """
    partitions = PartitionedRows.of(
        stage(texts.selectExpr("id", "text", f"{text.tokens('text')} AS tokens")),
        "id",
        "text",
    )
    neighbour_sql = f"right(coalesce(get(tokens, place + %d), ''), {_CONTEXT_LETTERS})"
    occurrences = partitions.frame.selectExpr(
        "id", "tokens", "posexplode(tokens) AS (place, token)"
    ).selectExpr(
        "id",
        "place",
        "token",
        f"'<' || {neighbour_sql % -1} AS previous",
        f"'>' || {neighbour_sql % 1} AS next",
    )

    inflections = stage(_extract_inflections(lexicon.words))
    words = checkpoint(partitions.needs("tokens", "token"))
    candidates, context_weights = run_concurrently(
        texts.sparkSession,
        lambda: _candidate_inflections(
            _distinct_non_stopwords(words, lexicon), inflections
        ),
        lambda: _compute_context_weights(occurrences, inflections),
    )
    suffix = f"right(token, {_CONTEXT_LETTERS})"
    contexts = words.selectExpr(
        PART_COLUMN,
        f"explode(array('<', '>', '<' || {suffix}, '>' || {suffix})) AS context",
    )
    priors = words.join(candidates.for_join(), "token").withColumnRenamed(
        "prior", "weight"
    )
    model = priors.unionByName(
        contexts.distinct().join(context_weights.for_join(), "context"),
        allowMissingColumns=True,
    )
    model = model.selectExpr(
        "* EXCEPT (removed, added)", "to_json(array(removed, added)) AS inflection"
    )

    def lemmatize_partition(rows: pa.Table, entries: pa.Table) -> pa.Table:
        model_tables = (
            entries.filter(entries[name].is_valid()) for name in ("token", "context")
        )
        lemmas = select_best_lemmas(
            rows["tokens"].combine_chunks(), *model_tables, _CONTEXT_LETTERS
        )
        return pa.table({"id": rows["id"], "tokens": rows["text"], "lemmas": lemmas})

    return partitions.apply(
        model,
        lemmatize_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, tokens string, lemmas string",
    )


def lemmas_from_model(
    texts: DataFrame, lexicon: Lexicon, load_tagger: Callable[[], Tagger]
) -> DataFrame:
    """Tokenise and lemmatise with a pretrained tagger. ``load_tagger`` is called once per task."""
    pair_type = pa.struct({"token": pa.string(), "tagged": pa.string()})

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = None
        for batch in batches:
            tagger = load_tagger() if tagger is None else tagger
            pairs = pa.array(
                list(tagger(batch["text"].to_pylist())), pa.list_(pair_type)
            )
            yield pa.record_batch({"id": batch["id"], "pairs": pairs})

    tagged = checkpoint(
        texts.mapInArrow(
            tag_batches, "id bigint, pairs array<struct<token:string, tagged:string>>"
        )
    )
    occurrences = tagged.selectExpr("id", "posexplode(pairs) AS (place, pair)").select(
        "id", "place", "pair.*"
    )
    non_stopwords = lookup_join(
        occurrences, _distinct_non_stopwords(occurrences, lexicon), ["token"]
    )
    lemmas = non_stopwords.selectExpr(
        "*", "lower(coalesce(nullif(tagged, ''), token)) AS lemma"
    )
    return _join_lemmas(
        tagged.selectExpr("id", "array_join(pairs.token, ' ') AS text"), lemmas
    )


def _distinct_non_stopwords(tokens: DataFrame, lexicon: Lexicon) -> Staged:
    annotated = lexicon.look_up(tokens.select("token").distinct())
    return stage(annotated.where("NOT is_stopword").select("token").distinct())


def _extract_inflections(words: DataFrame) -> DataFrame:
    """Return ``token, lemma, removed, added``: the suffixes of each word and its lemma after their common prefix."""
    entries = words.where("NOT is_stopword AND lemma != ''").selectExpr(
        "word AS token", "lower(lemma) AS lemma"
    )
    prefix_lengths = "sequence(0, least(length(token), length(lemma)))"
    common_prefix_length = once(
        common=f"array_max(filter({prefix_lengths}, n -> left(token, n) = left(lemma, n)))"
    )
    return entries.selectExpr("*", common_prefix_length).selectExpr(
        "token",
        "lemma",
        "substr(token, common + 1) AS removed",
        "substr(lemma, common + 1) AS added",
    )


def _candidate_inflections(words: Staged, inflections: Staged) -> Staged:
    """Return ``token, lemma, removed, added, prior``: each word's candidate inflections and their log priors."""
    suffix_lengths = f"sequence(1, least(length(token), {_MAX_SUFFIX_LENGTH}))"
    suffixes_sql = (
        f"explode(transform({suffix_lengths}, n -> right(token, n))) AS ending"
    )
    suffix_counts = (
        inflections.frame.selectExpr("*", suffixes_sql)
        .groupBy("ending", "removed", "added")
        .count()
    )
    # Longer suffixes are more informative, so each extra character multiplies the weight by four.
    vote_sql = "pow(4, length(ending)) * count / (1 + sum(count) OVER (PARTITION BY ending)) AS vote"
    votes = stage(
        suffix_counts.selectExpr("ending", "removed", "added", vote_sql).where(
            "endswith(ending, removed)"
        )
    )

    unknown = words.frame.join(inflections.for_join(), "token", "left_anti")
    suffix_matches = lookup_join(
        unknown.selectExpr("token", suffixes_sql), votes, ["ending"]
    ).where("token != removed")
    unchanged = unknown.selectExpr(
        "token", "'' AS removed", "'' AS added", "0.01D AS vote"
    )
    vote_totals = (
        unchanged.unionByName(suffix_matches.drop("ending"))
        .groupBy("token", "removed", "added")
        .agg(
            expr("left(token, length(token) - length(removed)) || added AS lemma"),
            expr("sum(vote) AS vote"),
        )
    )
    known_lemmas = inflections.frame.selectExpr(
        "lemma", f"{_KNOWN_LEMMA_ODDS} AS odds"
    ).distinct()
    inferred_candidates = vote_totals.join(known_lemmas, "lemma", "left").selectExpr(
        "token", "lemma", "removed", "added", "ln(vote * coalesce(odds, 1)) AS prior"
    )
    base_forms = inflections.frame.select("token").intersect(
        inflections.frame.select("lemma")
    )
    uninflected = base_forms.selectExpr("token", "token", "''", "''").subtract(
        inflections.frame
    )
    lexicon_candidates = inflections.frame.selectExpr("*", "0D").union(
        uninflected.selectExpr("*", f"ln({_UNLISTED_READING_ODDS})")
    )
    return stage(inferred_candidates.union(lexicon_candidates))


def _compute_context_weights(occurrences: DataFrame, inflections: Staged) -> Staged:
    """Return ``removed, added, context, weight``: smoothed pointwise mutual information of inflection and context."""
    # Count each word once per context so that frequent words and duplicate texts do not dominate the weights.
    observations = lookup_join(occurrences, inflections, ["token"]).selectExpr(
        "token", "removed", "added", "explode(array(previous, next)) AS context"
    )
    counts = stage(
        observations.distinct().groupBy("removed", "added", "context").count(),
        total="coalesce(sum(count), 1)",
    )
    context_probability = (
        f"sum(count) OVER (PARTITION BY context) / {counts.totals['total']}"
    )
    expected_count = (
        f"{context_probability} * sum(count) OVER (PARTITION BY removed, added)"
    )
    weight_sql = f"ln((count + {_CONTEXT_SMOOTHING}) / ({expected_count} + {_CONTEXT_SMOOTHING})) AS weight"
    return stage(counts.frame.selectExpr("removed", "added", "context", weight_sql))


def _join_lemmas(texts: DataFrame, lemmas: DataFrame) -> DataFrame:
    ordered_lemmas_sql = "array_join(sort_array(collect_list(struct(place, lemma))).lemma, ' ') AS lemmas"
    lemmas_by_id = lemmas.groupBy("id").agg(expr(ordered_lemmas_sql))
    return texts.join(lemmas_by_id, "id", "left").selectExpr(
        "id", "text AS tokens", "coalesce(lemmas, '') AS lemmas"
    )
