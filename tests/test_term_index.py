"""Tests for MaxScore search over a stored inverted index against brute-force cosine similarity."""

import math
import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from itemlens.errors import InvalidInputError, MissingInputError
from itemlens.operators import max_score
from itemlens.operators.max_score import MaxScore, search_index
from itemlens.operators.term_vectors import TermVectors
from itemlens.sources import term_index
from itemlens.sources.tables import Outputs
from itemlens.sources.term_index import TermIndex
from tests.support import assert_same_rows, frame, get_executed_plan, to_sorted_rows

TEXTS = "id bigint, text string"
QUERIES = "id bigint, text string, k int"
WORDS = [f"w{rank}" for rank in range(600)]


def words(seed: int, count: int) -> str:
    """Generate synthetic text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            WORDS, [1 / (rank + 3) for rank in range(len(WORDS))], k=count
        )
    )


# A third of the documents are duplicates, so their scores tie.
CORPUS = [
    *(words(0 if n % 3 == 0 else n, 40) for n in range(240)),
    words(999, 5_000),
    "w5",
    "",
    None,
]


def reference_hits(
    queries, high_ids_first: bool = True, texts: dict | None = None
) -> list[tuple]:
    """Return brute-force hits in ``texts`` (default: ``CORPUS``), using the vocabulary and IDF of ``CORPUS``."""
    doc_freqs = Counter(term for text in CORPUS for term in set((text or "").split()))
    vocabulary = {
        term: doc_freq
        for term, doc_freq in doc_freqs.items()
        if 2 <= doc_freq <= 0.95 * len(CORPUS)
    }

    def vectorise(text: str | None) -> dict:
        counts = Counter(
            term for term in (text or "").lower().split() if term in vocabulary
        )
        weights = {
            term: count * (math.log((1 + len(CORPUS)) / (1 + vocabulary[term])) + 1)
            for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    targets = [
        (doc_id, vectorise(text))
        for doc_id, text in (enumerate(CORPUS) if texts is None else texts.items())
    ]
    hits = []
    for query_id, text, k in queries:
        query_vector = vectorise(text)
        scores = [
            (
                doc_id,
                sum(
                    query_vector[term] * doc_vector.get(term, 0)
                    for term in query_vector
                ),
            )
            for doc_id, doc_vector in targets
        ]
        scores.sort(
            key=lambda hit: (-round(hit[1], 9), -hit[0] if high_ids_first else hit[0])
        )
        hits += [
            (query_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(scores, 1)
            if score and rank <= (k or 0)
        ]
    return hits


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    outputs = Outputs(spark, tmp_path_factory.mktemp("term index"))
    TermIndex.build(TermVectors.fit(frame(spark, enumerate(CORPUS), TEXTS)), outputs)
    return outputs.path


def test_hits_match_brute_force_ranking(either, tight, folder, monkeypatch):
    if either is tight:
        monkeypatch.setattr(term_index, "_MOST_SPELT_OUT", 2)
    queries = [(n, words(500 + n, 1 + n % 6), 1 + n % 7) for n in range(40)]
    edge_cases = [(CORPUS[0], 5), (words(7, 900), 3), ("W5 w5 unknown", 1_000)]
    no_hit_cases = [("unknown", 5), (None, 5), ("w1", 0), ("w1", None)]
    queries += [(n, *query) for n, query in enumerate(edge_cases + no_hit_cases, 100)]
    high_ids_first = either is not tight
    hits_df = search_index(
        TermIndex(Outputs(either, folder)),
        frame(either, queries, QUERIES),
        high_ids_first,
    )
    assert_same_rows(hits_df, reference_hits(queries, high_ids_first))


def test_posting_lists_of_common_terms_are_skipped(spark, folder):
    queries = [
        (n, f"w0 w1 w2 w{60 + n}", 2)
        for n in range(20)
        if f"w{60 + n}" not in CORPUS[0].split()
    ]
    search = MaxScore.prepare(
        TermIndex(Outputs(spark, folder)), frame(spark, queries, QUERIES)
    )
    term_dfs = search.essential(search.floors()), search.asked.frame
    essential_postings, total_postings = (
        terms_df.selectExpr("sum(df)").first()[0] for terms_df in term_dfs
    )
    assert essential_postings < total_postings / 4
    assert "PushedFilters: [In(term" in get_executed_plan(search.postings)


def test_only_successful_build_replaces_index(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    query_df = frame(spark, [(0, "sol", 5)], QUERIES)
    with pytest.raises(MissingInputError):
        TermIndex(outputs)
    TermIndex.build(
        TermVectors.fit(frame(spark, enumerate(["sol", "sol", "lua"]), TEXTS)), outputs
    )
    assert search_index(
        TermIndex.build(TermVectors.fit(frame(spark, [], TEXTS)), outputs), query_df
    ).isEmpty()
    next(tmp_path.glob("manifest/000002-*/_SUCCESS")).unlink()
    assert_same_rows(
        search_index(TermIndex(outputs), query_df), [(0, 1, 1, 1.0), (0, 2, 0, 1.0)]
    )


def test_incremental_update_ranks_new_documents_and_writes_only_changes(
    either, folder, tmp_path
):
    index = TermIndex(Outputs(either, shutil.copytree(folder, tmp_path / "index")))
    # Document 900 raises the maximum weight of a common term. Document 4 only changes case and word order.
    updates = {
        1: words(700, 40),
        2: None,
        3: "unheard of",
        900: "w1",
        -1: words(701, 400),
        len(CORPUS) - 1: "w7 w8",
    }
    updated_corpus = (
        dict(enumerate(CORPUS))
        | updates
        | {4: " ".join(reversed(CORPUS[4].upper().split()))}
    )
    del updated_corpus[5]
    index = index.revised(frame(either, updated_corpus.items(), TEXTS))
    written_ids = pq.read_table(
        tmp_path / "index/postings/000002-part", columns=["id"]
    )["id"].to_pylist()
    assert set(written_ids) == {*updates, 5}

    updated_corpus |= {5: CORPUS[5], 1: "w9"}
    index = index.revised(frame(either, updated_corpus.items(), TEXTS))
    query_texts = [
        *(f"w1 w1 w1 w{60 + n}" for n in range(9)),
        *CORPUS[1:6],
        *updates.values(),
        "w9",
    ]
    queries = [(n, text, 2) for n, text in enumerate(query_texts)]
    assert_same_rows(
        search_index(index, frame(either, queries, QUERIES)),
        reference_hits(queries, texts=updated_corpus),
    )


def test_uncommitted_update_does_not_affect_next_update(spark, tmp_path):
    def make_texts_df(*texts: str):
        return frame(spark, enumerate(texts), TEXTS)

    def collect_postings(index: TermIndex) -> list[tuple]:
        return to_sorted_rows(index.postings.select("term", "id"))

    outputs = Outputs(spark, tmp_path)
    initial_index = TermIndex.build(
        TermVectors.fit(make_texts_df("sol", "sol", "lua", "lua")), outputs
    )
    assert (
        initial_index.revised(make_texts_df("SOL!", "sol", "lua", "lua"))
        is initial_index
    )
    assert collect_postings(initial_index.revised(make_texts_df())) == []
    next(tmp_path.glob("manifest/000002-*/_SUCCESS")).unlink()
    assert collect_postings(TermIndex(outputs)) == collect_postings(initial_index)

    index_without_term = TermIndex(outputs).revised(make_texts_df("sol", "sol"))
    assert collect_postings(index_without_term) == [("sol", 0), ("sol", 1)]
    index_with_restored_term = index_without_term.revised(make_texts_df("sol", "lua"))
    assert collect_postings(index_with_restored_term) == [("lua", 1), ("sol", 0)]
    assert (
        get_executed_plan(
            index_with_restored_term.postings.where("term IN ('lua', 'mar')")
        ).count("In(term")
        == 2
    )
    with pytest.raises(InvalidInputError):
        index_with_restored_term.revised(
            make_texts_df("sol").union(make_texts_df("lua"))
        )


@pytest.mark.parametrize("high_ids_first", [False, True])
def test_each_shard_emits_only_its_top_k(spark, folder, monkeypatch, high_ids_first):
    monkeypatch.setattr(max_score, "_SHARD_POSTINGS", 1_500)
    queries = [(n, words(800 + n, 1 + n % 9), 3) for n in range(30)] + [
        (30, CORPUS[0], 3)
    ]
    search = MaxScore.prepare(
        TermIndex(Outputs(spark, folder)), frame(spark, queries, QUERIES)
    )
    num_shards = math.ceil(search.postings.count() / 1_500)
    candidates = to_sorted_rows(
        search.best_by_shard(search.floors(), high_ids_first).select("query", "id")
    )
    assert (
        num_shards > 1
        and max(Counter(query_id for query_id, _ in candidates).values())
        <= 3 * num_shards
    )
    assert set(candidates) >= {
        (query_id, doc_id)
        for query_id, _, doc_id, _ in reference_hits(queries, high_ids_first)
    }


def test_common_term_query_derives_score_threshold_from_k_candidates(spark, folder):
    queries = [(0, "w3 w4", 2), (1, "w5", 4)]
    search = MaxScore.prepare(
        TermIndex(Outputs(spark, folder)), frame(spark, queries, QUERIES)
    )
    assert to_sorted_rows(search.likely_texts().groupBy("query").count()) == [
        (0, 2),
        (1, 4),
    ]
    kth_scores = {query_id: score for query_id, _, _, score in reference_hits(queries)}
    assert [
        0 < threshold <= kth_scores[query_id]
        for query_id, threshold in to_sorted_rows(search.floors().frame)
    ] == [True, True]
