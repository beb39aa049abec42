"""Test the FM-index against naive search, and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemlens.errors import InvalidInputError
from itemlens.llm import jobs, jobs_sql, substrings
from itemlens.llm.anchors import TokenizedTexts
from itemlens.llm.fm_index import FmIndex, WaveletTree
from itemlens.llm.substrings import remove_substrings
from tests.llm.corpora import row_counts, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, frame, runs

SHARED_PASSAGE = generate_text(1, 90)
SYMBOL_TEXTS = st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=5)


def reference_substring_removal(rows, window: int) -> list[tuple]:
    tokens_by_doc = [
        re.findall(r"\s*\S+", (text or "").rstrip(" \t\n\v\f\r"), re.ASCII)
        for _, text in rows
    ]
    words_by_doc = [
        tuple(token.encode().strip() for token in tokens) for tokens in tokens_by_doc
    ]
    counts = Counter(
        words[i : i + window]
        for words in words_by_doc
        for i in range(len(words) - window + 1)
    )
    result = []
    for (doc_id, text), tokens, words in zip(rows, tokens_by_doc, words_by_doc):
        removal_mask = bytearray(len(words))
        for start in range(len(words) - window + 1):
            if counts[words[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        remaining_text = (
            "".join(
                token
                for token, is_removed in zip(tokens, removal_mask)
                if not is_removed
            )
            if spans
            else text or ""
        )
        result.append((doc_id, len(words), spans, remaining_text))
    return result


def run_substring_removal(spark, rows, window: int, **options) -> Counter:
    result = remove_substrings(
        documents(spark, rows).repartition(3, "doc_id"), window, **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    )


def concatenate_with_offsets(texts) -> tuple[np.ndarray, np.ndarray]:
    return np.array([symbol for text in texts for symbol in text], np.int32), np.cumsum(
        [0, *map(len, texts)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 11), max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    query_symbols, positions = np.indices((12, len(symbols) + 1)).reshape(2, -1)
    [ranks] = WaveletTree(np.array(symbols, np.int32), 12).rank(
        query_symbols, positions[None]
    )
    assert ranks.tolist() == [
        symbols[:end].count(symbol) for symbol, end in zip(query_symbols, positions)
    ]


def test_wavelet_tree_size_is_close_to_symbol_entropy():
    symbols = np.random.default_rng(0).zipf(1.5, 100_000) % 4_096
    frequencies = np.unique(symbols, return_counts=True)[1] / len(symbols)
    bits_per_symbol = 8 * WaveletTree(symbols, 4_096).bits.words.nbytes / len(symbols)
    assert bits_per_symbol < -(frequencies * np.log2(frequencies)).sum() + 2 < 7


@settings(deadline=None, database=None, max_examples=300)
@given(SYMBOL_TEXTS, SYMBOL_TEXTS, st.integers(1, 3), st.integers(0, 31))
def test_matching_statistics_return_longest_match_lengths(
    indexed_texts, other_texts, min_count, repeat_mask
):
    is_repeated = np.array(
        [repeat_mask >> i & 1 for i in range(len(indexed_texts))], bool
    )
    counts = Counter()
    for text, is_duplicate in zip(indexed_texts, is_repeated):
        counts.update(
            [tuple(text[i:j]) for j in range(len(text) + 1) for i in range(j)]
            * (1 + is_duplicate)
        )
    queries = [*indexed_texts, *other_texts, [0, 3, 1]]
    expected = [
        sum(counts[tuple(text[i : j + 1])] >= min_count for j in range(i, len(text)))
        for text in queries
        for i in range(len(text))
    ]
    index = FmIndex(*concatenate_with_offsets(indexed_texts), 4, is_repeated)
    assert (
        index.matching_statistics(
            *concatenate_with_offsets(queries), min_count
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab \n", max_size=90), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_passages_cover_each_window_once_and_identical_windows_share_anchor(
    texts, anchor_length, extra_words
):
    window = anchor_length + extra_words
    anchors = {}
    covered = []
    passages = TokenizedTexts.of(pa.array(["sliced off", *texts])[1:]).passages(
        window, anchor_length
    )
    for text_index, start, count, anchor, has_repeated_anchor in zip(*passages):
        windows = [
            tuple(texts[text_index].split()[i : i + window])
            for i in range(start, start + count)
        ]
        covered += [(text_index, start + offset) for offset in range(count)]
        assert all(anchors.setdefault(words, anchor) == anchor for words in windows)
        assert count <= window and (has_repeated_anchor or len(set(windows)) == count)
    assert covered == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text.split()) - window + 1)
    ]


def test_removal_matches_brute_force(either):
    words = SHARED_PASSAGE.split()
    texts = [
        f"{generate_text(2, 50)} {SHARED_PASSAGE}\n\n{generate_text(3, 50)}\n",
        "\t" + " \r\n".join(words[10:45]) + f"\v{generate_text(4, 9)}",
        f"{generate_text(5, 9)} {' '.join(words[50:84])} {generate_text(6, 9)}",
        " ".join(words),
        SHARED_PASSAGE.upper(),
        f"{generate_text(7, 40)} once more {generate_text(7, 40)}",
        "la " * 35,
        "lo " * 36,
        "0 1 " * 20_000,
        generate_text(8, 70),
        generate_text(8, 70),
        generate_text(9, 20),
        generate_text(9, 20),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = reference_substring_removal(rows, 35)
    assert {row[0] for row in expected if row[2]} == {0, 1, 5, 7, 8, 9, 10, 950}
    assert run_substring_removal(either, rows, 35) == Counter(expected)


@pytest.mark.parametrize("window", [1, 2, 9])
def test_removal_with_small_vocabulary_and_small_shards(spark, window):
    rng = random.Random(window)
    texts = (
        " ".join(rng.choices(["a", "b", str(n)], [9, 9, 1], k=rng.randint(0, 40)))
        for n in range(40)
    )
    rows = list(enumerate(texts))
    assert run_substring_removal(spark, rows, window, shard_passages=24) == Counter(
        reference_substring_removal(rows, window)
    )


@pytest.fixture
def anchor_sizes(monkeypatch) -> Counter:
    """Record the number of passages each anchor contributes to its shard."""
    sizes = Counter()
    original_matched_ranges = substrings._matched_ranges

    def record_anchor_sizes(passages, *args):
        sizes.update(row_counts(passages, "anchor"))
        return original_matched_ranges(passages, *args)

    monkeypatch.setattr(substrings, "_matched_ranges", record_anchor_sizes)
    return sizes


def test_frequent_passage_is_distributed_across_shards(spark, anchor_sizes):
    rows = [
        (
            n,
            f"{generate_text(100 + n, 40)} {SHARED_PASSAGE} {generate_text(900 + n, 40)}",
        )
        for n in range(300)
    ]
    rows += [(n, generate_text(2, 60)) for n in range(300, 450)]
    assert run_substring_removal(spark, rows, 35, shard_passages=8 * 20) == Counter(
        reference_substring_removal(rows, 35)
    )
    assert max(anchor_sizes.values()) <= 3 * 20


def test_duplicates_with_same_or_null_id_do_not_skew_shards(either, anchor_sizes):
    rows = (
        [(None, SHARED_PASSAGE)] * 200
        + [(7, generate_text(2, 60))] * 200
        + [(8, f"{generate_text(3, 40)} {SHARED_PASSAGE}"), (9, generate_text(4, 60))]
    )
    assert run_substring_removal(either, rows, 35, shard_passages=8 * 20) == Counter(
        reference_substring_removal(rows, 35)
    )
    assert max(anchor_sizes.values()) <= 3 * 20


def test_long_words_reduce_passages_per_shard():
    anchors = np.arange(3_000).reshape(30, -1) // 3
    batches = (
        pa.record_batch(
            {"anchor": batch_anchors, "text": ["字" * 17_000] * len(batch_anchors)}
        )
        for batch_anchors in anchors
    )
    shard_sizes = [
        (len(shard), shard["text"].nbytes)
        for shard in substrings._rebatch_into_shards(batches, 8_192)
    ]
    assert sum(num_rows for num_rows, _ in shard_sizes) == anchors.size
    assert all(
        num_rows % 3 == 0 and num_bytes < 17 << 20
        for num_rows, num_bytes in shard_sizes
    )


def test_shared_passage_with_long_words_is_distributed_by_byte_size(
    spark, anchor_sizes
):
    def pad_words(text: str, pad_length: int) -> str:
        return "\n".join(word + "字" * pad_length for word in text.split())

    rows = [(None, pad_words(SHARED_PASSAGE, 400))] * 90 + [
        (1, f"{generate_text(2, 40)} {pad_words(SHARED_PASSAGE, 400)}")
    ]
    rows += [(2, pad_words(generate_text(3, 36), 20_000))] * 2
    assert run_substring_removal(spark, rows, 35, shard_passages=8 * 200) == Counter(
        reference_substring_removal(rows, 35)
    )
    assert max(anchor_sizes.values()) <= 3 * 200 / 20


def test_empty_input_malformed_text_and_invalid_options(spark):
    assert not run_substring_removal(spark, [], 35)
    assert run_substring_removal(spark, [(1, None), (2, "short")], 35) == {
        (1, 0, (), ""): 1,
        (2, 1, (), "short"): 1,
    }
    # These bytes are deliberately invalid UTF-8.
    malformed_df = frame(
        spark, [(1, b"a \xff b \xff b c")], "doc_id bigint, text binary"
    )
    assert remove_substrings(malformed_df, 2).first().kept == "a c"
    with pytest.raises(InvalidInputError):
        remove_substrings(malformed_df, 0)


@runs(jobs.repeated_word_runs)
def test_job(result, data):
    reference_rows = reference_substring_removal(
        [(row["doc_id"], row["text"]) for row in data.rows("documents")], 35
    )
    digests = (
        hashlib.sha256(b" ".join(row[-1].encode().split())).hexdigest()
        for row in reference_rows
    )
    expected = [
        (
            doc_id,
            num_words,
            sum(stop - start for start, stop in spans),
            digest,
            len(spans),
        )
        for (doc_id, num_words, spans, _), digest in zip(reference_rows, digests)
    ]
    assert any(row[2] for row in expected)
    assert Counter(zip(*result.to_pydict().values())) == Counter(expected)


@runs(jobs.repeated_word_runs)
def test_job_matches_sql(result, sql):
    assert_same_rows(result, sql(jobs_sql.REPEATED_WORD_RUNS))
