"""Test token attribution against a reference tokenizer's offsets and a brute-force token/section comparison."""

import os
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from itemlens.errors import InvalidInputError, MissingInputError
from itemlens.llm import jobs
from itemlens.llm.tokens import (
    ATTRIBUTION_RULES,
    Vocabulary,
    attribute_tokens,
    count_by_field,
    count_by_section,
)
from tests.llm.corpora import documents, edge_case_rows
from tests.support import runs


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes token spans using Hugging Face tokenizers with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def reference_attribution(spans, boundaries, rule: str) -> tuple[list[float], int]:
    token_counts, num_crossing = [0.0] * (len(boundaries) - 1), 0
    for start, stop in spans:
        overlaps = [
            max(min(stop, high) - max(start, low), 0)
            for low, high in pairwise(boundaries)
        ]
        num_crossing += max(overlaps) < stop - start
        if rule == "proportional":
            token_counts = [
                total + overlap / (stop - start)
                for total, overlap in zip(token_counts, overlaps)
            ]
        else:
            token_counts[
                overlaps.index(
                    max(overlaps) if rule == "largest" else next(filter(None, overlaps))
                )
            ] += 1
    return token_counts, num_crossing


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 6), max_size=12),
    st.lists(st.integers(0, 40), max_size=8),
    st.sampled_from(ATTRIBUTION_RULES),
)
def test_interval_join_matches_brute_force(token_lengths, split_points, rule):
    token_offsets = np.array([*accumulate(token_lengths, initial=0)])
    boundaries = np.array(
        [
            0,
            *sorted(min(point, token_offsets[-1]) for point in split_points),
            token_offsets[-1],
        ]
    )
    token_counts, num_crossing = reference_attribution(
        pairwise(token_offsets), boundaries, rule
    )
    result = attribute_tokens(token_offsets[:-1], token_offsets[1:], boundaries, rule)
    assert (result[0].tolist(), result[1]) == (
        pytest.approx(token_counts),
        num_crossing,
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_for_edge_case_rows(spark, vocabulary, offsets, rule):
    rows = [
        (1, "Ça va. Très bien!  Naïve 😀.\n\n<|endoftext|> 日本. x\n"),
        *edge_case_rows(),
    ]
    rows.append((2, "".join(f"x{' ' * count}" for count in range(60, 135))))
    result = count_by_section(
        documents(spark, rows), vocabulary, jobs.SENTENCE_END, rule
    ).collect()
    assert [(section.start, section.stop) for section in result[0].sections][:3] == [
        (0, 7),
        (7, 19),
        (19, 29),
    ]
    for (doc_id, text), row in zip(rows, result, strict=True):
        spans = offsets(text or "")
        boundaries = [0, *(section.stop for section in row.sections)]
        token_counts, num_crossing = reference_attribution(spans, boundaries, rule)
        assert (row.doc_id, row.n_tokens, row.n_crossing) == (
            doc_id,
            len(spans),
            num_crossing,
        )
        assert boundaries[-1] == len(text or "")
        assert [section.tokens for section in row.sections] == pytest.approx(
            token_counts
        )


@pytest.mark.parametrize(
    "rule, tokens", [*zip(ATTRIBUTION_RULES, ([1, 0, 1], [0, 0, 2], [0.4, 0, 1.6]))]
)
def test_token_spanning_fields_follows_attribution_rule(
    spark, vocabulary, rule, tokens
):
    docs = documents(
        spark, [(1, "he", None, "llo world")], "middle string, last string"
    )
    row = count_by_field(docs, vocabulary, ["text", "middle", "last"], "", rule).first()
    assert (row.n_tokens, row.n_crossing, [field.tokens for field in row.sections]) == (
        2,
        1,
        pytest.approx(tokens),
    )


@pytest.mark.parametrize("character", "a \n")
def test_spans_cover_long_single_character_runs(vocabulary, character):
    text = f"x{character * 1_200_000}y"
    starts, stops = vocabulary.spans(text)
    assert (starts[0], stops[-1]) == (0, len(text)) and (starts[1:] == stops[:-1]).all()


def test_empty_input_and_invalid_arguments(spark, vocabulary, tmp_path):
    assert count_by_section(documents(spark, []), vocabulary).isEmpty()
    with pytest.raises(InvalidInputError):
        count_by_section(documents(spark, []), vocabulary, rule="last")
    with pytest.raises(MissingInputError):
        Vocabulary.load(folder=str(tmp_path))


@runs(jobs.token_counts)
def test_job(result, data):
    encode = Vocabulary.load().encoding.encode_ordinary
    expected = Counter(
        (row["doc_id"], len(encode(row["text"] or "")))
        for row in data.rows("documents")
    )
    rows = result.to_pylist()
    assert Counter((row["doc_id"], row["n_tokens"]) for row in rows) == expected
    assert (
        Counter((row["doc_id"], sum(row["sentence_tokens"])) for row in rows)
        == expected
    )
