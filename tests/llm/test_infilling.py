"""Test OffsetSet against a sorted array, and fill-in-the-middle against a list-based reference implementation."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from itemlens.errors import InvalidInputError
from itemlens.llm import jobs, jobs_sql
from itemlens.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from itemlens.llm.roaring import (
    ArrayContainer,
    BitmapContainer,
    OffsetSet,
    RunContainer,
)
from tests.llm.corpora import row_counts, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, frame, get_executed_plan, runs

PATTERNS = {"token": r"\s*\S+|\s+", "line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling(
    doc_id: int | None, text: str | None, options: InfillingConfig = InfillingConfig()
) -> tuple:
    text, digest = text or "", sha256(
        f"{options.seed}:{'' if doc_id is None else doc_id}"
    )
    units = re.findall(PATTERNS[options.unit], text, re.ASCII)
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in options.sentinels)
        or draws[2] % 100 >= options.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    left, right = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:left], units[left:right], units[right:])
    )
    context = [options.prefix + prefix, options.suffix + suffix]
    form, context = (
        ("spm", context[::-1])
        if draws[3] % 100 < options.spm_percent
        else ("psm", context)
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(context) + options.middle + middle,
    )


def test_rank_and_select_for_all_container_types():
    rng = np.random.default_rng(0)
    offsets = np.arange(1 << 16)
    cases = {
        "sparse": (rng.random(len(offsets)) < 0.01, ArrayContainer),
        "largest array": (offsets % 16 == 15, ArrayContainer),
        "smallest bitmap": ((offsets % 16 == 15) | (offsets == 0), BitmapContainer),
        "empty": (offsets < 0, None),
        "dense with a hole": (
            (rng.random(len(offsets)) < 0.5) & (offsets // 1_000 != 7),
            BitmapContainer,
        ),
        "full": (offsets >= 0, RunContainer),
        "striped and cut short": (offsets[:50_000] // 700 % 2 == 1, RunContainer),
    }
    is_member = np.concatenate([mask for mask, _ in cases.values()])
    offset_set = OffsetSet(is_member)
    members = np.flatnonzero(is_member)
    assert list(map(type, offset_set.containers)) == [
        container_type for _, container_type in cases.values() if container_type
    ]
    ranks = rng.permutation(len(members))
    positions = rng.permutation(len(is_member) + 70_000)
    assert np.array_equal(offset_set.select(ranks), members[ranks])
    assert np.array_equal(
        offset_set.rank(positions), np.searchsorted(members, positions)
    )


@pytest.mark.parametrize(
    "options",
    [
        InfillingConfig(),
        InfillingConfig(percent=100, spm_percent=50),
        InfillingConfig(percent=100, unit="line", seed=7),
        InfillingConfig(
            percent=100,
            spm_percent=0,
            unit="character",
            prefix="«pré'",
            suffix="[suf]",
            middle="😶",
        ),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, options):
    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        "😀",
        " ",
        "\n",
        "\t\r",
        " ",
        "\x1f",
        "\0",
        "<",
        "<P",
        "S>",
        ">",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for n in range(-200, 200)
    ]
    rows += [
        (300, "has a <M> sentinel"),
        (301, "long line\n" * 500_000),
        (302, generate_text(1, 30_000)),
        *edge_case_rows(),
    ]
    result = fill_in_middle(documents(spark, rows), options)
    assert row_counts(result) == Counter(
        reference_infilling(*row, options) for row in rows
    )
    restored_df = result.select(
        "doc_id", restore_original_text(col("text"), col("form"), options).alias("text")
    )
    assert row_counts(restored_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(restored_df)


def test_empty_input_and_malformed_text(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()
    assert row_counts(fill_in_middle(documents(spark, [(1, None)]))) == {
        (1, 0, "plain", None, None, ""): 1
    }
    # These bytes are deliberately invalid UTF-8.
    malformed_df = frame(spark, [(1, b"a \x80 b \xff c")], "doc_id bigint, text binary")
    always_infill = InfillingConfig(percent=100)
    assert row_counts(fill_in_middle(malformed_df, always_infill)) == {
        reference_infilling(1, "a � b � c", always_infill): 1
    }


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "byte"},
        {"percent": 101},
        {"prefix": ""},
        {"prefix": "<S>"},
        {"middle": "##"},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(InvalidInputError):
        InfillingConfig(**options)


@runs(jobs.infilled_documents)
def test_job(result, data):
    rows = [
        (reference_infilling(row["doc_id"], row["text"]), row["text"] or "")
        for row in data.rows("documents")
    ]
    expected = [
        (*infilled[:-1], sha256(infilled[-1]), sha256(text)) for infilled, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert Counter(zip(*result.to_pydict().values())) == Counter(expected)


@runs(jobs.infilled_documents)
def test_job_matches_sql(result, sql):
    assert_same_rows(result, sql(jobs_sql.INFILLED_DIGESTS))
