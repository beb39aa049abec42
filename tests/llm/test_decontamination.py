"""Test benchmark decontamination against a brute-force comparison of every window with every benchmark item."""

import random
from collections import Counter

import pytest
import regex

from itemlens.llm import jobs
from itemlens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    find_ignored_items,
    sliding_simhash,
    join_within_radius,
)
from tests.llm.corpora import (
    row_counts,
    documents,
    check_filtered_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import frame, runs

BENCHMARK_ITEMS = [
    (1, generate_text(1, 60)),
    (2, f"Straße, {generate_text(2, 20)}."),
    (2, f"Straße, {generate_text(2, 20)}."),
    (3, generate_text(3, 120)),
    (4, "ha ho " * 15),
    (5, "word"),
    (6, None),
    (7, "?!"),
    (8, generate_text(1, 60)),
    (None, generate_text(9, 30)),
    (10, "Who wrote Moby Dick?"),
    (11, "capital of Peru"),
    (12, "seven eights"),
    (13, "世界上最高的山峰是哪一座，它有多少米高呢？"),
    (14, "เมืองหลวง"),
]


def tokenize(text: str | None) -> list[str]:
    segmented = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]\p{M}*",
        r" \g<0> ",
        (text or "").upper(),
    )
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", segmented)


def shingles(words: list[str], width: int) -> Counter:
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def reference_matches(text: str | None, items) -> frozenset:
    doc_words, matches = tokenize(text), set()
    doc_shingles = {width: shingles(doc_words, width).keys() for width in range(1, 6)}
    for item_id, words in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(words), 5)
        item_shingles = shingles(words, width)
        if words and item_shingles.keys() & doc_shingles[width]:
            windows = [
                shingles(doc_words[i : i + len(words)], width)
                for i in range(max(len(doc_words) - len(words), 0) + 1)
            ]
            similarities = [
                (window & item_shingles).total() / (window | item_shingles).total()
                for window in windows
            ]
            matches |= {
                (item_id, best, similarities.index(best))
                for best in [max(similarities)]
                if best >= 0.8
            }
    return frozenset(matches)


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


CONTAMINATION_CASES = [
    *enumerate(
        [
            f"{generate_text(11, 30)} {generate_text(1, 60)} {generate_text(12, 30)}",
            f"{generate_text(13, 7)}\nStraße {generate_text(2, 20)}".upper().replace(
                " ", "!! "
            ),
            f"{replace_words(generate_text(3, 120), 40, 80)} {generate_text(14, 9)} {generate_text(9, 30)}",
            replace_words(generate_text(3, 120), 20, 40, 60, 80),
            " ".join(generate_text(1, 60).split()[4:56]),
            f"{generate_text(15, 40)} {' '.join(generate_text(1, 60).split()[:30])} {generate_text(16, 40)}",
            f"{generate_text(17, 20)} {'ha ho ' * 4} {generate_text(18, 20)}",
            "ha ho " * 25,
            "a word among others",
            "quiz time who wrote moby dick answer melville",
            f"{generate_text(19, 300)} the Capital of PERU, and seven eights",
            "who wrote of Peru, seven words, moby dick",
            "请问世界上最高的山峰是哪一座，它有多少米高呢答案是珠穆朗玛峰",
            "อะไรคือเมืองหลวงของไทย",
            *(
                f"{generate_text(20, offset)} {replace_words(generate_text(3, 120), 60)} {generate_text(21, 300)}"
                for offset in (137, 255, 256, 500)
            ),
        ]
    ),
    (0, f"{generate_text(11, 30)} {generate_text(1, 60)} {generate_text(12, 30)}"),
    (0, "clean, though its id is not"),
    (None, generate_text(9, 30)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items, "item_id bigint, text string")


def found(spark, rows, items=BENCHMARK_ITEMS, **options) -> Counter:
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), MatchConfig(**options)
    ).collect()
    return Counter((row.doc_id, frozenset(map(tuple, row.matches))) for row in result)


def test_simhash_matches_reference_at_lane_width_boundaries(spark):
    rng = random.Random(0)
    sizes = (0, 1, 2, 3, 126, 127, 128, 129, 32_767, 32_768)
    arrays = [[rng.getrandbits(64) - 2**63 for _ in range(size)] for size in sizes]
    arrays += [
        [-1] * ones + [0] * (size - ones)
        for size in sizes[1:]
        for ones in (0, size // 2, size // 2 + 1, size)
    ]

    def reference_simhash(hashes: list[int]) -> int:
        counts = Counter(hashes).items()
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(n for x, n in counts if x >> bit & 1) > len(hashes)
        )

    df = frame(spark, enumerate(arrays), "number int, given array<bigint>")
    result = df.selectExpr("number", sliding_simhash("given")).collect()
    assert {index: bits % 2**64 for index, [bits] in result} == dict(
        enumerate(map(reference_simhash, arrays))
    )

    window_sizes = (1, 2, 127, 128)
    hashes = arrays[8][:150] + [-1] * 150 + [0] * 150
    windowed = frame(spark, [[hashes]], "given array<bigint>").selectExpr(
        *(sliding_simhash("given", n) for n in window_sizes)
    )
    for size, actual in zip(window_sizes, windowed.first()):
        assert [bits % 2**64 for bits in actual] == [
            reference_simhash(hashes[i : i + size]) for i in range(451 - size)
        ]


@pytest.mark.parametrize("radius, blocks", [(17, 6), (3, 4)])
def test_join_returns_each_pair_within_hamming_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for _ in range(1500)
    )
    probes = {(rng.choice(indexed) + 2**63 ^ mask) - 2**63 for mask in flip_masks}
    sides = (
        frame(spark, ((9, x) for x in side), "length int, fingerprint bigint")
        for side in (probes, indexed)
    )
    expected = [
        (x, y)
        for x in probes
        for y in indexed
        if ((x ^ y) % 2**64).bit_count() <= radius
    ]
    pairs = join_within_radius(*sides, MatchConfig(radius=radius, blocks=blocks))
    assert row_counts(pairs, "fingerprint", "item_print") == Counter(expected)


def test_find_contamination_matches_brute_force(either):
    rows = [*CONTAMINATION_CASES, *edge_case_rows()]
    expected = Counter(
        (doc_id, reference_matches(text, BENCHMARK_ITEMS)) for doc_id, text in rows
    )
    assert {doc_id for doc_id, matches in expected if matches} == {
        0,
        1,
        2,
        4,
        7,
        8,
        9,
        10,
        *range(12, 18),
        904,
        None,
    }
    assert found(either, rows) == expected


def test_disabling_prefilter_does_not_change_matches(spark):
    assert found(spark, CONTAMINATION_CASES, screen=False) == Counter(
        (n, reference_matches(text, BENCHMARK_ITEMS)) for n, text in CONTAMINATION_CASES
    )


def test_drops_only_contaminated_rows(spark):
    rows = [*CONTAMINATION_CASES, *edge_case_rows()]
    docs = documents(spark, rows)
    clean_rows = [row for row in rows if not reference_matches(row[1], BENCHMARK_ITEMS)]
    assert check_filtered_rows(
        drop_contaminated(docs, benchmark(spark)), docs
    ) == Counter(clean_rows)


def test_min_item_words_ignores_and_reports_short_items(spark):
    eligible_items = [item for item in BENCHMARK_ITEMS if len(tokenize(item[1])) >= 4]
    assert found(spark, CONTAMINATION_CASES, min_item_words=4) == Counter(
        (n, reference_matches(t, eligible_items)) for n, t in CONTAMINATION_CASES
    )
    ignored = find_ignored_items(benchmark(spark), MatchConfig(min_item_words=4))
    assert {row.item_id for row in ignored.collect()} == {5, 6, 7, 11, 12}


def test_handles_million_word_document_with_repeated_matches(spark):
    rows = [(1, "0 1 " * 500_000 + generate_text(2, 30))]
    items = [(1, "1 0 " * 100), (2, generate_text(2, 30))]
    assert found(spark, rows, items) == {
        (1, frozenset({(1, 1.0, 0), (2, 1.0, 1_000_000)})): 1
    }


def test_recall_is_high_at_similarity_threshold(spark):
    items = [(item_id, generate_text(1_000 + item_id, 49)) for item_id in range(500)]
    rows = [
        (item_id, f"zero {replace_words(text, 24)} zero") for item_id, text in items
    ]
    similarities = [
        similarity
        for _, matches in found(spark, rows, items)
        for _, similarity, _ in matches
    ]
    assert set(similarities) == {0.8} and len(similarities) >= 0.98 * len(rows)


def test_handles_empty_inputs(spark):
    assert not found(spark, [])
    assert found(spark, [(1, "text")], items=[]) == {(1, frozenset()): 1}


@runs(jobs.benchmark_leaks)
def test_benchmark_leaks_job_matches_reference(result, data):
    items = [(row["item_id"], row["text"]) for row in data.rows("benchmark")]
    matches = {
        row["doc_id"]: sorted(reference_matches(row["text"], items))
        for row in data.rows("documents")
    }
    expected = [
        (
            doc_id,
            bool(hits),
            len(hits),
            max((m[1] for m in hits), default=0),
            ",".join(str(m[0]) for m in hits),
        )
        for doc_id, hits in matches.items()
    ]
    assert any(matches.values())
    assert Counter(zip(*result.to_pydict().values())) == Counter(expected)
