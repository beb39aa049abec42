"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from itemlens.errors import InvalidInputError
from itemlens.llm import golay, jobs
from itemlens.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    row_counts,
    documents,
    check_filtered_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import frame, runs


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return components


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints, 2)
    member_ids = [
        [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        ]
        for fingerprint in fingerprints
    ]
    component_ids = [
        min((doc_id for doc_id in members if doc_id is not None), default=None)
        for members in member_ids
    ]
    return list(
        zip((row[0] for row in rows), fingerprints, component_ids, map(len, member_ids))
    )


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows, a duplicated text that makes up a third of all rows, and a chain of small edits."""
    words = generate_text(1, 600).split()
    edit_chain = [
        " ".join([*generate_text(2, 200).split()[:num_edits], *words[num_edits:]])
        for num_edits in range(40)
    ]
    texts = [
        *edit_chain,
        *[generate_text(3, 50)] * 30,
        generate_text(3, 50).replace("k", "K").replace(" ", "\n "),
        "É a",
        "é a",
    ]
    return [
        *edge_case_rows(),
        *enumerate(reversed(texts)),
        (None, generate_text(3, 50)),
    ]


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_distance_share_golay_key(distance):
    rng = random.Random(distance)
    decoder = golay.SyndromeDecoder()
    bit_flips = [
        *combinations(range(64), min(distance, 2)),
        *(rng.sample(range(64), distance) for _ in range(1500)),
    ]
    pairs = [
        (
            to_signed_int64(x := rng.getrandbits(64)),
            to_signed_int64(x ^ sum(1 << bit for bit in bits)),
        )
        for bits in bit_flips
    ]
    keys = {}
    for fingerprint, key in zip(
        *decoder.keys(np.array(pairs).ravel(), golay.build_key_layouts(distance))
    ):
        keys.setdefault(fingerprint, set()).add(key)
    assert all(keys[left] & keys[right] for left, right in pairs)
    assert max(map(len, keys.values())) == 33


def test_unrelated_fingerprints_share_no_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    _, keys = golay.SyndromeDecoder().keys(fingerprints, golay.build_key_layouts(2))
    assert len(np.unique(keys)) == len(keys)


@pytest.mark.parametrize("distance, bucket_rows", [(2, 1000), (2, 3), (1, 3), (3, 20)])
def test_dense_cluster_components_match_brute_force(spark, distance, bucket_rows):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(0, 7)) for _ in range(300))
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    input_df = frame(spark, zip(fingerprints), "fingerprint bigint")
    edges = row_counts(
        build_fingerprint_edges(input_df, SimHashConfig(3, distance, bucket_rows))
    )
    assert connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_groups_match_brute_force(either, rows):
    expected = [
        (doc_id, to_signed_int64(fingerprint), *rest)
        for doc_id, fingerprint, *rest in reference_groups(rows)
    ]
    assert (
        max(Counter(group for _, group in {row[1:3] for row in expected}).values()) > 3
    )
    assert row_counts(find_near_duplicate_groups(documents(either, rows))) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated = check_filtered_rows(drop_near_duplicates(docs), docs)
    assert deduplicated <= Counter(rows)
    component_ids = {
        fingerprint: component_id
        for _, fingerprint, component_id, _ in reference_groups(rows)
    }
    groups = group_by_hamming_distance(component_ids, 2)
    representatives = Counter(
        {
            (groups[fingerprint], component_id)
            for fingerprint, component_id in component_ids.items()
        }
    )
    assert (
        Counter(
            (groups[reference_fingerprint(text)], doc_id)
            for doc_id, text in deduplicated.elements()
        )
        == representatives
    )


def test_empty_input_and_invalid_distance(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(InvalidInputError):
        SimHashConfig(max_distance=5)


@runs(jobs.near_duplicates)
def test_job(result, data):
    rows = [(row["doc_id"], row["text"]) for row in data.rows("documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in reference_groups(rows)
    ]
    assert Counter(zip(*result.to_pydict().values())) == Counter(expected)
