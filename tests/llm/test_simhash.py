"""Tests for SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from articleflow.llm.queries import near_copy_components
from articleflow.llm.simhash import (
    SegmentRing,
    find_near_duplicates,
    compute_simhash,
    find_hamming_edges,
)
from articleflow.scaling.components import connected_components
from tests.llm.support import collect_by_id
from tests.support import make_df


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = ids
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, ids.max()).min(axis=1)
    ):
        labels = next_labels
    return dict(zip(fingerprints, labels.tolist()))


def test_sample_matches_brute_force(spark, data_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, 2).items()
    }
    assert (
        collect_by_id(
            near_copy_components(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "one\x0bTWO", "É b c", "a b c d", "x y z", "a a a a a a b"],
)
def test_simhash_handles_short_texts_and_tied_bit_counts(text):
    assert compute_simhash(text.encode(), 3, 42) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(1, 256), (2, 256), (2, 12), (3, 60)]
)
def test_hamming_edges_preserve_components_with_skewed_fingerprints(
    spark, distance, bucket_limit
):
    rng, values = random.Random(distance), set()
    for walk in range(60):
        value, bits, steps = (
            rng.getrandbits(64),
            range(64 if walk else 30),
            10 if walk else 300,
        )
        for _ in range(steps):
            value ^= sum(
                1 << bit for bit in rng.sample(bits, rng.randint(1, distance + 1))
            )
            values.add(value - 2**63)
    fingerprints = dict(enumerate(values))
    edges_df = find_hamming_edges(
        make_df(spark, "id BIGINT, fingerprint BIGINT", fingerprints.items()),
        distance,
        bucket_limit,
    )
    expected = {
        node: component_id
        for node, component_id in reference_components(fingerprints, distance).items()
        if node != component_id
    }
    assert (
        collect_by_id(connected_components(edges_df), "parent", key="node") == expected
    )


def test_segment_chains_prune_pairs_exceeding_prefix_distance_bound():
    late_diff = 1 << 30 | 1 << 60
    early_diff = 1 << 30 | 1 << 45
    assert SegmentRing(64, 2).viable(
        np.array([early_diff, late_diff], np.uint64), np.zeros(2, int)
    ).tolist() == [1]


def test_handles_edge_case_rows_and_empty_input(odd_corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in odd_corpus.texts.items()
    }
    actual = collect_by_id(
        find_near_duplicates(odd_corpus.docs), "fingerprint", "component_id"
    )
    assert {
        doc_id: value % 2**64 for doc_id, (value, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: component_id for doc_id, (_, component_id) in actual.items()
    } == reference_components(fingerprints, 2)
    assert actual[2] == (0, 0) and actual[4][1] == -7
    assert find_near_duplicates(odd_corpus.docs.limit(0)).isEmpty()
