"""Tests for exact deduplication against a dict-based reference, and for the extendible hash index structure."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from articleflow.llm import exact_dedup
from articleflow.llm.exact_dedup import find_exact_duplicates
from articleflow.llm.queries import exact_copy_groups
from tests.llm.support import collect_by_id, documents, has_no_python_udfs
from tests.support import collect_rows

COLUMNS = "keep_id", "group_size", "kept", "text_sha256"


def reference_exact_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text).encode()].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids), sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_sample_matches_brute_force(spark, data_dir, sample_texts):
    result = exact_copy_groups(spark, data_dir)
    assert collect_by_id(result, *COLUMNS) == reference_exact_dedup(sample_texts)
    assert has_no_python_udfs(result)


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    texts = dict(
        enumerate(
            [f"text {n % 20}" for n in range(50)]
            + ["a b", "a\n\x0b b", " a b", "A b", "a b"]
        )
    )
    result = find_exact_duplicates(
        documents(spark, texts), f"{tmp_path}/index", bucket_keys=1, key_bits=2
    )
    assert collect_by_id(result, *COLUMNS) == reference_exact_dedup(texts)
    chains = defaultdict(list)
    for entry in collect_rows(spark.read.parquet(f"{tmp_path}/index/buckets")):
        chains[entry["key"]].append(entry["link"])
    assert len(chains) == 4 and sum(map(len, chains.values())) == 24
    assert all(sorted(links) == list(range(len(links))) for links in chains.values())


@pytest.mark.parametrize("broadcast_depth", [exact_dedup.BROADCAST_DEPTH, 0])
def test_directory_doubling_splits_only_overflowing_buckets(
    spark, tmp_path, monkeypatch, broadcast_depth
):
    monkeypatch.setattr(exact_dedup, "BROADCAST_DEPTH", broadcast_depth)
    texts = {n: "one hot text" if n % 3 == 0 else str(n) for n in range(600)}
    result = find_exact_duplicates(
        documents(spark, texts), f"{tmp_path}/index", bucket_keys=25
    )
    assert collect_by_id(result, *COLUMNS) == reference_exact_dedup(texts)

    slots = collect_by_id(
        spark.read.parquet(f"{tmp_path}/index/directory"),
        "bucket",
        "local_depth",
        key="slot",
    )
    entries = collect_rows(spark.read.parquet(f"{tmp_path}/index/buckets"))
    depths = {local_depth for _, local_depth in slots.values()}
    assert len(depths) > 1 and sorted(slots) == list(range(2 ** max(depths)))
    assert all(
        n == 2 ** (max(depths) - local_depth)
        for (_, local_depth), n in Counter(slots.values()).items()
    )
    assert all(
        slots[entry["key"] >> exact_dedup.KEY_BITS - max(depths)][0] == entry["bucket"]
        for entry in entries
    )
    assert max(Counter(entry["bucket"] for entry in entries).values()) <= 25


def test_handles_edge_cases_and_empty_input(odd_corpus):
    assert collect_by_id(
        find_exact_duplicates(odd_corpus.docs), *COLUMNS
    ) == reference_exact_dedup(odd_corpus.texts)
    assert find_exact_duplicates(odd_corpus.docs.limit(0)).isEmpty()
