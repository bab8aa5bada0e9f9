"""Tests for suffix arrays against naive sorting, and span deduplication against a brute-force sliding window."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from articleflow.llm import anchors, suffix_dedup
from articleflow.llm.queries import repeated_passage_removal
from articleflow.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from articleflow.llm.suffix_dedup import mark_repeats, remove_spans
from tests.llm.support import collect_by_id, documents, generate_text


def reference_duplicate_spans(
    texts: dict[int, str], window: int
) -> dict[int, list[dict]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(substring)
        spans[doc_id] = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
    return spans


def remainder(text: str, spans: list[dict]) -> bytes:
    data = bytearray(text.encode())
    for span in reversed(spans):
        del data[span["start"] : span["end"]]
    return bytes(data)


def test_sample_matches_brute_force(spark, data_dir, sample_texts):
    expected = {}
    for doc_id, spans in reference_duplicate_spans(sample_texts, 100).items():
        size = len(sample_texts[doc_id].encode())
        deduplicated = remainder(sample_texts[doc_id], spans)
        expected[doc_id] = (
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
    result_df = repeated_passage_removal(spark, data_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 9, b"\0" * 7]), max_size=25
    ),
    st.integers(5, 45),
)
def test_suffix_and_lcp_arrays_match_naive_construction(fragments, depth):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffixes = [(text + bytes(depth))[i : i + depth] for i in range(len(text))]
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
    adjacent_pairs = zip([b"", *sorted(suffixes)], sorted(suffixes))
    assert build_lcp_array(data, suffix_array, depth).tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=7),
        min_size=1,
    ),
    st.randoms(),
)
def test_merge_keeps_earliest_occurrences_in_sorted_order(groups, rng):
    entries = [
        (g, n, value)
        for g, runs in enumerate(groups)
        for n, run in enumerate(runs)
        for value in sorted(run)
    ]
    group_ids, run_ids, values = np.array(entries).T
    strings = np.array([divmod(n, 3) for n in range(9)], np.uint8)
    ranks = rng.sample(range(len(group_ids)), len(group_ids))
    earliest = {(group_ids[i], values[i]): i for i in np.argsort(ranks)[::-1]}
    retained_indices = merge_sorted(
        strings, values, group_ids, run_ids, np.array(ranks)
    )
    assert sorted(retained_indices, key=group_ids.__getitem__) == [
        earliest[key] for key in sorted(earliest)
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes", "route_copies"),
    [(8, 300, 5), (31, 1, 2_048), (100, 2_000, 3)],
)
def test_finds_duplicate_spans_across_shards(
    spark, monkeypatch, window, shard_bytes, route_copies
):
    monkeypatch.setattr(anchors, "SAMPLE_EVERY", 3)
    monkeypatch.setattr(anchors, "PASSAGE_WINDOWS", 128)
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 20_000)
    rng = random.Random(window)
    source_text = generate_text(1, 500)
    frequent_text = generate_text(2, 30)

    def sample_fragment() -> str:
        excerpt = source_text[rng.randrange(len(source_text)) :][
            : rng.randint(1, 3 * window)
        ]
        return rng.choice(
            [
                excerpt,
                excerpt,
                frequent_text,
                "ab" * rng.randint(1, window),
                generate_text(rng.getrandbits(30), 9),
            ]
        )

    texts = {
        doc_id: "".join(sample_fragment() for _ in range(4))
        for doc_id in rng.sample(range(-500, 500), 120)
    }
    marked_df = mark_repeats(documents(spark, texts), window, shard_bytes, route_copies)
    assert collect_by_id(marked_df, "spans") == reference_duplicate_spans(texts, window)


def test_removes_overlapping_duplicates_and_respects_document_and_utf8_boundaries(
    spark,
):
    texts = {
        1: "x" * 12,
        2: "abcde",
        3: "fghij",
        4: "abcdefghij",
        5: "é12345678é",
        6: "<©12345678è>",
    }
    marked_df = mark_repeats(documents(spark, texts), 10)
    deduplicated_df = marked_df.withColumns(
        {"bytes": remove_spans(False), "characters": remove_spans(True)}
    )
    expected = {doc_id: (text.encode(),) * 2 for doc_id, text in texts.items()}
    assert collect_by_id(deduplicated_df, "bytes", "characters") == expected | {
        1: (b"x", b"x"),
        6: (b"<\xc2\xa8>", b"<>"),
    }


def test_handles_edge_case_rows_and_empty_input(spark, odd_corpus):
    assert collect_by_id(
        mark_repeats(odd_corpus.docs), "spans"
    ) == reference_duplicate_spans(odd_corpus.texts, 100)
    assert collect_by_id(
        mark_repeats(documents(spark, {1: None, 2: "short"})), "spans"
    ) == {1: [], 2: []}
    assert mark_repeats(odd_corpus.docs.limit(0)).isEmpty()
