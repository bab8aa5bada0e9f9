"""Tests comparing token pieces with the tokenizers library, and sequence packing with exhaustive search."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from articleflow.llm import vocabulary
from articleflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
)
from articleflow.llm.queries import PACKING_TOKENIZER, packed_pieces
from articleflow.llm.token_pieces import TextEncoder, tokenize_into_pieces
from tests.support import make_df, collect_rows


def reference_pieces(texts: dict[int, str], capacity: int) -> dict[tuple, tuple]:
    tokenizer = Tokenizer.from_file(
        vocabulary.resolve_vocabulary_path(PACKING_TOKENIZER)
    )
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            pieces[doc_id, piece] = (start, end - start, ids[start:end].tobytes())
    return pieces


def count_valid_sequences(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_sequence_count(
    lengths: list[int], capacity: int, free_space: tuple = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = {
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate((*free_space, capacity))
    }
    return min(
        min_sequence_count(rest, capacity, choice)
        for choice in choices
        if min(choice) >= 0
    )


def test_sample_matches_reference_tokenizer_and_packs_near_lower_bound(
    spark, data_dir, sample_texts
):
    rows = collect_rows(packed_pieces(spark, data_dir))
    expected = {
        key: (start, n, zlib.crc32(ids))
        for key, (start, n, ids) in reference_pieces(sample_texts, 2048).items()
    }
    assert {
        (row["doc_id"], row["piece"]): (row["start"], row["length"], row["ids_crc32"])
        for row in rows
    } == expected
    assert (
        len(rows) == len(expected)
        and count_valid_sequences(rows, 2048) <= 1.01 * rows[0]["partition_bound"]
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 20_000)
    vocab_path = vocabulary.resolve_vocabulary_path(name)
    rng = random.Random(1)
    encoder = TextEncoder(Path(vocab_path).read_bytes())
    tokenizer = Tokenizer.from_file(vocab_path)
    parts = [
        *"aZ9.,'!\n\t\r\x00\x1c\x85\xa0é×ß 　漢😀",
        " ",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_best_fit_selects_fullest_sequence_with_enough_capacity():
    sequences, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (sequences.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 5, 0])


@settings(deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=7)
        )
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case
    bound = lower_bound(np.array(lengths, int), capacity)
    assert sum(lengths) / capacity <= bound <= min_sequence_count(lengths, capacity)


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 35), 100) == 5
    assert lower_bound(np.array([60] * 6 + [45] * 4), 100) == 8


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.randint(15, 60), "stale") for n in range(1_200)]
    pieces = make_df(
        spark, "doc_id BIGINT, piece INT, length BIGINT, offset STRING", rows
    )
    before, after = (
        collect_rows(pack(pieces, 100, partition_pieces=30, exchanges=rounds))
        for rounds in (0, 3)
    )
    assert len(after) == len(rows) and count_valid_sequences(
        after, 100
    ) < count_valid_sequences(before, 100)
    assert all(
        row in after
        for row in before
        if row["partition_sequences"] == row["partition_bound"]
    )
    for partition in {row["partition"] for row in after}:
        partition_rows = [row for row in after if row["partition"] == partition]
        expected_stats = count_valid_sequences(partition_rows, 100), lower_bound(
            np.array([row["length"] for row in partition_rows]), 100
        )
        assert {
            (row["partition_sequences"], row["partition_bound"])
            for row in partition_rows
        } == {expected_stats}


def test_edge_cases_round_trip_through_assembled_sequences(odd_corpus):
    def build_sequences(docs):
        return assemble_sequences(
            pack(
                tokenize_into_pieces(
                    docs, vocabulary.resolve_vocabulary_path(PACKING_TOKENIZER), 128
                ),
                128,
            )
        )

    actual = [
        (
            (piece["doc_id"], piece["piece"]),
            row["ids"][4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for row in collect_rows(build_sequences(odd_corpus.docs))
        for piece in row["pieces"]
    ]
    assert sorted(actual) == sorted(
        (key, ids)
        for key, (_, _, ids) in reference_pieces(odd_corpus.texts, 128).items()
    )
    assert build_sequences(odd_corpus.docs.limit(0)).isEmpty()
