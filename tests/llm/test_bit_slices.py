"""Tests for top-k search on the bit-sliced index, compared with brute-force scoring."""

import math
from operator import mul

import numpy as np
import pytest

from articleflow.llm.bit_slices import Block, build_index, quantize, top_k
from articleflow.llm.queries import top_inner_products
from tests.support import make_df, read_rows, collect_sorted_tuples


def brute_force_top_k(
    vectors: dict[int, list | None], query_modulus: int, k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(value is not None and abs(value) < 1e7 for value in vector)
    }
    hits = []
    for query_id in sorted(
        vec_id for vec_id in quantized if vec_id % query_modulus == 0
    ):
        scores = {
            vec_id: sum(map(mul, quantized[query_id], quantized[vec_id]))
            for vec_id in quantized.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def test_sample_matches_brute_force(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    assert collect_sorted_tuples(
        top_inner_products(spark, data_dir)
    ) == brute_force_top_k(vectors, 20, 20)


@pytest.mark.parametrize(
    ("rows", "dims", "spread"),
    [(1, 3, 5), (64, 1, 1), (65, 7, 2), (300, 20, 40), (90, 4, 2**29)],
)
def test_block_search_scores_exactly_and_breaks_ties_by_smallest_id(rows, dims, spread):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows) - 9
    values = rng.integers(-spread, spread, (rows, dims))
    hits = Block.of_vectors(ids, values).search(ids, values, 5).to_pylist()
    for query_id, scores in zip(ids, values @ values.T):
        expected = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )[:5]
        assert (
            sorted(
                (-hit["score"], hit["vec_id"])
                for hit in hits
                if hit["query_id"] == query_id
            )
            == expected
        )


def test_handles_edge_case_and_duplicate_vectors_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: (
            [0.5, -0.25, 1.0]
            if n % 3 == 0
            else (rng.integers(-99, 99, 3) / 128).tolist()
        )
        for n in range(150)
    }
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [2.0],
        [1.0] * 5,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    vectors |= {-5 * i: vector for i, vector in enumerate(edge_cases, 1)}
    rows = [
        (*row, "extra", "extra")
        for row in [*vectors.items(), (0, vectors[0]), (None, [9.0])]
    ]
    embeddings = make_df(
        spark,
        "vec_id BIGINT, embedding ARRAY<FLOAT>, `values` STRING, block STRING",
        rows,
    )
    quantized = quantize(embeddings)
    index = build_index(quantized, block_rows=20)
    queries = quantized.filter("vec_id % 5 = 0")
    assert collect_sorted_tuples(
        top_k(index, queries, 7, block_queries=10)
    ) == brute_force_top_k(vectors, 5, 7)
    assert collect_sorted_tuples(top_k(index, queries, 500)) == brute_force_top_k(
        vectors, 5, 500
    )
    assert top_k(index, queries.limit(0), 7).isEmpty()
    assert top_k(build_index(quantized.limit(0)), queries, 7).isEmpty()


@pytest.mark.parametrize("tile_side", [1, 3, 32])
def test_top_k_with_ties_is_independent_of_tile_size(spark, tile_side):
    rng = np.random.default_rng(2)
    vectors = {n: (rng.integers(-2, 3, 3) / 64).tolist() for n in range(120)}
    quantized = quantize(
        make_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", vectors.items())
    )
    hits = top_k(
        build_index(quantized, block_rows=3),
        quantized.filter("vec_id % 4 = 0"),
        9,
        2,
        tile_side,
    )
    assert collect_sorted_tuples(hits) == brute_force_top_k(vectors, 4, 9)
