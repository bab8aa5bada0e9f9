"""Test vector and full-text search against brute-force reference results."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring_index

from articleflow.operators import text_search, vector_cells
from articleflow.operators.approximate_search import (
    nearest_in_cells,
    build_search_index,
)
from articleflow.operators.cell_routing import Probing, route
from articleflow.operators.centres import CentreTree
from articleflow.operators.filters import apply_filters
from articleflow.operators.vector_cells import VectorCells, build_cells
from articleflow.operators.vector_search import (
    HIT_COLUMNS,
    Condition,
    nearest,
    rank_hits,
    search_cells,
)
from articleflow.plans.indexing import (
    compact_index,
    refresh_vector_cells,
    load_documents,
    load_vector_cells,
    store_word_index,
    update_vector_cells,
)
from articleflow.queries import indexing, search
from articleflow.sources.index import DOCUMENTS_TABLE, read_documents_with_search_ids
from articleflow.sources.store import Store
from tests.support import (
    WordVectors,
    assert_same_rows,
    at,
    document,
    make_df,
    land,
    get_executed_plan,
    read_rows,
    collect_rows,
    read_searchable_rows,
    table,
    collect_sorted_tuples,
    l2_normalize,
    vector,
)

DIFFERENT_GROUP_CONDITIONS = [Condition("group", "!=", "group")]


@pytest.fixture(scope="module")
def points():
    """Return loosely clustered vectors where a third of the rows are duplicates of one point."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=900)] + 0.5 * rng.normal(
        size=(900, 16)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def make_points_df(spark, points: np.ndarray, id_column: str):
    rows = [
        (point_id, point.tolist(), point_id % 5)
        for point_id, point in enumerate(points)
    ]
    return make_df(spark, f"{id_column} BIGINT, vector ARRAY<FLOAT>, group INT", rows)


def cross_group_similarities(points: np.ndarray) -> dict[int, dict[int, float]]:
    """Return the cosine similarity of each point to every point in a different group."""
    rows = enumerate((l2_normalize(points) @ l2_normalize(points).T).tolist())
    return {
        query_id: {
            doc_id: score for doc_id, score in enumerate(row) if (doc_id - query_id) % 5
        }
        for query_id, row in rows
    }


def exact_hits(scores: dict[int, dict[int, float]]) -> list[dict]:
    return [
        {"query_id": query_id, "rank": rank, "doc_id": doc_id, "score": row[doc_id]}
        for query_id, row in scores.items()
        for rank, doc_id in enumerate(
            sorted(row, key=lambda doc_id: (-round(row[doc_id], 6), doc_id))[:3],
            start=1,
        )
    ]


def validate_hits_and_get_recall(
    hits: list[tuple], scores: dict[int, dict[int, float]]
) -> float:
    """Assert that each query has three distinct, ordered hits with correct scores. Return recall@3, allowing ties."""
    hits_by_query, is_top_k = defaultdict(list), []
    for query_id, rank, doc_id, score in hits:
        hits_by_query[query_id].append((-round(score, 6), doc_id))
        assert rank == len(hits_by_query[query_id])
        assert score == pytest.approx(scores[query_id][doc_id], abs=1e-6)
        is_top_k.append(score >= sorted(scores[query_id].values())[-3] - 1e-6)
    assert hits_by_query.keys() == scores.keys()
    assert all(
        len(query_hits) == 3 and query_hits == sorted(set(query_hits))
        for query_hits in hits_by_query.values()
    )
    return np.mean(is_top_k)


@pytest.mark.parametrize("broadcast_rows", [1000, 10], ids=["broadcast", "shuffled"])
def test_exact_search_matches_brute_force(spark, points, broadcast_rows):
    hits = nearest(
        make_points_df(spark, points, "query_id"),
        make_points_df(spark, points, "doc_id"),
        3,
        DIFFERENT_GROUP_CONDITIONS,
        broadcast_rows,
    )
    assert_same_rows(
        hits.select(*HIT_COLUMNS), exact_hits(cross_group_similarities(points))
    )


def test_tiling_oversized_cell_preserves_all_hits(spark, points):
    input_dfs = (
        make_points_df(spark, points, id_column).withColumn("cell", lit(0))
        for id_column in ("query_id", "doc_id")
    )
    hits = rank_hits(
        search_cells(*input_dfs, 3, DIFFERENT_GROUP_CONDITIONS, tile_rows=200)
    )
    assert_same_rows(
        hits.select(*HIT_COLUMNS), exact_hits(cross_group_similarities(points))
    )


def test_top_k_hits_are_merged_across_batches_within_partition(spark, points):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 70)
    try:
        hits = nearest(
            make_points_df(spark, points, "query_id"),
            make_points_df(spark, points, "doc_id").coalesce(2),
            3,
            DIFFERENT_GROUP_CONDITIONS,
        )
        assert_same_rows(
            hits.select(*HIT_COLUMNS), exact_hits(cross_group_similarities(points))
        )
    finally:
        spark.conf.unset(config_key)


def test_approximate_search_has_high_recall_and_is_independent_of_query_count(
    spark, points
):
    queries = make_points_df(spark, points, "query_id")
    cells = build_search_index(
        make_points_df(spark, points, "doc_id"), 3, DIFFERENT_GROUP_CONDITIONS
    )
    assert (
        validate_hits_and_get_recall(
            collect_sorted_tuples(
                nearest_in_cells(queries, cells, 3, DIFFERENT_GROUP_CONDITIONS)
            ),
            cross_group_similarities(points),
        )
        >= 0.97
    )
    single_probe_hits = collect_sorted_tuples(
        nearest_in_cells(queries, cells, 3, DIFFERENT_GROUP_CONDITIONS, Probing(1, 1))
    )
    assert (
        validate_hits_and_get_recall(
            single_probe_hits, cross_group_similarities(points)
        )
        < 0.97
    )
    subset_hits = nearest_in_cells(
        queries.filter("query_id < 100"),
        cells,
        3,
        DIFFERENT_GROUP_CONDITIONS,
        Probing(1, 1),
    )
    assert [hit[:3] for hit in collect_sorted_tuples(subset_hits)] == [
        hit[:3] for hit in single_probe_hits[:300]
    ]


def test_falls_back_to_exact_search_when_probed_cells_have_too_few_documents(spark):
    axes = np.eye(9, dtype=np.float32) + 0.01
    cells = VectorCells(
        l2_normalize(axes),
        make_points_df(spark, axes, "doc_id").withColumn(
            "cell", col("doc_id").cast("int")
        ),
    )
    hits = nearest_in_cells(
        make_points_df(spark, axes, "query_id"),
        cells,
        3,
        DIFFERENT_GROUP_CONDITIONS,
        Probing(2, 2),
    )
    assert (
        validate_hits_and_get_recall(
            collect_sorted_tuples(hits), cross_group_similarities(axes)
        )
        == 1
    )


def test_routes_queries_to_nearest_eligible_cell_and_near_ties(spark):
    members = make_df(
        spark,
        "cell INT, group INT",
        [(0, 7), (0, 7), (0, None), (1, 7), (1, 8), (2, 8)],
    )
    rows = [(group, [3.0, 2.0, 1.0]) for group in (None, 7)] + [(9, [3.0, 2.9, 1.0])]
    queries = make_df(spark, "group INT, vector ARRAY<FLOAT>", rows)
    routed_df = route(
        queries,
        VectorCells(np.eye(3), members),
        Probing(1, 3),
        DIFFERENT_GROUP_CONDITIONS,
    )
    assert collect_sorted_tuples(routed_df, "group", "cells") == [
        (None, [0]),
        (7, [1]),
        (9, [0, 1]),
    ]


def test_centre_tree_finds_exact_nearest_centroids_and_prunes_most_comparisons():
    rng, pair_counts = np.random.default_rng(1), []
    topics = rng.normal(size=(8, 32))
    samples = l2_normalize(
        topics[rng.integers(8, size=2_300)] + 0.1 * rng.normal(size=(2_300, 32))
    )
    centroids = samples[:2_000]
    query_vectors = samples[2_000:]

    def count_pairs(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
        pair_counts.append(len(rows) * len(group))
        return np.ones((len(rows), len(group)), bool)

    centroid_ids, _ = CentreTree.of(centroids).closest(query_vectors, 5, count_pairs)
    assert (
        np.array_equal(centroid_ids, np.argsort(-query_vectors @ centroids.T)[:, :5])
        and sum(pair_counts) < 2_000 * 300 / 4
    )


def test_near_duplicates_are_distributed_across_most_cells(spark, tmp_path):
    rng = np.random.default_rng(1)
    near_duplicates = rng.normal(size=384) + 1e-4 * rng.normal(size=(900, 384))
    documents = [
        document(n, "t", vector=embedding.tolist())
        for n, embedding in enumerate(near_duplicates)
    ]
    cells = indexing.build_vector_cells(
        spark, land(spark, tmp_path, article_index=documents)
    )
    assert 25 <= cells.select("cell").distinct().count() <= 30


def test_build_cells_raises_on_too_many_cells_or_non_convergence(
    spark, points, monkeypatch
):
    with pytest.raises(ValueError, match="cells are supported"):
        build_cells(make_points_df(spark, points, "doc_id"), vector_cells.MAX_CELLS + 1)
    monkeypatch.setattr(vector_cells, "MAX_SETTLING_PASSES", 1)
    monkeypatch.setattr(vector_cells, "SETTLED_SHARE", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        build_cells(make_points_df(spark, points, "doc_id"), settle=True)


def test_new_documents_are_assigned_to_nearest_existing_centroid(spark, data_dir):
    documents = {row["doc_id"]: row for row in read_searchable_rows(data_dir)}
    assignments = collect_sorted_tuples(indexing.update_vector_cells(spark, data_dir))
    doc_ids, actions, cells, sizes, similarities = map(np.array, zip(*assignments))
    is_existing = np.array(
        [
            documents[doc_id]["kafka_timestamp"] < indexing.CELLS_BUILT_AT
            for doc_id in doc_ids
        ]
    )
    assert list(doc_ids) == sorted(documents) and list(actions) == list(
        np.where(is_existing, "kept", "added")
    )
    unique_cells, cell_indices, counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    unit_vectors = l2_normalize([documents[doc_id]["vector"] for doc_id in doc_ids])
    cosines = (
        unit_vectors
        @ l2_normalize(
            [
                unit_vectors[is_existing & (cells == cell)].mean(axis=0)
                for cell in unique_cells
            ]
        ).T
    )
    assert list(sizes) == list(counts[cell_indices])
    assert similarities == pytest.approx(
        cosines[np.arange(len(doc_ids)), cell_indices], abs=1e-6
    )
    assert similarities[~is_existing] == pytest.approx(
        cosines[~is_existing].max(axis=1), abs=1e-6
    )


def test_refresh_vector_cells_reflects_index_inserts_and_deletes(spark, tmp_path):
    def refresh_and_get_member_ids() -> list[str]:
        cells = refresh_vector_cells(
            Store(spark, f"{tmp_path}/index"), f"{tmp_path}/cells"
        )
        return sorted(
            doc_id[-1] for (doc_id,) in collect_sorted_tuples(cells.members, "doc_id")
        )

    for rows, expected in (
        ([document(1, "a"), document(2, "a")], "12"),
        ([document(2, "a"), document(3, "b")], "123"),
    ):
        load_documents(table(spark, "article_index", rows), f"{tmp_path}/index")
        assert refresh_and_get_member_ids() == list(expected)
    index = Store(spark, f"{tmp_path}/index")
    compact_index(index.read(DOCUMENTS_TABLE), index)
    assert refresh_and_get_member_ids() == ["1", "3"]


def test_related_articles_have_high_recall(spark, data_dir):
    documents = read_searchable_rows(data_dir)
    unit_vectors = l2_normalize([row["vector"] for row in documents])
    scores = {
        query_doc["doc_id"]: {
            candidate["doc_id"]: score
            for candidate, score in zip(documents, row)
            if candidate["text"] != query_doc["text"]
        }
        for query_doc, row in zip(documents, unit_vectors @ unit_vectors.T)
    }
    assert (
        validate_hits_and_get_recall(
            collect_sorted_tuples(search.related_articles(spark, data_dir)), scores
        )
        >= 0.97
    )


def test_stored_cells_are_searchable_after_incremental_update(spark, points, tmp_path):
    for indexed_points in (points[:500], points):
        cells = update_vector_cells(
            make_points_df(spark, indexed_points, "doc_id"), str(tmp_path), dims=16
        )
        assert collect_sorted_tuples(cells.members, "doc_id") == [
            (doc_id,) for doc_id in range(len(indexed_points))
        ]
    hits = nearest_in_cells(
        make_points_df(spark, points, "query_id"),
        load_vector_cells(Store(spark, str(tmp_path))),
    )
    scores = {
        query_id: dict(enumerate(row))
        for query_id, row in enumerate(
            (l2_normalize(points) @ l2_normalize(points).T).tolist()
        )
    }
    assert validate_hits_and_get_recall(collect_sorted_tuples(hits), scores) >= 0.93


def test_approximate_search_for_chat_questions_has_high_recall(spark, data_dir):
    embed = WordVectors(data_dir)
    documents = read_searchable_rows(data_dir)
    doc_ids = [row["doc_id"] for row in documents]
    doc_vectors = l2_normalize([row["vector"] for row in documents])
    turns = read_rows(data_dir, "chat_turns")
    query_vectors = {
        row["message_id"]: embed(row["text"]) for row in turns if row["role"] == "user"
    }
    scores = {
        query_id: dict(zip(doc_ids, doc_vectors @ l2_normalize(embedding)))
        for query_id, embedding in query_vectors.items()
        if embedding.any()
    }
    assert (
        validate_hits_and_get_recall(
            collect_sorted_tuples(
                search.approximate_nearest_documents(spark, data_dir)
            ),
            scores,
        )
        >= 0.93
    )


def test_related_articles_exclude_identical_text(spark, tmp_path):
    documents = [
        document(1, "same", vector=vector(1, 0)),
        document(2, "same", vector=vector(2, 0)),
        document(3, "Same", vector=vector(1, 1)),
        document(4, "zero", vector=vector()),
        document(5, "short", vector=[1.0]),
        document(6, "none", vector=None),
    ]
    related_df = search.related_articles(
        spark, land(spark, tmp_path, article_index=documents)
    )
    assert collect_sorted_tuples(related_df, "doc_id", "rank", "related_doc_id") == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 1),
        (3, 2, 2),
    ]


def test_cell_centroids_converge_to_member_means(spark, data_dir):
    vectors = {row["doc_id"]: row["vector"] for row in read_searchable_rows(data_dir)}
    doc_ids, cells, sizes, similarities = map(
        np.array,
        zip(*collect_sorted_tuples(indexing.build_vector_cells(spark, data_dir))),
    )
    assert list(doc_ids) == sorted(vectors)
    max_cells = math.ceil(math.sqrt(len(doc_ids)))
    unique_cells, cell_indices, counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    assert (
        unique_cells[0] >= 0
        and unique_cells[-1] < max_cells
        and len(unique_cells) >= max_cells / 2
    )
    assert list(sizes) == list(counts[cell_indices])
    unit_vectors = l2_normalize([vectors[doc_id] for doc_id in doc_ids])
    cosines = (
        unit_vectors
        @ l2_normalize(
            [unit_vectors[cells == cell].mean(axis=0) for cell in unique_cells]
        ).T
    )
    assert similarities == pytest.approx(
        cosines[np.arange(len(doc_ids)), cell_indices], abs=1e-6
    )
    assert np.mean(cosines.max(axis=1) <= similarities + 0.001) >= 0.9


def test_vectors_with_same_direction_share_a_cell(spark, tmp_path):
    documents = [
        document(n, "t", vector=vector(n, 2 * n) if n % 2 else vector(0, 0, n))
        for n in range(1, 30)
    ]
    cells = indexing.build_vector_cells(
        spark, land(spark, tmp_path, article_index=documents)
    )
    assert Counter(size for (size,) in collect_sorted_tuples(cells, "cell_size")) == {
        15: 15,
        14: 14,
    }


def test_recall_and_comparisons_increase_with_probe_count(spark, data_dir):
    probes, question_counts, document_counts, comparisons, recall = zip(
        *collect_sorted_tuples(search.measure_search_recall(spark, data_dir))
    )
    embed = WordVectors(data_dir)
    assert probes == (1, 2, 4, 8, 16)
    assert set(question_counts) == {
        sum(
            embed(row["question"]).any()
            for row in read_rows(data_dir, "search_requests")
        )
    }
    assert set(document_counts) == {len(read_searchable_rows(data_dir))}
    assert (
        list(comparisons) == sorted(set(comparisons))
        and comparisons[-1] == question_counts[0] * document_counts[0]
    )
    assert list(recall) == sorted(recall) and recall[2] >= 0.7 and recall[-1] == 1


def test_bm25_over_text_and_postings_matches_brute_force(spark, tmp_path):
    texts = ["a b", "a b", "a b", "a a a c", "c " * 40 + "b", "b", "d", "", "?"]
    documents = table(
        spark, "article_index", [document(n, text) for n, text in enumerate(texts)]
    )
    questions = ["A", "b c b", "d unknown", "", None]
    queries = make_df(spark, "query_id BIGINT, text STRING", enumerate(questions))

    tokenized_docs = [text.split() for text in texts[:-2]]
    avg_doc_length = np.mean([len(tokens) for tokens in tokenized_docs])

    def score_term(term: str, tokens: list[str]) -> float:
        doc_freq = sum(term in doc_tokens for doc_tokens in tokenized_docs)
        term_freq = tokens.count(term)
        idf = math.log(1 + (len(tokenized_docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(tokens) / avg_doc_length))
        )

    expected = []
    for query_id, question in enumerate(questions):
        scores = [
            sum(
                score_term(term, tokens)
                for term in set((question or "").lower().split())
            )
            for tokens in tokenized_docs
        ]
        top_doc_ids = sorted(
            (doc_id for doc_id, score in enumerate(scores) if score),
            key=lambda doc_id: -scores[doc_id],
        )[:2]
        expected += [
            {
                "query_id": query_id,
                "field": "text",
                "rank": rank,
                "doc_id": doc_id,
                "score": float(scores[doc_id]),
            }
            for rank, doc_id in enumerate(top_doc_ids, start=1)
        ]
    assert_same_rows(text_search.match_text(queries, documents, k=2), expected)
    index = store_word_index(documents, str(tmp_path))
    assert_same_rows(text_search.match_text_in_postings(queries, index, k=2), expected)
    assert "In(term" in get_executed_plan(
        text_search.match_phrase_in_postings(queries, index.postings)
    )


def test_phrase_search_counts_overlaps_and_ignores_punctuation(spark):
    documents = table(
        spark,
        "article_index",
        [document(1, "x Go. go, GO"), document(2, "go x go"), document(3, "")],
    )
    queries = make_df(
        spark,
        "query_id BIGINT, text STRING",
        enumerate(["go go", "GO", "x go go go go", "!", None]),
    )
    expected = [(0, 1, 2, 1), (1, 1, 3, 1), (1, 2, 2, 0)]
    assert (
        collect_sorted_tuples(text_search.match_phrase(queries, documents)) == expected
    )
    assert (
        collect_sorted_tuples(
            text_search.match_phrase_in_postings(
                queries, text_search.postings_of(documents)
            )
        )
        == expected
    )


def test_common_term_does_not_inflate_bm25_candidate_set(spark):
    texts = [
        f"the {'filler ' * n}{'rare ' * (n % 20 == 0)}{'unique' * (n == 77)}"
        for n in range(300)
    ]
    postings = text_search.postings_of(
        table(
            spark, "article_index", [document(n, text) for n, text in enumerate(texts)]
        )
    )
    queries = make_df(
        spark,
        "query_id BIGINT, text STRING",
        enumerate(["rare", "the rare", "the unique"]),
    )
    candidates = text_search.find_bm25_candidates(
        text_search.extract_query_terms(queries),
        postings,
        text_search.field_totals(postings),
        10,
    )
    assert collect_sorted_tuples(candidates.groupBy("query_id").count()) == [
        (0, 10),
        (1, 10),
        (2, 11),
    ]


def test_stored_index_treats_duplicate_texts_as_separate_documents(spark, tmp_path):
    texts = ["a b", "a b", "a a", "a a", "b"]
    documents = table(
        spark, "article_index", [document(n, text) for n, text in enumerate(texts)]
    )
    load_documents(documents, f"{tmp_path}/index")
    index = store_word_index(
        read_documents_with_search_ids(Store(spark, f"{tmp_path}/index")),
        f"{tmp_path}/postings",
    )
    queries = make_df(spark, "query_id BIGINT, text STRING", [(1, "a b"), (2, "b c")])
    source_doc_id = substring_index("doc_id", "/", -1).cast("long")
    phrase_hits = text_search.match_phrase_in_postings(
        queries, index.postings
    ).withColumn("doc_id", source_doc_id)
    assert collect_sorted_tuples(phrase_hits) == [(1, 0, 1, 0), (1, 1, 1, 0)]
    ranked_hits = text_search.match_text_in_postings(queries, index).withColumn(
        "doc_id", source_doc_id
    )
    assert_same_rows(ranked_hits, text_search.match_text(queries, documents))


def test_date_filters_of_any_width_match_documents_once_and_are_pushed_down(
    spark, tmp_path
):
    days = [
        -700_000,
        -20_150,
        -20_149,
        -4_097,
        -65,
        -64,
        -1,
        0,
        0.5,
        1,
        63,
        64,
        5_000,
        2_900_000,
    ]
    rows = [
        document(n, "t", published_at=at(days=day).isoformat(), author="A")
        for n, day in enumerate(days)
    ]
    stored_df = load_documents(
        table(spark, "article_index", [*rows, document(99, "t", author="A")]),
        str(tmp_path),
    )
    bounds = [None, *(at(days=day) for day in (-20_149, -64, 0.25, 0.5, 63, 4_999))]
    ranges = [(start, end) for start in bounds for end in bounds]

    def is_in_range(day: float, start: datetime | None, end: datetime | None) -> bool:
        return bool(start or end) and (start or at(days=day)) <= at(days=day) <= (
            end or at(days=day)
        )

    requests = [
        {"request_id": n, "published_from": start, "published_to": end}
        for n, (start, end) in enumerate(ranges)
    ]
    expected = [
        (n, doc_id)
        for n, date_range in enumerate(ranges)
        for doc_id, day in enumerate(days)
        if is_in_range(day, *date_range)
    ]
    assert (
        collect_sorted_tuples(
            apply_filters(table(spark, "search_requests", requests), stored_df),
            "request_id",
            "doc_id",
        )
        == expected
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    filtered_df = apply_filters(
        table(
            spark, "search_requests", [requests[-1], {"request_id": 99, "author": "A"}]
        ),
        stored_df,
    )
    assert (
        "PushedFilters: [Or(EqualTo(author,A),And(GreaterThanOrEqual(published,"
        in get_executed_plan(filtered_df)
    )
    assert filtered_df.count() == len(days) + 1


def test_empty_index_returns_no_hits(spark, points):
    queries = make_points_df(spark, points[:5], "query_id")
    documents = make_points_df(spark, points[:0], "doc_id")
    assert collect_rows(nearest(queries, documents)) == []
    assert collect_rows(nearest_in_cells(queries, build_search_index(documents))) == []
