"""Edge-case tests that check queries on small synthetic inputs against hand-computed results."""

import math
from collections import Counter
from datetime import date
from functools import partial
from hashlib import md5, sha256

import numpy as np
import pytest
from pytest import approx

from articleflow.queries import classification, dashboards, indexing, search, topic
from articleflow.schemas import CATEGORIES
from tests.support import (
    START_TIME,
    at,
    document,
    land,
    make_record,
    collect_sorted_tuples,
    turn,
    vector,
)

TOKENS = [
    ("sun", vector(1), False),
    ("rain", vector(0, 1), False),
    ("the", vector(0, 0, 1), True),
]
BBC = {"name": "BBC"}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes tables alongside a three-token vocabulary and returns their directory."""
    land(spark, tmp_path, token_vectors=TOKENS)
    return partial(land, spark, tmp_path)


def raw(record_id: int, value: bytes | None) -> dict:
    return make_record(record_id, None) | {"value": value}


def request(request_id: int, question: str | None = "sun", **filters) -> dict:
    return {
        "request_id": request_id,
        "question": question,
        "asked_at": START_TIME,
        **filters,
    }


def test_quarantine_reports_first_reason_and_decoding_tolerates_irregular_fields(
    spark, given
):
    irregular = (
        b'{"@timestamp":"t","x":1,"x":2,"articles":{"content":"c","source":"BBC"}}'
    )
    values = [
        None,
        b'{"articles":{"content":"\xff"}}',
        b"{} {}",
        b'{"articles":[{}]}',
        b'{"articles":{}}',
        irregular,
    ]
    input_dir = given(
        topic_records=[
            *(raw(n, value) for n, value in enumerate(values)),
            raw(0, None),
            make_record(9, ""),
        ]
    )
    assert collect_sorted_tuples(
        topic.quarantine_topic_records(spark, input_dir),
        "record_id",
        "reason",
        "n_bytes",
    ) == [
        (0, "no_value", None),
        (1, "malformed", 28),
        (2, "malformed", 5),
        (3, "no_article", 17),
        (4, "no_content", 15),
    ]
    decoded_df = topic.decode_topic_records(spark, input_dir).filter("record_id = 5")
    assert collect_sorted_tuples(decoded_df, "sent_at", "content", "source_name") == [
        ("t", "c", None)
    ]


def test_dedup_keeps_earliest_record_and_counts_replays_once(spark, given):
    records = [
        make_record(1, "a", at(hours=1), url="late"),
        make_record(3, "a", url="tie"),
        make_record(2, "a"),
        make_record(2, "a"),
    ]
    deduped_df = topic.dedup_articles(
        spark, given(topic_records=[*records, make_record(4, "A")])
    )
    assert collect_sorted_tuples(
        deduped_df, "text", "record_id", "url", "deliveries"
    ) == [("A", 4, None, 1), ("a", 2, None, 3)]


def test_enrichment_join_deduplicates_both_sides_and_uses_first_document(spark, given):
    docs = [
        document(5, "a", category="tech"),
        document(4, "a", unique_keywords=["y", None, "x", "y"]),
    ]
    docs.append(document(6, ""))
    records = [
        make_record(1, "a"),
        make_record(1, "a"),
        make_record(2, "a "),
        make_record(3, ""),
    ]
    enriched_df = topic.attach_enrichments(
        spark, given(topic_records=records, article_index=docs)
    )
    assert collect_sorted_tuples(enriched_df) == [
        (1, None, 4, None, ["y", "x"]),
        (3, None, 6, None, []),
    ]


def test_lateness_is_measured_per_feed_with_exclusive_thresholds(spark, given):
    times = [at(days=1), at(hours=23), at(days=1), START_TIME, at(seconds=-1.5)]
    records = [make_record(n, None, time) for n, time in enumerate(times)] + [
        make_record(9, "other", START_TIME, feed_id=2)
    ]
    report_df = topic.late_arrival_report(
        spark, given(topic_records=records + records[:2])
    )
    assert collect_sorted_tuples(report_df) == [
        (1, 5, 3, 2, 1, 86_401),
        (2, 1, 0, 0, 0, 0),
    ]


def test_first_delivery_is_attributed_to_one_feed(spark, given):
    records = [
        make_record(1, "a", at(hours=1)),
        make_record(1, "a", at(hours=1)),
        make_record(2, None),
        make_record(3, ""),
    ]
    report_df = topic.duplicate_delivery_report(
        spark, given(topic_records=[*records, make_record(4, "a", feed_id=2)])
    )
    assert collect_sorted_tuples(report_df) == [
        (1, 4, 3, 2, 2, 1, 0.75),
        (2, 1, 1, 1, 1, 1, 0.0),
    ]


def test_reconciliation_assigns_first_matching_state(spark, given):
    docs = [
        document(n, text)
        for n, text in enumerate(["duplicated", "duplicated", "index_only", "ok"])
    ]
    docs += [document(n, "unsearchable", vector=None) for n in (7, 8)]
    input_dir = given(
        topic_records=[make_record(1, "ok"), make_record(2, "not_indexed")],
        article_index=docs,
    )
    states = ["not_indexed", "unsearchable", "duplicated", "index_only", "ok"]
    expected = sorted((sha256(state.encode()).hexdigest(), state) for state in states)
    assert (
        collect_sorted_tuples(
            topic.reconcile_topic_with_index(spark, input_dir), "doc_key", "state"
        )
        == expected
    )


def test_corpus_split_matches_ratios_and_is_stable_when_rows_are_added(spark, given):
    rows = [{"text": str(n % 2_000), "category": "tech"} for n in range(2_010)]
    rows += [
        {"text": "padded", "category": " tech"},
        {"text": None, "category": "tech"},
    ]
    initial_split = collect_sorted_tuples(
        classification.sample_and_split_corpus(spark, given(labeled_texts=rows))
    )
    assert Counter(copies for _, copies, _ in initial_split) == {1: 1_990, 2: 10}
    assert Counter(row[2] for row in initial_split) == approx(
        {"unused": 1_000, "train": 700, "test": 300}, abs=60
    )
    input_dir = given(
        labeled_texts=[{"text": f"new {n}", "category": "sport"} for n in range(500)]
    )
    assert set(initial_split) < set(
        collect_sorted_tuples(classification.sample_and_split_corpus(spark, input_dir))
    )


def test_evaluation_includes_classes_without_examples(spark, given):
    weights = [vector(1), vector(0, 1), vector(), vector(), vector()]
    units = [(n, 1, n, weights[n], 0.0, label) for n, label in enumerate(CATEGORIES)]
    labeled = [
        ("sun", "business"),
        ("rain", "tech"),
        ("rain", "tech"),
        ("?", "tech"),
        (None, "tech"),
        ("sun", "Tech"),
    ]
    input_dir = given(
        classifier_units=units, labeled_texts=[(None, *pair) for pair in labeled]
    )
    assert collect_sorted_tuples(
        classification.evaluate_saved_classifier(spark, input_dir)
    ) == [
        ("business", 1, 2, 1, [1, 0, 0, 0, 0], 0.5, 1.0, 0.75),
        *(
            (category, 0, 0, 0, [0] * 5, None, None, 0.75)
            for category in ("other", "politics", "sport")
        ),
        ("tech", 3, 2, 2, [1, 2, 0, 0, 0], 1.0, approx(2 / 3), 0.75),
    ]


def test_reembedding_marks_vectors_replaced_repaired_or_unsearchable(spark, given):
    docs = [
        document(1, "Sun rain"),
        document(2, "sun", vector=[1.0]),
        document(3, "unknown"),
    ]
    assert collect_sorted_tuples(
        indexing.reembed_index(spark, given(article_index=docs))
    ) == [
        (1, vector(0.5, 0.5), "replaced", approx(math.sqrt(0.5))),
        (2, vector(1), "repaired", None),
        (3, vector(), "unsearchable", None),
    ]


def test_filters_use_exact_matches_and_inclusive_bounds_and_exclude_nulls(spark, given):
    docs = [
        document(
            1, "t", source=BBC, author="A, B", published_at="2025-03-03T05:30:00+05:30"
        ),
        document(
            2,
            "t",
            source={"name": "bbc"},
            author="A",
            published_at="2025-03-03T00:00:00.000001",
        ),
        document(3, "t", source=BBC, published_at="yesterday"),
        document(4, "t", source=BBC, vector=None),
    ]
    requests = [
        request(1, source_name="BBC"),
        request(2, author="A"),
        request(3),
        request(4, category="tech"),
    ]
    requests += [request(5, published_from=START_TIME, published_to=START_TIME)]
    requests += [request(6, source_name="BBC", published_from=START_TIME)]
    input_dir = given(article_index=docs, search_requests=requests)
    matches = [(1, 1), (1, 3), (2, 2), (5, 1), (6, 1)]
    assert collect_sorted_tuples(
        search.filter_index(spark, input_dir), "request_id", "doc_id"
    ) == sorted([*matches, (1, 4)])
    nearest = collect_sorted_tuples(
        search.filtered_nearest_documents(spark, input_dir), "request_id", "doc_id"
    )
    assert nearest == sorted([*matches, (3, 1), (3, 2), (3, 3)])


def test_as_of_search_excludes_documents_arriving_after_request(spark, given):
    docs = [document(1, "t", at(microseconds=1)), document(2, "t", vector=vector(-1))]
    docs.append(document(3, "t", at(seconds=-1.9)))
    input_dir = given(article_index=docs, search_requests=[request(1), request(2, "?")])
    assert collect_sorted_tuples(search.nearest_documents_as_of(spark, input_dir)) == [
        (1, 1, 3, 1.0, 1),
        (1, 2, 2, -1.0, 0),
    ]


def test_hybrid_search_sums_reciprocal_ranks_and_breaks_ties_by_lowest_id(spark, given):
    docs = [
        document(1, "dry"),
        document(2, "sun", vector=None),
        document(3, "sun dry", vector=vector(1, 1)),
    ]
    hits_df = search.hybrid_search(
        spark, given(article_index=docs, search_requests=[request(1), request(2, None)])
    )
    assert collect_sorted_tuples(hits_df) == [
        (1, 1, 3, 2, 2, 2 / 62),
        (1, 2, 1, 1, None, 1 / 61),
        (1, 3, 2, None, 1, 1 / 61),
    ]


def test_facets_count_each_match_once_and_ignore_stopwords(spark, given):
    docs = [
        document(1, "Sun, rain", source=BBC),
        document(2, "rain", at(seconds=-1)),
        document(3, "the sunny"),
    ]
    input_dir = given(
        article_index=docs,
        search_requests=[request(1, "the sun rain"), request(2, "The")],
    )
    assert collect_sorted_tuples(search.search_facets(spark, input_dir)) == [
        (1, "category", "unknown", 2),
        (1, "source", "BBC", 1),
        (1, "source", "No publisher", 1),
        (1, "week", "2025-02-24", 1),
        (1, "week", "2025-03-03", 1),
    ]


def test_retrieval_report_includes_sources_without_hits(spark, given):
    docs = [document(n, "t", source=BBC) for n in (1, 2, 3)] + [
        document(4, "t"),
        document(5, "t", vector=None),
    ]
    input_dir = given(
        article_index=docs, search_requests=[request(1), request(2, "rain")]
    )
    report_df = search.retrieval_by_source(spark, input_dir)
    assert collect_sorted_tuples(report_df) == [
        ("BBC", "unknown", 3, 6, 2, 0.5),
        ("No publisher", "unknown", 1, 0, 0, None),
    ]


def test_search_term_match_requires_all_non_stopwords_in_any_order(spark, given):
    turns = [turn(1, 0, "user", "Rain or sun?")] * 2 + [
        turn(2, 1, "assistant", "sun rain"),
        turn(3, 2, "user", "sun"),
    ]
    docs = [document(1, "rain sun"), document(2, "rain sun", at(days=1))]
    input_dir = given(
        search_terms=[(1, "the sun & rain"), (2, "the")],
        chat_turns=turns,
        article_index=docs,
    )
    assert collect_sorted_tuples(
        search.search_term_demand(spark, input_dir).drop("term")
    ) == [(1, 1, 1, 1, at(days=1)), (2, 0, 0, 0, None)]


def test_trending_keywords_compare_against_previous_calendar_week(spark, given):
    weeks = [
        (0, None),
        (1, ["a", "a", None]),
        (2, ["a", "b"]),
        (2, ["a"]),
        (4, ["a"]),
        (5, ["a"]),
    ]
    docs = [
        document(n, "t", at(weeks=week), unique_keywords=keywords)
        for n, (week, keywords) in enumerate(weeks)
    ]
    assert collect_sorted_tuples(
        dashboards.trending_keywords(spark, given(article_index=docs))
    ) == [
        (date(2025, 3, 10), 1, "a", 1, 0, 1),
        (date(2025, 3, 17), 1, "b", 1, 0, 1),
        (date(2025, 3, 17), 2, "a", 2, 1, 1),
        (date(2025, 3, 31), 1, "a", 1, 0, 1),
    ]


def test_keyword_pairs_count_distinct_texts(spark, given):
    rows = [
        ("p", ["b", "Z", "b"]),
        ("q", ["Z", "b", "c"]),
        ("q", ["b", "c"]),
        ("r", ["b", None]),
        ("s", None),
    ]
    docs = [
        document(n, text, unique_keywords=keywords)
        for n, (text, keywords) in enumerate(rows)
    ]
    assert collect_sorted_tuples(
        dashboards.keyword_pairs(spark, given(article_index=docs))
    ) == [("Z", "b", 2, 2, 3, approx(4 / 3))]


def test_category_timeline_fills_missing_dates(spark, given):
    docs = [document(1, "t"), document(2, "t"), document(3, "t", at(days=2, hours=23))]
    assert collect_sorted_tuples(
        dashboards.category_timeline(spark, given(article_index=docs))
    ) == [
        ("unknown", date(2025, 3, 3), 2, 1.0, 2.0, 2),
        ("unknown", date(2025, 3, 4), 0, None, 1.0, 2),
        ("unknown", date(2025, 3, 5), 1, 1.0, 1.0, 3),
    ]


def test_top_sources_count_each_text_once_per_source(spark, given):
    docs = [
        document(1, "a", source=BBC),
        document(2, "a", source=BBC),
        document(3, "a"),
    ]
    ranked_df = dashboards.top_sources_by_category(spark, given(article_index=docs))
    assert collect_sorted_tuples(ranked_df) == [
        ("unknown", 1, "BBC", 1, 0.5),
        ("unknown", 2, "No publisher", 1, 0.5),
    ]
