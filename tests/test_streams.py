"""Tests for streaming jobs with checkpoint restarts and out-of-order input, using synthetic payloads."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from datetime import timedelta
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from articleflow.operators.answers import quote_context
from articleflow.operators.classifier import Classifier
from articleflow.operators.embedding import TokenVectorEncoder
from articleflow.operators.messages import decode_messages
from articleflow.plans.indexing import compact_index, load_conforming, load_documents
from articleflow.queries import collection, indexing_sql, inputs, streams, streams_sql
from articleflow.sources.connectors import Connector
from articleflow.sources.index import QUARANTINE_TABLE, read_documents, stream_documents
from articleflow.sources.models import save_classifier
from articleflow.sources.store import Store
from articleflow.sources.tables import read_table, stream_table
from articleflow.sources.topic import FolderTopic
from articleflow.streaming import (
    chat,
    dashboards,
    end_to_end,
    enrichment,
    horizon,
    index_dashboard,
    matching,
    publishing,
)
from articleflow.streaming.arrivals import (
    read_arrival_log,
    log_arrivals,
    prefilter_log_by_time,
)
from articleflow.streaming.runner import run_into_store
from tests.support import (
    START_TIME,
    WordVectors,
    assert_same_rows,
    at,
    make_atom_feed,
    document,
    make_fetch,
    make_df,
    land,
    get_executed_plan,
    read_rows,
    make_record,
    collect_rows,
    run_duckdb_query,
    table,
    collect_sorted_tuples,
    turn,
    l2_normalize,
)


class StreamReplayer:
    """Replays tables to a job in randomly ordered batches, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, data_dir: str, work_dir: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir

    def _instalments(self, names: list[str], num_batches: int = 3) -> Iterator[None]:
        for part in range(num_batches):
            for name in names:
                rows = pq.read_table(f"{self.data_dir}/{name}.parquet")
                order = np.random.default_rng(0).permutation(len(rows))
                (self.folder / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(order[part::num_batches]),
                    self.folder / f"{name}.parquet" / f"{part}.parquet",
                )
            yield

    def __call__(self, job: Callable, names: list[str], *args) -> Store:
        for _ in self._instalments(names):
            sources = [
                stream_table(self.spark, str(self.folder), name) for name in names
            ]
            job(
                *sources, *args, f"{self.folder}/output", f"{self.folder}/checkpoint"
            ).awaitTermination()
        return Store(self.spark, f"{self.folder}/output")


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    return StreamReplayer(spark, data_dir, tmp_path)


@pytest.fixture
def places(tmp_path):
    """Return the output and checkpoint paths for a streaming job."""
    return f"{tmp_path}/output", f"{tmp_path}/checkpoint"


def make_record_stream(spark, input_dir: Path, *records: dict):
    return stream_table(
        spark, land(spark, input_dir, topic_records=records), "topic_records"
    )


def test_index_matches_backfill_after_restarts(replay, enricher, data_dir):
    index_df = replay(enrichment.enrich_stream, ["topic_records"], enricher).read(
        "documents"
    )
    columns = ["doc_key", "text", "vector", "category", "unique_keywords"]
    expected_sql = f"SELECT {', '.join(columns)} FROM ({indexing_sql.BACKFILLED_INDEX})"
    assert_same_rows(
        index_df.select(*columns), run_duckdb_query(data_dir, expected_sql)
    )


def test_delivery_runs_are_independent_of_arrival_order(replay, data_dir):
    runs_df = replay(horizon.dedup_within_horizon, ["topic_records"]).read(
        horizon.RUNS_TABLE
    )
    actual_df = runs_df.withColumn("suppressed", col("records") - 1).drop("records")
    assert_same_rows(actual_df, run_duckdb_query(data_dir, streams_sql.DELIVERY_RUNS))


def test_enrichment_join_is_independent_of_arrival_order(replay, data_dir):
    enriched_df = replay(
        matching.join_enrichments, ["topic_records", "article_index"]
    ).read(matching.ENRICHED_TABLE)
    actual_df = enriched_df.select(
        "record_id", "doc_id", "url", "category", "unique_keywords"
    )
    assert_same_rows(
        actual_df, run_duckdb_query(data_dir, streams_sql.ENRICHED_RECORDS)
    )


def test_polled_duplicates_are_counted_across_batches(replay, data_dir):
    pairs_df = replay(matching.pair_deliveries, ["envelope_lines"]).read(
        matching.PAIRS_TABLE
    )
    assert_same_rows(
        pairs_df, run_duckdb_query(data_dir, streams_sql.PAIRED_DELIVERIES)
    )


def test_hourly_counts_include_each_record_once(replay, enricher, data_dir):
    store = replay(
        dashboards.count_categories,
        ["topic_records"],
        enricher.encoder,
        enricher.classifier,
    )
    assert_same_rows(
        store.read(dashboards.COUNTS_TABLE),
        run_duckdb_query(data_dir, streams_sql.HOURLY_CATEGORY_COUNTS),
    )


def test_hourly_counts_drop_text_before_deduplication(
    spark, tmp_path, places, enricher, monkeypatch
):
    monkeypatch.setattr(dashboards, "run_into_store", lambda stream, *_: stream)
    job_args = (
        make_record_stream(spark, tmp_path, make_record(1, "a")),
        enricher.encoder,
        enricher.classifier,
    )
    facts_df = dashboards.count_categories(*job_args, *places)
    assert set(facts_df.columns) == {"hour_start", "category", "subject", "is_text"}


@pytest.mark.parametrize("light", [(True, True), (False, True), (False, False)])
def test_edge_case_counts_match_for_broadcast_and_join_encoders(
    spark, tmp_path, places, enricher, joining_enricher, light
):
    first_batch = [
        make_record(1, "a"),
        make_record(1, "a"),
        make_record(1, "b"),
        make_record(2, ""),
        make_record(3, None),
        make_record(4, "a", None),
    ]
    first_batch += [
        make_record(5, "a") | {"value": None},
        make_record(None, "a"),
        make_record(None, "a"),
    ]
    second_batch = [
        make_record(1, "a"),
        make_record(None, "a"),
        make_record(6, "a"),
        make_record(7, "a", at(hours=1)),
    ]
    classifier = Classifier(enricher.classifier.layers, ("any",) * 5)
    for records, use_broadcast in zip((first_batch, second_batch), light):
        encoder = (enricher if use_broadcast else joining_enricher).encoder
        dashboards.count_categories(
            make_record_stream(spark, tmp_path, *records), encoder, classifier, *places
        ).awaitTermination()
    counts = collect_sorted_tuples(
        Store(spark, places[0]).read(dashboards.COUNTS_TABLE)
    )
    assert counts == [
        (None, "any", 1, 1),
        (START_TIME, "any", 4, 3),
        (at(hours=1), "any", 1, 1),
    ]


def test_late_records_are_dropped_only_for_closed_windows(
    spark, tmp_path, places, enricher
):
    late_records = [make_record(3, "a"), make_record(4, "a", at(hours=9, minutes=30))]
    for records in (
        [make_record(1, "a"), make_record(2, "a", at(hours=10))],
        late_records,
    ):
        job_args = (
            make_record_stream(spark, tmp_path, *records),
            enricher.encoder,
            enricher.classifier,
        )
        dashboards.count_categories(
            *job_args, *places, lateness=timedelta(hours=1)
        ).awaitTermination()
    counts = collect_sorted_tuples(
        Store(spark, places[0]).read(dashboards.COUNTS_TABLE),
        "hour_start",
        "deliveries",
    )
    assert counts == [(START_TIME, 1), (at(hours=9), 1), (at(hours=10), 1)]


def test_late_documents_update_window_rankings(replay, data_dir):
    ranking_df = replay(dashboards.rank_hot_keywords, ["article_index"]).read(
        dashboards.RANKING_TABLE
    )
    assert_same_rows(ranking_df, run_duckdb_query(data_dir, streams_sql.HOT_KEYWORDS))


def test_saved_questions_keep_top_hits_across_batches(
    spark, replay, enricher, data_dir
):
    questions_df = inputs.read_saved_questions(spark, data_dir)
    store = replay(
        dashboards.follow_questions, ["topic_records"], questions_df, enricher.encoder
    )
    hits_df = store.read(dashboards.BEST_HITS_TABLE).selectExpr(
        "query_id request_id", "rank", "doc_id doc_key", "score"
    )
    assert_same_rows(hits_df, run_duckdb_query(data_dir, streams_sql.STANDING_HITS))


def test_late_messages_are_merged_into_sessions(replay, data_dir):
    sessions_df = replay(chat.track_sessions, ["chat_turns"]).read(chat.SESSIONS_TABLE)
    assert_same_rows(sessions_df, run_duckdb_query(data_dir, streams_sql.CHAT_SESSIONS))


def test_dedup_emits_each_text_once_regardless_of_lateness(spark, tmp_path, places):
    first_batch = [
        make_record(1, "a"),
        make_record(1, "a"),
        make_record(2, ""),
        make_record(3, None),
    ]
    for records in (
        first_batch,
        [make_record(4, "a", at(days=900)), make_record(5, "A", at(days=-900))],
    ):
        enrichment.dedup_stream(
            make_record_stream(spark, tmp_path, *records), *places
        ).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(places[0]), "record_id", "text"
    ) == [(1, "a"), (2, ""), (5, "A")]
    assert collect_sorted_tuples(
        streams.dedup_stream(spark, str(tmp_path)), "text"
    ) == [("",), ("A",), ("a",)]
    with pytest.raises(ValueError, match="another checkpoint"):
        enrichment.dedup_stream(
            make_record_stream(spark, tmp_path), places[0], f"{tmp_path}/other"
        )


def test_late_record_merges_runs_after_state_eviction(spark, tmp_path, places):
    first_batch = [
        make_record(1, "a"),
        make_record(2, "a", at(hours=8)),
        make_record(3, "b", at(hours=20)),
    ]
    for records in (
        first_batch,
        [make_record(4, "a", at(hours=4)), make_record(1, "a")],
    ):
        stream = make_record_stream(spark, tmp_path, *records)
        horizon.dedup_within_horizon(
            stream, *places, lateness=timedelta(hours=1)
        ).awaitTermination()
        assert collect_sorted_tuples(
            Store(spark, places[0]).read(horizon.MEMORY_TABLE), "first_seen"
        ) == [(at(hours=20),)]
    runs = collect_sorted_tuples(
        Store(spark, places[0]).read(horizon.RUNS_TABLE).drop("doc_key")
    )
    assert Store(spark, places[0]).read("arrivals").columns == [
        "record_id",
        "time",
        "micros",
    ]
    assert runs == [(START_TIME, at(hours=8), 3), (at(hours=20), at(hours=20), 1)]


@pytest.mark.parametrize(
    "after_commit", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_written_exactly_once_after_crash(
    spark, tmp_path, places, monkeypatch, after_commit
):
    original_commit = Store.commit

    def crash_on_commit(store: Store, **properties) -> None:
        if after_commit:
            original_commit(store, **properties)
        raise RuntimeError("crashed")

    def run_job(*records: dict) -> None:
        ids_df = (
            make_record_stream(spark, tmp_path, *records)
            .select("record_id")
            .dropDuplicates()
        )
        run_into_store(
            ids_df, lambda batch_df, store: store.append("ids", batch_df), *places
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Store, "commit", crash_on_commit)
        run_job(make_record(1, "a"))
    run_job(make_record(1, "a"), make_record(2, "b"))
    assert collect_sorted_tuples(Store(spark, places[0]).read("ids")) == [(1,), (2,)]


def test_each_text_is_indexed_once_across_micro_batches(
    spark, tmp_path, places, enricher
):
    for record_id, text in enumerate("abac"):
        land(spark, tmp_path, topic_records=[make_record(record_id, text)])
    stream = FolderTopic(f"{tmp_path}/topic_records.parquet", files_per_batch=1).read(
        spark, streaming=True
    )
    query = enrichment.enrich_stream(stream, enricher, *places)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 3
    assert collect_sorted_tuples(read_documents(spark, places[0]), "text") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_redeployed_classifier_labels_only_unindexed_texts(
    spark, tmp_path, places, enricher
):
    query = enrichment.enrich_stream(
        make_record_stream(spark, tmp_path, make_record(1, "before")), enricher, *places
    )
    query.awaitTermination()
    load_documents(table(spark, "article_index", [document(9, "loaded")]), places[0])
    compact_index(read_documents(spark, places[0]), Store(spark, places[0]))
    new_classifier = Classifier(enricher.classifier.layers, ("new",) * 5)
    save_classifier(
        f"{tmp_path}/model",
        new_classifier,
        make_df(spark, "category STRING", [("new",)]),
        enricher.encoder,
    )

    stream = make_record_stream(
        spark,
        tmp_path,
        make_record(2, "before"),
        make_record(3, "loaded"),
        make_record(4, "after"),
    )
    enrichment.redeploy_classifier(
        query, stream, enricher, f"{tmp_path}/model", *places
    ).awaitTermination()
    labeled_df = read_documents(spark, places[0]).select(
        "text", col("category") == "new"
    )
    assert collect_sorted_tuples(labeled_df) == [
        ("after", True),
        ("before", False),
        ("loaded", None),
    ]
    assert collect_sorted_tuples(
        Store(spark, places[0]).read(enrichment.EXTERNAL_KEYS_TABLE)
    ) == [(sha256(b"loaded").hexdigest(),)]


def test_invalid_documents_are_indexed_but_not_exported(spark, folder, tiny_dir):
    word = read_rows(tiny_dir, "token_vectors")[0]["token"]
    records = [
        make_record(1, word),
        make_record(2, word),
        make_record(3, f"{word}?", publishedAt="soon"),
        make_record(4, ""),
    ]
    input_dir = land(spark, folder, topic_records=records)
    indexed = collect_sorted_tuples(
        streams.enrich_stream_to_index(spark, input_dir),
        "text",
        "page_content",
        "metadata_text",
    )
    assert indexed == [(text,) * 3 for text in ("", word, f"{word}?")]
    exported = collect_sorted_tuples(
        streams.enrich_stream_to_connector(spark, input_dir), "text", "vector"
    )
    assert exported == [(word, pytest.approx(WordVectors(tiny_dir)(word)))]


@pytest.fixture
def joining_enricher(spark, enricher, tiny_dir):
    """Return an enricher that treats its vocabulary as too large to broadcast, forcing a join."""
    vocabulary_df = read_table(spark, tiny_dir, "token_vectors")
    return replace(
        enricher, encoder=TokenVectorEncoder(vocabulary_df, broadcast_bytes=0)
    )


def test_rejected_text_is_quarantined_and_valid_redelivery_is_exported_once(
    spark, tmp_path, places, joining_enricher, tiny_dir
):
    word = read_rows(tiny_dir, "token_vectors")[0]["token"]
    connector = Connector("parquet", {"path": f"{tmp_path}/engine"})
    for dates in (["soon", "later"], ["2025-03-01", "never"], [None]):
        stream = make_record_stream(
            spark,
            tmp_path,
            *(make_record(hash(date), word, publishedAt=date) for date in dates),
        )
        enrichment.enrich_to_connector(
            stream, joining_enricher, *places, connector=connector
        ).awaitTermination()
    exported = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/engine"), "publishedAt", "vector"
    )
    assert exported == [("2025-03-01", pytest.approx(WordVectors(tiny_dir)(word)))]
    assert collect_sorted_tuples(
        Store(spark, places[0]).read(QUARANTINE_TABLE), "text", "reject_reason"
    ) == [(word, "bad_date")]


def test_category_counts_support_vocabulary_too_large_to_broadcast(
    spark, places, joining_enricher, tiny_dir
):
    models = joining_enricher.encoder, joining_enricher.classifier
    dashboards.count_categories(
        stream_table(spark, tiny_dir, "topic_records"), *models, *places
    ).awaitTermination()
    counts_df = Store(spark, places[0]).read(dashboards.COUNTS_TABLE)
    assert_same_rows(
        counts_df, run_duckdb_query(tiny_dir, streams_sql.HOURLY_CATEGORY_COUNTS)
    )


def expected_dashboard(docs: list[dict]) -> list[dict]:
    rows = []
    for category, doc_count in Counter(
        row["category"] or "unknown" for row in docs
    ).items():
        keywords = [
            row["unique_keywords"] or []
            for row in docs
            if (row["category"] or "unknown") == category
        ]
        top = sorted(
            Counter(chain.from_iterable(map(set, keywords))).items(),
            key=lambda kv: (-kv[1], kv[0]),
        )[:10]
        top_fields = {
            "top_keywords": [keyword for keyword, _ in top],
            "top_counts": [count for _, count in top],
        }
        rows.append(
            {
                "category": category,
                "documents": doc_count,
                "share": doc_count / len(docs),
                **top_fields,
            }
        )
    return rows


def test_dashboard_reflects_enrichment_stream(spark, data_dir):
    expected = expected_dashboard(
        run_duckdb_query(data_dir, indexing_sql.BACKFILLED_INDEX)
    )
    assert_same_rows(streams.live_index_dashboard(spark, data_dir), expected)


def test_restarted_dashboard_reflects_appends_and_compaction(spark, tmp_path, places):
    def add_documents(
        start_id: int, texts: str, keywords: Iterable[str], category: str | None
    ) -> None:
        fields = {"unique_keywords": list(keywords), "category": category}
        rows = [document(n, text, **fields) for n, text in enumerate(texts, start_id)]
        load_documents(table(spark, "article_index", rows), index_path)

    def assert_dashboard_matches_index() -> None:
        index_dashboard.follow_index(spark, index_path, *places).awaitTermination()
        dashboard_df = Store(spark, places[0]).read(index_dashboard.DASHBOARD_TABLE)
        assert_same_rows(
            dashboard_df,
            expected_dashboard(collect_rows(read_documents(spark, index_path))),
        )

    index_path = f"{tmp_path}/index"
    add_documents(0, "pq", "abcdefghijkk", "tech")
    add_documents(2, "r", "", None)
    assert_dashboard_matches_index()
    add_documents(3, "ppp", "kz", "tech")
    add_documents(6, "q", "a", "sport")
    Store(spark, index_path).append("documents", read_documents(spark, index_path))
    assert_dashboard_matches_index()
    compact_index(read_documents(spark, index_path), Store(spark, index_path))
    assert_dashboard_matches_index()


def test_downstream_jobs_read_each_indexed_document_once(spark, tmp_path, places):
    index_path = f"{tmp_path}/index"
    rows = [
        document(1, "a", unique_keywords=["k"]),
        document(2, "refused", unique_keywords=["k"], vector=None),
    ]
    load_conforming(table(spark, "article_index", rows), index_path)
    dashboards.rank_hot_keywords(
        stream_documents(spark, index_path), *places
    ).awaitTermination()
    load_documents(
        table(spark, "article_index", [document(3, "b", unique_keywords=["k"])]),
        index_path,
    )
    compact_index(read_documents(spark, index_path), Store(spark, index_path))
    dashboards.rank_hot_keywords(
        stream_documents(spark, index_path), *places
    ).awaitTermination()
    assert set(
        collect_sorted_tuples(
            Store(spark, places[0]).read(dashboards.RANKING_TABLE),
            "keyword",
            "documents",
        )
    ) == {("k", 2)}


def test_batch_time_ranges_are_pushed_down_to_arrival_log_scan(spark, places):
    store = Store(spark, places[0])
    schema = "time TIMESTAMP"
    log_arrivals(
        store, make_df(spark, schema, [(at(seconds=5 * n),) for n in range(1_000)])
    )
    batch_df = make_df(spark, schema, [(at(seconds=100),), (at(seconds=4_000),)])
    filtered_df = prefilter_log_by_time(
        read_arrival_log(store), batch_df, timedelta(seconds=5)
    )
    assert collect_sorted_tuples(filtered_df) == [
        (at(seconds=center + offset),)
        for center in (100, 4_000)
        for offset in (-5, 0, 5)
    ]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(micros" in get_executed_plan(
        filtered_df
    )


def test_retried_message_is_answered_once(spark, tmp_path, places, tiny_dir):
    retriever = inputs.get_retriever(spark, tiny_dir)
    for turns in (
        [turn(1, 0, "user", "a")],
        [turn(1, 0, "user", "a"), turn(2, 1, "user", None)],
    ):
        stream = stream_table(
            spark, land(spark, tmp_path, chat_turns=turns), "chat_turns"
        )
        chat.answer_chat(
            stream, lambda: retriever, quote_context, *places
        ).awaitTermination()
    assert collect_sorted_tuples(
        Store(spark, places[0]).read(chat.REPLIES_TABLE), "message_id"
    ) == [(1,), (2,)]


def test_articles_round_trip_through_topic(spark, data_dir):
    messages_df = collection.ingest_feeds_to_topic(spark, data_dir).drop(
        "sent_at", "total_results"
    )
    atom_df = collection.normalize_atom_entries(spark, data_dir).selectExpr(
        "'atom' origin", "fetch_id origin_id", "*"
    )
    news_df = collection.normalize_news_items(spark, data_dir).selectExpr(
        "'news' origin", "fetch_id origin_id", "*"
    )
    uploads_df = collection.normalize_uploads(spark, data_dir)
    uploads_df = uploads_df.selectExpr(
        "'upload' origin", "upload_id origin_id", "0 position", "*"
    )
    articles_df = atom_df.union(news_df).unionByName(
        uploads_df, allowMissingColumns=True
    )
    assert_same_rows(messages_df, articles_df.select(*messages_df.columns))


def test_relay_resumes_and_quarantines_malformed_lines(spark, tmp_path, places):
    topic = FolderTopic(places[0])
    envelope = json.dumps({"totalResults": "9", "articles": [{"title": "a"}, None]})
    for line_id, text in enumerate([envelope, envelope[:-1]]):
        line = {
            "line_id": line_id,
            "feed_id": 1,
            "channel": "tcp",
            "received_at": START_TIME,
            "envelope": text,
        }
        stream = stream_table(
            spark, land(spark, tmp_path, envelope_lines=[line]), "envelope_lines"
        )
        publishing.relay_envelopes(stream, topic, places[1]).awaitTermination()
    messages_df = decode_messages(topic.read(spark), with_header=True)
    assert collect_sorted_tuples(
        messages_df, "origin_id", "position", "total_results", "title"
    ) == [(0, 0, "9", "a"), (0, 1, "9", None)]
    assert collect_sorted_tuples(topic.read_refused(spark)) == [
        ("tcp", 1, "unreadable", envelope[:-1].encode())
    ]


def test_search_term_rotation_resumes_after_restart(spark, places):
    feeds_df = table(spark, "feeds", [(1, "atom", "http://feed.example")])
    terms_df = table(spark, "search_terms", [(1, "a"), (2, "b")])
    for _ in range(3):
        publishing.poll_on_schedule(
            feeds_df, terms_df, *places, transport=lambda request: (200, "")
        ).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(places[0]), "tick", "term") == [
        (0, "a"),
        (1, "b"),
        (2, "a"),
    ]


def test_end_to_end_pipeline_retrieves_nearest_articles_and_is_idempotent(
    spark, tmp_path, enricher, tiny_dir
):
    embed = WordVectors(tiny_dir)
    a, b, c, d = list(embed.vectors)[-4:]
    fetches = [
        make_fetch(
            1,
            "atom",
            make_atom_feed(
                f"<summary>{a} {b}</summary>", f"<summary>{d}</summary>", ""
            ),
        ),
        make_fetch(2, "news", json.dumps({"items": [{"snippet": f"{a} {b} {c}"}]})),
        make_fetch(3, "news", "{"),
    ]
    uploads = [
        (n, "title", "author", content, START_TIME)
        for n, content in enumerate([a, a, "?", None])
    ]
    input_dir = land(spark, tmp_path, feed_fetches=fetches, manual_uploads=uploads)
    questions_df = make_df(
        spark, "query_id BIGINT, question STRING", [(1, a), (2, None)]
    )
    for _ in range(2):
        sources = stream_table(spark, input_dir, "feed_fetches"), stream_table(
            spark, input_dir, "manual_uploads"
        )
        hits_df = end_to_end.ingest_and_retrieve(
            *sources, questions_df, enricher, f"{tmp_path}/system"
        )

    texts = sorted(
        [a, f"{a} {b}", f"{a} {b} {c}\n\n", d],
        key=lambda text: -l2_normalize(embed(text)) @ l2_normalize(embed(a)),
    )
    assert collect_sorted_tuples(hits_df, "query_id", "rank", "text") == [
        (1, rank, texts[rank - 1]) for rank in (1, 2, 3)
    ]
    assert read_documents(spark, f"{tmp_path}/system/index").count() == 5
