"""Queries that run each streaming job until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.streaming import StreamingQuery

from articleflow.operators.answers import Generator, quote_context
from articleflow.queries.inputs import (
    classifier,
    encoder,
    get_enricher,
    request_id,
    get_retriever,
    read_saved_questions,
    source_name,
)
from articleflow.scaling.scratch import new_scratch_location
from articleflow.sources.connectors import read_exported_documents
from articleflow.sources.index import DOCUMENTS_TABLE
from articleflow.sources.store import Store
from articleflow.sources.tables import stream_table, table_location
from articleflow.sources.topic import FolderTopic
from articleflow.streaming import (
    chat,
    dashboards,
    enrichment,
    horizon,
    index_dashboard,
    matching,
)


def _run_job(spark: SparkSession, job: Callable[..., StreamingQuery], *inputs) -> str:
    """Run a streaming job to completion and return its output location."""
    location = new_scratch_location(spark, job.__name__)
    job(*inputs, location, new_scratch_location(spark, "checkpoint")).awaitTermination()
    return location


def _run_and_read_table(
    spark: SparkSession, table: str, job: Callable[..., StreamingQuery], *inputs
) -> DataFrame:
    return Store(spark, _run_job(spark, job, *inputs)).read(table)


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_location(data_dir, "topic_records")).read(
        spark, streaming=True
    )


def enrich_stream_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream over the topic and return the resulting index.

    Each text is stored once with its embedding, category and keywords, regardless of duplicates or late arrivals.
    """
    index = _run_and_read_table(
        spark,
        DOCUMENTS_TABLE,
        enrichment.enrich_stream,
        _read_topic_stream(spark, data_dir),
        get_enricher(spark, data_dir),
    )
    return index.select(
        "doc_key",
        "text",
        "page_content",
        col("metadata")["text"].alias("metadata_text"),
        "vector",
        "category",
        "unique_keywords",
        "url",
        "published_at",
        source_name(),
        "title",
        "kafka_timestamp",
    )


def enrich_stream_to_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents the enrichment stream exports to an external search engine, written here as JSON Lines.

    Documents that violate the index mapping are quarantined instead, since the engine would reject them.
    """
    location = _run_job(
        spark,
        enrichment.enrich_to_connector,
        _read_topic_stream(spark, data_dir),
        get_enricher(spark, data_dir),
    )
    exported = read_exported_documents(
        spark, Store(spark, location).folders(DOCUMENTS_TABLE)
    )
    return exported.select("doc_key", "text", "vector", "category", "unique_keywords")


def live_index_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's document count, share and top ten keywords, updated incrementally from the index."""
    index_location, dashboard_location, checkpoint = (
        new_scratch_location(spark, name)
        for name in ("index", "dashboard", "checkpoint")
    )
    records = _read_topic_stream(spark, data_dir)
    enricher = get_enricher(spark, data_dir)
    enrichment_query = enrichment.enrich_stream(
        records, enricher, index_location, new_scratch_location(spark, "checkpoint")
    )
    dashboard_query = index_dashboard.follow_index(
        spark, index_location, dashboard_location, checkpoint, every="500 milliseconds"
    )
    try:
        enrichment_query.awaitTermination()
        dashboard_query.processAllAvailable()
    finally:
        dashboard_query.stop()
    # A poll that started just before the last commit may have missed it, so run once more to catch up.
    index_dashboard.follow_index(
        spark, index_location, dashboard_location, checkpoint
    ).awaitTermination()
    return Store(spark, dashboard_location).read(index_dashboard.DASHBOARD_TABLE)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic, emitting each text exactly once across batches and restarts, with no time limit."""
    deduplicated = spark.read.parquet(
        _run_job(spark, enrichment.dedup_stream, _read_topic_stream(spark, data_dir))
    )
    return deduplicated.select("doc_key", "text", "record_id", "kafka_timestamp", "url")


def dedup_stream_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each text's deliveries with a maximum gap of four hours and count the suppressed duplicates."""
    sessions = _run_and_read_table(
        spark,
        horizon.RUNS_TABLE,
        horizon.dedup_within_horizon,
        _read_topic_stream(spark, data_dir),
    )
    return sessions.select(
        "doc_key", "first_seen", "last_seen", (col("records") - 1).alias("suppressed")
    )


def join_enrichment_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the category and keywords indexed for its text within one day of its timestamp."""
    index_stream = stream_table(spark, data_dir, "article_index")
    enriched = _run_and_read_table(
        spark,
        matching.ENRICHED_TABLE,
        matching.join_enrichments,
        _read_topic_stream(spark, data_dir),
        index_stream,
    )
    return enriched.select("record_id", "doc_id", "url", "category", "unique_keywords")


def pair_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pushed envelope to its polled copies within ten seconds to detect duplicate deliveries."""
    return _run_and_read_table(
        spark,
        matching.PAIRS_TABLE,
        matching.pair_deliveries,
        stream_table(spark, data_dir, "envelope_lines"),
    )


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain delivery and distinct article counts per hour and predicted category for a live dashboard."""
    inputs = (
        _read_topic_stream(spark, data_dir),
        encoder(spark, data_dir),
        classifier(spark, data_dir),
    )
    return _run_and_read_table(
        spark, dashboards.COUNTS_TABLE, dashboards.count_categories, *inputs
    )


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent keywords per 24-hour window, sliding every six hours."""
    index_stream = stream_table(spark, data_dir, "article_index")
    return _run_and_read_table(
        spark, dashboards.RANKING_TABLE, dashboards.rank_hot_keywords, index_stream
    )


def standing_questions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the three nearest texts for each saved question as articles arrive on the topic."""
    inputs = (
        _read_topic_stream(spark, data_dir),
        read_saved_questions(spark, data_dir),
        encoder(spark, data_dir),
    )
    hits = _run_and_read_table(
        spark, dashboards.BEST_HITS_TABLE, dashboards.follow_questions, *inputs
    )
    return hits.select(request_id(), "rank", col("doc_id").alias("doc_key"), "score")


def chat_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each conversation's transcript and whether it awaits a reply, regardless of message arrival order."""
    return _run_and_read_table(
        spark,
        chat.SESSIONS_TABLE,
        chat.track_sessions,
        stream_table(spark, data_dir, "chat_turns"),
    )


def answer_chat_stream(
    spark: SparkSession, data_dir: str, generator: Generator = quote_context
) -> DataFrame:
    """Generate one reply per incoming user message, using three retrieved documents as context."""
    turns = stream_table(spark, data_dir, "chat_turns")
    retriever = get_retriever(spark, data_dir).approximate()
    replies = _run_and_read_table(
        spark, chat.REPLIES_TABLE, chat.answer_chat, turns, lambda: retriever, generator
    )
    n_hits = size("doc_ids").alias("n_hits")
    return replies.select(
        "message_id", "conv_id", n_hits, "doc_ids", "context", "answer", "error"
    )
