"""Commands for monitoring streams, running named queries and inspecting stores."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from articleflow.functions.dates import HOUR
from articleflow.queries.catalog import QUERIES, summary
from articleflow.sources.index import stream_documents
from articleflow.sources.models import load_classifier, load_encoder
from articleflow.sources.store import Store
from articleflow.sources.tables import stream_parquet
from articleflow.sources.topic import open_topic
from articleflow.streaming import (
    chat,
    dashboards,
    enrichment,
    horizon,
    index_dashboard,
    matching,
)


def _stream_topic_records(spark: SparkSession, topic: str) -> DataFrame:
    return open_topic(topic).read(spark, streaming=True)


def _read_document_stream(spark: SparkSession, location: str) -> DataFrame:
    is_index = Store(spark, location).exists
    return (
        stream_documents(spark, location)
        if is_index
        else stream_parquet(spark, location, "article_index")
    )


def _watermark_delay(hours: float | None) -> timedelta | None:
    return None if hours is None else timedelta(hours=hours)


def dedup(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate the topic by text, appending each text to a Parquet directory exactly once."""
    return enrichment.dedup_stream(
        _stream_topic_records(spark, topic), output, checkpoint, every
    )


def dedup_within_horizon(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    horizon_hours: float = horizon.HORIZON / HOUR,
    lateness_hours: float = horizon.LATENESS / HOUR,
) -> StreamingQuery:
    """Deduplicate to one row per text and session window, expiring the state of inactive texts."""
    durations = timedelta(hours=horizon_hours), timedelta(hours=lateness_hours)
    return horizon.dedup_within_horizon(
        _stream_topic_records(spark, topic), output, checkpoint, every, *durations
    )


def join_enrichments(
    spark: SparkSession,
    topic: str,
    documents: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join topic records with the categories and keywords that arrive within a day of them."""
    return matching.join_enrichments(
        _stream_topic_records(spark, topic),
        _read_document_stream(spark, documents),
        output,
        checkpoint,
        every,
    )


def pair_deliveries(
    spark: SparkSession,
    lines: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match each pushed envelope with its polled copies."""
    return matching.pair_deliveries(
        stream_parquet(spark, lines, "envelope_lines"), output, checkpoint, every
    )


def count_categories(
    spark: SparkSession,
    topic: str,
    encoder: str,
    classifier: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    close_after_hours: float | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of the topic's articles per predicted category."""
    encoder_model = load_encoder(spark, encoder)
    inputs = (
        _stream_topic_records(spark, topic),
        encoder_model,
        load_classifier(spark, classifier, encoder_model),
    )
    return dashboards.count_categories(
        *inputs, output, checkpoint, every, _watermark_delay(close_after_hours)
    )


def hot_keywords(
    spark: SparkSession,
    documents: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    close_after_hours: float | None = None,
) -> StreamingQuery:
    """Maintain the top five keywords for each 24-hour window."""
    documents_df = _read_document_stream(spark, documents)
    return dashboards.rank_hot_keywords(
        documents_df, output, checkpoint, every, _watermark_delay(close_after_hours)
    )


def follow_index(
    spark: SparkSession,
    index: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a dashboard of categories and their top keywords as the index is updated."""
    return index_dashboard.follow_index(spark, index, output, checkpoint, every)


def track_sessions(
    spark: SparkSession,
    turns: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the transcript and waiting status of each chat session."""
    return chat.track_sessions(
        stream_parquet(spark, turns, "chat_turns"), output, checkpoint, every
    )


def list_queries() -> str:
    """List the named queries."""
    return "\n".join(
        f"{name:32}{summary(query_fn)}" for name, query_fn in QUERIES.items()
    )


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | str:
    """Run a named query on a directory of input tables, and show the result or write it to a new Parquet directory."""
    if name not in QUERIES:
        raise SystemExit(f"There is no query '{name}'; see list-queries")
    result_df = QUERIES[name](spark, data)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return f"Wrote {output}"


def show(spark: SparkSession, store: str, table: str | None = None) -> DataFrame | str:
    """List a store's tables and their directories, or show rows from one table."""
    table_store = Store(spark, store)
    if table:
        return table_store.read(table)
    return "\n".join(
        f"{name}\t{folder}"
        for name in table_store.tables
        for folder in table_store.folders(name)
    )


def list_unused(spark: SparkSession, store: str) -> str:
    """List unreferenced paths from a store's earlier versions. They can be deleted while no job is using the store."""
    return "\n".join(Store(spark, store).unused())
