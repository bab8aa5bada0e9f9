"""Queries that normalize raw feeds and ingest them into the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from articleflow.operators import feeds
from articleflow.operators.messages import decode_messages
from articleflow.plans import collection
from articleflow.queries.inputs import source_name
from articleflow.scaling.scratch import new_scratch_location
from articleflow.sources.tables import read_table, stream_table
from articleflow.sources.topic import FolderTopic
from articleflow.streaming.publishing import ingest_feeds, relay_envelopes


def _flatten_articles(payloads: DataFrame, id_col: str, *key_cols: str) -> DataFrame:
    return feeds.explode_payload_articles(payloads).select(
        col("origin_id").alias(id_col),
        *key_cols,
        "url",
        "published_at",
        "description",
        source_name(),
        col("source.id").alias("source_id"),
        "title",
        "url_to_image",
        "content",
        "author",
    )


def normalize_atom_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the entries of all well-formed Atom responses to the article schema.

    The summary populates both description and content, text is not trimmed, and authors are comma-separated.
    """
    return _flatten_articles(
        feeds.build_atom_payloads(read_table(spark, data_dir, "feed_fetches")),
        "fetch_id",
        "position",
    )


def normalize_news_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the items of all parseable news responses to the article schema.

    Missing fields are filled with placeholders. The content is the snippet followed by any sub-stories.
    """
    return _flatten_articles(
        feeds.build_news_payloads(read_table(spark, data_dir, "feed_fetches")),
        "fetch_id",
        "position",
    )


def normalize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manual uploads that have a title, an author and content to the article schema.

    The description is a prefix of the content, and the received timestamp is used as the publication time.
    """
    return _flatten_articles(
        feeds.build_upload_payloads(read_table(spark, data_dir, "manual_uploads")),
        "upload_id",
    )


def ingest_feeds_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per article from all responses and uploads, and read the topic back.

    Malformed responses and incomplete uploads are routed to the topic's dead-letter queue.
    """
    topic = FolderTopic(new_scratch_location(spark, "topic"))
    fetches = stream_table(spark, data_dir, "feed_fetches")
    uploads = stream_table(spark, data_dir, "manual_uploads")
    ingest_feeds(
        fetches, uploads, topic, new_scratch_location(spark, "checkpoint")
    ).awaitTermination()
    return decode_messages(topic.read(spark), with_header=True).select(
        "origin",
        "origin_id",
        "position",
        "sent_at",
        "total_results",
        "url",
        "published_at",
        "description",
        source_name(),
        "title",
        "url_to_image",
        "content",
        "author",
    )


def relay_envelopes_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pushed and polled envelopes into single-article messages, publish them, and read the topic back.

    Headers are copied unchanged. An event without articles is emitted as a single message at position -1.
    """
    topic = FolderTopic(new_scratch_location(spark, "topic"))
    lines = stream_table(spark, data_dir, "envelope_lines")
    relay_envelopes(
        lines, topic, new_scratch_location(spark, "checkpoint")
    ).awaitTermination()
    return decode_messages(topic.read(spark), with_header=True).select(
        col("origin_id").alias("line_id"),
        "position",
        "sent_at",
        "status",
        "total_results",
        "url",
        "published_at",
        source_name(),
        "title",
        "author",
        "content",
    )


def poll_atom_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded Atom poll with its assigned search term and outcome.

    Terms are assigned round-robin per feed. Parseable responses are stored as envelope lines.
    """
    fetches = read_table(spark, data_dir, "feed_fetches")
    terms = read_table(spark, data_dir, "search_terms")
    return collection.publish_atom_polls(
        fetches, terms, new_scratch_location(spark, "polls")
    )


def collect_daily_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the articles from each news feed's first daily fetch in order, and return the updated backlog.

    Later fetches on the same day are rejected, even if the first one failed.
    """
    location = new_scratch_location(spark, "backlog")
    collection.load_backlog(read_table(spark, data_dir, "news_backlog"), location)
    backlog = collection.collect_daily_news(
        read_table(spark, data_dir, "feed_fetches"), location
    )
    return backlog.select(
        "seq", "fetch_id", "url", "published_at", source_name(), "title", "content"
    )


def serve_backlog_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the backlog into envelopes of up to ten articles, one row each, including the final empty envelope."""
    return collection.serve_backlog(
        read_table(spark, data_dir, "news_backlog"),
        new_scratch_location(spark, "outbox"),
    )
