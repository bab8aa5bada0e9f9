"""Commands that ingest articles from feeds into the topic."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from articleflow.files import read_text
from articleflow.operators.polling import POLL_INTERVALS
from articleflow.plans import collection
from articleflow.sources.http import HttpGet
from articleflow.sources.landing import read_envelope_lines
from articleflow.sources.store import Store
from articleflow.sources.tables import read_parquet, stream_parquet
from articleflow.sources.topic import open_topic
from articleflow.streaming import publishing


def poll(
    spark: SparkSession,
    feeds: str,
    kind: str,
    terms: str,
    fetches: str,
    checkpoint: str,
    once: bool = False,
    headers: str | None = None,
) -> StreamingQuery:
    """Poll the subscribed feeds of one kind on their schedule and record each response or error."""
    if kind not in POLL_INTERVALS:
        raise SystemExit(f"--kind must be one of: {', '.join(POLL_INTERVALS)}")
    feeds_df = read_parquet(spark, feeds, "feeds").filter(col("feed_kind") == kind)
    terms_df = read_parquet(spark, terms, "search_terms")
    poll_interval = None if once else POLL_INTERVALS[kind]
    transport = HttpGet(json.loads(read_text(spark, headers)) if headers else {})
    return publishing.poll_on_schedule(
        feeds_df, terms_df, fetches, checkpoint, poll_interval, transport
    )


def ingest(
    spark: SparkSession,
    fetches: str,
    uploads: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish articles from raw feed responses and manual uploads to the topic."""
    inputs = stream_parquet(spark, fetches, "feed_fetches"), stream_parquet(
        spark, uploads, "manual_uploads"
    )
    return publishing.ingest_feeds(*inputs, open_topic(topic), checkpoint, every)


def pack_atom_polls(
    spark: SparkSession, fetches: str, terms: str, output: str
) -> DataFrame:
    """Write each parseable Atom response as one envelope line."""
    inputs = read_parquet(spark, fetches, "feed_fetches"), read_parquet(
        spark, terms, "search_terms"
    )
    return collection.publish_atom_polls(*inputs, output).groupBy("status").count()


def collect_news(spark: SparkSession, fetches: str, backlog: str) -> str:
    """Append the articles from each news feed's first fetch of the day to the backlog."""
    backlog_df = collection.collect_daily_news(
        read_parquet(spark, fetches, "feed_fetches"), backlog
    )
    return f"The backlog holds {backlog_df.count()} articles"


def serve_backlog(
    spark: SparkSession, backlog: str, output: str, max_pages: int | None = None
) -> str:
    """Write pending backlog articles as envelope lines, ten articles per line."""
    collection.serve_backlog(
        Store(spark, backlog).read(collection.BACKLOG), output, max_pages
    )
    return f"{Store(spark, output).properties['cursor']} articles have been served"


def relay(
    spark: SparkSession,
    lines: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
    json_lines: bool = False,
) -> StreamingQuery:
    """Split incoming envelopes into single-article messages and publish them to the topic."""
    if json_lines:
        envelopes_df = read_envelope_lines(spark, lines, streaming=True)
    else:
        envelopes_df = stream_parquet(spark, lines, "envelope_lines")
    return publishing.relay_envelopes(
        envelopes_df, open_topic(topic), checkpoint, every
    )


def relay_outbox(
    spark: SparkSession, outbox: str, topic: str, checkpoint: str
) -> StreamingQuery:
    """Publish articles from the envelopes added to the outbox since the last run."""
    envelopes_df = read_envelope_lines(
        spark, Store(spark, outbox).pattern(collection.ENVELOPES), streaming=True
    )
    return publishing.relay_envelopes(envelopes_df, open_topic(topic), checkpoint)


def audit_envelopes(
    spark: SparkSession, lines: str, output: str, json_lines: bool = False
) -> DataFrame:
    """Validate each envelope's header against its article list and quarantine malformed lines."""
    envelopes_df = (
        read_envelope_lines(spark, lines)
        if json_lines
        else read_parquet(spark, lines, "envelope_lines")
    )
    return collection.audit_envelopes(envelopes_df, output).groupBy("verdict").count()


def quarantine(spark: SparkSession, topic: str, output: str) -> DataFrame:
    """Quarantine topic records that have no text, along with their raw bytes and rejection reason."""
    return (
        collection.quarantine_records(open_topic(topic).read(spark), output)
        .groupBy("reason")
        .count()
    )
