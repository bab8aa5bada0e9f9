"""Queries that read the topic and report feed and topic delivery metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, octet_length

from articleflow.functions.articles import distinct_keywords
from articleflow.functions.text import doc_key
from articleflow.operators import delivery_reports, messages
from articleflow.operators.stories import group_versions_into_stories
from articleflow.plans.collection import quarantine_records
from articleflow.queries.inputs import documents, records, source_name
from articleflow.scaling.scratch import materialize, new_scratch_location
from articleflow.sources.tables import read_table


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record into flat article columns, with nulls for unparseable fields."""
    return messages.decode_messages(records(spark, data_dir)).select(
        "record_id",
        "kafka_timestamp",
        "sent_at",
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


def quarantine_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records without text for inspection and replay, and return the reason and payload size for each."""
    quarantined = quarantine_records(
        records(spark, data_dir), new_scratch_location(spark, "quarantine")
    )
    return quarantined.select(
        "record_id",
        "feed_id",
        "kafka_timestamp",
        "reason",
        octet_length("value").alias("n_bytes"),
    )


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest article for each text, with its delivery count.

    Articles are deduplicated on exact text, regardless of URL.
    """
    topic_records = records(spark, data_dir)
    articles = messages.deliveries(topic_records, ["url", "source", "title"]).select(
        "doc_key", "text", "record_id", "kafka_timestamp", "url", source_name(), "title"
    )
    # Count separately: counting in the deduplication aggregate would shuffle the full text of every record.
    counts = (
        messages.deliveries(topic_records, [])
        .groupBy("doc_key")
        .agg(count_distinct("record_id").alias("deliveries"))
    )
    return messages.dedup_articles(articles).join(counts, "doc_key")


def attach_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the category and keywords indexed for its text, dropping unmatched records."""
    articles = (
        messages.deliveries(records(spark, data_dir), ["url"])
        .select("record_id", "url", "doc_key")
        .distinct()
    )
    enrichments = documents(spark, data_dir).select(
        doc_key("text").alias("doc_key"),
        "doc_id",
        "category",
        distinct_keywords().alias("unique_keywords"),
    )
    enriched = messages.join_enrichments(materialize(articles), enrichments, "doc_id")
    return enriched.select("record_id", "url", "doc_id", "category", "unique_keywords")


def link_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each text to a story.

    Revisions share a URL and reprints share a text, so a story is a connected component of texts linked by URLs.
    """
    return group_versions_into_stories(
        messages.deliveries(records(spark, data_dir), ["url"])
    )


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls per feed and day by outcome: timed out, failed, unparseable, empty or successful."""
    return delivery_reports.feed_health(read_table(spark, data_dir, "feed_fetches"))


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which search terms still yield new articles and which return only duplicates."""
    fetches = read_table(spark, data_dir, "feed_fetches")
    terms = read_table(spark, data_dir, "search_terms")
    return delivery_reports.search_term_yield(fetches, terms)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each feed's traffic is replayed, invalid, duplicated or new."""
    return delivery_reports.duplicate_deliveries(records(spark, data_dir))


def most_redelivered_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: texts that each make up at least 0.2% of the topic, such as stuck stories or placeholders."""
    return delivery_reports.flooding_texts(records(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-source percentiles of the lag between publication and arrival on the topic."""
    return delivery_reports.ingest_lag(records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order records per feed, to help size streaming state retention."""
    return delivery_reports.late_arrivals(read_table(spark, data_dir, "topic_records"))


def reconcile_topic_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the index, flagging texts that are missing, duplicated or unsearchable."""
    return delivery_reports.reconcile(
        records(spark, data_dir), documents(spark, data_dir)
    )
