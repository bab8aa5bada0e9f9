"""Commands that report on the index, the topic and the feeds. Each shows its result or writes it to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from articleflow.operators import (
    authors,
    delivery_reports,
    index_reports,
    keyword_reports,
)
from articleflow.operators.messages import deliveries
from articleflow.operators.stories import group_versions_into_stories
from articleflow.sources.index import read_documents_with_search_ids, read_documents
from articleflow.sources.store import Store, publish_table
from articleflow.sources.tables import read_parquet
from articleflow.sources.topic import open_topic

INDEX_REPORTS = {
    "histogram": index_reports.article_histogram,
    "timeline": index_reports.category_timeline,
    "sources": index_reports.top_sources,
    "distinct-counts": index_reports.approx_distinct_counts,
    "fields": index_reports.field_profile,
    "keywords": keyword_reports.top_keywords,
    "trending": keyword_reports.trending_keywords,
    "keyword-pairs": keyword_reports.keyword_pairs,
    "authors": authors.author_profiles,
}
TOPIC_REPORTS = {
    "duplicates": delivery_reports.duplicate_deliveries,
    "floods": delivery_reports.flooding_texts,
    "lag": delivery_reports.ingest_lag,
    "lateness": delivery_reports.late_arrivals,
    "stories": lambda records_df: group_versions_into_stories(
        deliveries(records_df, ["url"])
    ),
}


def _get_report(
    reports: dict[str, Callable], report: str
) -> Callable[[DataFrame], DataFrame]:
    if report not in reports:
        raise SystemExit(f"--report must be one of: {', '.join(reports)}")
    return reports[report]


def _publish_report(report_df: DataFrame, table: str, output: str | None) -> DataFrame:
    return publish_table(output, table, report_df) if output else report_df


def report_index(
    spark: SparkSession, report: str, index: str, output: str | None = None
) -> DataFrame:
    """Compute a dashboard report over the index."""
    return _publish_report(
        _get_report(INDEX_REPORTS, report)(
            read_documents_with_search_ids(Store(spark, index))
        ),
        report,
        output,
    )


def report_topic(
    spark: SparkSession, report: str, topic: str, output: str | None = None
) -> DataFrame:
    """Report on duplicates, latency or stories in the topic."""
    return _publish_report(
        _get_report(TOPIC_REPORTS, report)(open_topic(topic).read(spark)),
        report,
        output,
    )


def report_feeds(
    spark: SparkSession, fetches: str, output: str | None = None
) -> DataFrame:
    """Count polls by feed, day and outcome."""
    return _publish_report(
        delivery_reports.feed_health(read_parquet(spark, fetches, "feed_fetches")),
        "feeds",
        output,
    )


def reconcile(
    spark: SparkSession, topic: str, index: str, output: str | None = None
) -> DataFrame:
    """Reconcile the topic with the index to find missing, duplicate or unsearchable texts."""
    reconciled_df = delivery_reports.reconcile(
        open_topic(topic).read(spark), read_documents(spark, index)
    )
    return _publish_report(reconciled_df, "texts", output).groupBy("state").count()
