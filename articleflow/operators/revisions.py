"""Track the latest version of each article by URL, so that a revision replaces the older text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from articleflow.functions.articles import has_url
from articleflow.operators.documents import with_document_keys, origin_id

_VERSION_COLUMNS = (
    "doc_key",
    "kafka_timestamp",
    "doc_id",
    "record_id",
    "published_at",
    "description",
    "source",
    "title",
    "url_to_image",
    "author",
    "text",
)


def _version_sort_key() -> Column:
    """Build a sort key where later versions sort higher. Ties prefer Kafka records to loaded documents, then larger IDs."""
    return struct(
        "kafka_timestamp",
        col("record_id").isNotNull().alias("from_topic"),
        origin_id().alias("id"),
    )


def get_latest_versions(articles: DataFrame) -> DataFrame:
    """Return the latest version for each valid URL. Input rows must have a ``doc_id`` or a ``record_id``."""
    latest = max_by(struct(*_VERSION_COLUMNS), _version_sort_key()).alias("latest")
    return (
        with_document_keys(articles)
        .filter(has_url())
        .groupBy("url")
        .agg(latest)
        .select("url", "latest.*")
    )


def filter_newer_versions(candidates: DataFrame, current: DataFrame) -> DataFrame:
    """Return the candidates that have a new URL or are newer than that URL's current version."""
    joined = candidates.join(
        current.select("url", _version_sort_key().alias("held")), "url", "left"
    )
    return joined.filter(
        col("held").isNull() | (_version_sort_key() > col("held"))
    ).drop("held")


def describe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` with its ``action`` relative to ``before``: inserted, updated or unchanged."""
    previous_key = col("earlier_key")
    action = (
        when(previous_key.isNull(), "inserted")
        .when(previous_key != col("doc_key"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.select("url", col("doc_key").alias("earlier_key")), "url", "left"
    )
    return joined.withColumn("action", action).drop("earlier_key")
