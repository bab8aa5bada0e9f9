"""Dashboard metrics over the index. Null categories default to ``unknown`` and null sources to ``No publisher``."""

from pyspark.sql import DataFrame, SparkSession

from articleflow.operators import authors, index_reports, keyword_reports
from articleflow.queries.inputs import documents


def article_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per UTC publication date, by category and by source."""
    return index_reports.article_histogram(documents(spark, data_dir))


def category_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily article counts per category, with share, 7-day moving average and running total."""
    return index_reports.category_timeline(documents(spark, data_dir))


def top_sources_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources per category by distinct text count, with their shares."""
    return index_reports.top_sources(documents(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords by document count for each category and each source."""
    return keyword_reports.top_keywords(documents(spark, data_dir))


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty keywords by week-over-week increase in document count."""
    return keyword_reports.trending_keywords(documents(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least two distinct texts, with their lift."""
    return keyword_reports.keyword_pairs(documents(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's article and coauthor counts, top category, and first-seen and last-seen timestamps."""
    return authors.author_profiles(documents(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text, source and keyword counts per week and overall, for dashboard tiles."""
    return index_reports.approx_distinct_counts(documents(spark, data_dir))


def index_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and placeholder values per source and field."""
    return index_reports.field_profile(documents(spark, data_dir))
