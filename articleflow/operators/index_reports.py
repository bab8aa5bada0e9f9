"""Dashboard metrics for indexed documents. Each report pre-aggregates rows before shuffling or ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from articleflow.functions.articles import (
    explode_category_and_source,
    category_label,
    source_label,
)
from articleflow.functions.dates import parse_instant, utc_day, utc_week
from articleflow.functions.expressions import once
from articleflow.functions.text import doc_key
from articleflow.operators.feeds import PARAGRAPH_BREAK
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import top_per_group
from articleflow.schemas import (
    NO_CONTENT,
    NO_DESCRIPTION,
    NO_PUBLISHER,
    NO_TITLE,
    NO_URL,
)

# The default value of each field when it is missing from the feed.
PLACEHOLDERS = {
    "url": NO_URL,
    "published_at": "1970-01-01T00:00:00",
    "description": NO_DESCRIPTION,
    "title": NO_TITLE,
    "url_to_image": None,
    "author": NO_PUBLISHER,
    "text": NO_CONTENT + PARAGRAPH_BREAK,
}
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def article_histogram(documents: DataFrame) -> DataFrame:
    """Count articles per UTC publication day, by category and by source. Rows with unparseable dates are excluded."""
    parsed = documents.select(
        "category", "source", once(parse_instant(col("published_at")), "published")
    )
    buckets = parsed.filter(col("published").isNotNull()).select(
        "published", explode_category_and_source()
    )
    return buckets.groupBy(
        utc_day("published").alias("day"), "dimension", "bucket"
    ).agg(count("*").alias("articles"))


def category_timeline(documents: DataFrame) -> DataFrame:
    """Return gap-filled daily ingestion counts per category, with daily share, 7-day moving average and running total.

    Each window partition has one row per day, so its size is bounded by the date range.
    """
    labeled = documents.select(
        category_label().alias("category"), utc_day("kafka_timestamp").alias("day")
    )
    daily_counts = materialize(labeled.groupBy("category", "day").count())
    date_range = daily_counts.select(sequence(F.min("day"), F.max("day"))).scalar()
    categories = (
        daily_counts.select("category").distinct().withColumn("days", date_range)
    )
    date_spine = categories.select("category", explode("days").alias("day"))
    totals = daily_counts.groupBy("day").agg(F.sum("count").alias("total"))
    gap_filled = date_spine.join(daily_counts, ["category", "day"], "left").join(
        totals, "day", "left"
    )
    article_count = coalesce("count", lit(0))
    category_window = Window.partitionBy("category").orderBy("day")
    return gap_filled.select(
        "category",
        "day",
        article_count.alias("articles"),
        (article_count / col("total")).alias("share"),
        avg(article_count).over(category_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.sum(article_count)
        .over(category_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_total"),
    )


def top_sources(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return each category's top ``n`` sources by distinct text count, with their share of the sum over its sources."""
    counts = documents.groupBy(
        category_label().alias("category"), source_label().alias("source_name")
    ).agg(count_distinct(doc_key("text")).alias("articles"))
    totals = counts.groupBy("category").agg(F.sum("articles").alias("total"))
    top_n = top_per_group(
        counts, ["category"], [desc("articles"), "source_name"], n
    ).join(totals, "category")
    share = col("articles") / col("total")
    return top_n.select(
        "category", "rank", "source_name", "articles", share.alias("share")
    )


def approx_distinct_counts(documents: DataFrame) -> DataFrame:
    """Estimate distinct texts, sources and keywords per week, and merge the weekly HLL sketches into an ``all`` row."""

    def hash_non_null(value: Column) -> Column:
        # HLL sketches ignore empty strings, so hash values first to count them.
        return when(value.isNotNull(), xxhash64(value))

    hashed = documents.select(
        utc_week("kafka_timestamp").cast("string").alias("period"),
        hash_non_null(col("text")).alias("texts"),
        hash_non_null(col("source.name")).alias("sources"),
        "unique_keywords",
    )
    exploded = hashed.select(
        "*", posexplode_outer("unique_keywords").alias("place", "keyword")
    )
    is_first_document_row = coalesce("place", lit(0)) == 0
    sketch_cols = ("texts", "sources", "keywords")
    by_week = exploded.withColumn("keywords", hash_non_null(col("keyword"))).groupBy(
        "period"
    )
    weekly = by_week.agg(
        count_if(is_first_document_row).alias("documents"),
        *(hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in sketch_cols),
    )
    overall = weekly.agg(
        lit("all").alias("period"),
        coalesce(F.sum("documents"), lit(0)).alias("documents"),
        *(hll_union_agg(name).alias(name) for name in sketch_cols),
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_cols)
    return weekly.unionByName(overall).select("period", "documents", *estimates)


def field_profile(documents: DataFrame) -> DataFrame:
    """Count null, empty and placeholder values per source and field."""
    profiles = (
        struct(
            lit(field).alias("field"),
            count("*").alias("documents"),
            count_if(col(field).isNull()).alias("n_null"),
            count_if(col(field) == "").alias("n_empty"),
            count_if(col(field) == lit(placeholder)).alias("n_placeholder"),
        )
        for field, placeholder in PLACEHOLDERS.items()
    )
    grouped = documents.groupBy(source_label().alias("source_name")).agg(
        array(*profiles).alias("profiles")
    )
    return grouped.select("source_name", inline("profiles"))


def compute_retrieval_shares(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Return document counts and hit statistics per ``source_name`` and ``category``, which both inputs must have."""
    keys = ["source_name", "category"]
    hit_stats = hits.groupBy(*keys).agg(
        count("*").alias("hits"),
        count_distinct("query_id").alias("questions"),
        avg("score").alias("mean_score"),
    )
    document_counts = documents.groupBy(*keys).agg(count("*").alias("documents"))
    return document_counts.join(hit_stats, keys, "left").fillna(
        0, ["hits", "questions"]
    )
