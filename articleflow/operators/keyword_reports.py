"""Keyword frequency, trend and co-occurrence reports for indexed documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
)

from articleflow.functions.articles import (
    explode_category_and_source,
    distinct_keywords,
)
from articleflow.functions.dates import utc_week
from articleflow.functions.expressions import elements_after
from articleflow.functions.text import doc_key
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import first_per_group, join_salted, top_per_group


def explode_keywords(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode each document into one row per distinct ``keyword``."""
    return documents.select(
        *passthrough_cols, explode(distinct_keywords()).alias("keyword")
    )


def rank_keywords(counts: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return each group's top ``n`` keywords by ``documents`` count, breaking ties in code point order."""
    top_n = top_per_group(counts, keys, [desc("documents"), "keyword"], n)
    return top_n.select(*keys, "rank", "keyword", "documents")


def top_keywords(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` keywords by document frequency for each category and each source."""
    keys = ["dimension", "bucket"]
    mentions = explode_keywords(documents, "category", "source").select(
        "keyword", explode_category_and_source()
    )
    return rank_keywords(
        mentions.groupBy(*keys, "keyword").agg(count("*").alias("documents")), keys, n
    )


def trending_keywords(documents: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` keywords by week-over-week increase in document count, for each week after the first."""
    mentions = explode_keywords(documents, utc_week("kafka_timestamp").alias("week"))
    weekly_counts = mentions.groupBy("week", "keyword").agg(
        count("*").alias("documents")
    )
    prev_week_window = (
        Window.partitionBy("keyword").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    first_week = documents.select(utc_week(F.min("kafka_timestamp"))).scalar()
    trending = (
        weekly_counts.withColumn(
            "previous", coalesce(F.sum("documents").over(prev_week_window), lit(0))
        )
        .withColumn("gain", col("documents") - col("previous"))
        .filter((col("gain") > 0) & (col("week") > first_week))
    )
    top_n = top_per_group(trending, ["week"], [desc("gain"), "previous", "keyword"], n)
    return top_n.select("week", "rank", "keyword", "documents", "previous", "gain")


def keyword_pairs(documents: DataFrame, min_together: int = 2) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_together`` distinct texts, with their ``lift``.

    Avoids a self-join by generating pairs within each document's short keyword list, after pruning
    infrequent keywords (Apriori; Agrawal and Srikant 1994) and grouping identical lists.
    """
    projected = documents.select(
        doc_key("text").alias("doc_key"), "doc_id", "unique_keywords"
    )
    deduped = materialize(
        first_per_group(projected, ["doc_key"], ["doc_id"]).drop("doc_key")
    )
    mentions = explode_keywords(deduped, "doc_id")
    counts = mentions.groupBy("keyword").agg(count("*").alias("documents"))
    pairs = (
        join_salted(
            mentions,
            counts.filter(col("documents") >= min_together),
            ["keyword"],
            ["doc_id"],
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("keyword", "documents"))).alias("keywords"))
        .groupBy("keywords")
        .count()
        .select("*", posexplode("keywords").alias("place", "a"))
        .withColumn("b", explode(elements_after("keywords", "place")))
        .groupBy(
            col("a.keyword").alias("keyword_a"),
            col("b.keyword").alias("keyword_b"),
            col("a.documents").alias("documents_a"),
            col("b.documents").alias("documents_b"),
        )
        .agg(F.sum("count").alias("together"))
        .filter(col("together") >= min_together)
    )
    expected = (
        col("documents_a").cast("double")
        * col("documents_b")
        / deduped.select(count("*")).scalar()
    )
    lift = col("together") / expected
    return pairs.select(
        "keyword_a",
        "keyword_b",
        "together",
        "documents_a",
        "documents_b",
        lift.alias("lift"),
    )
