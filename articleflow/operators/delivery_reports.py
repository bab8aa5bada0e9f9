"""Delivery quality reports for feeds and the Kafka topic: failures, duplicates, latency and missing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    nullif,
    percentile_approx,
    struct,
    transform,
    unix_micros,
    when,
)

from articleflow.functions.articles import source_label
from articleflow.functions.dates import (
    DAY,
    HOUR,
    SECOND,
    micros,
    parse_instant,
    utc_day,
)
from articleflow.functions.expressions import floor_div, let, once
from articleflow.functions.payloads import parse_atom_entries, parse_json_object
from articleflow.functions.text import doc_key
from articleflow.functions.vectors import is_valid_vector
from articleflow.operators.messages import (
    ARRIVAL_ORDER,
    decode_messages,
    dedup_articles,
    deliveries,
)
from articleflow.operators.polling import (
    POLL_ORDER,
    assign_search_terms,
    number_polls,
    timeout_ms,
)
from articleflow.scaling.running import with_running_aggregates
from articleflow.scaling.scratch import materialize

POLL_OUTCOMES = ("timed_out", "http_error", "unreadable", "empty", "delivered")
FLOOD_SHARE = 0.002
LAG_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _count_articles(kind: Column, body: Column) -> Column:
    """Count the Atom entries or news items in a response. Return null if the body cannot be parsed."""
    news = parse_json_object(
        when(kind == "news", body), "STRUCT<items: ARRAY<STRUCT<title: STRING>>>"
    )
    n_items = let(
        news,
        lambda parsed: when(
            parsed.isNotNull(), coalesce(array_size(parsed["items"]), lit(0))
        ),
    )
    return coalesce(array_size(parse_atom_entries(when(kind == "atom", body))), n_items)


def feed_health(fetches: DataFrame) -> DataFrame:
    """Count polls by outcome and articles received, per feed and UTC day."""
    kind = col("feed_kind")
    status = col("http_status")
    article_count = col("articles")
    timed_out = status.isNull() | coalesce(
        col("elapsed_ms") > timeout_ms(kind), lit(False)
    )
    outcome = (
        when(timed_out, "timed_out")
        .when(status != 200, "http_error")
        .when(article_count.isNull(), "unreadable")
        .when(article_count == 0, "empty")
        .otherwise("delivered")
    )
    accepted_body = when(~timed_out & (status == 200), col("body"))
    polls = fetches.select(
        "*", once(_count_articles(kind, accepted_body), "articles")
    ).withColumn("outcome", outcome)
    return polls.groupBy(
        "feed_id", "feed_kind", utc_day("fetched_at").alias("day")
    ).agg(
        count("*").alias("attempts"),
        *(count_if(col("outcome") == name).alias(name) for name in POLL_OUTCOMES),
        coalesce(F.sum(article_count), lit(0)).alias("articles"),
    )


def search_term_yield(fetches: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each search term's ``polls``, ``entries`` and ``new_texts`` (texts first retrieved by that term)."""
    responses = fetches.filter(col("feed_kind") == "atom").withColumn(
        "entries", parse_atom_entries(col("body"))
    )
    keyed = responses.select(
        "fetch_id", transform("entries.summary", doc_key).alias("keys")
    )
    poll_terms = assign_search_terms(
        number_polls(responses.select("feed_id", *POLL_ORDER)), terms
    )
    polls = materialize(
        poll_terms.select("term_id", *POLL_ORDER).join(keyed, "fetch_id")
    )

    totals = polls.groupBy("term_id").agg(
        count("*").alias("polls"), F.sum(array_size("keys")).alias("entries")
    )
    entries = polls.withColumn("doc_key", explode("keys")).filter(
        col("doc_key").isNotNull()
    )
    first_seen = entries.groupBy("doc_key").agg(
        min_by("term_id", struct(*POLL_ORDER)).alias("term_id")
    )
    new_text_counts = first_seen.groupBy("term_id").agg(count("*").alias("new_texts"))
    report = terms.join(totals, "term_id", "left").join(
        new_text_counts, "term_id", "left"
    )
    return report.fillna(0, ["polls", "entries", "new_texts"])


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Count each feed's rows, distinct records, records with text, distinct texts and texts it delivered first."""
    keyed = decode_messages(records, ["content"]).withColumn(
        "doc_key", doc_key("content")
    )
    text_stats = materialize(
        keyed.groupBy("feed_id", "doc_key").agg(
            count("*").alias("n_rows"),
            count_distinct("record_id").alias("records"),
            F.min(struct(*ARRIVAL_ORDER)).alias("first"),
        )
    )
    has_text = col("doc_key").isNotNull()
    totals = text_stats.groupBy("feed_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("records").alias("records"),
        F.sum(when(has_text, col("records")).otherwise(0)).alias("with_text"),
        count("doc_key").alias("texts"),
    )
    first_seen = (
        text_stats.filter(has_text)
        .groupBy("doc_key")
        .agg(min_by("feed_id", "first").alias("feed_id"))
    )
    new_text_counts = first_seen.groupBy("feed_id").agg(
        count("*").alias("first_delivered")
    )
    report = totals.join(new_text_counts, "feed_id", "left").fillna(
        0, ["first_delivered"]
    )
    return report.withColumn(
        "wasted_share", (col("n_rows") - col("first_delivered")) / col("n_rows")
    )


def flooding_texts(records: DataFrame, share: float = FLOOD_SHARE) -> DataFrame:
    """Find heavy hitters: texts that account for at least ``share`` of all rows with text.

    Counts are exact. Shuffling one key per distinct text is cheap compared with decoding the records,
    and it avoids the single-task merge that a frequent-items sketch would need.
    """
    counts = materialize(
        deliveries(records, []).groupBy("doc_key").agg(count("*").alias("deliveries"))
    )
    total = counts.agg(F.sum("deliveries")).first()[0] or 0
    return counts.filter(col("deliveries") >= share * total).withColumn(
        "total", lit(total).cast("long")
    )


def ingest_lag(records: DataFrame) -> DataFrame:
    """Compute per-source percentiles of the lag, in seconds, from a text's publication to its first arrival."""
    articles = deliveries(records, ["source", "published_at"]).withColumn(
        "source_name", source_label()
    )
    first_arrivals = dedup_articles(
        articles.select("doc_key", *ARRIVAL_ORDER, "published_at", "source_name")
    )
    # The news feed uses the Unix epoch as a sentinel for a missing date.
    published_micros = nullif(unix_micros(parse_instant(col("published_at"))), lit(0))
    lags = first_arrivals.withColumn(
        "lag", (unix_micros("kafka_timestamp") - published_micros) / micros(SECOND)
    )
    summary = lags.groupBy("source_name").agg(
        count("lag").alias("articles"),
        percentile_approx("lag", list(LAG_PERCENTILES.values())).alias("estimates"),
    )
    percentiles = (
        col("estimates")[i].alias(name) for i, name in enumerate(LAG_PERCENTILES)
    )
    return summary.filter(col("articles") > 0).select(
        "source_name", "articles", *percentiles
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Count each feed's out-of-order records and measure their lateness against the latest timestamp seen so far.

    ``record_id`` must reflect arrival order, as broker offsets do. The hashed IDs that
    ``envelopes.to_records`` writes to a directory do not, so those records (with a non-null ``origin``) raise an error.
    """
    if (
        "origin" in records.columns
        and not records.filter(col("origin").isNotNull()).isEmpty()
    ):
        raise ValueError(
            "These records did not come through a broker, so their ids do not tell the order of arrival"
        )
    deduplicated = records.select(
        "feed_id", "record_id", unix_micros("kafka_timestamp").alias("time")
    ).distinct()
    with_running_max = with_running_aggregates(
        deduplicated, ["feed_id"], ["record_id"], newest=("max", col("time"))
    )
    lateness = col("newest") - col("time")
    return with_running_max.groupBy("feed_id").agg(
        count("*").alias("records"),
        count_if(lateness > 0).alias("late"),
        count_if(lateness > micros(HOUR)).alias("over_hour"),
        count_if(lateness > micros(DAY)).alias("over_day"),
        floor_div(F.max(lateness), micros(SECOND)).alias("max_late_seconds"),
    )


def reconcile(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Reconcile the topic with the index, returning each text's record count, document count and ``state``."""
    topic_counts = (
        deliveries(records, [])
        .groupBy("doc_key")
        .agg(count_distinct("record_id").alias("records"))
    )
    index_counts = documents.groupBy(doc_key("text").alias("doc_key")).agg(
        count("*").alias("documents"),
        bool_or(is_valid_vector(col("vector"))).alias("searchable"),
    )
    state = (
        when(col("documents") == 0, "not_indexed")
        .when(~col("searchable"), "unsearchable")
        .when(col("documents") > 1, "duplicated")
        .when(col("records") == 0, "index_only")
        .otherwise("ok")
    )
    joined = topic_counts.join(index_counts, "doc_key", "full").fillna(
        0, ["records", "documents"]
    )
    return joined.select("doc_key", "records", "documents", state.alias("state"))
