"""Streaming jobs that maintain tables for live dashboards.

By default late rows are always counted, so the state of the counting jobs is unbounded. Passing ``lateness``
bounds it with a watermark: windows that ended longer ago than that are closed, and their late rows are dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from articleflow.functions.dates import HOUR, SECOND, floor_time
from articleflow.operators.classifier import Classifier
from articleflow.operators.documents import categorize
from articleflow.operators.embedding import Encoder
from articleflow.operators.keyword_reports import explode_keywords, rank_keywords
from articleflow.operators.messages import deliveries
from articleflow.operators.vector_search import (
    DEFAULT_TOP_K,
    nearest,
    rank_hits,
    filter_valid_vectors,
)
from articleflow.scaling.bounded import prefilter
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import deduplicate_within_batches, repartition_by_keys
from articleflow.sources.store import Store
from articleflow.streaming.runner import run_into_store

COUNTS_TABLE = "counts"
RANKING_TABLE = "ranking"
BEST_HITS_TABLE = "hits"


def _with_optional_watermark(
    df: DataFrame,
    time_col: str,
    lateness: timedelta | None,
    period: timedelta = timedelta(),
) -> DataFrame:
    """If ``lateness`` is set, add a watermark on ``time_col``, which holds the start of a ``period``."""
    return (
        df
        if lateness is None
        else df.withWatermark(time_col, f"{(lateness + period) // SECOND} seconds")
    )


def count_categories(
    records: DataFrame,
    encoder: Encoder,
    classifier: Classifier,
    location: str,
    checkpoint: str,
    every: str | None = None,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the ``counts`` table: ``deliveries`` and distinct ``articles`` per UTC hour and category.

    Each record is exploded into two events for its hour, one keyed by ``record_id`` and one by ``doc_key``. A single
    deduplication of the events serves both counts, and each micro-batch adds its new events to the stored counts.

    With a lightweight encoder, texts are classified map-side, so the events are shuffled without them.
    Otherwise the events keep their text, and each micro-batch classifies its distinct texts as a static DataFrame.
    """

    def build_event(key_col: str, is_text: bool) -> Column:
        return struct(
            col(key_col).cast("string").alias("subject"), lit(is_text).alias("is_text")
        )

    group_keys = ["hour_start", "category"]
    dedup_keys = ["hour_start", "subject"]
    hourly = deliveries(records, []).withColumn(
        "hour_start", floor_time("kafka_timestamp", HOUR)
    )
    exploded = hourly.select(
        "hour_start",
        "text",
        inline(array(build_event("record_id", False), build_event("doc_key", True))),
    )
    if encoder.is_light:
        texts = deduplicate_within_batches(exploded, dedup_keys, bundle_by="text")
        events = categorize(texts, encoder, classifier).select(
            "category", inline("bundle")
        )
    else:
        events = deduplicate_within_batches(exploded, dedup_keys)

    def update_counts(new_events: DataFrame, store: Store) -> None:
        count_exprs = count_if(~col("is_text")).alias("deliveries"), count_if(
            "is_text"
        ).alias("articles")
        sum_exprs = [F.sum(name).alias(name) for name in ("deliveries", "articles")]
        if encoder.is_light:
            batch_counts = new_events.groupBy(*group_keys).agg(*count_exprs)
        else:
            text_counts = new_events.groupBy("hour_start", "text").agg(*count_exprs)
            batch_counts = (
                categorize(text_counts, encoder, classifier)
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        deltas = materialize(batch_counts, store.spark)
        stored_counts = prefilter(
            store.read(COUNTS_TABLE, deltas.schema), deltas.select("hour_start")
        )
        store.upsert(
            COUNTS_TABLE,
            deltas.unionByName(stored_counts).groupBy(*group_keys).agg(*sum_exprs),
            group_keys,
        )

    unique_events = _with_optional_watermark(
        events, "hour_start", lateness, HOUR
    ).dropDuplicates(dedup_keys)
    return run_into_store(unique_events, update_counts, location, checkpoint, every)


def rank_hot_keywords(
    documents: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    lateness: timedelta | None = None,
    window: str = "24 hours",
    slide: str = "6 hours",
    n: int = 5,
) -> StreamingQuery:
    """Maintain the ``ranking`` table: the top ``n`` keywords by document count in each sliding window.

    Counts only increase, so a window's new top keywords are among its stored top keywords and its updated counts.
    """
    counts = (
        explode_keywords(
            _with_optional_watermark(documents, "kafka_timestamp", lateness),
            "kafka_timestamp",
        )
        .groupBy(F.window("kafka_timestamp", window, slide), "keyword")
        .agg(count("*").alias("documents"))
        .select(col("window.start").alias("window_start"), "keyword", "documents")
    )

    def update_ranking(updated_counts: DataFrame, store: Store) -> None:
        stored_ranking = store.read(RANKING_TABLE, updated_counts.schema).select(
            *updated_counts.columns
        )
        candidates = stored_ranking.unionByName(
            rank_keywords(updated_counts, ["window_start"], n).drop("rank")
        )
        latest_counts = candidates.groupBy("window_start", "keyword").agg(
            F.max("documents").alias("documents")
        )
        store.replace(RANKING_TABLE, rank_keywords(latest_counts, ["window_start"], n))

    return run_into_store(counts, update_ranking, location, checkpoint, every, "update")


def follow_questions(
    records: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    location: str,
    checkpoint: str,
    every: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> StreamingQuery:
    """Maintain the ``hits`` table: the ``k`` nearest texts for each ``(query_id, question)``.

    A hit's ``doc_id`` is its text's ``doc_key``. The overall top ``k`` are among the stored hits and
    the batch's hits, so no other state is kept.
    """
    query_vectors = filter_valid_vectors(
        encoder.embed(questions, "question"), encoder.dims
    )

    def update_hits(batch: DataFrame, store: Store) -> None:
        doc_vectors = encoder.embed(
            repartition_by_keys(batch.dropDuplicates(["doc_id"]), "doc_id")
        ).select("doc_id", "vector")
        batch_hits = nearest(
            query_vectors, filter_valid_vectors(doc_vectors, encoder.dims), k
        ).drop("rank")
        candidates = (
            store.read(BEST_HITS_TABLE, batch_hits.schema)
            .select(*batch_hits.columns)
            .unionByName(batch_hits)
        )
        unique_hits = candidates.groupBy("query_id", "doc_id").agg(
            F.max("score").alias("score")
        )
        store.replace(BEST_HITS_TABLE, rank_hits(unique_hits, k))

    texts = deliveries(records, []).select(col("doc_key").alias("doc_id"), "text")
    return run_into_store(texts, update_hits, location, checkpoint, every)
