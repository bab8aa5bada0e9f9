"""Time-bounded joins of two streams, with one result per row.

Spark's stream-stream join emits every pair for a join key, which explodes on a hot key, and it
can emit unmatched rows only with a watermark, which drops late data. These jobs log both sides
instead, and each micro-batch recomputes only the rows that its new records can affect.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from articleflow.functions.expressions import once
from articleflow.functions.payloads import parse_json_object
from articleflow.functions.text import doc_key
from articleflow.operators.messages import deliveries
from articleflow.scaling.running import count_matches_within
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted
from articleflow.sources.store import Store
from articleflow.streaming.arrivals import (
    read_arrival_log,
    log_arrivals,
    prefilter_log_by_time,
)
from articleflow.streaming.runner import run_into_store

ENRICHMENT_TOLERANCE = timedelta(hours=24)
DUPLICATE_TOLERANCE = timedelta(seconds=10)

ENRICHED_TABLE = "enriched"
PAIRS_TABLE = "pairs"


def join_enrichments(
    records: DataFrame,
    enrichments: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    tolerance: timedelta = ENRICHMENT_TOLERANCE,
) -> StreamingQuery:
    """Join each record to the first indexed document with its text within ``tolerance``, and upsert into ``enriched``."""
    articles = deliveries(records, ["url"]).select(
        *_arrival_columns("record_id", "kafka_timestamp", lit(True)), "doc_key", "url"
    )
    documents = enrichments.withColumn("doc_key", doc_key("text")).select(
        *_arrival_columns("doc_id", "kafka_timestamp", lit(False)),
        "doc_key",
        "category",
        "unique_keywords"
    )

    def enrich_records(batch_df: DataFrame, store: Store) -> None:
        matched, candidates = _log_and_match_arrivals(
            batch_df, store, ["doc_key"], tolerance
        )
        first_matches = (
            matched.select("id", "first_match", "url")
            .toDF("record_id", "doc_id", "url")
            .dropna(subset="doc_id")
        )
        details = candidates.select(
            col("id").alias("doc_id"), "category", "unique_keywords"
        )
        store.upsert(
            ENRICHED_TABLE,
            join_salted(materialize(first_matches), details, ["doc_id"], ["record_id"]),
            ["record_id"],
        )

    arrivals = articles.unionByName(documents, allowMissingColumns=True)
    return run_into_store(arrivals, enrich_records, location, checkpoint, every)


def pair_deliveries(
    lines: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    tolerance: timedelta = DUPLICATE_TOLERANCE,
) -> StreamingQuery:
    """Upsert each pushed envelope into ``pairs`` with its polled duplicate count (``copies``) and first match."""
    channel = col("channel")
    sent_at = parse_json_object(col("envelope"), "STRUCT<`@timestamp`: STRING>")[
        "@timestamp"
    ]
    arrivals = (
        lines.filter(channel.isin("tcp", "poll"))
        .select(
            *_arrival_columns("line_id", "received_at", channel == "tcp"),
            "feed_id",
            once(sent_at, "sent_at")
        )
        .filter(col("sent_at").isNotNull())
    )

    def upsert_pairs(batch_df: DataFrame, store: Store) -> None:
        matched, _ = _log_and_match_arrivals(
            batch_df, store, ["feed_id", "sent_at"], tolerance
        )
        pairs = matched.withColumnsRenamed(
            {"id": "line_id", "matches": "copies", "first_match": "poll_line_id"}
        )
        store.upsert(
            PAIRS_TABLE,
            pairs.select("line_id", "feed_id", "sent_at", "copies", "poll_line_id"),
            ["line_id"],
        )

    return run_into_store(arrivals, upsert_pairs, location, checkpoint, every)


def _arrival_columns(id_col: str, time_col: str, is_left: Column) -> tuple[Column, ...]:
    """Return the columns common to both join sides. Left rows produce results; right rows are match candidates."""
    return (
        col(id_col).alias("id"),
        col(time_col).alias("time"),
        is_left.alias("is_left"),
    )


def _log_and_match_arrivals(
    batch_df: DataFrame, store: Store, join_keys: Sequence[str], tolerance: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Append a micro-batch to the arrival log and recompute the matches it affects.

    Returns the affected left rows, with ``matches`` and ``first_match``, and the candidate right rows.
    """
    is_left = col("is_left")
    arrival_log = read_arrival_log(store)
    arrivals = log_arrivals(store, batch_df.dropDuplicates(["is_left", "id"]))
    left = arrivals.filter(is_left)
    right = arrivals.filter(~is_left)

    def union_logged_rows(
        new_rows: DataFrame, side_filter: Column, other_side: DataFrame
    ) -> DataFrame:
        in_time_range = prefilter_log_by_time(
            arrival_log.filter(side_filter), other_side, tolerance
        )
        candidates = join_salted(
            in_time_range,
            other_side.select(*join_keys).distinct(),
            join_keys,
            ["id"],
            "left_semi",
        )
        return materialize(new_rows.unionByName(candidates).dropDuplicates(["id"]))

    if arrival_log is not None:
        left = union_logged_rows(left, is_left, other_side=right)
        right = union_logged_rows(right, ~is_left, other_side=left)
    return (
        left.join(count_matches_within(left, right, join_keys, tolerance), "id"),
        right,
    )
