"""Streaming jobs that answer chat messages and track chat sessions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from articleflow.operators.answers import Generator
from articleflow.operators.chat import (
    extract_user_questions,
    chat_sessions,
    summarize_segments,
)
from articleflow.plans.answering import Retriever, answer
from articleflow.scaling.bounded import prefilter
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import deduplicate_stream
from articleflow.sources.store import Store
from articleflow.streaming.runner import run_into_store

REPLIES_TABLE = "replies"
SEGMENTS_TABLE = "segments"
SESSIONS_TABLE = "sessions"


def answer_chat(
    turns: DataFrame,
    current_retriever: Callable[[], Retriever],
    generator: Generator,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one reply or error per user message to the ``replies`` table, deduplicating retried messages.

    ``current_retriever`` is called for each micro-batch, so it can pick up newly indexed documents.
    """
    unique_questions = deduplicate_stream(extract_user_questions(turns), ["query_id"])

    def append_replies(questions: DataFrame, store: Store) -> None:
        replies = answer(
            materialize(questions, store.spark), current_retriever(), generator
        )
        store.append(
            REPLIES_TABLE,
            replies.withColumnRenamed("query_id", "message_id").drop("prompt"),
        )

    return run_into_store(unique_questions, append_replies, location, checkpoint, every)


def track_sessions(
    turns: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``sessions`` table by upserting each conversation that a micro-batch changes.

    The streaming state has one row per conversation segment, so a new message re-sorts only its own segment.
    """

    def update_sessions(batch: DataFrame, store: Store) -> None:
        updated_segments = materialize(batch, store.spark)
        store.upsert(
            SEGMENTS_TABLE,
            updated_segments.sortWithinPartitions("conv_id"),
            ["conv_id", "segment"],
        )
        conv_ids = updated_segments.select("conv_id").distinct()
        segments = prefilter(store.read(SEGMENTS_TABLE), conv_ids).join(
            conv_ids, "conv_id", "left_semi"
        )
        store.upsert(SESSIONS_TABLE, chat_sessions(segments), ["conv_id"])

    return run_into_store(
        summarize_segments(turns),
        update_sessions,
        location,
        checkpoint,
        every,
        "update",
    )
