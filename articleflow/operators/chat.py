"""Build chat transcripts with one ``role: text`` line per message, ordered by ``turn`` and ``message_id``.

Conversations are split into segments of a few turns, so collecting, deduplicating and sorting a long
conversation is spread across tasks. Only the rendered text of each segment is merged in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from articleflow.functions.expressions import floor_div
from articleflow.scaling.running import with_row_index
from articleflow.scaling.skew import join_salted, repartition_by_keys

TURNS_PER_SEGMENT = 64
USER = "user"
ASSISTANT = "assistant"


def extract_user_questions(turns: DataFrame) -> DataFrame:
    """Return user messages as ``(query_id, conv_id, question)``. Retries are not deduplicated."""
    questions = turns.filter(col("role") == USER)
    return questions.select(
        col("message_id").alias("query_id"), "conv_id", col("text").alias("question")
    )


def ordered_messages() -> Column:
    """Aggregate a group's messages into a sorted array, deduplicating retries."""
    line = concat("role", lit(": "), coalesce("text", lit("")), lit("\n"))
    return sort_array(
        collect_set(struct("turn", "message_id", "role", line.alias("line")))
    )


def _aggregate_segments(turns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``messages``, their concatenated ``text`` and any ``extra_aggs`` per conversation and ``segment``."""
    segment = floor_div(col("turn").cast("long"), TURNS_PER_SEGMENT).alias("segment")
    segments = turns.groupBy("conv_id", segment).agg(
        ordered_messages().alias("messages"), *extra_aggs
    )
    return segments.withColumn("text", concat_ws("", "messages.line"))


def _message_count() -> Column:
    return size("messages").alias("size")


def _collect_in_segment_order(*columns: str) -> Column:
    """Aggregate ``columns`` into an array of structs sorted by ``segment``."""
    return sort_array(collect_list(struct("segment", *columns)))


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """Return ``n_messages``, ``n_questions`` and the full ``transcript`` for each conversation."""
    conversations = _aggregate_segments(turns).groupBy("conv_id")
    return conversations.agg(
        F.sum(size("messages")).alias("n_messages"),
        F.sum(size(F.filter("messages.role", lambda role: role == USER))).alias(
            "n_questions"
        ),
        concat_ws("", _collect_in_segment_order("text")["text"]).alias("transcript"),
    )


def chat_history(turns: DataFrame) -> DataFrame:
    """Return the ``history`` and ``n_messages`` up to and including each user message.

    Each segment's text is replicated to the later segments of its conversation, so their prefixes can be
    built in parallel. This shuffles far less text than the output contains.
    """
    indexed = with_row_index(
        _aggregate_segments(turns).withColumn("age", -col("segment")),
        ["conv_id"],
        ["age"],
        "later",
    )
    targets = explode(sequence(lit(0), col("later") - 1)).alias("later")
    replicated = indexed.filter(col("later") > 0).select(
        "conv_id", targets, "segment", "text", _message_count()
    )
    aggs = concat_ws("", _collect_in_segment_order("text")["text"]).alias(
        "earlier"
    ), F.sum("size").alias("n_earlier")
    prefixes = (
        repartition_by_keys(replicated, "conv_id", "later")
        .groupBy("conv_id", "later")
        .agg(*aggs)
    )
    with_prefixes = indexed.join(prefixes, ["conv_id", "later"], "left").fillna(
        {"n_earlier": 0}
    )
    exploded = with_prefixes.select(
        "*", posexplode("messages").alias("place", "message")
    )
    message_count = col("place") + 1
    return exploded.filter(col("message.role") == USER).select(
        "message.message_id",
        "conv_id",
        "message.turn",
        (col("n_earlier") + message_count).alias("n_messages"),
        concat_ws("", "earlier", F.slice("messages.line", 1, message_count)).alias(
            "history"
        ),
    )


def latest_questions(turns: DataFrame) -> DataFrame:
    """Return the ``message_id``, ``question`` and ``history`` of each conversation's latest user message."""
    questions = turns.filter(col("role") == USER).select(
        "conv_id", "turn", "message_id", col("text").alias("question")
    )
    order = struct("turn", "message_id")
    latest = questions.groupBy("conv_id").agg(
        F.max(order).alias("last"), max_by("question", order).alias("question")
    )
    context = join_salted(
        turns, latest.drop("question"), ["conv_id"], ["message_id"]
    ).filter(order <= col("last"))
    histories = chat_transcripts(context).select(
        "conv_id", col("transcript").alias("history")
    )
    return latest.join(histories, "conv_id").select(
        "conv_id", "last.message_id", "question", "history"
    )


def _count_replies(roles: Column, next_roles: Column) -> Column:
    """Count the positions ``i`` where ``roles[i]`` is a user and ``next_roles[i + 1]`` is an assistant."""
    shifted = F.slice(next_roles, 2, size(next_roles))
    reply_flags = zip_with(
        roles,
        shifted,
        lambda role, next_role: (role == USER) & next_role.eqNullSafe(ASSISTANT),
    )
    return size(array_remove(reply_flags, False))


def summarize_segments(turns: DataFrame) -> DataFrame:
    """Summarize each segment for ``chat_sessions``. Uses a single aggregation, so it also supports streaming."""
    roles = col("messages.role")
    return _aggregate_segments(turns, F.max("sent_at").alias("last_active")).select(
        *("conv_id", "segment", "text", "last_active", _message_count()),
        roles[0].alias("first_role"),
        element_at(roles, -1).alias("last_role"),
        (
            size(F.filter(roles, lambda role: role == USER))
            - _count_replies(roles, roles)
        ).alias("unanswered"),
    )


def chat_sessions(segments: DataFrame) -> DataFrame:
    """Roll up ``summarize_segments`` into each conversation's ``transcript``, ``last_active`` time and reply status.

    ``unanswered`` counts the user messages that are not immediately followed by an assistant message.
    """
    boundaries = _collect_in_segment_order("first_role", "last_role")
    return segments.groupBy("conv_id").agg(
        F.sum("size").alias("n_messages"),
        F.max("last_active").alias("last_active"),
        (max_by("last_role", "segment") == USER).alias("awaiting_reply"),
        (
            F.sum("unanswered")
            - _count_replies(boundaries["last_role"], boundaries["first_role"])
        ).alias("unanswered"),
        concat_ws("", _collect_in_segment_order("text")["text"]).alias("transcript"),
    )
