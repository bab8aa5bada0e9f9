"""Chat history, prompt and answer generation queries. The default generator is an offline stub that quotes context."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from articleflow.operators import chat
from articleflow.operators.answers import HISTORY_PROMPT, Generator, quote_context
from articleflow.plans import answering
from articleflow.queries.inputs import (
    read_chat_questions,
    get_enricher,
    request_id,
    get_retriever,
    read_saved_questions,
)
from articleflow.scaling.scratch import materialize, new_scratch_location
from articleflow.sources.tables import read_table, stream_table
from articleflow.streaming import end_to_end


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transcript per conversation as ``role: text`` lines in turn order, with retries deduplicated."""
    return chat.chat_transcripts(read_table(spark, data_dir, "chat_turns"))


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user message with the conversation history up to and including that message."""
    return chat.chat_history(read_table(spark, data_dir, "chat_turns"))


def build_history_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt from each conversation's latest question, retrieved context and chat history."""
    latest_questions = chat.latest_questions(read_table(spark, data_dir, "chat_turns"))
    questions = materialize(
        latest_questions.withColumnRenamed("message_id", "query_id")
    )
    prompts = (
        get_retriever(spark, data_dir).approximate().prompts(questions, HISTORY_PROMPT)
    )
    return prompts.select(
        "conv_id", col("query_id").alias("message_id"), "history", "doc_ids", "prompt"
    )


def answer_questions(
    spark: SparkSession, data_dir: str, generator: Generator = quote_context
) -> DataFrame:
    """Answer each saved question using its three most similar documents.

    Each question is stored with the retrieved documents, the prompt, and either an answer or the generator's error.
    """
    questions = read_saved_questions(spark, data_dir)
    location = new_scratch_location(spark, "answers")
    answers = answering.answer_questions(
        questions, get_retriever(spark, data_dir), generator, location
    )
    return answers.select(
        request_id(), "question", "doc_ids", "context", "prompt", "answer", "error"
    )


def generate_model_answers(
    spark: SparkSession, data_dir: str, generator: Generator = quote_context
) -> DataFrame:
    """Generate and store a completion, or an error, for the retrieval prompt of each question in the chat log.

    The model is called once per distinct prompt, so repeated questions incur no extra calls.
    """
    prompts = (
        get_retriever(spark, data_dir)
        .approximate()
        .prompts(read_chat_questions(spark, data_dir))
    )
    location = new_scratch_location(spark, "completions")
    completions = answering.complete_prompts(
        prompts.select("query_id", "doc_ids", "prompt"), generator, location
    )
    return completions.withColumnRenamed("query_id", "message_id")


def feeds_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish and index all raw feeds and uploads, then retrieve three articles per saved question."""
    fetches = stream_table(spark, data_dir, "feed_fetches")
    uploads = stream_table(spark, data_dir, "manual_uploads")
    questions = read_saved_questions(spark, data_dir)
    location = new_scratch_location(spark, "system")
    hits = end_to_end.ingest_and_retrieve(
        fetches, uploads, questions, get_enricher(spark, data_dir), location
    )
    return hits.withColumnRenamed("query_id", "request_id")
