"""Commands for index search and question answering."""

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from articleflow.operators.answers import Generator, quote_context
from articleflow.operators.embedding import Encoder
from articleflow.operators.filters import (
    FILTER_CONDITIONS,
    apply_filters,
    get_filter_columns,
)
from articleflow.operators.text_search import (
    match_phrase_in_postings,
    match_text_in_postings,
)
from articleflow.operators.vector_search import (
    HIT_COLUMNS,
    DEFAULT_TOP_K,
    nearest,
    filter_valid_vectors,
)
from articleflow.plans.answering import Retriever, answer_questions, complete_prompts
from articleflow.plans.indexing import refresh_vector_cells, load_word_index
from articleflow.sources.external_models import ChatCompletionClient
from articleflow.sources.index import (
    read_documents_with_search_ids,
    require_matching_encoder,
)
from articleflow.sources.models import load_encoder
from articleflow.sources.store import Store, publish_table
from articleflow.sources.tables import read_parquet, stream_parquet
from articleflow.sources.topic import open_topic
from articleflow.streaming import dashboards
from articleflow.streaming.chat import answer_chat


def _read_search_requests(spark: SparkSession, location: str) -> DataFrame:
    return read_parquet(spark, location, "search_requests").withColumnRenamed(
        "request_id", "query_id"
    )


def _read_questions(spark: SparkSession, location: str) -> DataFrame:
    return _read_search_requests(spark, location).select("query_id", "question")


def _build_generator(model_url: str | None, model: str | None) -> Generator:
    if bool(model_url) != bool(model):
        raise SystemExit("--model-url and --model go together")
    return (
        ChatCompletionClient(model_url, model, os.environ.get("MODEL_API_KEY"))
        if model_url
        else quote_context
    )


def _build_retriever(
    spark: SparkSession, index: str, encoder: Encoder, cells: str | None
) -> Retriever:
    if not cells:
        return Retriever.of_index(spark, index, encoder)
    vector_cells = refresh_vector_cells(Store(spark, index), cells)
    return Retriever.of_index(spark, index, encoder).approximate(vector_cells)


def answer(
    spark: SparkSession,
    questions: str,
    index: str,
    encoder: str,
    output: str,
    cells: str | None = None,
    model_url: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Answer a table of questions and write each answer with its supporting documents."""
    llm_client = _build_generator(model_url, model)
    retriever = _build_retriever(spark, index, load_encoder(spark, encoder), cells)
    answers_df = answer_questions(
        _read_questions(spark, questions), retriever, llm_client, output
    )
    return answers_df.select("question", "answer", "error")


def complete(
    spark: SparkSession,
    questions: str,
    index: str,
    encoder: str,
    output: str,
    cells: str | None = None,
    model_url: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write one completion per distinct prompt for a batch of questions; reruns send only new and failed prompts."""
    llm_client = _build_generator(model_url, model)
    retriever = _build_retriever(spark, index, load_encoder(spark, encoder), cells)
    completions_df = complete_prompts(
        retriever.prompts(_read_questions(spark, questions)), llm_client, output
    )
    return completions_df.agg(
        count("answer").alias("answered"), count("error").alias("failed")
    )


def chat(
    spark: SparkSession,
    turns: str,
    index: str,
    encoder: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    cells: str | None = None,
    model_url: str | None = None,
    model: str | None = None,
) -> StreamingQuery:
    """Answer a stream of chat messages, using the latest index snapshot for each."""
    llm_client = _build_generator(model_url, model)
    encoder_model = load_encoder(spark, encoder)
    messages_df = stream_parquet(spark, turns, "chat_turns")
    retriever_factory = partial(_build_retriever, spark, index, encoder_model, cells)
    return answer_chat(
        messages_df, retriever_factory, llm_client, output, checkpoint, every
    )


def search(
    spark: SparkSession, questions: str, index: str, encoder: str, output: str
) -> DataFrame:
    """Run a filtered vector search and write the three nearest documents for each question."""
    index_store = Store(spark, index)
    encoder_model = load_encoder(spark, encoder)
    require_matching_encoder(index_store, encoder_model.describe())
    queries_df = filter_valid_vectors(
        encoder_model.embed(_read_search_requests(spark, questions), "question"),
        encoder_model.dims,
    )
    documents_df = read_documents_with_search_ids(index_store)
    candidates_df = filter_valid_vectors(
        documents_df.select(
            "doc_id", "title", "vector", *get_filter_columns(documents_df)
        ),
        encoder_model.dims,
    )
    return publish_table(
        output,
        "hits",
        nearest(queries_df, candidates_df, DEFAULT_TOP_K, FILTER_CONDITIONS).select(
            *HIT_COLUMNS, "title"
        ),
    )


def search_filters(
    spark: SparkSession, questions: str, index: str, output: str
) -> DataFrame:
    """Write all documents that match each request's source, author, category and time filters."""
    requests_df = read_parquet(spark, questions, "search_requests")
    return publish_table(
        output,
        "hits",
        apply_filters(requests_df, read_documents_with_search_ids(Store(spark, index))),
    )


def search_words(
    spark: SparkSession,
    questions: str,
    postings: str,
    output: str,
    phrase: bool = False,
) -> DataFrame:
    """Search the inverted index and write each question's top BM25 hits or phrase matches."""
    queries_df = _read_questions(spark, questions).withColumnRenamed("question", "text")
    word_index = load_word_index(Store(spark, postings))
    hits_df = (
        match_phrase_in_postings(queries_df, word_index.postings)
        if phrase
        else match_text_in_postings(queries_df, word_index)
    )
    return publish_table(output, "hits", hits_df)


def follow_questions(
    spark: SparkSession,
    topic: str,
    questions: str,
    encoder: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the three nearest articles for each saved question as new topic records arrive."""
    inputs = (
        open_topic(topic).read(spark, streaming=True),
        _read_questions(spark, questions),
        load_encoder(spark, encoder),
    )
    return dashboards.follow_questions(*inputs, output, checkpoint, every)
