"""Helpers that load tables and models from a data directory and prepare them for the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from articleflow.operators.chat import extract_user_questions
from articleflow.operators.classifier import Classifier
from articleflow.operators.documents import Enricher
from articleflow.operators.embedding import Encoder
from articleflow.operators.keywords import get_stopwords
from articleflow.operators.text_search import WordIndex
from articleflow.operators.vector_search import filter_valid_vectors
from articleflow.plans.answering import Retriever
from articleflow.plans.indexing import store_word_index
from articleflow.scaling.scratch import new_scratch_location
from articleflow.scaling.skew import ensure_min_partitions
from articleflow.sources.index import open_index
from articleflow.sources.models import load_encoder, load_enricher
from articleflow.sources.store import Store
from articleflow.sources.tables import read_table, table_location


def encoder(spark: SparkSession, data_dir: str) -> Encoder:
    return load_encoder(spark, table_location(data_dir, "token_vectors"))


def classifier(spark: SparkSession, data_dir: str) -> Classifier:
    return Classifier.from_units(read_table(spark, data_dir, "classifier_units"))


def get_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    return load_enricher(
        spark,
        table_location(data_dir, "token_vectors"),
        table_location(data_dir, "classifier_units"),
    )


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_stopwords(read_table(spark, data_dir, "token_vectors"))


def get_retriever(spark: SparkSession, data_dir: str) -> Retriever:
    return Retriever(documents(spark, data_dir), encoder(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "topic_records"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_index")


def searchable(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``vector`` and the given columns from documents with a valid vector."""
    return filter_valid_vectors(
        documents(spark, data_dir).select("doc_id", "vector", *columns)
    )


def open_new_index(spark: SparkSession) -> Store:
    return open_index(spark, new_scratch_location(spark, "index"))


def build_word_index(spark: SparkSession, data_dir: str) -> WordIndex:
    """Eagerly build an inverted index of the documents and write it to a scratch location."""
    return store_word_index(
        ensure_min_partitions(documents(spark, data_dir)),
        new_scratch_location(spark, "postings"),
    )


def read_saved_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests").withColumnRenamed(
        "request_id", "query_id"
    )


def embed_saved_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the saved questions, dropping those with no in-vocabulary words."""
    return filter_valid_vectors(
        encoder(spark, data_dir).embed(
            read_saved_questions(spark, data_dir), "question"
        )
    )


def read_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user messages from the chat log, deduplicating retries."""
    return extract_user_questions(
        read_table(spark, data_dir, "chat_turns")
    ).dropDuplicates(["query_id"])


def request_id() -> Column:
    return col("query_id").alias("request_id")


def source_name() -> Column:
    return col("source.name").alias("source_name")
