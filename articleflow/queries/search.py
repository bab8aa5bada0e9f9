"""Vector, full-text and filtered search queries over the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from articleflow.functions.articles import category_label, source_label
from articleflow.functions.dates import SECOND, micros, utc_week
from articleflow.functions.expressions import floor_div
from articleflow.functions.text import doc_key
from articleflow.operators import text_search
from articleflow.operators.approximate_search import (
    measure_recall,
    nearest_in_cells,
    build_search_index,
)
from articleflow.operators.chat import USER
from articleflow.operators.filters import (
    FILTER_CONDITIONS,
    apply_filters,
    get_filter_columns,
)
from articleflow.operators.index_reports import compute_retrieval_shares
from articleflow.operators.vector_search import DEFAULT_TOP_K, Condition, nearest
from articleflow.queries.inputs import (
    read_chat_questions,
    documents,
    embed_saved_questions,
    request_id,
    get_retriever,
    read_saved_questions,
    searchable,
    stopwords,
    build_word_index,
)
from articleflow.scaling.skew import ensure_min_partitions
from articleflow.sources.tables import read_table

FUSION_DEPTH = 10
RECALL_CELLS = 16
RECALL_PROBES = (1, 2, 4, 8, 16)


def _read_text_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_saved_questions(spark, data_dir).select(
        "query_id", col("question").alias("text")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(documents(spark, data_dir))


def _rename_to_request_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("query_id", "request_id")


def nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top three documents by cosine similarity for each saved question."""
    hits = nearest(embed_saved_questions(spark, data_dir), searchable(spark, data_dir))
    return hits.select(request_id(), "rank", "doc_id", "score")


def filtered_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest documents that match each saved question's filters.

    Filters are applied before ranking, so a selective filter can still return three hits.
    """
    candidates = searchable(
        spark, data_dir, *get_filter_columns(documents(spark, data_dir))
    )
    hits = nearest(
        embed_saved_questions(spark, data_dir),
        candidates,
        DEFAULT_TOP_K,
        FILTER_CONDITIONS,
    )
    return hits.select(request_id(), "rank", "doc_id", "score")


def nearest_documents_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest documents for each saved question as of the time it was asked.

    ``age_seconds`` is the age of each document at that time.
    """
    as_of_conditions = [Condition("kafka_timestamp", "<=", "asked_at")]
    hits = nearest(
        embed_saved_questions(spark, data_dir),
        searchable(spark, data_dir, "kafka_timestamp"),
        DEFAULT_TOP_K,
        as_of_conditions,
    )
    age = floor_div(
        unix_micros("asked_at") - unix_micros("kafka_timestamp"), micros(SECOND)
    ).alias("age_seconds")
    return hits.join(read_saved_questions(spark, data_dir), "query_id").select(
        request_id(), "rank", "doc_id", "score", age
    )


def approximate_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbors for each question in the chat log.

    Each question is compared only with the documents in its nearest vector cells.
    """
    hits = (
        get_retriever(spark, data_dir)
        .approximate()
        .hits(read_chat_questions(spark, data_dir))
    )
    return hits.withColumnRenamed("query_id", "message_id")


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbors for each searchable document, excluding identical texts."""
    keyed_docs = searchable(spark, data_dir, doc_key("text").alias("doc_key"))
    exclude_same_text = [Condition("doc_key", "!=", "doc_key")]
    search_index = build_search_index(keyed_docs, DEFAULT_TOP_K, exclude_same_text)
    hits = nearest_in_cells(
        keyed_docs.withColumnRenamed("doc_id", "query_id"),
        search_index,
        DEFAULT_TOP_K,
        exclude_same_text,
    )
    return hits.toDF("doc_id", "rank", "related_doc_id", "score")


def measure_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost/recall trade-off of approximate search when probing 1 to 16 of 16 cells."""
    return measure_recall(
        embed_saved_questions(spark, data_dir),
        searchable(spark, data_dir),
        RECALL_CELLS,
        RECALL_PROBES,
    )


def retrieval_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved-question hits and searchable documents per source and category."""
    labeled_docs = searchable(
        spark,
        data_dir,
        source_label().alias("source_name"),
        category_label().alias("category"),
    )
    return compute_retrieval_shares(
        labeled_docs, nearest(embed_saved_questions(spark, data_dir), labeled_docs)
    )


def filter_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match each saved filter on source, author, category and publication time."""
    return apply_filters(
        read_table(spark, data_dir, "search_requests"), documents(spark, data_dir)
    )


def match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 per saved question and field (title, description and text)."""
    return _rename_to_request_id(
        text_search.match_text(
            _read_text_queries(spark, data_dir), _texts(spark, data_dir)
        )
    )


def match_text_in_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of ``match_text`` from the stored inverted index instead of scanning document text."""
    index = build_word_index(spark, data_dir)
    return _rename_to_request_id(
        text_search.match_text_in_postings(_read_text_queries(spark, data_dir), index)
    )


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a saved question as an exact phrase, with the match count and first position."""
    return _rename_to_request_id(
        text_search.match_phrase(
            _read_text_queries(spark, data_dir), _texts(spark, data_dir)
        )
    )


def match_phrase_in_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of ``match_phrase`` from the stored inverted index. Prefer this for many searches."""
    postings = build_word_index(spark, data_dir).postings
    return _rename_to_request_id(
        text_search.match_phrase_in_postings(
            _read_text_queries(spark, data_dir), postings
        )
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three documents for each saved question, combining vector and full-text search.

    The top ten hits of each are merged by reciprocal rank fusion, so the scores need no normalization.
    """
    questions = _read_text_queries(spark, data_dir)
    texts = _texts(spark, data_dir)
    rankings = {
        "vector_rank": nearest(
            embed_saved_questions(spark, data_dir),
            searchable(spark, data_dir),
            FUSION_DEPTH,
        ),
        "text_rank": text_search.match_text(questions, texts, ["text"], FUSION_DEPTH),
    }
    return _rename_to_request_id(text_search.fuse_rankings(rankings, DEFAULT_TOP_K))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved question's matching documents by category, source and week for drill-down panels.

    A document matches if it shares a word other than a stopword with the question.
    """
    terms = text_search.extract_query_terms(
        _read_text_queries(spark, data_dir), stopwords(spark, data_dir)
    )
    week = utc_week("kafka_timestamp").cast("string")
    facets = {"category": category_label(), "source": source_label(), "week": week}
    return _rename_to_request_id(
        text_search.count_facets(terms, documents(spark, data_dir), facets)
    )


def search_term_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chat questions and documents that match each polled search term.

    Terms with many questions and few documents indicate where to collect more articles.
    """
    topics = read_table(spark, data_dir, "search_terms").toDF("query_id", "text")
    user_messages = read_table(spark, data_dir, "chat_turns").filter(
        col("role") == USER
    )
    report = text_search.compute_topic_coverage(
        topics, stopwords(spark, data_dir), user_messages, documents(spark, data_dir)
    )
    return report.withColumnsRenamed({"query_id": "term_id", "text": "term"})
