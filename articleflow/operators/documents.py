"""Enrich articles into index documents, and validate, deduplicate and export those documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, create_map, lit, when

from articleflow.functions.dates import parse_instant
from articleflow.functions.text import doc_key
from articleflow.functions.vectors import cosine, is_valid_vector, vector_fault
from articleflow.operators.classifier import Classifier
from articleflow.operators.embedding import Encoder
from articleflow.operators.keyword_tagger import KeywordTagger
from articleflow.scaling.bounded import would_broadcast
from articleflow.scaling.skew import first_per_group
from articleflow.schemas import DIMS, EXPORT_KEYS, INDEX_COLUMNS


@dataclass(frozen=True)
class Enricher:
    """The models that turn an article into an index document."""

    encoder: Encoder
    classifier: Classifier
    tagger: KeywordTagger

    def enrich(self, articles: DataFrame) -> DataFrame:
        """Convert articles to index documents in one pass. Shuffles only if the encoder is too large to broadcast."""
        categorized = categorize(
            self.tagger.tag(articles), self.encoder, self.classifier
        )
        return to_index_documents(categorized, self.encoder.dims)


def categorize(
    articles: DataFrame, encoder: Encoder, classifier: Classifier
) -> DataFrame:
    """Add the text's ``vector``, its ``category`` and the classifier's version as ``classified_by``."""
    return classifier.classify_texts(articles, encoder).withColumn(
        "classified_by", lit(classifier.version)
    )


def apply_index_mapping(documents: DataFrame, dims: int = DIMS) -> DataFrame:
    """Apply the index mapping: add a ``published`` timestamp, and a ``reject_reason`` for invalid rows."""
    date_error = when(
        col("published_at").isNotNull() & col("published").isNull(), "bad_date"
    )
    parsed = documents.withColumn("published", parse_instant(col("published_at")))
    return parsed.withColumn(
        "reject_reason", coalesce(date_error, vector_fault(col("vector"), dims))
    )


def with_document_keys(documents: DataFrame) -> DataFrame:
    """Add ``doc_key``, ``doc_id`` and ``record_id`` if missing, and drop the columns that duplicate ``text``."""
    ids = {
        "doc_key": doc_key("text"),
        "doc_id": lit(None).cast("bigint"),
        "record_id": lit(None).cast("bigint"),
    }
    missing_cols = {
        name: expr for name, expr in ids.items() if name not in documents.columns
    }
    return documents.withColumns(missing_cols).drop("page_content", "metadata")


def origin_id() -> Column:
    """Return a document's ID in its source store, falling back to its record ID on the topic."""
    return coalesce("doc_id", "record_id")


def to_index_documents(
    documents: DataFrame, dims: int = DIMS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Conform documents to the index schema, followed by any ``extra_cols``.

    Invalid rows are flagged rather than dropped, and missing columns are filled with nulls.
    """
    text_cols = {
        "page_content": col("text"),
        "metadata": create_map(lit("text"), col("text")),
    }
    mapped = apply_index_mapping(
        with_document_keys(documents).withColumns(text_cols), dims
    )
    filled = mapped.withColumns(
        {name: lit(None) for name in INDEX_COLUMNS.keys() - set(mapped.columns)}
    )
    return filled.select(
        *(col(name).cast(dtype) for name, dtype in INDEX_COLUMNS.items()), *extra_cols
    )


def filter_unindexed_articles(articles: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the articles whose text is not already in ``documents``.

    If the article keys can be broadcast, a semi join avoids shuffling a large index at the cost of scanning the
    articles twice. Otherwise the index keys are shuffled anyway, so the articles are scanned and joined only once.
    """
    indexed_keys = documents.select("doc_key").distinct()
    article_keys = articles.select("doc_key")
    if would_broadcast(article_keys):
        indexed_keys = indexed_keys.join(article_keys, "doc_key", "left_semi")
    return articles.join(indexed_keys, "doc_key", "left_anti")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the earliest document for each text, with the number of duplicates dropped in ``removed``."""
    removed_count = (count("*") - 1).alias("removed")
    return first_per_group(
        with_document_keys(documents),
        ["doc_key"],
        ["kafka_timestamp", origin_id()],
        removed_count,
    )


def reembed(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Recompute embeddings, adding an ``outcome`` and the cosine ``similarity`` between the old and new vectors."""
    old, new = col("old_vector"), col("vector")
    outcome = (
        when(~is_valid_vector(new, encoder.dims), "unsearchable")
        .when(is_valid_vector(old, encoder.dims), "replaced")
        .otherwise("repaired")
    )
    embedded = encoder.embed(documents.withColumnRenamed("vector", "old_vector"))
    return embedded.withColumns(
        {"outcome": outcome, "similarity": cosine(old, new, encoder.dims)}
    ).drop("old_vector")


def relabel(
    documents: DataFrame, encoder: Encoder, classifier: Classifier
) -> DataFrame:
    """Reclassify documents by text, keeping the previous label as ``old_category``. Stored vectors are unchanged."""
    renamed = documents.withColumnsRenamed(
        {"vector": "stored_vector", "category": "old_category"}
    )
    return (
        categorize(renamed, encoder, classifier)
        .drop("vector")
        .withColumnRenamed("stored_vector", "vector")
    )


def get_searchable_documents(documents: DataFrame, dims: int = DIMS) -> DataFrame:
    """Return the first document with a valid vector for each text, in the index schema."""
    searchable = with_document_keys(documents).filter(
        is_valid_vector(col("vector"), dims)
    )
    return to_index_documents(
        first_per_group(searchable, ["doc_key"], [origin_id()]), dims
    )


def to_export_schema(documents: DataFrame) -> DataFrame:
    """Select and rename stored document columns to the schema that external vector stores and retrievers expect."""
    return documents.select(
        *(col(column).alias(key) for column, key in EXPORT_KEYS.items())
    )
