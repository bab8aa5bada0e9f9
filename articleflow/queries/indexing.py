"""Queries that create, load and maintain the search index."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from articleflow.operators.documents import origin_id
from articleflow.operators.messages import deliveries
from articleflow.operators.revisions import describe_changes
from articleflow.operators.vector_search import filter_valid_vectors
from articleflow.plans import indexing
from articleflow.queries.inputs import (
    documents,
    encoder,
    get_enricher,
    open_new_index,
    records,
    source_name,
    build_word_index,
)
from articleflow.scaling.scratch import new_scratch_location
from articleflow.scaling.skew import ensure_min_partitions, with_group_size
from articleflow.sources.index import describe_mapping, ensure_index
from articleflow.sources.mapping import export_mapping
from articleflow.sources.store import Store

CELLS_BUILT_AT = datetime(2025, 3, 17, tzinfo=timezone.utc)


def create_index_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load an index, repeat the creation as a no-op, and describe the stored mapping.

    Creation never modifies an existing index, so it is safe to run on every startup.
    """
    location = new_scratch_location(spark, "index")
    ensure_index(spark, location)
    indexing.load_documents(documents(spark, data_dir), location)
    ensure_index(spark, location)
    return describe_mapping(Store(spark, location))


def conform_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document against the index mapping and return its parsed date and any rejection reason.

    Documents with an unparseable date or an invalid vector are quarantined instead of indexed.
    """
    validated = indexing.load_conforming(
        documents(spark, data_dir), new_scratch_location(spark, "index")
    )
    return validated.select("doc_id", "published", "reject_reason")


def backfill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from the full topic in one batch, and return both indexed and rejected documents.

    Each text is enriched once, from its earliest record.
    """
    rebuilt = indexing.backfill_index(
        records(spark, data_dir),
        get_enricher(spark, data_dir),
        new_scratch_location(spark, "index"),
    )
    return rebuilt.select(
        "doc_key",
        "record_id",
        "kafka_timestamp",
        "url",
        source_name(),
        "published",
        "text",
        "vector",
        "category",
        "unique_keywords",
        "reject_reason",
    )


def merge_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and insert texts from the topic that are not yet indexed, and return the merged index.

    Existing documents are unchanged; ``action`` distinguishes them from inserted ones.
    """
    location = new_scratch_location(spark, "index")
    indexing.load_documents(documents(spark, data_dir), location)
    merged = indexing.merge_new_articles(
        records(spark, data_dir), get_enricher(spark, data_dir), location
    )
    action = when(col("doc_id").isNull(), "inserted").otherwise("kept").alias("action")
    return merged.select(
        action,
        origin_id().alias("origin_id"),
        "doc_key",
        "url",
        "kafka_timestamp",
        "category",
    )


def upsert_articles_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic records into the indexed articles, and return each URL's latest version and the action taken.

    Versions are ordered by record timestamp, so a late-arriving older record never overwrites a newer revision.
    """
    location = new_scratch_location(spark, "latest")
    before = indexing.upsert_by_url(documents(spark, data_dir), location)
    after = indexing.upsert_by_url(deliveries(records(spark, data_dir)), location)
    return describe_changes(before, after).select(
        "url", "kafka_timestamp", "title", "text", "action"
    )


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the index without duplicates caused by replays, keeping the earliest document for each text."""
    compacted = indexing.compact_index(
        documents(spark, data_dir), open_new_index(spark)
    )
    return compacted.select(
        "doc_key", "doc_id", "kafka_timestamp", "url", "category", "removed"
    )


def reembed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed the index with the query encoder, and report the similarity between each old and new vector."""
    indexed_docs = ensure_min_partitions(documents(spark, data_dir))
    reembedded = indexing.reembed_index(
        indexed_docs, encoder(spark, data_dir), open_new_index(spark)
    )
    return reembedded.select("doc_id", "vector", "outcome", "similarity")


def export_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each searchable text as JSON with a stable ID for an external vector store, and read the export back."""
    return indexing.export_index(
        documents(spark, data_dir), new_scratch_location(spark, "export")
    ).select(
        "doc_key",
        "url",
        "published_at",
        source_name(),
        "kafka_timestamp",
        "title",
        "page_content",
        col("metadata")["text"].alias("metadata_text"),
        "vector",
        "unique_keywords",
        "category",
    )


def build_text_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index over title, description and text for ranked and phrase search."""
    return build_word_index(spark, data_dir).postings


def build_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into cells and store them for approximate nearest neighbour search.

    Returns each searchable document's cell, the cell size and the document's cosine similarity to the centroid.
    """
    members = indexing.store_vector_cells(
        documents(spark, data_dir), new_scratch_location(spark, "cells")
    ).members
    return with_group_size(members, ["cell"], "cell_size").select(
        "doc_id", "cell", "cell_size", "similarity"
    )


def update_vector_cells(
    spark: SparkSession, data_dir: str, built_at: datetime = CELLS_BUILT_AT
) -> DataFrame:
    """Add documents ingested since the cells were built to their nearest cell, and return all assignments.

    Centroids stay fixed, so new documents become searchable without a rebuild. ``action`` distinguishes added
    documents from existing ones. If no searchable document predates ``built_at``, all are clustered at once.
    """
    indexed_docs = documents(spark, data_dir)
    location = new_scratch_location(spark, "cells")
    initial_docs = filter_valid_vectors(
        indexed_docs.filter(col("kafka_timestamp") < lit(built_at))
    )
    initial_members = indexing.store_vector_cells(
        indexed_docs if initial_docs.isEmpty() else initial_docs, location
    ).members
    members = with_group_size(
        indexing.update_vector_cells(indexed_docs, location).members,
        ["cell"],
        "cell_size",
    )
    with_action = members.join(
        initial_members.select("doc_id", lit("kept").alias("action")), "doc_id", "left"
    )
    return with_action.fillna({"action": "added"}).select(
        "doc_id", "action", "cell", "cell_size", "similarity"
    )


def export_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index mapping for an external search engine, and count mapping violations per field."""
    return export_mapping(
        documents(spark, data_dir),
        f"{new_scratch_location(spark, 'mapping')}/mapping.json",
    )
