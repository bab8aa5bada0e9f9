"""Commands that build and maintain the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc
from pyspark.sql.streaming import StreamingQuery

from articleflow.operators.messages import deliveries
from articleflow.plans import indexing
from articleflow.sources.connectors import open_connector
from articleflow.sources.index import (
    DOCUMENTS_TABLE,
    ensure_index,
    read_documents_with_search_ids,
)
from articleflow.sources.mapping import export_mapping as write_mapping
from articleflow.sources.models import load_classifier, load_encoder, load_enricher
from articleflow.sources.store import Store
from articleflow.sources.tables import read_parquet
from articleflow.sources.topic import open_topic
from articleflow.streaming import enrichment


def create_index(spark: SparkSession, index: str) -> str:
    """Create an empty index with its mapping if it does not exist."""
    return (
        "Created the index"
        if ensure_index(spark, index)
        else "The index was already there"
    )


def load_index(spark: SparkSession, documents: str, index: str) -> DataFrame:
    """Overwrite the index with pre-enriched documents, quarantining those that fail validation."""
    validated_df = indexing.load_conforming(
        read_parquet(spark, documents, "article_index"), index
    )
    return validated_df.groupBy("reject_reason").count()


def enrich(
    spark: SparkSession,
    topic: str,
    encoder: str,
    classifier: str,
    index: str,
    checkpoint: str,
    every: str | None = None,
    stopwords: str | None = None,
) -> StreamingQuery:
    """Enrich articles from the topic and stream them into the index.

    To deploy a retrained classifier, restart the command with the same checkpoint.
    """
    records_df = open_topic(topic).read(spark, streaming=True)
    enricher = load_enricher(spark, encoder, classifier, stopwords)
    return enrichment.enrich_stream(records_df, enricher, index, checkpoint, every)


def enrich_external(
    spark: SparkSession,
    topic: str,
    encoder: str,
    classifier: str,
    output: str,
    checkpoint: str,
    connector: str | None = None,
    every: str | None = None,
    stopwords: str | None = None,
) -> StreamingQuery:
    """Stream enriched articles from the topic to an external search engine, quarantining documents it would reject."""
    records_df = open_topic(topic).read(spark, streaming=True)
    enricher = load_enricher(spark, encoder, classifier, stopwords)
    sink = connector and open_connector(connector)
    return enrichment.enrich_to_connector(
        records_df, enricher, output, checkpoint, every, sink
    )


def backfill(
    spark: SparkSession,
    topic: str,
    encoder: str,
    classifier: str,
    index: str,
    stopwords: str | None = None,
) -> DataFrame:
    """Rebuild the index from the entire topic."""
    enricher = load_enricher(spark, encoder, classifier, stopwords)
    return (
        indexing.backfill_index(open_topic(topic).read(spark), enricher, index)
        .groupBy("reject_reason")
        .count()
    )


def merge(
    spark: SparkSession,
    topic: str,
    encoder: str,
    classifier: str,
    index: str,
    stopwords: str | None = None,
) -> str:
    """Enrich and insert articles from the topic whose text is not yet indexed."""
    enricher = load_enricher(spark, encoder, classifier, stopwords)
    merged_df = indexing.merge_new_articles(
        open_topic(topic).read(spark), enricher, index
    )
    return f"The index holds {merged_df.count()} documents"


def compact(spark: SparkSession, index: str) -> DataFrame:
    """Rewrite the index, deduplicating documents by text."""
    index_store = Store(spark, index)
    compacted_df = indexing.compact_index(
        index_store.read(DOCUMENTS_TABLE), index_store
    )
    return compacted_df.agg(count("*").alias("kept"), F.sum("removed").alias("removed"))


def reembed(spark: SparkSession, index: str, encoder: str) -> DataFrame:
    """Rewrite the index with embeddings from a different encoder."""
    index_store = Store(spark, index)
    reembedded_df = indexing.reembed_index(
        index_store.read(DOCUMENTS_TABLE), load_encoder(spark, encoder), index_store
    )
    return reembedded_df.groupBy("outcome").agg(
        count("*").alias("documents"), avg("similarity").alias("similarity")
    )


def relabel(
    spark: SparkSession, index: str, encoder: str, classifier: str
) -> DataFrame:
    """Rewrite the index with categories predicted by a different classifier."""
    index_store = Store(spark, index)
    encoder_model = load_encoder(spark, encoder)
    classifier_model = load_classifier(spark, classifier, encoder_model)
    relabeled_df = indexing.relabel_index(
        index_store.read(DOCUMENTS_TABLE), encoder_model, classifier_model, index_store
    )
    return (
        relabeled_df.groupBy("old_category", "category").count().orderBy(desc("count"))
    )


def export(spark: SparkSession, index: str, output: str) -> str:
    """Export the index as JSON Lines for an external vector store and print the output directory."""
    index_store = Store(spark, index)
    indexing.export_index(
        index_store.read(DOCUMENTS_TABLE), output, index_store.properties["dims"]
    )
    return Store(spark, output).folders(DOCUMENTS_TABLE)[0]


def export_mapping(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Write the JSON mapping for an external index and count the documents that violate it, per field."""
    index_store = Store(spark, index)
    return write_mapping(
        index_store.read(DOCUMENTS_TABLE), output, index_store.properties["dims"]
    )


def track_revisions(spark: SparkSession, topic: str, output: str) -> str:
    """Upsert the topic's articles into a table of the latest version per URL."""
    latest_df = indexing.upsert_by_url(
        deliveries(open_topic(topic).read(spark)), output
    )
    return f"The table holds {latest_df.count()} URLs"


def build_postings(spark: SparkSession, index: str, output: str) -> str:
    """Build an inverted index over the title, description and text of the indexed documents."""
    word_index = indexing.store_word_index(
        read_documents_with_search_ids(Store(spark, index)), output
    )
    return f"Stored {word_index.postings.count()} postings"


def build_cells(
    spark: SparkSession, index: str, output: str, update: bool = False
) -> str:
    """Cluster the index's vectors into cells for approximate nearest neighbor search."""
    return f"Stored {len(indexing.refresh_vector_cells(Store(spark, index), output, rebuild=not update).centres)} cells"
