"""End-to-end pipeline: ingest raw feeds into the topic, index them, and retrieve supporting articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from articleflow.operators.documents import Enricher
from articleflow.plans.answering import Retriever
from articleflow.scaling.skew import join_salted
from articleflow.sources.topic import FolderTopic
from articleflow.streaming.enrichment import enrich_stream
from articleflow.streaming.publishing import ingest_feeds


def ingest_and_retrieve(
    fetches: DataFrame,
    uploads: DataFrame,
    questions: DataFrame,
    enricher: Enricher,
    location: str,
) -> DataFrame:
    """Update the topic and index under ``location`` from both streams, then retrieve articles for the questions.

    Returns ``(query_id, rank, doc_key, text, category, score)``. A rerun processes only new input.
    """
    spark = questions.sparkSession
    topic = FolderTopic(f"{location}/topic")
    index_location = f"{location}/index"
    checkpoint_dir = f"{location}/checkpoints"
    ingest_feeds(fetches, uploads, topic, f"{checkpoint_dir}/ingest").awaitTermination()
    enrich_stream(
        topic.read(spark, streaming=True),
        enricher,
        index_location,
        f"{checkpoint_dir}/enrich",
    ).awaitTermination()
    retriever = Retriever.of_index(spark, index_location, enricher.encoder)
    hits = join_salted(
        retriever.hits(questions), retriever.documents, ["doc_id"], ["query_id"]
    )
    return hits.select(
        "query_id", "rank", col("doc_id").alias("doc_key"), "text", "category", "score"
    )
