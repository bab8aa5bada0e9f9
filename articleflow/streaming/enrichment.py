"""Streaming jobs that deduplicate and enrich topic records for the search index."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from articleflow.functions.dates import is_unparseable_date
from articleflow.functions.payloads import to_json
from articleflow.operators.documents import (
    Enricher,
    filter_unindexed_articles,
    to_export_schema,
)
from articleflow.operators.messages import deliveries
from articleflow.plans.indexing import append_enriched
from articleflow.scaling.bounded import prefilter
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import deduplicate_stream, repartition_by_keys
from articleflow.sources.connectors import Connector
from articleflow.sources.index import (
    DOCUMENTS_TABLE,
    QUARANTINE_TABLE,
    open_index,
    require_matching_encoder,
)
from articleflow.sources.models import load_classifier
from articleflow.sources.store import Store
from articleflow.streaming.runner import (
    require_exclusive_output_folder,
    run_into_store,
    start,
    get_stream_id,
)

EXTERNAL_KEYS_TABLE = "foreign_keys"


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate a stream of records by text, however late they arrive. The state holds one ``doc_key`` per text."""
    return deduplicate_stream(deliveries(records), ["doc_key"])


def dedup_stream(
    records: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the first article for each distinct text to a Parquet folder."""
    require_exclusive_output_folder(records.sparkSession, location, checkpoint)
    return start(
        deduplicate_deliveries(records)
        .writeStream.format("parquet")
        .option("path", location),
        checkpoint,
        every,
    )


def enrich_stream(
    records: DataFrame,
    enricher: Enricher,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an index, creating it if needed. Documents that violate its mapping are flagged, not dropped.

    Duplicates are dropped before any model runs. The models are not part of the checkpoint.
    """
    spark = records.sparkSession
    require_matching_encoder(
        open_index(spark, location, enricher.encoder.dims), enricher.encoder.describe()
    )

    def add_documents(articles: DataFrame, index: Store) -> None:
        _stage_external_keys(index)
        if EXTERNAL_KEYS_TABLE in index.tables:
            articles = materialize(articles, spark)
            external_keys = prefilter(
                index.read(EXTERNAL_KEYS_TABLE), articles.select("doc_key")
            )
            articles = repartition_by_keys(
                filter_unindexed_articles(articles, external_keys), "doc_key"
            )
        append_enriched(index, articles, enricher)
        index.properties.setdefault("known_contents", {})[get_stream_id(spark)] = (
            index.contents(DOCUMENTS_TABLE)
        )

    return run_into_store(
        deduplicate_deliveries(records), add_documents, location, checkpoint, every
    )


def _stage_external_keys(index: Store) -> None:
    """Stage the keys of the documents that other jobs have added since this stream's last batch.

    The stream's deduplication state covers all other documents, so only these keys need a lookup, and they are read
    from the index just once. They are sorted so that a small batch can skip most of them. Maintenance adds no keys.
    """
    seen_folders = index.properties.get("known_contents", {}).get(
        get_stream_id(index.spark), []
    )
    if set(seen_folders) != set(index.contents(DOCUMENTS_TABLE)):
        added, removed = index.changes(DOCUMENTS_TABLE, seen_folders) or index.changes(
            DOCUMENTS_TABLE, []
        )
        new_keys = materialize(
            added.select("doc_key").subtract(removed.select("doc_key"))
        )
        if not new_keys.isEmpty():
            index.append(EXTERNAL_KEYS_TABLE, new_keys.sort("doc_key"))


def enrich_to_connector(
    records: DataFrame,
    enricher: Enricher,
    location: str,
    checkpoint: str,
    every: str | None = None,
    connector: Connector | None = None,
) -> StreamingQuery:
    """Write deduplicated, enriched documents to an external search engine in the export schema.

    Without a ``connector``, they are appended to the ``documents`` table as JSON. Documents that violate the
    mapping go to the ``quarantine`` table with their rejection reason. Deliveries with an unparseable date are
    deduplicated separately, so a later valid delivery of the same text is still exported.
    """
    flagged = deliveries(records).withColumn(
        "bad_date", is_unparseable_date(col("published_at"))
    )

    def export_batch(articles: DataFrame, store: Store) -> None:
        documents = materialize(enricher.enrich(articles), store.spark)
        is_valid = col("reject_reason").isNull()
        store.append(QUARANTINE_TABLE, documents.filter(~is_valid))
        export_df = to_export_schema(documents.filter(is_valid))
        if connector:
            connector.write(export_df)
        else:
            store.append(
                DOCUMENTS_TABLE,
                export_df.select(to_json(struct("*")).alias("value")),
                "text",
            )

    return run_into_store(
        deduplicate_stream(flagged, ["doc_key", "bad_date"]),
        export_batch,
        location,
        checkpoint,
        every,
    )


def redeploy_classifier(
    active_query: StreamingQuery,
    records: DataFrame,
    enricher: Enricher,
    model_location: str,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Restart an ``enrich_stream`` query with the classifier saved at ``model_location``.

    If the classifier fails to load, the active query keeps running.
    """
    updated_enricher = replace(
        enricher,
        classifier=load_classifier(
            records.sparkSession, model_location, enricher.encoder
        ),
    )
    active_query.stop()
    return enrich_stream(records, updated_enricher, location, checkpoint, every)
