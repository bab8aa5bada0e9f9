"""Jobs that build and maintain the search index. Each job commits one new version, or none if it is interrupted.

Jobs that rewrite the index take an open index and the source documents. These usually come from the index itself,
but can be any table with the ``article_index`` schema. Compaction and relabelling preserve concurrent streaming appends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from articleflow.functions.payloads import to_json
from articleflow.operators.classifier import Classifier
from articleflow.operators.documents import (
    Enricher,
    filter_unindexed_articles,
    deduplicate_documents,
    reembed,
    relabel,
    get_searchable_documents,
    to_export_schema,
    to_index_documents,
)
from articleflow.operators.embedding import Encoder
from articleflow.operators.messages import dedup_articles, deliveries
from articleflow.operators.revisions import get_latest_versions, filter_newer_versions
from articleflow.operators.text_search import WordIndex, build_postings, field_totals
from articleflow.operators.vector_cells import VectorCells, build_cells
from articleflow.operators.vector_search import (
    with_packed_vectors,
    filter_valid_vectors,
)
from articleflow.scaling.scratch import cached, materialize
from articleflow.scaling.skew import repartition_by_keys
from articleflow.schemas import DIMS
from articleflow.sources.connectors import read_exported_documents
from articleflow.sources.index import (
    DOCUMENTS_TABLE,
    QUARANTINE_TABLE,
    read_documents_with_search_ids,
    open_index,
    require_matching_encoder,
    with_search_ids,
)
from articleflow.sources.store import Store

LATEST = "latest"
POSTINGS = "postings"
FIELD_TOTALS = "field_totals"
CENTROIDS = "centres"
MEMBERS = "members"


def load_documents(documents: DataFrame, location: str) -> DataFrame:
    """Append pre-enriched documents as is, skipping any already loaded. Those that violate the mapping are flagged."""
    index = open_index(documents.sparkSession, location)
    incoming = to_index_documents(documents, index.properties["dims"])
    index.append(
        DOCUMENTS_TABLE,
        incoming.join(index.read(DOCUMENTS_TABLE), ["doc_key", "doc_id"], "left_anti"),
    )
    index.commit()
    return index.read(DOCUMENTS_TABLE)


def load_conforming(documents: DataFrame, location: str) -> DataFrame:
    """Overwrite the index with the documents that match its mapping, and quarantine the rest. Returns both sets."""
    index = open_index(documents.sparkSession, location)
    return _publish_with_quarantine(
        index, to_index_documents(documents, index.properties["dims"]), encoder=None
    )


def backfill_index(records: DataFrame, enricher: Enricher, location: str) -> DataFrame:
    """Rebuild the index from the whole topic, quarantining documents that violate its mapping. Returns both sets."""
    index = open_index(records.sparkSession, location, enricher.encoder.dims)
    documents = enricher.enrich(_get_earliest_articles(records))
    return _publish_with_quarantine(
        index,
        documents,
        encoder=enricher.encoder.describe(),
        dims=enricher.encoder.dims,
    )


def append_enriched(index: Store, articles: DataFrame, enricher: Enricher) -> None:
    """Enrich new articles and stage them as index documents, one per text, without committing."""
    require_matching_encoder(index, enricher.encoder.describe())
    index.append(DOCUMENTS_TABLE, enricher.enrich(articles))
    index.properties["encoder"] = enricher.encoder.describe()


def merge_new_articles(
    records: DataFrame, enricher: Enricher, location: str
) -> DataFrame:
    """Enrich and insert only the topic's articles whose text is not yet indexed. Returns the full index."""
    index = open_index(records.sparkSession, location, enricher.encoder.dims)
    with cached(_get_earliest_articles(records)) as articles:
        append_enriched(
            index,
            filter_unindexed_articles(articles, index.read(DOCUMENTS_TABLE)),
            enricher,
        )
    index.commit()
    return index.read(DOCUMENTS_TABLE)


def compact_index(documents: DataFrame, index: Store) -> DataFrame:
    """Deduplicate the index, keeping the earliest document per text. Returns it with the duplicates ``removed``."""
    return _rewrite_index(deduplicate_documents(documents), index, ["removed"])


def reembed_index(documents: DataFrame, encoder: Encoder, index: Store) -> DataFrame:
    """Re-embed the index and record the encoder used. Returns the index with ``outcome`` and ``similarity``."""
    reembedded = reembed(documents, encoder)
    return _rewrite_index(
        reembedded,
        index,
        ["outcome", "similarity"],
        encoder=encoder.describe(),
        dims=encoder.dims,
    )


def relabel_index(
    documents: DataFrame, encoder: Encoder, classifier: Classifier, index: Store
) -> DataFrame:
    """Rewrite the index with the categories predicted by ``classifier``. Returns it with an ``old_category`` column."""
    return _rewrite_index(
        relabel(documents, encoder, classifier), index, ["old_category"]
    )


def export_index(documents: DataFrame, location: str, dims: int = DIMS) -> DataFrame:
    """Write one JSON line per searchable text, overwriting any previous export. Returns the export as read back."""
    store = Store(documents.sparkSession, location)
    exported = to_export_schema(get_searchable_documents(documents, dims))
    store.replace(
        DOCUMENTS_TABLE, exported.select(to_json(struct("*")).alias("value")), "text"
    )
    store.commit()
    return read_exported_documents(store.spark, store.folders(DOCUMENTS_TABLE))


def upsert_by_url(articles: DataFrame, location: str) -> DataFrame:
    """Upsert articles by URL, keeping the latest version of each. Returns the updated table."""
    store = Store(articles.sparkSession, location)
    candidates = get_latest_versions(articles)
    store.upsert(
        LATEST,
        filter_newer_versions(candidates, store.read(LATEST, candidates.schema)),
        ["url"],
    )
    store.merge_small_folders()
    store.commit()
    return store.read(LATEST)


def store_word_index(documents: DataFrame, location: str) -> WordIndex:
    """Build and store the inverted index. Files are sorted by term so that lookups can skip most data pages."""
    store = Store(documents.sparkSession, location)
    postings = store.replace(
        POSTINGS, build_postings(documents).sortWithinPartitions("term")
    )
    store.replace(FIELD_TOTALS, field_totals(postings))
    store.commit()
    return load_word_index(store)


def load_word_index(store: Store) -> WordIndex:
    return WordIndex(store.read(POSTINGS), store.read(FIELD_TOTALS))


def store_vector_cells(
    documents: DataFrame, location: str, dims: int = DIMS, **properties
) -> VectorCells:
    """Cluster the searchable documents and store the centroids and cell assignments for approximate search."""
    store = Store(documents.sparkSession, location)
    with cached(
        with_packed_vectors(
            filter_valid_vectors(documents.select("doc_id", "vector"), dims)
        )
    ) as searchable:
        cells = build_cells(searchable, settle=True)
        store.replace(CENTROIDS, cells.centre_table().coalesce(1))
        members = store.replace(MEMBERS, cells.members.sortWithinPartitions("cell"))
    store.commit(**properties)
    return VectorCells(cells.centres, members)


def update_vector_cells(
    documents: DataFrame,
    location: str,
    dims: int = DIMS,
    deleted_ids: DataFrame | None = None,
    **properties
) -> VectorCells:
    """Assign new documents to their nearest stored cell, and remove any ``deleted_ids``.

    Existing centroids are not updated. If there are none, the cells are built from ``documents``.
    """
    store = Store(documents.sparkSession, location)
    if not store.exists or store.read(CENTROIDS).isEmpty():
        return store_vector_cells(documents, location, dims, **properties)
    cells = load_vector_cells(store)
    if deleted_ids is not None and not deleted_ids.isEmpty():
        store.replace(
            MEMBERS,
            store.read(MEMBERS)
            .join(deleted_ids, "doc_id", "left_anti")
            .sortWithinPartitions("cell"),
        )
    # Find the new ids first to avoid shuffling the vectors of documents that are already assigned.
    new_ids = materialize(
        documents.select("doc_id").join(cells.members, "doc_id", "left_anti")
    )
    new_docs = filter_valid_vectors(
        documents.select("doc_id", "vector").join(new_ids, "doc_id", "left_semi"), dims
    )
    store.append(
        MEMBERS, cells.place(with_packed_vectors(new_docs)).sortWithinPartitions("cell")
    )
    store.merge_small_folders()
    store.commit(**properties)
    return VectorCells(cells.centres, store.read(MEMBERS))


def load_vector_cells(store: Store) -> VectorCells:
    """Load the stored cells without refreshing them."""
    return VectorCells.from_tables(
        store.read(CENTROIDS), store.read(MEMBERS).drop("similarity")
    )


def refresh_vector_cells(
    index: Store, location: str, rebuild: bool = False
) -> VectorCells:
    """Incrementally apply the index's inserts and deletes to its stored cells, and return them.

    The cells are rebuilt if none exist, if the index's encoder has changed, or if ``rebuild`` is set.
    """
    saved_state = Store(index.spark, location).properties
    dims = index.properties["dims"]
    state = {
        "encoder": index.properties.get("encoder"),
        "index_contents": index.contents(DOCUMENTS_TABLE),
    }
    can_update = (
        not rebuild
        and "index_contents" in saved_state
        and saved_state["encoder"] == state["encoder"]
    )
    changes = (
        index.changes(DOCUMENTS_TABLE, saved_state["index_contents"])
        if can_update
        else None
    )
    if changes is None:
        store_vector_cells(
            read_documents_with_search_ids(index), location, dims, **state
        )
    elif saved_state != state:
        added, removed = map(with_search_ids, changes)
        update_vector_cells(
            added,
            location,
            dims,
            removed.select("doc_id").join(added, "doc_id", "left_anti"),
            **state
        )
    return load_vector_cells(Store(index.spark, location))


def _get_earliest_articles(records: DataFrame) -> DataFrame:
    return repartition_by_keys(dedup_articles(deliveries(records)), "doc_key")


def _publish_with_quarantine(
    index: Store, documents: DataFrame, **properties
) -> DataFrame:
    """Overwrite the index with valid documents and the quarantine table with rejected ones. Returns their union."""
    target_table = when(col("reject_reason").isNull(), DOCUMENTS_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    index.replace_split([DOCUMENTS_TABLE, QUARANTINE_TABLE], documents, target_table)
    index.commit(**properties)
    return index.read(DOCUMENTS_TABLE).unionByName(index.read(QUARANTINE_TABLE))


def _rewrite_index(
    documents: DataFrame, index: Store, audit_columns: Sequence[str], **properties
) -> DataFrame:
    index_documents = to_index_documents(
        documents, (index.properties | properties)["dims"], audit_columns
    )
    written = index.replace(DOCUMENTS_TABLE, index_documents, remarks=audit_columns)
    index.commit(tidy=not properties, **properties)
    return written
