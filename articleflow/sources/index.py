"""The search index: a document store that records its field mapping and the encoder used for its vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
)

from articleflow.schemas import DIMS, INDEX_COLUMNS
from articleflow.sources.store import Store
from articleflow.sources.tables import stream_parquet_path

DOCUMENTS_TABLE = "documents"
QUARANTINE_TABLE = "quarantine"
SIMILARITY = "cosine"
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in INDEX_COLUMNS.items())

# One (field name, source column, mapping type) entry per searchable field.
MAPPING = (
    ("url", "url", "keyword"),
    ("publishedAt", "published_at", "date"),
    ("description", "description", "text"),
    ("source.name", "source.name", "keyword"),
    ("source.id", "source.id", "keyword"),
    ("title", "title", "text"),
    ("urlToImage", "url_to_image", "keyword"),
    ("text", "text", "text"),
    ("author", "author", "keyword"),
    ("metadata", "metadata", "object"),
    ("vector", "vector", "dense_vector"),
)


def ensure_index(spark: SparkSession, location: str, dims: int = DIMS) -> bool:
    """Create an empty index if none exists, and return whether it was created."""
    store = Store(spark, location)
    if store.exists:
        return False
    store.declare(DOCUMENTS_TABLE, _SCHEMA)
    store.commit(mapping=MAPPING, dims=dims, similarity=SIMILARITY)
    return True


def open_index(spark: SparkSession, location: str, dims: int = DIMS) -> Store:
    """Open the index at ``location``, creating it if it does not exist."""
    ensure_index(spark, location, dims)
    return Store(spark, location)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents of an index, with the columns in ``schemas.INDEX_COLUMNS``."""
    return Store(spark, location).read(DOCUMENTS_TABLE)


def with_search_ids(documents: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with a unique, stable id: ``doc_key`` followed by the original ``doc_id``, if any.

    Documents from the topic are deduplicated by text, but loaded documents may be duplicates that differ only by id.
    """
    return documents.withColumn("doc_id", concat_ws("/", "doc_key", "doc_id"))


def read_documents_with_search_ids(index: Store) -> DataFrame:
    """Read documents with the ids used by searches and search structures; see ``with_search_ids``."""
    return with_search_ids(index.read(DOCUMENTS_TABLE))


def stream_documents(spark: SparkSession, location: str) -> DataFrame:
    """Stream the first-read version of every document ever written to an index, in the ``article_index`` format.

    Documents ingested from the topic use ``record_id`` as ``doc_id``. The streaming state holds one id per document.
    """
    stream = stream_parquet_path(
        spark,
        f"{location}/data",
        _SCHEMA,
        recursiveFileLookup="true",
        ignoreMissingFiles="true",
    )
    indexed = stream.filter(
        ~col("_metadata.file_path").contains(f"/table={QUARANTINE_TABLE}/")
    )
    return indexed.dropDuplicates(["doc_key", "doc_id"]).withColumn(
        "doc_id", coalesce("doc_id", "record_id")
    )


def require_matching_encoder(store: Store, encoder_config: dict) -> None:
    """Raise on an encoder mismatch, which would otherwise silently produce meaningless cosine similarities."""
    stored_config = store.properties.get("encoder")
    if stored_config not in (None, encoder_config):
        raise ValueError(
            f"{store.location} was built with encoder {stored_config}, not {encoder_config}"
        )


def describe_mapping(store: Store) -> DataFrame:
    """Return one row per field of the stored mapping, with total (``documents``) and non-null (``filled``) counts."""

    def get_vector_setting(field_type: str, name: str) -> Column:
        return lit(store.properties[name] if field_type == "dense_vector" else None)

    field_stats = (
        struct(
            lit(field).alias("field"),
            lit(field_type).alias("mapping_type"),
            get_vector_setting(field_type, "dims").cast("int").alias("dims"),
            get_vector_setting(field_type, "similarity")
            .cast("string")
            .alias("similarity"),
            count("*").alias("documents"),
            count(column).alias("filled"),
        )
        for field, column, field_type in store.properties["mapping"]
    )
    return (
        store.read(DOCUMENTS_TABLE)
        .agg(array(*field_stats).alias("fields"))
        .select(inline("fields"))
    )
