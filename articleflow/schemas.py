"""Shared constants and explicit schemas as Spark DDL. No job infers a schema."""

from collections.abc import Sequence

DIMS = 384
SEED = 42
CATEGORIES = ("business", "tech", "sport", "other", "politics")

# Placeholder values for missing fields in news feed articles.
NO_URL = "No URL available"
NO_TITLE = "No title available"
NO_DESCRIPTION = "No description available"
NO_CONTENT = "No content available"
NO_PUBLISHER = "No publisher"
UNKNOWN_CATEGORY = "unknown"

SOURCE_SCHEMA = "STRUCT<name: STRING, id: STRING>"

# Maps article column names to their JSON keys.
ARTICLE_KEYS = {
    "url": "url",
    "published_at": "publishedAt",
    "description": "description",
    "source": "source",
    "title": "title",
    "url_to_image": "urlToImage",
    "content": "content",
    "author": "author",
}
ARTICLE_COLUMNS = tuple(ARTICLE_KEYS)


def article_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema of a JSON article with the given columns."""
    fields = (
        f"{ARTICLE_KEYS[column]}: {SOURCE_SCHEMA if column == 'source' else 'STRING'}"
        for column in columns
    )
    return f"STRUCT<{', '.join(fields)}>"


def message_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema of a message, which is an envelope containing a single article."""
    header = (
        "`@timestamp`: STRING, timestamp: STRING, status: STRING, totalResults: STRING"
    )
    return f"STRUCT<{header}, articles: {article_schema(columns)}>"


JSON_ARTICLE_SCHEMA = article_schema(ARTICLE_COLUMNS)
ENVELOPE_SCHEMA = f"""STRUCT<
    `@timestamp`: STRING, `@version`: STRING, status: STRING, totalResults: STRING,
    articles: ARRAY<{JSON_ARTICLE_SCHEMA}>>"""

NEWS_RESPONSE_SCHEMA = """STRUCT<items: ARRAY<STRUCT<
    title: STRING, snippet: STRING, publisher: STRING, timestamp: STRING, newsUrl: STRING,
    images: STRUCT<thumbnail: STRING>, subnews: ARRAY<STRUCT<title: STRING, snippet: STRING>>>>>"""

# Stored document columns. ``doc_id`` is set if loaded from another store, ``record_id`` if ingested from the topic.
INDEX_COLUMNS = {
    "doc_key": "STRING",
    "doc_id": "BIGINT",
    "record_id": "BIGINT",
    "kafka_timestamp": "TIMESTAMP",
    "sent_at": "STRING",
    "url": "STRING",
    "published_at": "STRING",
    "published": "TIMESTAMP",
    "description": "STRING",
    "source": SOURCE_SCHEMA,
    "title": "STRING",
    "url_to_image": "STRING",
    "author": "STRING",
    "text": "STRING",
    "page_content": "STRING",
    "metadata": "MAP<STRING, STRING>",
    "vector": "ARRAY<FLOAT>",
    "unique_keywords": "ARRAY<STRING>",
    "category": "STRING",
    "classified_by": "STRING",
    "reject_reason": "STRING",
}

# Maps the column names of an exported document to their JSON keys.
EXPORT_KEYS = {
    "doc_key": "doc_key",
    "url": "url",
    "published_at": "publishedAt",
    "description": "description",
    "source": "source",
    "kafka_timestamp": "kafka_timestamp",
    "page_content": "page_content",
    "title": "title",
    "url_to_image": "urlToImage",
    "author": "author",
    "sent_at": "timestamp",
    "text": "text",
    "vector": "vector",
    "unique_keywords": "unique_keywords",
    "metadata": "metadata",
    "category": "category",
}

LABELED_CSV_SCHEMA = (
    "df_index BIGINT, Text STRING, Category STRING, lunghezza_testo INT"
)

# Input table schemas. See README.md for a description of each table.
TABLE_SCHEMAS = {
    "feeds": "feed_id BIGINT, feed_kind STRING, url STRING",
    "feed_fetches": """
        fetch_id BIGINT, feed_id BIGINT, feed_kind STRING, fetched_at TIMESTAMP,
        http_status INT, elapsed_ms INT, body STRING""",
    "manual_uploads": "upload_id BIGINT, title STRING, author STRING, content STRING, received_at TIMESTAMP",
    "envelope_lines": "line_id BIGINT, feed_id BIGINT, channel STRING, received_at TIMESTAMP, envelope STRING",
    "news_backlog": f"""
        seq BIGINT, url STRING, published_at STRING, description STRING, source {SOURCE_SCHEMA},
        title STRING, url_to_image STRING, content STRING, author STRING""",
    "topic_records": "record_id BIGINT, feed_id BIGINT, kafka_timestamp TIMESTAMP, value BINARY",
    "labeled_texts": "df_index BIGINT, text STRING, category STRING, lunghezza_testo INT",
    "article_index": f"""
        doc_id BIGINT, url STRING, published_at STRING, description STRING, source {SOURCE_SCHEMA},
        kafka_timestamp TIMESTAMP, title STRING, url_to_image STRING, author STRING, text STRING,
        vector ARRAY<FLOAT>, unique_keywords ARRAY<STRING>, category STRING""",
    "chat_turns": "message_id BIGINT, conv_id BIGINT, turn INT, role STRING, text STRING, sent_at TIMESTAMP",
    "search_requests": """
        request_id BIGINT, question STRING, asked_at TIMESTAMP, source_name STRING, author STRING,
        category STRING, published_from TIMESTAMP, published_to TIMESTAMP""",
    "search_terms": "term_id BIGINT, term STRING",
    "token_vectors": "token STRING, vector ARRAY<FLOAT>, is_stopword BOOLEAN",
    "classifier_units": "unit_id BIGINT, layer INT, unit_no INT, weights ARRAY<FLOAT>, bias FLOAT, label STRING",
    "documents": "doc_id BIGINT, text STRING",
}
