"""DuckDB reference SQL for the queries in ``indexing``."""

from articleflow.queries.common_sql import (
    MESSAGES,
    HAS_VALID_URL,
    HAS_VALID_VECTOR,
    classified,
    embedding_ctes,
    instant,
    keyword_ctes,
    words,
)

_CLASSIFIED_TOPIC = f"""{MESSAGES}, {embedding_ctes("vectors", "SELECT text FROM earliest")}, {classified("vectors")}"""

INDEX_MAPPING = """
WITH counts AS (
    SELECT count(*) AS documents, [
        ('url', 'keyword', count(url)), ('source.name', 'keyword', count(source.name)),
        ('source.id', 'keyword', count(source.id)),
        ('urlToImage', 'keyword', count(url_to_image)), ('author', 'keyword', count(author)),
        ('publishedAt', 'date', count(published_at)),
        ('description', 'text', count(description)), ('title', 'text', count(title)), ('text', 'text', count(text)),
        ('metadata', 'object', count(*)), ('vector', 'dense_vector', count(vector))] AS fields
    FROM article_index
)
SELECT f[1] AS field, f[2] AS mapping_type, CASE WHEN field = 'vector' THEN 384 END AS dims,
       CASE WHEN field = 'vector' THEN 'cosine' END AS similarity, documents, f[3] AS filled
FROM (SELECT documents, unnest(fields) AS f FROM counts)
"""

CONFORMED_DOCUMENTS = f"""
SELECT doc_id, {instant("published_at")} AS published,
       CASE WHEN published_at IS NOT NULL AND published IS NULL THEN 'bad_date' WHEN vector IS NULL THEN 'no_vector'
            WHEN len(vector) <> 384 THEN 'wrong_dims'
            WHEN len(list_filter(vector, lambda x: isfinite(x))) < 384 THEN 'bad_value'
            WHEN NOT {HAS_VALID_VECTOR} THEN 'zero_vector' END AS reject_reason
FROM article_index
"""

BACKFILLED_INDEX = f"""
WITH {_CLASSIFIED_TOPIC}, {keyword_ctes("SELECT record_id AS id, text FROM earliest")}
SELECT doc_key, record_id, kafka_timestamp, url, source_name, {instant("published_at")} AS published, text,
       vector::FLOAT[] AS vector, predicted_category AS category, coalesce(phrases, []) AS unique_keywords,
       CASE WHEN published_at IS NOT NULL AND published IS NULL THEN 'bad_date'
       WHEN NOT {HAS_VALID_VECTOR} THEN 'zero_vector' END AS reject_reason
FROM earliest JOIN vectors USING (text) JOIN classified USING (text)
LEFT JOIN (SELECT id AS record_id, list(phrase ORDER BY rank) AS phrases FROM keywords GROUP BY id) USING (record_id)
"""

MERGED_INDEX = f"""
WITH {_CLASSIFIED_TOPIC}
SELECT 'kept' AS action, doc_id AS origin_id, sha256(text) AS doc_key, url, kafka_timestamp, category FROM article_index
UNION ALL
SELECT 'inserted', record_id, doc_key, url, kafka_timestamp, predicted_category
FROM earliest JOIN classified USING (text) ANTI JOIN article_index USING (text)
"""

LATEST_VERSIONS = f"""
WITH {MESSAGES}, starting AS (
    SELECT url, kafka_timestamp, title, text, 0 AS from_topic, doc_id AS id FROM article_index WHERE {HAS_VALID_URL}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY kafka_timestamp DESC, doc_id DESC) = 1
), winners AS (
    SELECT * FROM (FROM starting UNION ALL SELECT url, kafka_timestamp, title, text, 1, record_id FROM deliveries
          WHERE {HAS_VALID_URL})
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY kafka_timestamp DESC, from_topic DESC, id DESC) = 1
)
SELECT url, w.kafka_timestamp, w.title, w.text,
       CASE WHEN s.text IS NULL THEN 'inserted' WHEN s.text <> w.text THEN 'updated' ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN starting s USING (url)
"""

COMPACTED_INDEX = """
SELECT sha256(text) AS doc_key, doc_id, kafka_timestamp, url, category, count(*) OVER (PARTITION BY text) - 1 AS removed
FROM article_index QUALIFY row_number() OVER (PARTITION BY text ORDER BY kafka_timestamp, doc_id) = 1
"""

REEMBEDDED_INDEX = f"""
WITH {embedding_ctes("vectors", "SELECT text FROM article_index")}, stored AS (
    SELECT doc_id, text, {HAS_VALID_VECTOR} AS was_usable,
           list_transform(vector, lambda x: coalesce(x, 0)::DOUBLE) AS old_vector FROM article_index
)
SELECT doc_id, vector::FLOAT[] AS vector,
       CASE WHEN NOT {HAS_VALID_VECTOR} THEN 'unsearchable' WHEN was_usable THEN 'replaced' ELSE 'repaired' END AS outcome,
       CASE WHEN outcome = 'replaced' THEN list_cosine_similarity(old_vector, vectors.vector) END AS similarity
FROM stored JOIN vectors USING (text)
"""

EXPORTED_DOCUMENTS = f"""
SELECT sha256(text) AS doc_key, url, published_at, source.name AS source_name, kafka_timestamp, title,
       text AS page_content, text AS metadata_text, vector, unique_keywords, category
FROM article_index WHERE {HAS_VALID_VECTOR} QUALIFY doc_id = min(doc_id) OVER (PARTITION BY text)
"""

TEXT_POSTINGS = f"""
WITH fields AS (
    SELECT doc_id, field, {words("value")} AS words
    FROM (SELECT doc_id, unnest(['title', 'description', 'text']) AS field, unnest([title, description, text]) AS value
          FROM article_index)
), occurrences AS (
    SELECT doc_id, field, len(words)::INT AS field_length, unnest(words) AS term,
           (generate_subscripts(words, 1) - 1)::INT AS position
    FROM fields
)
SELECT field, term, doc_id, count(*)::INT AS tf, list(position ORDER BY position) AS positions, field_length,
       count(*) OVER (PARTITION BY field, term) AS doc_freq
FROM occurrences GROUP BY field, term, doc_id, field_length
"""
