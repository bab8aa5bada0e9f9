"""DuckDB reference SQL for the queries in ``topic``."""

from articleflow.queries.common_sql import MESSAGES, HAS_VALID_URL, HAS_VALID_VECTOR

DECODED_RECORDS = f"WITH {MESSAGES} SELECT * EXCLUDE (feed_id, value, j) FROM messages"

QUARANTINED_RECORDS = f"""
WITH {MESSAGES}
SELECT DISTINCT record_id, feed_id, kafka_timestamp,
       CASE WHEN value IS NULL THEN 'no_value' WHEN j IS NULL THEN 'malformed'
            WHEN json_type(j, '$.articles') = 'OBJECT' THEN 'no_content' ELSE 'no_article' END AS reason,
       octet_length(value)::INT AS n_bytes
FROM messages WHERE content IS NULL
"""

EARLIEST_ARTICLES = f"""
WITH {MESSAGES}
SELECT doc_key, text, record_id, kafka_timestamp, url, source_name, title, n AS deliveries
FROM earliest JOIN (SELECT doc_key, count(*) AS n FROM deliveries GROUP BY doc_key) USING (doc_key)
"""

ATTACHED_ENRICHMENTS = f"""
WITH {MESSAGES}, representatives AS (
    SELECT * FROM article_index QUALIFY doc_id = min(doc_id) OVER (PARTITION BY text)
)
SELECT record_id, deliveries.url, doc_id, category,
       coalesce(list_filter(unique_keywords, lambda k, i: k IS NOT NULL AND list_position(unique_keywords, k) = i),
           []) AS unique_keywords
FROM deliveries JOIN representatives USING (text)
"""

LINKED_STORIES = f"""
WITH RECURSIVE {MESSAGES}, sightings AS (
    SELECT DISTINCT doc_key, url FROM deliveries WHERE {HAS_VALID_URL}
), reached(doc_key, other) AS (
    SELECT doc_key, doc_key FROM earliest
    UNION SELECT reached.doc_key, b.doc_key FROM reached JOIN sightings a ON a.doc_key = other
    JOIN sightings b ON a.url = b.url
)
SELECT doc_key, (SELECT count(*) FROM sightings s WHERE s.doc_key = reached.doc_key) AS n_urls,
       min(other) AS story_key, count(*) AS story_size
FROM reached GROUP BY doc_key
"""

DUPLICATE_DELIVERIES = f"""
WITH {MESSAGES}
SELECT feed_id, count(*) AS n_rows, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (content IS NOT NULL) AS with_text, count(DISTINCT content) AS texts,
       count(DISTINCT record_id) FILTER (record_id IN (SELECT record_id FROM earliest)) AS first_delivered,
       (n_rows - first_delivered) / n_rows AS wasted_share
FROM messages GROUP BY feed_id
"""

MOST_REDELIVERED_TEXTS = f"""
WITH {MESSAGES}
SELECT sha256(content) AS doc_key, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS total
FROM messages WHERE content IS NOT NULL GROUP BY content QUALIFY deliveries >= 0.002 * total
"""

LATE_ARRIVALS = """
WITH delays AS (
    SELECT feed_id, max(time) OVER (PARTITION BY feed_id ORDER BY record_id) - time AS micros
    FROM (SELECT DISTINCT feed_id, record_id, epoch_us(kafka_timestamp) AS time FROM topic_records)
)
SELECT feed_id, count(*) AS records, count(*) FILTER (micros > 0) AS late,
       count(*) FILTER (micros > 3600e6) AS over_hour,
       count(*) FILTER (micros > 86400e6) AS over_day, max(micros) // 1000000 AS max_late_seconds
FROM delays GROUP BY feed_id
"""

RECONCILED_TEXTS = f"""
WITH {MESSAGES}, both_sides AS (
    SELECT text, true AS is_record, false AS searchable FROM deliveries
    UNION ALL SELECT text, false, {HAS_VALID_VECTOR} FROM article_index
)
SELECT sha256(text) AS doc_key, count(*) FILTER (is_record) AS records, count(*) FILTER (NOT is_record) AS documents,
       CASE WHEN documents = 0 THEN 'not_indexed' WHEN NOT bool_or(searchable) THEN 'unsearchable'
            WHEN documents > 1 THEN 'duplicated' WHEN records = 0 THEN 'index_only' ELSE 'ok' END AS state
FROM both_sides GROUP BY text
"""
