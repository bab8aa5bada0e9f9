"""DuckDB reference SQL for the queries in ``streams`` whose final results are independent of arrival order."""

from articleflow.queries.common_sql import (
    CHAT_LINES,
    KEYWORD_MENTIONS,
    MESSAGES,
    QUESTIONS,
    HAS_VALID_VECTOR,
    classified,
    embedding_ctes,
    hits,
    json_object,
)

_HOUR = 3_600_000_000

DELIVERY_RUNS = f"""
WITH {MESSAGES}, gaps AS (
    SELECT doc_key, record_id, kafka_timestamp,
           epoch_us(kafka_timestamp)
               - epoch_us(lag(kafka_timestamp) OVER (PARTITION BY doc_key ORDER BY kafka_timestamp, record_id)) AS gap
    FROM deliveries
), numbered AS (
    SELECT *, count(*) FILTER (gap > {4 * _HOUR}) OVER w AS run
    FROM gaps WINDOW w AS (PARTITION BY doc_key ORDER BY kafka_timestamp, record_id)
)
SELECT doc_key, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen, count(*) - 1 AS suppressed
FROM numbered GROUP BY doc_key, run
"""

ENRICHED_RECORDS = f"""
WITH {MESSAGES}
SELECT record_id, doc_id, r.url, category, unique_keywords
FROM deliveries r JOIN article_index d ON r.text = d.text
       AND abs(epoch_us(r.kafka_timestamp) - epoch_us(d.kafka_timestamp)) <= {24 * _HOUR}
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY record_id)
"""

PAIRED_DELIVERIES = f"""
WITH stamped AS (
    SELECT line_id, feed_id, channel, epoch_us(received_at) AS time,
           ({json_object("envelope")}) ->> '$."@timestamp"' AS sent_at
    FROM envelope_lines
)
SELECT a.line_id, a.feed_id, a.sent_at, count(b.line_id) AS copies, min(b.line_id) AS poll_line_id
FROM stamped a LEFT JOIN stamped b
  ON b.channel = 'poll' AND a.feed_id = b.feed_id AND a.sent_at = b.sent_at AND abs(a.time - b.time) <= 10000000
WHERE a.channel = 'tcp' AND a.sent_at IS NOT NULL GROUP BY ALL
"""

HOURLY_CATEGORY_COUNTS = f"""
WITH {MESSAGES}, {embedding_ctes("vectors", "SELECT text FROM earliest")}, {classified("vectors")}
SELECT to_timestamp(floor(epoch_us(kafka_timestamp) / {_HOUR}) * 3600) AS hour_start, predicted_category AS category,
       count(*) AS deliveries, count(DISTINCT text) AS articles
FROM deliveries JOIN classified USING (text) GROUP BY ALL
"""

HOT_KEYWORDS = f"""
WITH {KEYWORD_MENTIONS}, windowed AS (
    SELECT to_timestamp((floor(epoch_us(kafka_timestamp) / {6 * _HOUR}) - unnest(range(4))) * 6 * 3600)
           AS window_start, keyword
    FROM mentions
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword))::INT AS rank,
       keyword, count(*) AS documents
FROM windowed GROUP BY window_start, keyword QUALIFY rank <= 5
"""

STANDING_HITS = f"""
WITH {MESSAGES}, {QUESTIONS}, {embedding_ctes("vectors", "SELECT text FROM earliest")},
candidates AS (SELECT sha256(text) AS doc_key, vector FROM vectors WHERE {HAS_VALID_VECTOR}), {hits("candidates", "doc_key")}
SELECT * FROM hits
"""

CHAT_SESSIONS = f"""
WITH {CHAT_LINES}, followed AS (
    SELECT *, lead(role) OVER (PARTITION BY conv_id ORDER BY turn, message_id) AS next_role FROM lines
)
SELECT conv_id, count(*) AS n_messages, max(sent_at) AS last_active,
       bool_or(role = 'user' AND next_role IS NULL) AS awaiting_reply,
       count(*) FILTER (role = 'user' AND next_role IS DISTINCT FROM 'assistant') AS unanswered,
       string_agg(line, '' ORDER BY turn, message_id) AS transcript
FROM followed GROUP BY conv_id
"""
