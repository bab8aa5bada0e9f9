"""DuckDB reference SQL for the queries in ``text``."""

from articleflow.queries.common_sql import (
    MESSAGES,
    embedding_ctes,
    keyword_ctes,
    token_ctes,
    words,
)

_UPLOADS = "SELECT upload_id AS id, content AS text FROM manual_uploads"

SENTENCES = f"WITH {token_ctes(_UPLOADS)} SELECT id AS upload_id, sentence_no, sentence, start_offset FROM sentences"

TOKENS = f"WITH {token_ctes(_UPLOADS)} SELECT id AS upload_id, sentence_no, token_no, token FROM tokens"

TERM_SCORES = f"WITH {keyword_ctes(_UPLOADS)} SELECT id AS upload_id, term, tf, score FROM term_scores"

KEY_PHRASES = f"WITH {keyword_ctes(_UPLOADS)} SELECT id AS upload_id, rank, phrase, occurrences, score FROM keywords"

ARTICLE_EMBEDDINGS = f"""
WITH {MESSAGES}, {embedding_ctes("vectors", "SELECT text FROM deliveries")}
SELECT sha256(text) AS doc_key, n_words, n_known, vector::FLOAT[] AS vector FROM vectors
"""

HASHED_EMBEDDINGS = f"""
WITH worded AS (
    SELECT doc_id, {words("text")} AS words FROM documents
), sums AS (
    SELECT doc_id, ('0x' || digest[1:8])::BIGINT % 384 AS slot,
           sum(1 - 2 * (('0x' || digest[9])::INT % 2))::DOUBLE AS total
    FROM (SELECT doc_id, md5(unnest(words)) AS digest FROM worded) GROUP BY ALL
), dense AS (
    SELECT doc_id, list(coalesce(total, 0) ORDER BY slot) AS totals, sqrt(sum(total * total)) AS length
    FROM (SELECT doc_id, unnest(range(384)) AS slot FROM documents) LEFT JOIN sums USING (doc_id, slot) GROUP BY doc_id
)
SELECT doc_id, len(words)::INT AS n_words,
       list_transform(totals, lambda x: CASE WHEN length > 0 THEN x / length ELSE 0 END)::FLOAT[] AS vector
FROM worded JOIN dense USING (doc_id)
"""
