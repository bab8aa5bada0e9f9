"""DuckDB reference SQL for the exact queries in ``search``, using brute-force pairwise comparison."""

from articleflow.queries.common_sql import (
    CATEGORY_LABEL,
    QUESTIONS,
    SEARCHABLE,
    SOURCE_LABEL,
    hits,
    instant,
    week,
    words,
)
from articleflow.queries.indexing_sql import TEXT_POSTINGS

_PASSES_FILTERS = f"""(q.source_name IS NULL OR q.source_name = d.source.name)
AND (q.author IS NULL OR q.author = d.author)
    AND (q.category IS NULL OR q.category = d.category)
    AND (q.published_from IS NULL OR {instant("d.published_at")} >= q.published_from)
    AND (q.published_to IS NULL OR {instant("d.published_at")} <= q.published_to)"""

_BM25 = f"""postings AS ({TEXT_POSTINGS}), totals AS (
    SELECT field, count(DISTINCT doc_id) AS n, sum(tf) / count(DISTINCT doc_id) AS average FROM postings GROUP BY field
), bm25 AS (
    SELECT request_id, field, doc_id,
           sum(ln(1 + (n - doc_freq + 0.5) / (doc_freq + 0.5)) * tf
               / (tf + 1.2 * (0.25 + 0.75 * field_length / average))) AS score
    FROM (SELECT request_id, unnest(list_distinct({words("question")})) AS term FROM search_requests)
    JOIN postings USING (term) JOIN totals USING (field) GROUP BY ALL
), word_hits AS (
    SELECT request_id, field, (row_number() OVER (PARTITION BY request_id, field ORDER BY round(score, 6) DESC,
                 doc_id))::INT AS rank,
           doc_id, score
    FROM bm25 QUALIFY rank <= 10
)"""


def _query_terms(text: str) -> str:
    return f"list_filter(list_distinct({words(text)}), lambda w: NOT list_contains(stopwords, w))"


_STOPWORDS = "stop AS (SELECT coalesce(list(token), []) AS stopwords FROM token_vectors WHERE is_stopword)"

NEAREST_DOCUMENTS = f"WITH {QUESTIONS}, {SEARCHABLE}, {hits()} SELECT * FROM hits"

FILTERED_NEAREST_DOCUMENTS = f"WITH {QUESTIONS}, {SEARCHABLE}, {hits(admitted=_PASSES_FILTERS)} SELECT * FROM hits"

NEAREST_DOCUMENTS_WHEN_ASKED = f"""
WITH {QUESTIONS}, {SEARCHABLE}, {hits(admitted="d.kafka_timestamp <= q.asked_at")}
SELECT hits.*, (epoch_us(asked_at) - epoch_us(kafka_timestamp)) // 1000000 AS age_seconds
FROM hits JOIN search_requests USING (request_id) JOIN article_index USING (doc_id)
"""

RETRIEVAL_SHARES = f"""
WITH {QUESTIONS}, {SEARCHABLE}, {hits()}
SELECT {SOURCE_LABEL} AS source_name, {CATEGORY_LABEL} AS category, count(DISTINCT doc_id) AS documents,
       count(request_id) AS hits, count(DISTINCT request_id) AS questions, avg(score) AS mean_score
FROM searchable LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""

FILTERED_DOCUMENTS = f"""
SELECT request_id, doc_id, title, {instant("published_at")} AS published FROM search_requests q, article_index d
WHERE (coalesce(q.source_name, q.author, q.category) IS NOT NULL OR coalesce(published_from, published_to) IS NOT NULL)
  AND {_PASSES_FILTERS}
"""

BM25_HITS = f"WITH {_BM25} SELECT * FROM word_hits"

PHRASE_MATCHES = f"""
WITH phrases AS (SELECT request_id, {words("question")} AS phrase FROM search_requests),
texts AS (SELECT doc_id, {words("text")} AS words FROM article_index),
wanted AS (SELECT request_id, len(phrase) AS n, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS place
      FROM phrases),
held AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
starts AS (
    SELECT request_id, doc_id, held.place - wanted.place AS start FROM wanted JOIN held USING (word)
    GROUP BY request_id, doc_id, start, n HAVING count(*) = n
)
SELECT request_id, doc_id, count(*)::INT AS matches, min(start)::INT AS first_position FROM starts GROUP BY ALL
"""

FUSED_HITS = f"""
WITH {QUESTIONS}, {SEARCHABLE}, {hits(k=10)}, {_BM25}, fused AS (
    SELECT request_id, doc_id, v.rank AS vector_rank, w.rank AS text_rank,
           coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + w.rank), 0) AS score
    FROM hits v FULL JOIN (FROM word_hits WHERE field = 'text') w USING (request_id, doc_id)
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_id))::INT AS rank,
       doc_id, vector_rank, text_rank, score
FROM fused QUALIFY rank <= 3
"""

FACET_COUNTS = f"""
WITH {_STOPWORDS}, searches AS (SELECT request_id, {_query_terms("question")} AS wanted FROM search_requests, stop),
texts AS (
    SELECT {words("text")} AS words, [{CATEGORY_LABEL}, {SOURCE_LABEL}, {week("kafka_timestamp")}::VARCHAR] AS buckets
    FROM article_index
)
SELECT request_id, facet, bucket, count(*) AS documents
FROM (SELECT request_id, unnest(['category', 'source', 'week']) AS facet, unnest(buckets) AS bucket
      FROM searches, texts WHERE list_has_any(words, wanted))
GROUP BY ALL
"""

TERM_DEMAND = f"""
WITH {_STOPWORDS}, topics AS (SELECT term_id, term, {_query_terms("term")} AS wanted FROM search_terms, stop),
demand AS (
    SELECT term_id, count(DISTINCT message_id) AS questions, count(DISTINCT conv_id) AS conversations
    FROM topics, (SELECT *, {words("text")} AS words FROM chat_turns WHERE role = 'user')
    WHERE len(wanted) > 0 AND list_has_all(words, wanted) GROUP BY term_id
), supply AS (
    SELECT term_id, count(DISTINCT text) AS documents, max(kafka_timestamp) AS newest_document
    FROM topics, (SELECT *, {words("text")} AS words FROM article_index)
    WHERE len(wanted) > 0 AND list_has_all(words, wanted) GROUP BY term_id
)
SELECT term_id, term, coalesce(questions, 0) AS questions, coalesce(conversations, 0) AS conversations,
       coalesce(documents, 0) AS documents, newest_document
FROM topics LEFT JOIN demand USING (term_id) LEFT JOIN supply USING (term_id)
"""
