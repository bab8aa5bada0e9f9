"""DuckDB reference SQL for the exact (non-approximate) ``dashboards`` queries."""

from articleflow.queries.common_sql import (
    CATEGORY_LABEL,
    KEYWORD_MENTIONS,
    SOURCE_LABEL,
    instant,
    utc,
    week,
)

_DIMENSIONS = f"unnest(['category', 'source']) AS dimension, unnest([{CATEGORY_LABEL}, {SOURCE_LABEL}]) AS bucket"

ARTICLES_PER_DAY = f"""
SELECT day, dimension, bucket, count(*) AS articles
FROM (SELECT {utc(instant("published_at"))}::DATE AS day, {_DIMENSIONS} FROM article_index) WHERE day IS NOT NULL
GROUP BY ALL
"""

CATEGORY_TIMELINE = f"""
WITH dated AS (
    SELECT {CATEGORY_LABEL} AS category, {utc("kafka_timestamp")}::DATE AS day, doc_id FROM article_index
), daily AS (
    SELECT category, day, count(doc_id) AS articles
    FROM (SELECT DISTINCT category FROM dated)
    CROSS JOIN (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
    LEFT JOIN dated USING (category, day) GROUP BY ALL
)
SELECT category, day, articles, articles / nullif(sum(articles) OVER (PARTITION BY day), 0) AS share,
       avg(articles) OVER (PARTITION BY category ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
       (sum(articles) OVER (PARTITION BY category ORDER BY day))::BIGINT AS running_total
FROM daily
"""

TOP_SOURCES = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY articles DESC, source_name))::INT AS rank,
       source_name, articles,
       articles / sum(articles) OVER (PARTITION BY category) AS share
FROM (SELECT {CATEGORY_LABEL} AS category, {SOURCE_LABEL} AS source_name, count(DISTINCT text) AS articles
      FROM article_index GROUP BY 1, 2)
QUALIFY rank <= 10
"""

TOP_KEYWORDS = f"""
WITH {KEYWORD_MENTIONS}
SELECT dimension, bucket,
       (row_number() OVER (PARTITION BY dimension, bucket ORDER BY count(*) DESC, keyword))::INT AS rank,
       keyword, count(*) AS documents
FROM (SELECT keyword, {_DIMENSIONS} FROM mentions) GROUP BY dimension, bucket, keyword QUALIFY rank <= 10
"""

TRENDING_KEYWORDS = f"""
WITH {KEYWORD_MENTIONS}, weekly AS (
    SELECT {week("kafka_timestamp")} AS week, keyword, count(*) AS documents FROM mentions GROUP BY ALL
), gains AS (
    SELECT a.week, a.keyword, a.documents, coalesce(b.documents, 0) AS previous, a.documents - previous AS gain
    FROM weekly a LEFT JOIN weekly b ON a.keyword = b.keyword AND a.week = b.week + 7
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, previous, keyword))::INT AS rank, keyword,
       documents, previous, gain
FROM gains WHERE gain > 0 AND week > (SELECT min({week("kafka_timestamp")}) FROM article_index) QUALIFY rank <= 20
"""

KEYWORD_PAIRS = f"""
WITH {KEYWORD_MENTIONS}, firsts AS (SELECT min(doc_id) AS doc_id FROM article_index GROUP BY text), held AS (
    SELECT doc_id, keyword, count(*) OVER (PARTITION BY keyword) AS documents FROM mentions JOIN firsts USING (doc_id)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together, a.documents AS documents_a,
       b.documents AS documents_b,
       count(*) * (SELECT count(*) FROM firsts) / (a.documents * b.documents) AS lift
FROM held a JOIN held b ON a.doc_id = b.doc_id AND a.keyword < b.keyword GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

AUTHOR_PROFILES = f"""
WITH credits AS (
    SELECT DISTINCT * FROM (
        SELECT doc_id, text, kafka_timestamp, {CATEGORY_LABEL} AS category,
               trim(unnest(string_split(author, ', ')), ' ') AS author
        FROM article_index
    ) WHERE author NOT IN ('', 'No publisher')
), main AS (
    SELECT author, category AS main_category FROM credits GROUP BY author, category
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, category) = 1
)
SELECT a.author, count(DISTINCT a.text) AS articles, count(DISTINCT b.author) - 1 AS coauthors,
       any_value(main_category) AS main_category,
       min(a.kafka_timestamp) AS first_seen, max(a.kafka_timestamp) AS last_seen
FROM credits a JOIN credits b USING (doc_id) JOIN main ON main.author = a.author GROUP BY a.author
"""

FIELD_PROFILE = f"""
SELECT source_name, field, count(*) AS documents, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(*) FILTER (value = placeholder) AS n_placeholder
FROM (
    SELECT {SOURCE_LABEL} AS source_name,
           unnest(['url', 'published_at', 'description', 'title', 'url_to_image', 'author', 'text']) AS field,
           unnest([url, published_at, description, title, url_to_image, author, text]) AS value,
           unnest(['No URL available', '1970-01-01T00:00:00', 'No description available', 'No title available', NULL,
                   'No publisher', 'No content available' || chr(10) || chr(10)]) AS placeholder
    FROM article_index
) GROUP BY source_name, field
"""
