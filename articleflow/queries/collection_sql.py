"""DuckDB reference SQL for the ``collection`` queries. Atom queries are omitted because DuckDB has no XML parser."""

from articleflow.queries.common_sql import iso_text, json_object, utc

_NEWS = rf"""
items AS (
    SELECT fetch_id, feed_id, fetched_at, (generate_subscripts(list, 1) - 1)::INT AS position, unnest(list) AS item
    FROM (SELECT *, json_extract({json_object("body")}, '$.items[*]') AS list FROM feed_fetches
          WHERE feed_kind = 'news')
), timed AS (
    SELECT *, epoch_ms(CASE WHEN regexp_full_match(item ->> '$.timestamp', '[0-9]{{1,13}}')
                            THEN (item ->> '$.timestamp')::BIGINT ELSE 0 END) AS published
    FROM items
), news AS (
    SELECT fetch_id, position, coalesce(item ->> '$.newsUrl', 'No URL available') AS url,
           {iso_text("published")} AS published_at,
           coalesce(item ->> '$.snippet', 'No description available') AS description,
           coalesce(item ->> '$.publisher', 'No publisher') AS source_name, NULL::VARCHAR AS source_id,
           coalesce(item ->> '$.title', 'No title available') AS title, item ->> '$.images.thumbnail' AS url_to_image,
           coalesce(item ->> '$.snippet', 'No content available') || chr(10) || chr(10)
               || coalesce(array_to_string(list_filter(
               list_transform(json_extract(item, '$.subnews[*]'),
                   lambda s: (s ->> '$.title') || ': ' || (s ->> '$.snippet')),
               lambda s: s IS NOT NULL), chr(10) || chr(10)), '') AS content,
           source_name AS author
    FROM timed
)"""

NEWS_ARTICLES = f"WITH {_NEWS} SELECT * FROM news"

UPLOADED_ARTICLES = f"""
SELECT upload_id, NULL::VARCHAR AS url, {iso_text("received_at")} AS published_at, content[1:150] AS description,
       'Manual Upload' AS source_name, NULL::VARCHAR AS source_id, title, NULL::VARCHAR AS url_to_image, content, author
FROM manual_uploads WHERE title <> '' AND author <> '' AND content <> ''
"""

RELAYED_MESSAGES = f"""
WITH events AS (
    SELECT line_id, j, json_extract(j, '$.articles[*]') AS list
    FROM (SELECT line_id, {json_object("envelope")} AS j FROM envelope_lines) WHERE j IS NOT NULL
), split AS (
    SELECT line_id, j, generate_subscripts(list, 1) - 1 AS position, unnest(list) AS a FROM events
    UNION ALL SELECT line_id, j, -1, NULL FROM events WHERE len(list) = 0
)
SELECT line_id, position::INT AS position, j ->> '$."@timestamp"' AS sent_at, j ->> '$.status' AS status,
       j ->> '$.totalResults' AS total_results, a ->> '$.url' AS url, a ->> '$.publishedAt' AS published_at,
       a ->> '$.source.name' AS source_name, a ->> '$.title' AS title, a ->> '$.author' AS author,
       a ->> '$.content' AS content
FROM split
"""

BACKLOG_WITH_DAILY_NEWS = f"""
WITH {_NEWS}, admitted AS (
    SELECT fetch_id, fetched_at FROM feed_fetches WHERE feed_kind = 'news'
    QUALIFY row_number() OVER (PARTITION BY feed_id, {utc("fetched_at")}::DATE ORDER BY fetched_at, fetch_id) = 1
)
SELECT seq, NULL::BIGINT AS fetch_id, url, published_at, source.name AS source_name, title, content FROM news_backlog
UNION ALL
SELECT (SELECT coalesce(max(seq), -1) FROM news_backlog) + row_number() OVER (ORDER BY fetched_at, fetch_id, position),
       fetch_id, url, published_at, source_name, title, content
FROM news JOIN admitted USING (fetch_id)
"""

BACKLOG_PAGES = """
WITH placed AS (SELECT seq, title, row_number() OVER (ORDER BY seq) AS served FROM news_backlog)
SELECT (served - 1) // 10 AS page_no, min(seq) AS first_seq, max(seq) AS last_seq, max(served) AS next_cursor,
       'ok' AS status, count(*)::VARCHAR AS total_results, list(title ORDER BY seq) AS titles
FROM placed GROUP BY page_no
UNION ALL SELECT (count(*) + 9) // 10, NULL, NULL, count(*), 'no more articles', '0', [] FROM news_backlog
"""
