"""DuckDB reference SQL for the ``answering`` queries that use neither a generator nor approximate search."""

from articleflow.queries.common_sql import CHAT_LINES

TRANSCRIPTS = f"""
WITH {CHAT_LINES}
SELECT conv_id, count(*) AS n_messages, count(*) FILTER (role = 'user') AS n_questions,
       string_agg(line, '' ORDER BY turn, message_id) AS transcript
FROM lines GROUP BY conv_id
"""

HISTORIES = f"""
WITH {CHAT_LINES}
SELECT message_id, conv_id, turn, count(*) OVER w AS n_messages, string_agg(line, '') OVER w AS history
FROM lines WINDOW w AS (PARTITION BY conv_id ORDER BY turn, message_id) QUALIFY role = 'user'
"""
