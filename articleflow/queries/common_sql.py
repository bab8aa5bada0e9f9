"""Shared DuckDB SQL fragments for the reference queries, implemented independently of the library code."""

FIVE_CATEGORIES = "('business', 'tech', 'sport', 'other', 'politics')"
SOURCE_LABEL = "coalesce(source.name, 'No publisher')"
CATEGORY_LABEL = "coalesce(category, 'unknown')"
HAS_VALID_URL = "url NOT IN ('', 'No URL available')"
HAS_VALID_VECTOR = (
    "coalesce(len(vector) = 384 AND len(list_filter(vector, lambda x: isfinite(x))) = 384"
    " AND len(list_filter(vector, lambda x: x <> 0)) > 0, false)"
)


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN ({text})::JSON END END"


def words(text: str) -> str:
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+'), lambda w: lower(w))"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def week(timestamp: str) -> str:
    return f"date_trunc('week', {utc(timestamp)})::DATE"


def iso_text(timestamp: str) -> str:
    return f"replace(strftime({utc(timestamp)}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def instant(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"T([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return rf"""try_cast(CASE
        WHEN regexp_full_match({text}, '{date_pattern}') THEN {text} || 'T00:00:00Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)') THEN {text} END AS TIMESTAMPTZ)"""


MESSAGES = f"""
parsed AS (
    SELECT *, {json_object("try(decode(value))")} AS j FROM topic_records
), messages AS (
    SELECT record_id, feed_id, kafka_timestamp, value, j,
           coalesce(j ->> '$.timestamp', j ->> '$."@timestamp"') AS sent_at,
           j ->> '$.articles.url' AS url, j ->> '$.articles.publishedAt' AS published_at,
           j ->> '$.articles.description' AS description, j ->> '$.articles.source.name' AS source_name,
           j ->> '$.articles.source.id' AS source_id, j ->> '$.articles.title' AS title,
           j ->> '$.articles.urlToImage' AS url_to_image, j ->> '$.articles.content' AS content,
           j ->> '$.articles.author' AS author
    FROM parsed
), deliveries AS (
    SELECT DISTINCT * EXCLUDE (value, j, content), content AS text, sha256(content) AS doc_key
    FROM messages WHERE content IS NOT NULL
), earliest AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY text ORDER BY kafka_timestamp, record_id) = 1
)"""


def embedding_ctes(name: str, source_query: str) -> str:
    """Build CTEs ending in ``name(text, n_words, n_known, vector)``, one row per distinct ``text`` in the query."""
    return f"""
{name}_texts AS (
    SELECT row_number() OVER (ORDER BY text) AS id, text, {words("text")} AS words
    FROM (SELECT DISTINCT text FROM ({source_query}))
), {name}_counts AS (
    SELECT id, token, count(*) AS n FROM (SELECT id, unnest(words) AS token FROM {name}_texts) GROUP BY ALL
), {name}_means AS (
    SELECT id, slot, sum(n * x::DOUBLE) / sum(n) AS mean, sum(n) AS n_known
    FROM (SELECT id, n, unnest(vector) AS x, unnest(range(384)) AS slot FROM {name}_counts
          JOIN token_vectors USING (token))
    GROUP BY id, slot
), {name} AS (
    SELECT text, len(words)::INT AS n_words, coalesce(n_known, 0)::INT AS n_known,
           coalesce(vector, list_transform(range(384), lambda i: 0.0::DOUBLE)) AS vector
    FROM {name}_texts
    LEFT JOIN (SELECT id, max(n_known) AS n_known, list(mean ORDER BY slot) AS vector FROM {name}_means
          GROUP BY id) USING (id)
)"""


def classified(embeddings_cte: str) -> str:
    """Build the ``classified(text, prediction, probability, predicted_category)`` CTE on top of ``embedding_ctes``."""
    logit_expr = "bias + list_dot_product(weights::DOUBLE[], vector)"
    hidden_layer_ctes = "".join(f"""layer_{layer} AS (
    SELECT text, list(1 / (1 + exp(-({logit_expr}))) ORDER BY unit_no) AS vector
    FROM {embeddings_cte if layer == 1 else f"layer_{layer - 1}"}, classifier_units WHERE layer = {layer} GROUP BY text
), """ for layer in (1, 2, 3))
    return f"""
{hidden_layer_ctes}classified AS (
    SELECT text, unit_no AS prediction, exp(total) / sum(exp(total)) OVER (PARTITION BY text) AS probability,
           coalesce(label, 'unknown') AS predicted_category
    FROM (SELECT text, unit_no, label, {logit_expr} AS total FROM layer_3, classifier_units WHERE layer = 4)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY total DESC, unit_no) = 1
)"""


def token_ctes(source_query: str) -> str:
    """Build the ``sentences`` and ``tokens`` CTEs from a query with ``id`` and ``text`` columns."""
    return rf"""
pieces AS (
    SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT id, regexp_split_to_array(regexp_replace(text, '([.!?])[ \t]', '\1' || chr(10), 'g'),
                 '[\n\r]') AS parts FROM ({source_query}))
), located AS (
    SELECT id, piece_no, trim(piece, ' ' || chr(9)) AS sentence,
           sum(length(piece) + 1) OVER (PARTITION BY id ORDER BY piece_no) - 1
               - length(ltrim(piece, ' ' || chr(9))) AS start_offset
    FROM pieces
), sentences AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY piece_no) - 1)::INT AS sentence_no, sentence,
           start_offset::INT AS start_offset
    FROM located WHERE sentence <> ''
), chunked AS (
    SELECT id, sentence_no, flatten(list_transform(
        list_transform(regexp_extract_all(sentence, '[^ \t]+'),
                       lambda chunk: regexp_extract(chunk, '(?s)^([()?!.,]*)(.*?)([()?!.,]*)$',
                           ['head', 'core', 'tail'])),
        lambda c: list_filter(string_split(c.head, '') || [c.core] || string_split(c.tail, ''),
            lambda t: t <> ''))) AS list
    FROM sentences
), tokens AS (
    SELECT id, sentence_no, (generate_subscripts(list, 1) - 1)::INT AS token_no, unnest(list) AS token FROM chunked
)"""


def keyword_ctes(source_query: str) -> str:
    """Build the ``term_scores`` and ``keywords`` CTEs from a query with ``id`` and ``text`` columns."""
    return rf"""{token_ctes(source_query)}, termed AS (
    SELECT *, CASE WHEN regexp_matches(token, '[\p{{L}}\p{{N}}]') THEN lower(token) END AS term FROM tokens
), neighboured AS (
    SELECT *, lag(term) OVER w AS before, lead(term) OVER w AS after, lead(term, 2) OVER w AS second_after
    FROM termed WINDOW w AS (PARTITION BY id, sentence_no ORDER BY token_no)
), term_counts AS (
    SELECT id, term, term IN (SELECT token FROM token_vectors WHERE is_stopword) AS is_stopword, count(*) AS tf,
           greatest(count(*) FILTER (token_no > 0 AND regexp_matches(token, '^\p{{Lu}}')),
                    count(*) FILTER (regexp_full_match(token, '\p{{Lu}}{{2,}}'))) AS stressed,
           median(DISTINCT sentence_no::DOUBLE) AS middle, count(DISTINCT sentence_no) AS n_holding,
           count(DISTINCT before) / greatest(count(before), 1) + count(DISTINCT after)
               / greatest(count(after), 1) AS variety
    FROM neighboured WHERE term IS NOT NULL GROUP BY id, term
), document_counts AS (
    SELECT id, max(tf) AS max_tf, avg(tf) FILTER (NOT is_stopword) + stddev_pop(tf) FILTER (NOT is_stopword) AS usual_tf
    FROM term_counts GROUP BY id
), term_scores AS (
    SELECT id, term, tf::INT AS tf, 1 + variety * tf / max_tf AS rel,
           rel * ln(ln(3 + middle)) / (stressed / (1 + ln(tf)) + (tf / usual_tf + n_holding / n_sentences)
               / rel) AS score
    FROM term_counts JOIN document_counts USING (id)
    JOIN (SELECT id, count(*) AS n_sentences FROM sentences GROUP BY id) USING (id)
    WHERE NOT is_stopword
), candidates AS (
    SELECT id, terms, count(*) AS occurrences
    FROM (SELECT id, unnest([[term], [term, after], [term, after, second_after]]) AS terms FROM neighboured)
    WHERE list_count(terms) = len(terms) GROUP BY id, terms
), phrases AS (
    SELECT id, array_to_string(terms, ' ') AS phrase, occurrences::INT AS occurrences,
           product(score) / (occurrences * (1 + sum(score))) AS score
    FROM (SELECT *, unnest(terms) AS term FROM candidates) JOIN term_scores USING (id, term)
    GROUP BY id, terms, occurrences HAVING bool_or(term = terms[1]) AND bool_or(term = terms[-1])
), keywords AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 9), phrase))::INT AS rank, phrase,
           occurrences, score
    FROM phrases QUALIFY rank <= 6
)"""


QUESTIONS = f"""{embedding_ctes("question_vectors", "SELECT question AS text FROM search_requests")}, questions AS (
    SELECT r.*, vector FROM search_requests r JOIN question_vectors ON question = text WHERE {HAS_VALID_VECTOR}
)"""

SEARCHABLE = f"searchable AS (SELECT * REPLACE (vector::DOUBLE[] AS vector) FROM article_index WHERE {HAS_VALID_VECTOR})"


def hits(
    documents: str = "searchable",
    key: str = "doc_id",
    admitted: str = "true",
    k: int = 3,
) -> str:
    """Build the ``hits`` CTE: the top ``k`` documents ``d`` by cosine similarity per row ``q`` of ``QUESTIONS``."""
    return f"""
hits AS (
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, {key}))::INT AS rank,
           {key}, score
    FROM (SELECT request_id, d.{key}, list_cosine_similarity(q.vector, d.vector) AS score
          FROM questions q, {documents} d WHERE {admitted})
    QUALIFY rank <= {k}
)"""


CHAT_LINES = """
lines AS (
    SELECT *, role || ': ' || coalesce(text, '') || chr(10) AS line FROM (SELECT DISTINCT * FROM chat_turns)
)"""

KEYWORD_MENTIONS = "mentions AS (SELECT *, unnest(list_distinct(unique_keywords)) AS keyword FROM article_index)"
