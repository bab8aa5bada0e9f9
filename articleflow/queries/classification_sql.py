"""DuckDB reference SQL for the ``classification`` queries that do not train a model."""

from articleflow.queries.common_sql import FIVE_CATEGORIES, classified, embedding_ctes

_CORPUS = f"corpus AS (SELECT text, category FROM labeled_texts WHERE category IN {FIVE_CATEGORIES})"

_DICTIONARY = f"""{_CORPUS}, dictionary AS (
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS label, count(*) AS n_rows
    FROM corpus GROUP BY category
)"""

_PREDICTIONS = f"""{_CORPUS}, {embedding_ctes("vectors", "SELECT text FROM corpus")}, {classified("vectors")}, outputs AS (
    SELECT label AS category, unit_no AS label FROM classifier_units WHERE layer = 4
), predictions AS (
    SELECT text, category, label, prediction, predicted_category, label = prediction AS correct
    FROM corpus JOIN classified USING (text) JOIN outputs USING (category)
)"""

CORPUS_ASSIGNMENTS = f"""
WITH {_CORPUS}
SELECT sha256(text) AS doc_key, count(*) AS copies,
       CASE WHEN ('0x' || sha256('sample:42:' || doc_key)[1:12])::BIGINT >= 0.5 * 16 ** 12 THEN 'unused'
            WHEN ('0x' || sha256('split:42:' || doc_key)[1:12])::BIGINT < 0.7 * 16 ** 12
                THEN 'train' ELSE 'test' END AS assignment
FROM corpus WHERE text IS NOT NULL GROUP BY text
"""

LABEL_DICTIONARY = f"""
WITH {_DICTIONARY}, {embedding_ctes("vectors", "SELECT text FROM corpus")}
SELECT category, label, n_rows, count(*) FILTER (n_known > 0) AS n_embedded
FROM dictionary JOIN corpus USING (category) LEFT JOIN vectors USING (text) GROUP BY category, label, n_rows
"""

ENCODED_LABELS = f"""
WITH {_DICTIONARY}
SELECT doc_id, a.category, coalesce(label, (SELECT count(*) FROM dictionary))::INT AS label,
       coalesce(d.category, 'unknown') AS decoded
FROM article_index a LEFT JOIN dictionary d ON a.category = d.category
"""

CLASSIFIED_ARTICLES = f"""
WITH {embedding_ctes("vectors", "SELECT content AS text FROM news_backlog")}, {classified("vectors")}
SELECT seq, prediction AS class_index, predicted_category AS category, probability FROM news_backlog
JOIN classified ON content = text
"""

PREDICTIONS = f"WITH {_PREDICTIONS} SELECT * FROM predictions"

CLASSIFIER_EVALUATION = f"""
WITH {_PREDICTIONS}, cells AS (
    SELECT t.category, t.label AS truth, p.label AS guess,
           (SELECT count(*) FROM predictions r WHERE r.label = t.label AND r.prediction = p.label) AS n
    FROM outputs t, outputs p
), per_class AS (
    SELECT category, sum(n)::BIGINT AS support,
           (SELECT sum(n) FROM cells o WHERE o.guess = c.truth)::BIGINT AS predicted,
           max(n) FILTER (truth = guess) AS correct, list(n ORDER BY guess) AS confusion
    FROM cells c GROUP BY category, truth
)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(support, 0) AS recall,
       sum(correct) OVER () / nullif(sum(support) OVER (), 0) AS accuracy
FROM per_class
"""
