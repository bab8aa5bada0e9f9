"""Key phrase extraction from per-document statistics using YAKE (Campos et al. 2020). Lower scores are better.

These operators expose each step as a DataFrame: sentences, tokens, term scores and ranked phrases.
Documents are shuffled once, by their unique key. Every later aggregation and window includes that
key, so tokens are never shuffled and no group is larger than one document.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    lower,
    ltrim,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from articleflow.functions.expressions import grade, once
from articleflow.functions.text import (
    BLANKS,
    EDGE_CHARACTERS,
    split_at_sentence_breaks,
    sentences,
    tokens,
    trim_blanks,
)
from articleflow.scaling.bounded import broadcast_if_small
from articleflow.scaling.skew import repartition_by_keys, top_per_group

KEYWORDS_PER_DOCUMENT = 6
MAX_PHRASE_LENGTH = 3
PHRASE_DECIMALS = 9

# A token must match TERM_PATTERN to count as a term. The other two patterns feed YAKE's casing feature.
TERM_PATTERN = r"[\p{L}\p{N}]"
CAPITALISED_PATTERN = r"\A\p{Lu}"
ACRONYM_PATTERN = r"\A\p{Lu}{2,}\z"

Numbers = TypeVar("Numbers")


def compute_term_score(
    get_statistic: Callable[[str], Numbers], ln: Callable[[Numbers], Numbers]
) -> Numbers:
    """Compute YAKE term scores from named statistics, which may be Spark columns or arrays.

    A term scores well if it is often capitalised or an acronym (``stressed``), appears early
    (``median_sentence``), is frequent relative to the document's ``usual_tf``, occurs in many
    sentences (``spread``), and has a low ratio of distinct neighbours (``variety``).
    """
    tf = get_statistic("tf")
    casing = get_statistic("stressed") / (1 + ln(tf))
    position = ln(ln(3 + get_statistic("median_sentence")))
    frequency = tf / get_statistic("usual_tf")
    relatedness = 1 + get_statistic("variety") * tf / get_statistic("highest_tf")
    return (
        relatedness
        * position
        / (casing + (frequency + get_statistic("spread")) / relatedness)
    )


def get_stopwords(token_vectors: DataFrame) -> DataFrame:
    """Return the stopwords in a token vector table as a ``term`` column."""
    return token_vectors.filter("is_stopword").select(col("token").alias("term"))


def split_sentences(
    documents: DataFrame, key_col: str, text_col: str = "text"
) -> DataFrame:
    """Split each document into rows of ``sentence_no``, ``sentence`` and ``start_offset`` (in code points)."""
    segments = repartition_by_keys(documents.select(key_col, text_col), key_col).select(
        key_col,
        posexplode(split_at_sentence_breaks(text_col)).alias("piece_no", "piece"),
    )
    cumulative_window = (
        Window.partitionBy(key_col)
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_end = F.sum(F.length("piece") + 1).over(cumulative_window) - 1
    sentence = trim_blanks("piece")
    return segments.select(
        key_col,
        (count_if(sentence != "").over(cumulative_window) - 1)
        .cast("int")
        .alias("sentence_no"),
        sentence.alias("sentence"),
        (segment_end - F.length(ltrim("piece", lit(BLANKS))))
        .cast("int")
        .alias("start_offset"),
    ).filter(col("sentence") != "")


def tokenize(
    documents: DataFrame,
    key_col: str,
    text_col: str = "text",
    edge_characters: str = EDGE_CHARACTERS,
) -> DataFrame:
    """Split each document into rows of ``sentence_no``, ``token_no`` and ``token``."""
    sentence_rows = documents.select(
        key_col, posexplode(sentences(text_col)).alias("sentence_no", "sentence")
    )
    exploded_tokens = posexplode(tokens("sentence", edge_characters)).alias(
        "token_no", "token"
    )
    return sentence_rows.select(key_col, "sentence_no", exploded_tokens)


def _extract_term_occurrences(
    documents: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Return one row per term occurrence, with the adjacent ``left`` and ``right`` terms."""
    token_no = col("token_no")
    token = col("token")
    return (
        repartition_by_keys(documents.select(key_col, text_col), key_col)
        .select(key_col, once(sentences(text_col), "sentences"))
        .withColumn("n_sentences", F.size("sentences"))
        .select("*", posexplode("sentences").alias("sentence_no", "sentence"))
        .select("*", once(tokens("sentence"), "tokens"))
        .withColumn(
            "terms",
            transform(
                "tokens", lambda token: when(token.rlike(TERM_PATTERN), lower(token))
            ),
        )
        .select("*", posexplode("tokens").alias("token_no", "token"))
        .select(
            key_col,
            "n_sentences",
            "sentence_no",
            # Encode positions so that they are consecutive only for adjacent tokens in the same sentence.
            (shiftleft(col("sentence_no").cast("long"), 32) + token_no).alias("place"),
            get("terms", token_no).alias("term"),
            get("terms", token_no - 1).alias("left"),
            get("terms", token_no + 1).alias("right"),
            ((token_no > 0) & token.rlike(CAPITALISED_PATTERN)).alias("capitalised"),
            token.rlike(ACRONYM_PATTERN).alias("acronym"),
        )
        .filter(col("term").isNotNull())
    )


def _distinct_ratio(neighbours_col: str) -> Column:
    non_null_values = array_compact(neighbours_col)
    return F.size(array_distinct(non_null_values)) / greatest(
        F.size(non_null_values), lit(1)
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _compute_term_scores(
    documents: DataFrame, stopwords: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Return one row per document and term with ``tf``, ``places`` and ``score`` (null for stopwords)."""
    document_window = Window.partitionBy(key_col)
    is_content_word = col("is_stopword").isNull()
    content_tf = when(is_content_word, col("tf"))
    return (
        _extract_term_occurrences(documents, key_col, text_col)
        .groupBy(key_col, "term")
        .agg(
            F.max("n_sentences").alias("n_sentences"),
            greatest(count_if("capitalised"), count_if("acronym")).alias("stressed"),
            collect_list(struct("place", "sentence_no", "left", "right")).alias("uses"),
        )
        .withColumn("sentence_nos", sort_array(array_distinct("uses.sentence_no")))
        .select(
            key_col,
            "term",
            "stressed",
            F.size("uses").alias("tf"),
            col("uses.place").alias("places"),
            _median(col("sentence_nos")).alias("median_sentence"),
            (F.size("sentence_nos") / col("n_sentences")).alias("spread"),
            (_distinct_ratio("uses.left") + _distinct_ratio("uses.right")).alias(
                "variety"
            ),
        )
        .join(
            broadcast_if_small(stopwords.withColumn("is_stopword", lit(True))),
            "term",
            "left",
        )
        .select(
            "*",
            (
                avg(content_tf).over(document_window)
                + stddev_pop(content_tf).over(document_window)
            ).alias("usual_tf"),
            F.max("tf").over(document_window).alias("highest_tf"),
        )
        .select(
            key_col,
            "term",
            "tf",
            "places",
            when(is_content_word, compute_term_score(col, F.ln)).alias("score"),
        )
    )


def score_terms(
    documents: DataFrame, stopwords: DataFrame, key_col: str, text_col: str = "text"
) -> DataFrame:
    """Return ``term``, ``tf`` and ``score`` for each document's terms, excluding stopwords."""
    return (
        _compute_term_scores(documents, stopwords, key_col, text_col)
        .filter(col("score").isNotNull())
        .drop("places")
    )


def _candidate_phrase(length: int) -> Column:
    """Build the n-gram starting at this row, or null if it has a gap or starts or ends with a stopword."""
    scores = [col(f"score_{offset}") for offset in range(length)]
    product, total = lit(1.0), lit(0.0)
    for score in scores:
        product = product * coalesce(score, lit(1.0))
        total = total + coalesce(score, lit(0.0))
    is_contiguous = col(f"place_{length - 1}") == col("place_0") + (length - 1)
    phrase = concat_ws(" ", *(f"term_{offset}" for offset in range(length)))
    return when(
        is_contiguous & scores[0].isNotNull() & scores[-1].isNotNull(),
        struct(phrase.alias("phrase"), (product / (1 + total)).alias("weight")),
    )


def extract_keywords(
    documents: DataFrame,
    stopwords: DataFrame,
    key_col: str,
    text_col: str = "text",
    n: int = KEYWORDS_PER_DOCUMENT,
) -> DataFrame:
    """Return each document's top ``n`` phrases of up to three terms: ``rank``, ``phrase``, ``occurrences``, ``score``."""
    occurrences = _compute_term_scores(
        documents, stopwords, key_col, text_col
    ).withColumn("place", explode("places"))
    position_window = Window.partitionBy(key_col).orderBy("place")
    ngrams = occurrences.select(
        key_col,
        *(
            (lead(name, offset).over(position_window) if offset else col(name)).alias(
                f"{name}_{offset}"
            )
            for offset in range(MAX_PHRASE_LENGTH)
            for name in ("place", "term", "score")
        ),
    )
    phrases = (
        ngrams.select(
            key_col,
            inline(
                array(
                    *(
                        _candidate_phrase(length + 1)
                        for length in range(MAX_PHRASE_LENGTH)
                    )
                )
            ),
        )
        .filter(col("phrase").isNotNull())
        .groupBy(key_col, "phrase")
        .agg(
            count("*").cast("int").alias("occurrences"),
            (F.min("weight") / count("*")).alias("score"),
        )
    )
    top_phrases = top_per_group(
        phrases, [key_col], [grade("score", PHRASE_DECIMALS), "phrase"], n
    )
    return top_phrases.select(key_col, "rank", "phrase", "occurrences", "score")
