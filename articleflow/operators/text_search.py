"""Full-text search: postings, BM25 ranking, phrase matching, facets and topic coverage.

Queries are rows of ``(query_id, text)``. Their terms are broadcast when the set is small enough,
so the document scan filters out all other words before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    ln,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from articleflow.functions.articles import explode_buckets
from articleflow.functions.expressions import grade, let, once
from articleflow.functions.text import doc_key, term_positions, words
from articleflow.operators.vector_search import SCORE_DECIMALS, rank_hits
from articleflow.scaling.bounded import broadcast_if_small, prefilter
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import (
    join_lookup,
    repartition_by_keys,
    top_per_group,
    with_group_size,
)

TEXT_FIELDS = ("title", "description", "text")
TEXT_HITS = 10
# Standard constants for BM25 (Robertson and Zaragoza 2009) and reciprocal rank fusion (Cormack et al. 2009).
BM25_K1 = 1.2
BM25_B = 0.75
FUSION_OFFSET = 60
FUSION_DECIMALS = 9


@dataclass(frozen=True)
class WordIndex:
    """Stored ``postings`` and their ``field_totals``, so that a search reads only the postings of its query terms."""

    postings: DataFrame
    totals: DataFrame


def _tokenize_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_tokens = array(
        *(
            struct(lit(field).alias("field"), words(field).alias("words"))
            for field in fields
        )
    )
    return documents.select("doc_id", inline(field_tokens))


def postings_of(documents: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Return ``field, term, doc_id, tf, positions, field_length`` per distinct term in a field, without a shuffle."""
    postings = _tokenize_fields(documents, fields).select(
        "field",
        "doc_id",
        size("words").alias("field_length"),
        inline(term_positions("words")),
    )
    return postings.select(
        "field",
        "term",
        "doc_id",
        size("positions").alias("tf"),
        "positions",
        "field_length",
    )


def build_postings(
    documents: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Build the inverted index: the output of ``postings_of`` plus ``doc_freq`` per field and term."""
    return with_group_size(
        materialize(postings_of(documents, fields)), ["field", "term"], "doc_freq"
    )


def field_totals(postings: DataFrame) -> DataFrame:
    """Return, per field, the number of documents with words in it (``n``) and their ``average`` field length."""
    return _compute_field_totals(postings.filter(get("positions", 0) == 0))


def _compute_field_totals(first_word_postings: DataFrame) -> DataFrame:
    return first_word_postings.groupBy("field").agg(
        count("*").alias("n"), avg("field_length").alias("average")
    )


def extract_query_terms(
    queries: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return each query's distinct words as a ``term`` column, excluding ``stopwords`` if given."""
    terms = queries.select(
        "query_id", explode(array_distinct(words("text"))).alias("term")
    )
    return terms if stopwords is None else terms.join(stopwords, "term", "left_anti")


def match_text(
    queries: DataFrame,
    documents: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    k: int = TEXT_HITS,
) -> DataFrame:
    """Return the top ``k`` documents per query and field by BM25 score, scanning the texts once."""
    terms = extract_query_terms(queries)
    vocabulary = broadcast_if_small(
        terms.select("term", col("term").alias("word")).distinct()
    )
    is_first_word = col("position") == 0
    # Keep each field's first word even if it is not a query term, so the document counts towards the field totals.
    postings = materialize(
        _tokenize_fields(documents, fields)
        .withColumn("field_length", size("words"))
        .select("*", posexplode("words").alias("position", "word"))
        .join(vocabulary, "word", "left")
        .filter(col("term").isNotNull() | is_first_word)
        .groupBy("field", "term", "doc_id", "field_length")
        .agg(count("*").alias("tf"), bool_or(is_first_word).alias("opens"))
    )
    return _rank_bm25(
        terms, postings, _compute_field_totals(postings.filter("opens")), k
    )


def match_text_in_postings(
    queries: DataFrame, index: WordIndex, k: int = TEXT_HITS
) -> DataFrame:
    """Run the ``match_text`` search against a stored index, without reading the document text."""
    terms = extract_query_terms(queries)
    return _rank_bm25(
        terms,
        materialize(_look_up(index.postings.drop("positions"), terms)),
        index.totals,
        k,
    )


def _look_up(postings: DataFrame, terms: DataFrame) -> DataFrame:
    vocabulary = terms.select("term").distinct()
    return prefilter(postings, vocabulary).join(
        broadcast_if_small(vocabulary), "term", "left_semi"
    )


def _bm25_term_score(idf: Column, tf: Column) -> Column:
    """Compute one term's contribution to a document's BM25 score."""
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("field_length") / col("average"))
    return idf * (1 - length_norm / (tf + length_norm))


def _compute_term_weights(postings: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Compute the ``average`` field length, IDF (``rarity``), and highest and ``k``-th score per field and term.

    Postings with the same ``tf`` and field length score equally, so the windows run over a histogram
    rather than over individual documents.
    """
    n_docs = col("n")
    doc_freq = F.sum("count").over(Window.partitionBy("field", "term"))
    cumulative_docs = F.sum("count").over(
        Window.partitionBy("field", "term").orderBy(desc("gain"))
    )
    return (
        postings.groupBy("field", "term", "tf", "field_length")
        .count()
        .join(totals, "field")
        .withColumn("rarity", ln(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)))
        .withColumn("gain", _bm25_term_score(col("rarity"), col("tf")))
        .withColumn("kth_gain", when(cumulative_docs >= k, col("gain")).otherwise(0.0))
        .groupBy("field", "term")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("average", "rarity", "gain", "kth_gain")
            )
        )
    )


def _with_document_term_map(
    postings: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``held`` to each posting: a map from each of its document's terms in ``postings`` to ``value_col``.

    Terms are represented by their ``_term_hash``, both in the map keys and in the ``code`` column.
    """
    term_map = map_from_entries(collect_list(struct("code", value_col))).alias("held")
    hashed_postings = postings.filter(col("term").isNotNull()).select(
        "doc_id", *key_cols, value_col, _term_hash("term")
    )
    documents = (
        repartition_by_keys(hashed_postings, "doc_id")
        .groupBy("doc_id", *key_cols)
        .agg(term_map)
    )
    return documents.select("*", explode("held").alias("code", value_col))


def _term_hash(term: Column | str) -> Column:
    """Hash a term to a 64-bit integer. Spark map lookups are linear scans, which are much cheaper with numeric keys."""
    return xxhash64(term).alias("code")


def find_bm25_candidates(
    terms: DataFrame, postings: DataFrame, totals: DataFrame, k: int
) -> DataFrame:
    """Return ``query_id, field, doc_id, bar, score`` for a small candidate set that includes each query's top ``k``.

    Uses MaxScore pruning (Turtle and Flood 1995). The threshold, ``bar``, is a score that ``k`` documents reach on
    a single term. Query terms are sorted by ascending maximum score. A document is a candidate only if the score
    of its last matching term plus the maximum scores of all preceding terms reaches the threshold. Common terms
    therefore generate few candidates and are mostly just looked up in the candidates from other terms.
    """
    max_score_window = Window.partitionBy("query_id", "field").orderBy("gain", "term")
    preceding_upper_bound = F.sum("gain").over(
        max_score_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_terms_window = max_score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    term_bounds = (
        _compute_term_weights(postings, totals, k)
        .join(terms, "term")
        .select(
            *("query_id", "field", _term_hash("term"), "average", "rarity", "gain"),
            (F.max("kth_gain").over(all_terms_window) - 10**-SCORE_DECIMALS).alias(
                "bar"
            ),
            zeroifnull(preceding_upper_bound).alias("weaker"),
            collect_list(struct(_term_hash("term"), "rarity"))
            .over(max_score_window)
            .alias("so_far"),
            collect_list(_term_hash("term"))
            .over(max_score_window.rowsBetween(1, Window.unboundedFollowing))
            .alias("stronger"),
        )
    )
    essential_terms = term_bounds.filter(col("gain") + col("weaker") >= col("bar"))
    matched_postings = join_lookup(
        _with_document_term_map(postings, ["field", "field_length"], "tf"),
        essential_terms,
        ["field", "code"],
        ["doc_id"],
    )
    eligible_postings = matched_postings.filter(
        _bm25_term_score(col("rarity"), col("tf")) + col("weaker") >= col("bar")
    )

    def add_term_score(acc: Column, term: Column) -> Column:
        return acc + _bm25_term_score(
            term["rarity"], coalesce(try_element_at("held", term["code"]), lit(0))
        )

    candidates = eligible_postings.filter(~arrays_overlap(map_keys("held"), "stronger"))
    score = once(aggregate("so_far", lit(0.0), add_term_score), "score")
    return candidates.select("query_id", "field", "doc_id", "bar", score)


def _rank_bm25(
    terms: DataFrame, postings: DataFrame, totals: DataFrame, k: int
) -> DataFrame:
    candidates = find_bm25_candidates(terms, postings, totals, k).filter(
        col("score") >= col("bar")
    )
    return rank_hits(candidates, k, ["query_id", "field"]).select(
        "query_id", "field", "rank", "doc_id", "score"
    )


def _count_phrase_matches(occurrences: DataFrame, phrase_terms: DataFrame) -> DataFrame:
    """Count the start positions where each of a query's ``n_parts`` terms occurs at its expected ``offset``."""
    start = (col("position") - col("offset")).alias("start")
    term_matches = join_lookup(occurrences, phrase_terms, ["term"], ["doc_id"])
    counts_by_start = term_matches.groupBy(
        "query_id", "doc_id", "n_parts", start
    ).count()
    full_matches = counts_by_start.filter(col("count") == col("n_parts")).groupBy(
        "query_id", "doc_id"
    )
    return full_matches.agg(
        count("*").cast("int").alias("matches"), F.min("start").alias("first_position")
    )


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode the text into one row per ``word``, with its ``position`` and the bigram it starts (``pair``), if any."""
    exploded = df.select("*", once(words("text"), "words")).select(
        "*", posexplode("words").alias("position", "word")
    )
    return exploded.withColumn(
        "pair", concat("word", lit(" "), get("words", col("position") + 1))
    )


def match_phrase(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Find exact phrase matches, returning ``matches`` and ``first_position`` per query and document.

    Phrases are looked up by their bigrams, which are far more selective than single words.
    """
    n_words = size("words")
    phrase_terms = _explode_words(queries).select(
        "query_id",
        col("position").alias("offset"),
        when(n_words == 1, col("word")).otherwise(col("pair")).alias("term"),
        greatest(n_words - 1, lit(1)).alias("n_parts"),
    )
    ngrams = _explode_words(documents).select(
        "doc_id", "position", explode(array("word", "pair")).alias("term")
    )
    return _count_phrase_matches(ngrams, phrase_terms.filter(col("term").isNotNull()))


def match_phrase_in_postings(
    queries: DataFrame, postings: DataFrame, field: str = "text"
) -> DataFrame:
    """Run the ``match_phrase`` search against stored postings, without reading the document text.

    Each phrase is joined only to documents containing its rarest term, then the other terms' positions are checked.
    """
    terms = extract_query_terms(queries)
    matched_postings = _look_up(postings.filter(col("field") == field), terms)
    doc_freqs = terms.join(
        matched_postings.groupBy("term").count(), "term", "left"
    ).fillna({"count": 0})
    rarest_terms = doc_freqs.groupBy("query_id").agg(
        _term_hash(min_by("term", struct("count", "term")))
    )
    phrases = queries.select("query_id", words("text").alias("words")).join(
        rarest_terms, "query_id"
    )
    candidates = join_lookup(
        _with_document_term_map(matched_postings, [], "positions"),
        phrases,
        ["code"],
        ["doc_id"],
    )

    def get_candidate_starts(word: Column, offset: Column) -> Column:
        return transform(
            try_element_at("held", _term_hash(word)), lambda position: position - offset
        )

    def intersect_arrays(arrays: Column) -> Column:
        return aggregate(
            arrays, arrays[0], lambda acc, starts: array_intersect(acc, starts)
        )

    phrase_starts = candidates.select(
        "query_id",
        "doc_id",
        once(let(transform("words", get_candidate_starts), intersect_arrays), "starts"),
    )
    match_stats = {"matches": size("starts"), "first_position": array_min("starts")}
    return (
        phrase_starts.withColumns(match_stats).filter(col("matches") > 0).drop("starts")
    )


def _find_shared_terms(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per query, document and distinct term they have in common."""
    document_terms = documents.withColumn(
        "term", explode(array_distinct(words("text")))
    ).drop("text")
    return join_lookup(document_terms, terms, ["term"], ["doc_id"])


def count_facets(
    terms: DataFrame, documents: DataFrame, facets: dict[str, Column]
) -> DataFrame:
    """Count ``documents`` containing any term from ``extract_query_terms``, per query, ``facet`` and ``bucket``."""
    with_facets = documents.select(
        "doc_id", "text", *(value.alias(name) for name, value in facets.items())
    )
    matches = (
        _find_shared_terms(terms, repartition_by_keys(with_facets, "doc_id"))
        .drop("term")
        .distinct()
    )
    buckets = matches.select(
        "query_id", explode_buckets("facet", {name: col(name) for name in facets})
    )
    return buckets.groupBy("query_id", "facet", "bucket").agg(
        count("*").alias("documents")
    )


def compute_topic_coverage(
    topics: DataFrame, stopwords: DataFrame, questions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the chat ``questions`` and distinct ``documents`` containing all non-stopword terms of each topic query.

    Also returns the number of ``conversations`` those questions belong to and the ``newest_document`` timestamp.
    """
    terms = extract_query_terms(topics, stopwords).withColumn(
        "n_terms", count("*").over(Window.partitionBy("query_id"))
    )
    question_texts = questions.select("message_id", "conv_id", "text")
    document_texts = documents.select(
        "doc_id", doc_key("text").alias("doc_key"), "kafka_timestamp", "text"
    )
    texts = question_texts.unionByName(document_texts, allowMissingColumns=True)
    full_matches = (
        _find_shared_terms(terms, texts)
        .groupBy("query_id", "n_terms", *texts.drop("text").columns)
        .agg(count_distinct("term").alias("held"))
        .filter(col("held") == col("n_terms"))
    )
    counts = full_matches.groupBy("query_id").agg(
        count("message_id").alias("questions"),
        count_distinct("conv_id").alias("conversations"),
        count_distinct("doc_key").alias("documents"),
        F.max("kafka_timestamp").alias("newest_document"),
    )
    return topics.join(counts, "query_id", "left").fillna(
        0, ["questions", "conversations", "documents"]
    )


def fuse_rankings(rankings: dict[str, DataFrame], k: int) -> DataFrame:
    """Combine rankings with reciprocal rank fusion, keeping each input rank in a column named after its ranking."""
    hit_dfs = [
        hits.select("query_id", "doc_id", col("rank").alias(name))
        for name, hits in rankings.items()
    ]
    all_hits = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), hit_dfs)
    ranks = all_hits.groupBy("query_id", "doc_id").agg(
        *(F.min(name).alias(name) for name in rankings)
    )
    scored = ranks.withColumn(
        "score", sum(zeroifnull(1 / (FUSION_OFFSET + col(name))) for name in rankings)
    )
    top_hits = top_per_group(
        scored, ["query_id"], [grade("score", FUSION_DECIMALS).desc(), "doc_id"], k
    )
    return top_hits.select("query_id", "rank", "doc_id", *rankings, "score")
