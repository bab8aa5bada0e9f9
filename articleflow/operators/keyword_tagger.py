"""Add the key phrases computed by ``keywords.extract_keywords`` as a document column for the enrichment jobs.

Structured Streaming does not support ranking windows, and joining the ranked phrases back would shuffle
every document again. Instead, Spark tokenizes the texts and each task scores its own batch in pandas.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, transform

from articleflow.functions.text import sentences, tokens
from articleflow.operators.keywords import (
    ACRONYM_PATTERN,
    CAPITALISED_PATTERN,
    KEYWORDS_PER_DOCUMENT,
    MAX_PHRASE_LENGTH,
    PHRASE_DECIMALS,
    TERM_PATTERN,
    compute_term_score,
)
from articleflow.scaling.bounded import collect_bounded
from articleflow.scaling.portions import in_portions

MAX_STOPWORDS = 100_000


class KeywordTagger:
    """Tags each document with its top ``n`` key phrases. ``stopwords`` must have a ``term`` column."""

    def __init__(self, stopwords: DataFrame, n: int = KEYWORDS_PER_DOCUMENT):
        stopword_terms = collect_bounded(stopwords, MAX_STOPWORDS, "stopwords")[
            "term"
        ].combine_chunks()

        @arrow_udf("array<string>")
        @in_portions
        def extract_top_phrases(documents: pa.Array) -> pa.Array:
            occurrences, vocabulary = _extract_term_occurrences(
                documents, stopword_terms
            )
            top_phrases = _select_top_phrases(
                _extract_candidate_phrases(
                    occurrences, _compute_term_scores(occurrences)
                ),
                vocabulary[occurrences["word"]],
                n,
            )
            offsets = top_phrases["document"].searchsorted(
                np.arange(len(documents) + 1)
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                pa.array(top_phrases["phrase"].tolist(), pa.string()),
            )

        self._best_phrases = extract_top_phrases

    def tag(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``unique_keywords`` in rank order. The array is empty if the text has no candidate phrases."""
        tokenized = transform(sentences(text_col), lambda sentence: tokens(sentence))
        return documents.withColumn("unique_keywords", self._best_phrases(tokenized))


def _get_list_element_indices(
    lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index, its position in that list, and the list's length."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    parent_indices = np.repeat(np.arange(len(lists)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
        lengths[parent_indices],
    )


def _extract_term_occurrences(
    documents: pa.Array, stopwords: pa.Array
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the term occurrences in text order, and the vocabulary that their ``word`` column indexes.

    ``term`` is an integer ID for each distinct (document, word) pair.
    """
    document_indices, sentence_no, n_sentences = _get_list_element_indices(documents)
    sentence_indices, token_no, _ = _get_list_element_indices(documents.flatten())
    encoded_tokens = documents.flatten().flatten().dictionary_encode()
    token_ids = encoded_tokens.indices.to_numpy()
    encoded_words = pa.array(
        [token.lower() for token in encoded_tokens.dictionary.to_pylist()], pa.string()
    ).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()[token_ids]

    def match_tokens(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(encoded_tokens.dictionary, pattern))[
            token_ids
        ]

    is_term = match_tokens(TERM_PATTERN)
    columns = {
        "document": document_indices[sentence_indices],
        "n_sentences": n_sentences[sentence_indices],
        "sentence_no": sentence_no[sentence_indices],
        "word": word_ids,
        "is_stopword": np.asarray(pc.is_in(encoded_words.dictionary, stopwords))[
            word_ids
        ],
        "follows_term": (token_no > 0) & np.roll(is_term, 1),
        "capitalised": (token_no > 0) & match_tokens(CAPITALISED_PATTERN),
        "acronym": match_tokens(ACRONYM_PATTERN),
    }
    occurrences = pd.DataFrame(
        {name: values[is_term] for name, values in columns.items()}, copy=False
    )
    occurrences["term"] = pd.factorize(
        occurrences["document"] * len(encoded_words.dictionary) + occurrences["word"]
    )[0]
    return occurrences, np.asarray(encoded_words.dictionary)


def _compute_term_scores(occurrences: pd.DataFrame) -> np.ndarray:
    """Return the YAKE score of each ``term``, or NaN for stopwords."""
    by_term = occurrences.groupby("term")
    terms = by_term[["document", "n_sentences", "is_stopword"]].first()
    terms["tf"] = by_term.size()
    terms["stressed"] = np.maximum(
        by_term["capitalised"].sum(), by_term["acronym"].sum()
    )

    sentences_by_term = (
        occurrences[["term", "sentence_no"]]
        .drop_duplicates()
        .groupby("term")["sentence_no"]
    )
    terms["median_sentence"], terms["spread"] = (
        sentences_by_term.median(),
        sentences_by_term.size() / terms["n_sentences"],
    )

    bigrams = pd.DataFrame(
        {"left": np.roll(occurrences["term"], 1), "right": occurrences["term"]}
    )[occurrences["follows_term"]]
    distinct_bigrams = bigrams.drop_duplicates()
    terms["variety"] = sum(
        np.bincount(distinct_bigrams[side], minlength=len(terms))
        / np.bincount(bigrams[side], minlength=len(terms)).clip(1)
        for side in bigrams
    )

    content_tf = terms["tf"].mask(terms["is_stopword"]).groupby(terms["document"])
    terms["usual_tf"] = content_tf.transform("mean") + content_tf.transform(
        "std", ddof=0
    )
    terms["highest_tf"] = terms.groupby("document")["tf"].transform("max")
    return (
        compute_term_score(terms.get, np.log)
        .mask(terms["is_stopword"])
        .to_numpy(dtype=float)
    )


def _extract_candidate_phrases(
    occurrences: pd.DataFrame, term_scores: np.ndarray
) -> pd.DataFrame:
    """Return each distinct candidate phrase's ``document``, ``start`` (first occurrence), ``length`` and ``grade``."""
    term_ids = occurrences["term"].to_numpy()
    document_indices = occurrences["document"].to_numpy()
    scores = term_scores[term_ids]
    follows_term = np.append(occurrences["follows_term"], False)
    starts = np.flatnonzero(~np.isnan(scores))
    phrase_ids, candidates = np.zeros_like(starts), []
    for length in range(1, MAX_PHRASE_LENGTH + 1):
        ngram_keys = phrase_ids * len(term_scores) + term_ids[starts + length - 1]
        _, first_indices, phrase_ids, counts = np.unique(
            ngram_keys, return_index=True, return_inverse=True, return_counts=True
        )
        first_starts = starts[first_indices]
        word_scores = scores[first_starts + np.arange(length)[:, None]]
        phrase_scores = (
            np.nanprod(word_scores, axis=0)
            / (1 + np.nansum(word_scores, axis=0))
            / counts
        )
        quantized_scores = np.floor(phrase_scores * 10**PHRASE_DECIMALS + 0.5)
        ngrams = pd.DataFrame(
            {
                "document": document_indices[first_starts],
                "start": first_starts,
                "length": length,
                "grade": quantized_scores,
            }
        )
        candidates.append(ngrams[~np.isnan(word_scores[-1])])
        can_extend = follows_term[starts + length]
        starts = starts[can_extend]
        phrase_ids = phrase_ids[can_extend]
    return pd.concat(candidates, ignore_index=True)


def _select_top_phrases(
    phrases: pd.DataFrame, words: np.ndarray, n: int
) -> pd.DataFrame:
    """Return each document's top ``n`` phrases in order, building strings only for those that can qualify."""
    top_candidates = phrases[
        phrases.groupby("document")["grade"].rank(method="min") <= n
    ]
    texts = [
        " ".join(words[start : start + length])
        for start, length in zip(top_candidates["start"], top_candidates["length"])
    ]
    return (
        top_candidates.assign(phrase=texts)
        .sort_values(["document", "grade", "phrase"])
        .groupby("document")
        .head(n)
    )
