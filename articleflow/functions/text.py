"""Column functions for document keys, text normalization, sentence splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    url_encode,
)

from articleflow.functions.expressions import let

# A sentence ends at a line break, or at . ! ? before a space or tab. Every delimiter is exactly one character.
SENTENCE_BREAK = r"[\n\r]|(?<=[.!?])[ \t]"
BLANKS = " \t"
# Leading and trailing punctuation that is split into separate tokens.
EDGE_CHARACTERS = "()?!.,"


def doc_key(text: Column | str) -> Column:
    """Return the document key: the hex SHA-256 digest of the unmodified text."""
    return sha2(text, 256)


def normalize_words(text: Column | str) -> Column:
    """Return the text's alphanumeric runs, lowercased and joined by single spaces.

    Lowercasing is applied last because it can expand a letter into a letter plus a combining mark.
    """
    return lower(trim(regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def words(text: Column | str) -> Column:
    """Split the output of ``normalize_words`` into an array, which is empty if the text is null or has no words."""
    return array_remove(split(coalesce(normalize_words(text), lit("")), " "), "")


def term_positions(word_list: Column | str) -> Column:
    """Return each distinct word in an array as a struct of ``term`` and its ascending ``positions``.

    Sorting within the row makes equal words adjacent, which avoids an aggregation and a shuffle.
    """

    def with_position(word: Column, position: Column) -> Column:
        return struct(word.alias("term"), position.alias("position"))

    def group_by_term(sorted_terms: Column) -> Column:
        def term_at(index: Column) -> Column:
            return get(sorted_terms, index)["term"]

        def build_posting(start: Column, stop: Column) -> Column:
            positions = F.slice(sorted_terms, start + 1, stop - start)["position"]
            return struct(term_at(start).alias("term"), positions.alias("positions"))

        def build_postings(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 2, size(boundaries)),
                lambda stop, i: build_posting(boundaries[i], stop),
            )

        indices = sequence(lit(0), size(sorted_terms))
        return let(
            F.filter(indices, lambda i: ~term_at(i - 1).eqNullSafe(term_at(i))),
            build_postings,
        )

    return let(sort_array(transform(word_list, with_position)), group_by_term)


def split_at_sentence_breaks(text: Column | str) -> Column:
    """Split the text at sentence boundaries, keeping empty elements and surrounding whitespace."""
    return split(text, SENTENCE_BREAK)


def trim_blanks(text: Column | str) -> Column:
    return btrim(text, lit(BLANKS))


def sentences(text: Column | str) -> Column:
    """Return the trimmed, non-empty sentences of the text, in order."""
    return array_remove(transform(split_at_sentence_breaks(text), trim_blanks), "")


def tokens(sentence: Column | str, edge_characters: str = EDGE_CHARACTERS) -> Column:
    """Tokenize on spaces and tabs, splitting off leading and trailing ``edge_characters``: ``(3.5%),`` is four tokens."""
    escaped_chars = "".join(
        f"\\x{{{ord(character):x}}}" for character in edge_characters
    )
    word_char = f"[^{BLANKS}{escaped_chars}]"
    return regexp_extract_all(
        sentence, lit(f"{word_char}(?:[^{BLANKS}]*{word_char})?|[^{BLANKS}]"), 0
    )


def form_encode(text: Column | str) -> Column:
    """Form-encode the text, preserving RFC 3986 unreserved characters. Java's encoder differs on ``*`` and ``~``."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))
