"""Line-level deduplication to remove boilerplate shared by many documents. Uses only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from articleflow.functions.expressions import once
from articleflow.llm.corpus import WHITE_SPACE, select_texts
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted

# With 128-bit hashes, the probability of any collision among 10^13 distinct lines is below 10^-12.
HASH_BYTES = 16


def _line_hash(line: Column) -> Column:
    """Hash a line after lowercasing A-Z. ``lower`` is much faster than ``translate``, but only correct for ASCII."""
    is_ascii = octet_length(line) == length(line)
    key = when(is_ascii, lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return substring(unhex(sha2(key, 256)), 1, HASH_BYTES)


def _find_lines_to_drop(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop for each affected document. Shuffles hashes rather than line text."""
    lines = materialize(
        texts.select(
            "doc_id", posexplode(split("text", "\n")).alias("position", "line")
        )
        .select("doc_id", "position", once(btrim("line", lit(WHITE_SPACE)), "line"))
        .filter(length("line") >= min_length)
        .select("doc_id", "position", _line_hash(col("line")).alias("hash"))
    )
    counts = lines.groupBy("hash").agg(
        count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
    )
    shared_hashes = materialize(
        counts.filter(col("documents") >= min_documents).drop("documents")
    )
    duplicates = join_salted(lines, shared_hashes, ["hash"], ["doc_id"]).filter(
        col("doc_id") != col("keeper")
    )
    return duplicates.groupBy("doc_id").agg(collect_list("position").alias("dropped"))


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents, except from the document with the largest ID.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_length`` code points after trimming are always kept. Returns ``doc_id``,
    ``text`` (the remaining lines, unchanged and in order), ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one empty line, and removing every line leaves an empty string. A line repeated
    within a document counts once, and its occurrences there are all kept or all dropped. Runtime is linear in
    text length. See ``corpus.select_texts`` for the handling of null IDs, duplicate IDs and extra columns.
    """
    texts = select_texts(docs)
    annotated = texts.join(
        _find_lines_to_drop(texts, min_documents, min_length), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("dropped", array()).alias("dropped"),
        once(split("text", "\n"), "lines"),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return annotated.select(
        "doc_id",
        array_join(
            transform(kept_positions, lambda position: col("lines")[position]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )
