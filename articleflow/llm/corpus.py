"""Shared document conventions and helpers for the LLM operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from articleflow.scaling.scratch import materialize

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per non-null ID, preserving all columns.

    For duplicate IDs, keep the first row ordered by ``text`` (if the column exists) and then by the row's JSON
    representation. If there are no duplicates, only the IDs are shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(col(id_col).alias("id")).count().filter(col("count") > 1).isEmpty():
        return df
    nested_df = df.select(col(id_col).alias("id"), struct("*").alias("row"))
    sort_key = struct(*(["row.text"] if "text" in df.columns else []), to_json("row"))
    return (
        nested_df.groupBy("id")
        .agg(min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, apply ``deduplicate_by_id``, and replace null text with an empty string."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def drop_documents(docs: DataFrame, docs_to_drop: DataFrame) -> DataFrame:
    """Deduplicate documents by ID and remove those whose ``doc_id`` is in ``docs_to_drop``, preserving all columns.

    The IDs are materialized first so that Spark knows their size and can broadcast a small set without shuffling text.
    """
    docs = deduplicate_by_id(docs)
    ids_to_drop = materialize(docs_to_drop.select("doc_id"))
    return docs.join(ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti")


def replace_texts(docs: DataFrame, updates: DataFrame, is_changed: Column) -> DataFrame:
    """Deduplicate documents by ID and replace ``text`` from ``updates``, joining on ``doc_id``. No columns are added.

    Where ``is_changed`` is true, recompute ``n_chars`` (if present) and drop documents whose new text is empty.
    The original text is not shuffled.
    """
    metadata = struct("*").withField("text", col("text").isNotNull()).alias("row")
    texts = updates.select("doc_id", "text", is_changed.alias("is_changed")).filter(
        "NOT is_changed OR text != ''"
    )
    row = col("row").withField("text", when(col("row.text"), col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("is_changed"), length).otherwise(col("row.n_chars"))
        )
    return (
        deduplicate_by_id(docs)
        .select("doc_id", metadata)
        .join(texts, "doc_id")
        .select(row.alias("row"))
        .select("row.*")
    )


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets))
