"""Labelled corpus preparation: category filtering, deterministic sampling and splitting, and label encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from articleflow.functions.text import doc_key
from articleflow.scaling.bounded import collect_bounded
from articleflow.schemas import CATEGORIES, SEED, UNKNOWN_CATEGORY

SAMPLE_FRACTION = 0.5
TRAIN_FRACTION = 0.7
MAX_LABELS = 1_000


def filter_categories(
    corpus: DataFrame, allowed_categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return ``text`` and ``category`` for rows whose category exactly matches one of ``allowed_categories``."""
    return corpus.filter(col("category").isin(*allowed_categories)).select(
        "text", "category"
    )


def get_labeled_examples(
    corpus: DataFrame, allowed_categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return rows with an allowed category and non-null text for training or evaluation. Duplicates are kept."""
    return filter_categories(corpus, allowed_categories).filter(col("text").isNotNull())


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is unique even across duplicate rows. It is stable once the rows are written."""
    return df.select(monotonically_increasing_id().alias("row_id"), "*")


def _text_hash_fraction(salt: str, seed: int) -> Column:
    """Hash the text to a value in [0, 1), so duplicates get the same value and reruns are deterministic."""
    digest = sha2(concat(lit(f"{salt}:{seed}:"), doc_key("text")), 256)
    return conv(substring(digest, 1, 12), 16, 10).cast("long") / 16**12


def in_sample(fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> Column:
    return _text_hash_fraction("sample", seed) < fraction


def in_training_set(fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    return _text_hash_fraction("split", seed) < fraction


def assign_splits(
    examples: DataFrame, sample_fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return ``doc_key``, ``copies`` and ``assignment`` (unused, train or test) for each distinct text."""
    split = when(in_training_set(seed=seed), "train").otherwise("test")
    assignment = when(in_sample(sample_fraction, seed), split).otherwise("unused")
    by_text = examples.groupBy(
        doc_key("text").alias("doc_key"), assignment.alias("assignment")
    )
    return by_text.agg(count("*").alias("copies")).select(
        "doc_key", "copies", "assignment"
    )


def index_categories(examples: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each ``category`` with its ``label`` index, ``n_rows`` and any extra aggregates.

    Labels are assigned by descending frequency, then by name. All categories are collected into
    a single row for indexing; ``filter_categories`` bounds their cardinality.
    """
    counts = examples.groupBy("category").agg(count("*").alias("n_rows"), *extra_aggs)
    entries = sort_array(
        collect_list(struct((-col("n_rows")).alias("order"), *counts.columns))
    )
    indexed = counts.agg(entries.alias("entries")).select(
        posexplode("entries").alias("label", "entry")
    )
    return indexed.select("label", "entry.*").select(
        "category", "label", *counts.columns[1:]
    )


def build_label_dictionary(embedded_examples: DataFrame) -> DataFrame:
    """Apply ``index_categories``, adding ``n_embedded``: the count of rows with a word in the encoder's vocabulary."""
    return index_categories(
        embedded_examples, count_if(col("n_known") > 0).alias("n_embedded")
    )


def get_label_names(label_dictionary: DataFrame) -> list[str]:
    """Return the category names ordered by label index."""
    return (
        collect_bounded(label_dictionary, MAX_LABELS, "categories")
        .sort_by("label")["category"]
        .to_pylist()
    )


def _name_array(label_names: Sequence[str | None]) -> Column:
    return array(*map(lit, label_names)).cast("array<string>")


def encode_labels(category: Column, label_names: Sequence[str | None]) -> Column:
    """Map a category to its label index. Null and unseen categories map to ``len(label_names)``."""
    position = nullif(array_position(_name_array(label_names), category), lit(0))
    return coalesce(position - 1, lit(len(label_names))).cast("int")


def decode_labels(label: Column, label_names: Sequence[str | None]) -> Column:
    """Map a label index to its category, defaulting to ``unknown``."""
    return coalesce(get(_name_array(label_names), label), lit(UNKNOWN_CATEGORY))
