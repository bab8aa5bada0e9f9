"""Column expressions for articles and indexed documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    inline,
    lit,
    struct,
)

from articleflow.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_KEYS,
    NO_PUBLISHER,
    NO_URL,
    SOURCE_SCHEMA,
    UNKNOWN_CATEGORY,
)


def json_article(source_name: Column, **fields: Column) -> Column:
    """Build a struct in the article JSON schema from values keyed by column name. Omitted fields are null."""
    fields["source"] = struct(source_name, lit(None)).cast(SOURCE_SCHEMA)
    null_string = lit(None).cast("string")
    return struct(
        *(
            fields.get(column, null_string).alias(key)
            for column, key in ARTICLE_KEYS.items()
        )
    )


def pack_article() -> Column:
    """Pack the article columns into a struct, using the JSON keys as field names."""
    return struct(*(col(column).alias(key) for column, key in ARTICLE_KEYS.items()))


def unpack_article(
    article: Column, columns: Sequence[str] = ARTICLE_COLUMNS
) -> list[Column]:
    """Extract article columns from a struct whose field names are the JSON keys."""
    return [article[ARTICLE_KEYS[column]].alias(column) for column in columns]


def has_url() -> Column:
    """Return whether ``url`` can identify an article, i.e. is neither empty nor the placeholder."""
    return ~col("url").isin("", NO_URL)


def source_label() -> Column:
    """Return the source name used in reports, defaulting to ``NO_PUBLISHER``."""
    return coalesce(col("source.name"), lit(NO_PUBLISHER))


def category_label() -> Column:
    """Return the category name used in reports, defaulting to ``UNKNOWN_CATEGORY``."""
    return coalesce(col("category"), lit(UNKNOWN_CATEGORY))


def distinct_keywords(keywords: Column | str = "unique_keywords") -> Column:
    """Drop null and duplicate keywords, preserving first-occurrence order. A null array becomes empty."""
    return coalesce(
        array_distinct(array_compact(keywords)), array().cast("array<string>")
    )


def explode_buckets(label_col: str, buckets: dict[str, Column]) -> Column:
    """Emit one row per entry in ``buckets``, with its label in ``label_col`` and its value in ``bucket``."""
    return inline(
        array(
            *(
                struct(lit(label).alias(label_col), value.alias("bucket"))
                for label, value in buckets.items()
            )
        )
    )


def explode_category_and_source() -> Column:
    """Explode each document into two (``dimension``, ``bucket``) rows: one for category and one for source."""
    return explode_buckets(
        "dimension", {"category": category_label(), "source": source_label()}
    )
