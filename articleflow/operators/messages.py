"""Decode Kafka records into articles and deduplicate them by text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, try_validate_utf8, when

from articleflow.functions.articles import unpack_article
from articleflow.functions.expressions import once
from articleflow.functions.payloads import parse_json_object
from articleflow.functions.text import doc_key
from articleflow.scaling.skew import first_per_group, join_salted
from articleflow.schemas import ARTICLE_COLUMNS, message_schema

ARRIVAL_ORDER = ("kafka_timestamp", "record_id")


def _parse_message(columns: Sequence[str]) -> Column:
    """Parse ``value`` as JSON. The article schema is pruned to ``columns``, since skipping fields speeds up parsing."""
    return once(
        parse_json_object(
            try_validate_utf8(col("value").cast("string")), message_schema(columns)
        ),
        "message",
    )


def decode_messages(
    records: DataFrame,
    columns: Sequence[str] = ARTICLE_COLUMNS,
    with_header: bool = False,
) -> DataFrame:
    """Replace ``value`` with ``sent_at`` and the article ``columns``. Fields that cannot be parsed are null."""
    message = col("message")
    header_cols = (
        message["status"].alias("status"),
        message["totalResults"].alias("total_results"),
    )
    passthrough_cols = [name for name in records.columns if name != "value"]
    return records.select(*passthrough_cols, _parse_message(columns)).select(
        *passthrough_cols,
        coalesce(message["timestamp"], message["@timestamp"]).alias("sent_at"),
        *(header_cols if with_header else ()),
        *unpack_article(message["articles"], columns),
    )


def require_text(articles: DataFrame) -> DataFrame:
    """Drop articles with null ``content``, rename it to ``text`` and add ``doc_key``. Empty strings are kept."""
    with_text = articles.filter(col("content").isNotNull()).withColumnRenamed(
        "content", "text"
    )
    return with_text.withColumn("doc_key", doc_key("text"))


def deliveries(
    records: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Decode records that have content into ``text`` and the article ``columns``. Replays are not deduplicated."""
    return require_text(
        decode_messages(records, list(dict.fromkeys([*columns, "content"])))
    )


def get_dead_letter_records(records: DataFrame) -> DataFrame:
    """Return the records that ``deliveries`` drops, deduplicated, with their original bytes and a ``reason``."""
    message = col("message")
    reason = (
        when(col("value").isNull(), "no_value")
        .when(message.isNull(), "malformed")
        .when(message["articles"].isNull(), "no_article")
        .when(message["articles"]["content"].isNull(), "no_content")
    )
    with_reason = records.select("*", _parse_message(["content"])).withColumn(
        "reason", reason
    )
    return (
        with_reason.filter(col("reason").isNotNull())
        .drop("message")
        .dropDuplicates(["record_id"])
    )


def dedup_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate articles by ``doc_key``, keeping the earliest delivery."""
    return first_per_group(articles, ["doc_key"], ARRIVAL_ORDER)


def join_enrichments(
    articles: DataFrame,
    enrichments: DataFrame,
    order_col: str,
    salt_col: str = "record_id",
) -> DataFrame:
    """Join enrichments, such as categories or keywords, to articles by ``doc_key``.

    Only the first enrichment per key by ``order_col`` is used, so duplicates on both sides cannot cause join fan-out.
    The articles are read twice.
    """
    return join_salted(
        articles,
        first_per_group(enrichments, ["doc_key"], [order_col]),
        ["doc_key"],
        [salt_col],
    )
