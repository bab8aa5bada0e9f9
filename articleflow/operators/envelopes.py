"""Build, parse and validate envelopes (a header and an article list) and split them into single-article messages.

An envelope column is a struct matching ``schemas.ENVELOPE_SCHEMA``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from articleflow.functions.articles import pack_article
from articleflow.functions.dates import iso_text
from articleflow.functions.expressions import once
from articleflow.functions.payloads import parse_json_object, to_json
from articleflow.schemas import ENVELOPE_SCHEMA

# Header values.
FORMAT_VERSION = "1"
STATUS_OK = "ok"
STATUS_DRAINED = "no more articles"


def envelope(articles: Column, sent_at: Column, status: str = STATUS_OK) -> Column:
    """Wrap an array of JSON-shaped article structs in an envelope. Return null if the array is null."""
    fields = struct(
        iso_text(sent_at).alias("@timestamp"),
        lit(FORMAT_VERSION).alias("@version"),
        lit(status).alias("status"),
        size(articles).cast("string").alias("totalResults"),
        articles.alias("articles"),
    )
    return when(articles.isNotNull(), fields)


def pack_envelopes(
    articles: DataFrame, page_col: str, order_col: str, sent_at: Column
) -> DataFrame:
    """Aggregate articles into one ``envelope`` per ``page_col`` value, with the min and max of ``order_col``.

    Each page is collected into a single row, so its size must be bounded, as with ``backlog.paginate_backlog``.
    """
    members = sort_array(
        collect_list(struct(order_col, pack_article().alias("article")))
    )
    pages = articles.groupBy(page_col).agg(
        F.min(order_col).alias(f"first_{order_col}"),
        F.max(order_col).alias(f"last_{order_col}"),
        members.alias("members"),
    )
    return pages.withColumn("envelope", envelope(col("members.article"), sent_at)).drop(
        "members"
    )


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``envelope`` into a struct (null if malformed), keeping the original text in ``raw``."""
    renamed = lines.withColumnRenamed("envelope", "raw")
    return renamed.select(
        "*", once(parse_json_object(col("raw"), ENVELOPE_SCHEMA), "envelope")
    )


def validate_envelopes(parsed: DataFrame) -> DataFrame:
    """Return each envelope's header fields, article count and a ``verdict`` on whether the count matches the header."""
    header = col("envelope")
    n_articles = array_size(header["articles"])
    validation_result = (
        when(header.isNull(), "malformed")
        .when(n_articles.isNull(), "no_list")
        .when(header["totalResults"] == n_articles.cast("string"), "ok")
        .otherwise("count_mismatch")
    )
    return parsed.select(
        header["@timestamp"].alias("sent_at"),
        header["@version"].alias("version"),
        header["status"].alias("status"),
        header["totalResults"].alias("total_results"),
        n_articles.alias("n_articles"),
        validation_result.alias("verdict"),
        "raw",
    )


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode ``envelope`` into one ``message`` per article, each with a copy of the header.

    An envelope that is null or has no articles produces a single message at ``position`` -1.
    """
    header = col("envelope")
    exploded = envelopes.select(
        *(name for name in envelopes.columns if name != "envelope"),
        header.dropFields("articles").alias("header"),
        posexplode_outer(header["articles"]).alias("position", "article"),
    )
    return exploded.withColumns(
        {
            "position": coalesce("position", lit(-1)),
            "message": col("header").withField("articles", col("article")),
        }
    ).drop("header", "article")


def to_records(envelopes: DataFrame, reject_reason: Column) -> DataFrame:
    """Convert rows of ``(origin, origin_id, feed_id, received_at, raw, envelope)`` to topic records.

    A row with a null envelope becomes one record containing its raw input, with ``reason`` set to ``reject_reason``.
    """
    is_invalid = col("envelope").isNull()
    flagged = envelopes.withColumns(
        {"reason": when(is_invalid, reject_reason), "raw": when(is_invalid, col("raw"))}
    )
    return explode_envelopes(flagged).select(
        xxhash64("origin", "origin_id", "position").alias("record_id"),
        "feed_id",
        col("received_at").alias("kafka_timestamp"),
        coalesce(to_json(col("message")), col("raw")).cast("binary").alias("value"),
        "origin",
        "origin_id",
        "position",
        "reason",
    )


def payloads_to_records(payloads: DataFrame) -> DataFrame:
    """Convert ``operators.feeds`` payloads to one record per article and one rejected record per invalid payload."""
    articles = col("articles")
    filtered = payloads.filter(articles.isNull() | (size(articles) > 0))
    envelopes = filtered.withColumn(
        "envelope", envelope(articles, col("received_at"))
    ).drop("articles")
    return to_records(
        envelopes, when(col("origin") == "upload", "incomplete").otherwise("unreadable")
    )


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Convert pushed and polled envelope lines to topic records, with one rejected record per malformed line."""
    envelopes = parse_envelopes(lines).withColumnsRenamed(
        {"channel": "origin", "line_id": "origin_id"}
    )
    return to_records(envelopes, lit("unreadable"))
