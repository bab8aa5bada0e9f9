"""Normalize Atom responses, news responses and manual uploads to a common article schema.

Each origin is first converted to *payloads*: one row per response or form, with ``origin``, ``origin_id``,
``feed_id``, ``received_at``, the ``raw`` input, and ``articles``, which is null if the input is invalid.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    struct,
    substring,
    timestamp_millis,
    transform,
    when,
)

from articleflow.functions.articles import json_article, unpack_article
from articleflow.functions.dates import iso_text
from articleflow.functions.expressions import once
from articleflow.functions.payloads import (
    parse_atom_entries,
    parse_json_object,
    to_json,
)
from articleflow.schemas import (
    NEWS_RESPONSE_SCHEMA,
    NO_CONTENT,
    NO_DESCRIPTION,
    NO_PUBLISHER,
    NO_TITLE,
    NO_URL,
)

# Source names for the two origins that do not provide a publisher.
ATOM_SOURCE = "arXiv"
UPLOAD_SOURCE = "Manual Upload"
DESCRIPTION_LENGTH = 150
PARAGRAPH_BREAK = "\n\n"


def _fill_null(value: Column, default: str) -> Column:
    return coalesce(value, lit(default))


def _atom_entry_to_article(entry: Column, source_name: str) -> Column:
    return json_article(
        lit(source_name),
        url=entry["id"],
        published_at=entry["published"],
        title=entry["title"],
        description=entry["summary"],
        content=entry["summary"],
        author=concat_ws(", ", entry["names"]),
    )


def _news_item_to_article(item: Column) -> Column:
    millis = when(
        item["timestamp"].rlike(r"\A[0-9]{1,13}\z"), item["timestamp"].cast("long")
    ).otherwise(0)
    # Sub-stories missing a title or snippet are dropped: concat returns null and concat_ws skips nulls.
    stories = transform(
        item["subnews"],
        lambda story: concat(story["title"], lit(": "), story["snippet"]),
    )
    content = concat(
        _fill_null(item["snippet"], NO_CONTENT),
        lit(PARAGRAPH_BREAK),
        concat_ws(PARAGRAPH_BREAK, stories),
    )
    publisher = _fill_null(item["publisher"], NO_PUBLISHER)
    return json_article(
        publisher,
        url=_fill_null(item["newsUrl"], NO_URL),
        published_at=iso_text(timestamp_millis(millis)),
        title=_fill_null(item["title"], NO_TITLE),
        description=_fill_null(item["snippet"], NO_DESCRIPTION),
        url_to_image=item["images"]["thumbnail"],
        content=content,
        author=publisher,
    )


def _fetches_to_payloads(fetches: DataFrame, articles: Column) -> DataFrame:
    return fetches.select(
        col("feed_kind").alias("origin"),
        col("fetch_id").alias("origin_id"),
        "feed_id",
        col("fetched_at").alias("received_at"),
        col("body").alias("raw"),
        once(articles, "articles"),
    )


def build_atom_payloads(
    fetches: DataFrame, source_name: str = ATOM_SOURCE
) -> DataFrame:
    """Build payloads with one article per entry of each well-formed Atom response, regardless of HTTP status."""
    parsed = fetches.filter(col("feed_kind") == "atom").withColumn(
        "entries", parse_atom_entries(col("body"))
    )
    return _fetches_to_payloads(
        parsed,
        transform("entries", lambda entry: _atom_entry_to_article(entry, source_name)),
    )


def build_news_payloads(fetches: DataFrame) -> DataFrame:
    """Build payloads with one article per item, defaulting missing fields and appending sub-stories to the content."""
    items = parse_json_object(col("body"), NEWS_RESPONSE_SCHEMA)["items"]
    return _fetches_to_payloads(
        fetches.filter(col("feed_kind") == "news"),
        transform(items, _news_item_to_article),
    )


def build_upload_payloads(uploads: DataFrame) -> DataFrame:
    """Build payloads with one article per upload form that has a non-empty title, author and content."""
    title = col("title")
    author = col("author")
    content = col("content")
    article = json_article(
        lit(UPLOAD_SOURCE),
        published_at=iso_text("received_at"),
        title=title,
        description=substring(content, 1, DESCRIPTION_LENGTH),
        content=content,
        author=author,
    )
    return uploads.select(
        lit("upload").alias("origin"),
        col("upload_id").alias("origin_id"),
        lit(None).cast("bigint").alias("feed_id"),
        "received_at",
        to_json(struct(title, author, content)).alias("raw"),
        when((title != "") & (author != "") & (content != ""), array(article)).alias(
            "articles"
        ),
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union batch or streaming feeds by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, feeds)


def build_all_payloads(fetches: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build and union the Atom, news and upload payloads."""
    return union_feeds(
        build_atom_payloads(fetches),
        build_news_payloads(fetches),
        build_upload_payloads(uploads),
    )


def explode_payload_articles(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row of article columns per article, with its zero-based ``position`` in the payload."""
    keys = ("origin", "origin_id", "feed_id", "received_at")
    exploded = payloads.select(
        *keys, posexplode("articles").alias("position", "article")
    )
    return exploded.select(*keys, "position", *unpack_article(col("article")))
