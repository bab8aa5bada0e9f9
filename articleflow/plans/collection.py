"""Article ingestion jobs: poll feeds, maintain the backlog and quarantine malformed records."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, when, xxhash64

from articleflow.functions.payloads import to_json
from articleflow.operators.backlog import (
    PAGE_SIZE,
    assign_backlog_sequence,
    paginate_backlog,
)
from articleflow.operators.envelopes import (
    STATUS_DRAINED,
    validate_envelopes,
    envelope,
    pack_envelopes,
    parse_envelopes,
)
from articleflow.operators.feeds import build_atom_payloads, build_news_payloads
from articleflow.operators.messages import get_dead_letter_records
from articleflow.operators.polling import (
    POLL_ORDER,
    assign_search_terms,
    select_first_daily_fetches,
    number_polls,
    with_query_parameters,
)
from articleflow.scaling.scratch import cached, materialize
from articleflow.scaling.skew import repartition_by_keys
from articleflow.schemas import ARTICLE_COLUMNS, JSON_ARTICLE_SCHEMA, TABLE_SCHEMAS
from articleflow.sources.http import Transport, fetch_feeds
from articleflow.sources.store import Store, publish_table

BACKLOG = "articles"
FETCHED_DAYS = "fetched_days"
ENVELOPES = "envelopes"
PAGES = "pages"
POLLS = "polls"
QUARANTINE = "quarantine"


def _to_json_lines(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter(col("envelope").isNotNull()).select(
        to_json(col("envelope")).alias("value")
    )


def poll_feeds(
    polls: DataFrame, terms: DataFrame, transport: Transport | None = None
) -> DataFrame:
    """Fetch each ``(feed_id, feed_kind, url, tick)`` row, querying Atom feeds with the search term for that tick.

    Adds the ``feed_fetches`` columns and ``error``. The caller is responsible for persisting the result.
    """
    is_atom = col("feed_kind") == "atom"
    url = when(is_atom, with_query_parameters(col("url"), col("request"))).otherwise(
        col("url")
    )
    requests = assign_search_terms(polls, terms).withColumns(
        {"url": url, "term": when(is_atom, col("term"))}
    )
    responses = fetch_feeds(
        repartition_by_keys(requests.drop("term_id", "request"), "feed_id", "tick"),
        transport,
    )
    started_at = lit(datetime.now(timezone.utc))
    return responses.withColumns(
        {"fetched_at": started_at, "fetch_id": xxhash64("feed_id", "tick", started_at)}
    )


def publish_atom_polls(
    fetches: DataFrame, terms: DataFrame, location: str
) -> DataFrame:
    """Write each parseable Atom response as one envelope line. Returns every poll with its search term and status."""
    store = Store(fetches.sparkSession, location)
    responses = build_atom_payloads(fetches).select(
        col("origin_id").alias("fetch_id"),
        envelope(col("articles"), col("received_at")).alias("envelope"),
    )
    with cached(responses):
        store.replace(ENVELOPES, _to_json_lines(responses), "text")
        statuses = responses.select(
            "fetch_id",
            coalesce("envelope.status", lit("failed")).alias("status"),
            col("envelope.totalResults").alias("total_results"),
        )
        numbered_polls = number_polls(
            fetches.filter(col("feed_kind") == "atom").select("feed_id", *POLL_ORDER)
        )
        polls = assign_search_terms(numbered_polls, terms).select(
            "fetch_id", "feed_id", "tick", "term", "request"
        )
        poll_log = store.replace(POLLS, polls.join(statuses, "fetch_id"))
    store.commit()
    return poll_log


def load_backlog(articles: DataFrame, location: str) -> None:
    """Initialize the backlog from articles that already have a ``seq``. Does nothing if the backlog exists."""
    store = Store(articles.sparkSession, location)
    if BACKLOG not in store.tables:
        store.append(
            BACKLOG,
            articles.select(
                "seq", *ARTICLE_COLUMNS, lit(None).cast("bigint").alias("fetch_id")
            ),
        )
        store.commit()


def collect_daily_news(fetches: DataFrame, location: str) -> DataFrame:
    """Append the articles from each news feed's first daily fetch to the backlog, and return the full backlog.

    The articles and the log of fetched days are committed atomically, so rerunning after a failure
    neither loses nor duplicates articles.
    """
    store = Store(fetches.sparkSession, location)
    store.declare(BACKLOG, f"{TABLE_SCHEMAS['news_backlog']}, fetch_id BIGINT")
    news = fetches.filter(col("feed_kind") == "news")
    first_fetches = store.append(
        FETCHED_DAYS,
        select_first_daily_fetches(
            news, store.read(FETCHED_DAYS, "feed_id BIGINT, day DATE")
        ),
    )
    if store.exists and first_fetches.isEmpty():
        return store.read(BACKLOG)
    with cached(
        build_news_payloads(news.join(first_fetches, "fetch_id", "left_semi")).drop(
            "raw"
        )
    ) as responses:
        new_articles = assign_backlog_sequence(store.read(BACKLOG), responses)
        store.append(
            BACKLOG,
            new_articles.select(
                "seq", *ARTICLE_COLUMNS, col("origin_id").alias("fetch_id")
            ),
        )
    store.merge_small_folders()
    store.commit()
    return store.read(BACKLOG)


def _build_page_log(
    pages: DataFrame, first_page: int, cursor: int, page_size: int
) -> DataFrame:
    return pages.select(
        (col("page") + first_page).alias("page_no"),
        "first_seq",
        "last_seq",
        (col("page") * page_size + size("envelope.articles") + cursor).alias(
            "next_cursor"
        ),
        "envelope.status",
        col("envelope.totalResults").alias("total_results"),
        col("envelope.articles.title").alias("titles"),
    )


def serve_backlog(
    backlog: DataFrame,
    location: str,
    max_pages: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write the articles after the saved cursor as envelope lines, and return the log of all pages served.

    A single sentinel envelope signals that the backlog is drained. The envelopes and cursor are committed
    atomically, so every article is served exactly once.
    """
    store = Store(backlog.sparkSession, location)
    cursor = store.properties.get("cursor", 0)
    page_no = store.properties.get("next_page", 0)
    n_pending = max(backlog.count() - cursor, 0)
    if not n_pending and store.properties.get("drained"):
        return store.read(PAGES)

    n_served = n_pending if max_pages is None else min(n_pending, max_pages * page_size)
    n_pages = (n_served + page_size - 1) // page_size
    is_drained = n_served == n_pending
    now = lit(datetime.now(timezone.utc))
    pages = pack_envelopes(
        paginate_backlog(backlog, cursor, page_size).filter(col("page") < n_pages),
        "page",
        "seq",
        now,
    )
    with cached(pages):
        lines, page_log = _to_json_lines(pages), _build_page_log(
            pages, page_no, cursor, page_size
        )
        if is_drained:
            sentinel = store.spark.range(0, 1, 1, 1).select(
                col("id").alias("page"),
                lit(None).cast("bigint").alias("first_seq"),
                lit(None).cast("bigint").alias("last_seq"),
                envelope(
                    array().cast(f"ARRAY<{JSON_ARTICLE_SCHEMA}>"), now, STATUS_DRAINED
                ).alias("envelope"),
            )
            lines = lines.unionByName(_to_json_lines(sentinel))
            page_log = page_log.unionByName(
                _build_page_log(
                    sentinel, page_no + n_pages, cursor + n_served, page_size
                )
            )
        store.append(ENVELOPES, lines, "text")
        store.append(PAGES, page_log)
    store.commit(
        cursor=cursor + n_served,
        next_page=page_no + n_pages + is_drained,
        drained=is_drained,
    )
    return store.read(PAGES)


def audit_envelopes(lines: DataFrame, location: str) -> DataFrame:
    """Validate each envelope's header against its article list, and quarantine malformed lines verbatim."""
    is_malformed = col("verdict") == "malformed"
    validated = materialize(
        validate_envelopes(parse_envelopes(lines)).withColumn(
            "raw", when(is_malformed, col("raw"))
        )
    )
    publish_table(
        location,
        QUARANTINE,
        validated.filter(is_malformed).select(col("raw").alias("value")),
        "text",
    )
    return validated.drop("raw")


def quarantine_records(records: DataFrame, location: str) -> DataFrame:
    """Quarantine topic records that have no text, keeping the raw bytes and the reason for inspection and replay."""
    return publish_table(location, QUARANTINE, get_dead_letter_records(records))
