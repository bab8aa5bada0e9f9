"""Feed polling rules: intervals, timeouts, search term rotation and the once-a-day limit for news feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, regexp_replace, when

from articleflow.functions.dates import utc_day
from articleflow.functions.text import form_encode
from articleflow.scaling.running import with_row_index
from articleflow.scaling.skew import first_per_group, join_lookup

# Poll interval and request timeout for each kind of feed.
POLL_INTERVALS = {"atom": "6 minutes", "news": "5 minutes"}
TIMEOUT_MS = {"atom": 5_000, "news": 10_000}
RESULTS_PER_POLL = 10
POLL_ORDER = ("fetched_at", "fetch_id")


def timeout_ms(feed_kind: Column) -> Column:
    return when(feed_kind == "atom", TIMEOUT_MS["atom"]).otherwise(TIMEOUT_MS["news"])


def build_atom_query(
    term: Column, start: int = 0, max_results: int = RESULTS_PER_POLL
) -> Column:
    """Build the query string that searches all fields of an Atom feed for a term."""
    query = form_encode(concat(lit("all:"), term))
    return concat(
        lit("search_query="), query, lit(f"&start={start}&max_results={max_results}")
    )


def with_query_parameters(url: Column, parameters: Column) -> Column:
    """Append parameters to the URL's query string and strip the fragment, which is never sent to the server."""
    base_url = regexp_replace(url, r"(?s)[?&]?(#.*)?\z", "")
    return concat(
        base_url, when(base_url.contains("?"), "&").otherwise("?"), parameters
    )


def number_polls(fetches: DataFrame) -> DataFrame:
    """Add ``tick``, a zero-based poll sequence number per feed that also counts failed polls."""
    return with_row_index(fetches, ["feed_id"], POLL_ORDER, "tick")


def assign_search_terms(ticks: DataFrame, terms: DataFrame) -> DataFrame:
    """Assign a search term to each ``tick`` in round-robin order, adding ``term_id``, ``term`` and ``request``."""
    indexed_terms = with_row_index(
        terms.select("term_id", "term"), [], ["term_id"], "turn"
    )
    indexed_ticks = ticks.withColumn("turn", pmod("tick", lit(max(terms.count(), 1))))
    assigned = join_lookup(
        indexed_ticks, indexed_terms, ["turn"], ticks.columns, "left"
    ).drop("turn")
    return assigned.withColumn("request", build_atom_query(col("term")))


def select_first_daily_fetches(
    attempts: DataFrame, fetched_days: DataFrame
) -> DataFrame:
    """Return ``(feed_id, day, fetch_id)`` for each feed's first attempt per UTC day not already in ``fetched_days``."""
    with_day = attempts.select(
        "feed_id", utc_day("fetched_at").alias("day"), *POLL_ORDER
    )
    first_attempts = first_per_group(with_day, ["feed_id", "day"], POLL_ORDER)
    return first_attempts.join(fetched_days, ["feed_id", "day"], "left_anti").select(
        "feed_id", "day", "fetch_id"
    )
