"""Saved filters: exact matches on keyword fields and a publication time range. Null filter values are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from articleflow.functions.dates import DAY, parse_instant, time_bucket
from articleflow.functions.expressions import evaluate_struct_once, floor_div
from articleflow.operators.vector_search import Condition
from articleflow.scaling.bounded import MAX_PUSHDOWN_VALUES, collect_if_small
from articleflow.scaling.skew import join_lookup

# Maps each keyword filter to the document column it applies to.
KEYWORD_FILTERS = {
    "source_name": "source.name",
    "author": "author",
    "category": "category",
}
FILTER_CONDITIONS = (
    *(Condition(name, "==", name) for name in KEYWORD_FILTERS),
    Condition("published", ">=", "published_from"),
    Condition("published", "<=", "published_to"),
)

# Periods are hierarchical time buckets: 1 day at level 0, and 64 times wider at each level above.
PERIOD_BITS = 6
PERIOD_LEVELS = 4
# Days relative to the epoch. Indexing from FIRST_DAY keeps all four-digit years within the range the levels cover.
FIRST_DAY, LAST_DAY = -(1 << 20), 3 << 20
ANY_TIME = -1


def _published_timestamp(documents: DataFrame) -> Column:
    return (
        col("published")
        if "published" in documents.columns
        else parse_instant(col("published_at"))
    )


def get_filter_columns(documents: DataFrame) -> list[Column]:
    """Return the document columns used for filtering. In a stored index, dates are already parsed to timestamps."""
    keyword_cols = (col(column).alias(name) for name, column in KEYWORD_FILTERS.items())
    return [*keyword_cols, _published_timestamp(documents).alias("published")]


def _keyword_join_key(field_mask: Column) -> Column:
    """Build a composite join key from the keyword fields whose bits are set in ``field_mask``."""
    key_fields = (
        when(getbit(field_mask, lit(bit)) == 1, col(name)).otherwise("").alias(name)
        for bit, name in enumerate(KEYWORD_FILTERS)
    )
    return struct(field_mask.alias("shape"), *key_fields)


def _day_index(timestamp_col: str, default: int | None = None) -> Column:
    day = coalesce(time_bucket(timestamp_col, DAY), lit(default))
    return (
        when(day < FIRST_DAY, FIRST_DAY).when(day > LAST_DAY, LAST_DAY).otherwise(day)
        - FIRST_DAY
    )


def _period(level: int, index: Column) -> Column:
    return struct(lit(level).alias("level"), index.cast("long").alias("period"))


def _covering_periods(first_day: Column, last_day: Column) -> Column:
    """Decompose an inclusive day range into the widest ``(level, period)`` buckets that cover it exactly."""

    def get_level_periods(level: int) -> Column:
        width = 1 << PERIOD_BITS * level
        fanout = 1 << PERIOD_BITS
        start = floor_div(first_day + width - 1, width)
        end = floor_div(last_day + 1, width)
        candidates = array_union(
            sequence(start, start + fanout), sequence(end - fanout, end)
        )

        def is_maximal(period: Column) -> Column:
            parent_start = period - pmod(period, lit(fanout))
            return (
                (period >= start)
                & (period < end)
                & ((parent_start < start) | (parent_start + fanout > end))
            )

        return transform(
            F.filter(candidates, is_maximal), lambda period: _period(level, period)
        )

    return concat(*map(get_level_periods, range(PERIOD_LEVELS)))


def _prefilter_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a superset of the documents matching any request, using predicate pushdown if there are few requests.

    Each request contributes its first keyword value to the predicate, or its time range if it has no keyword filter.
    """
    bound_cols = (
        unix_micros(name).alias(name) for name in ("published_from", "published_to")
    )
    collected = collect_if_small(
        requests.select(*KEYWORD_FILTERS, *bound_cols), MAX_PUSHDOWN_VALUES
    )
    if collected is None:
        return documents
    predicate, remaining = lit(False), collected.to_pylist()
    for name, column in KEYWORD_FILTERS.items():
        predicate |= col(column).isin(sorted({row[name] for row in remaining} - {None}))
        remaining = [row for row in remaining if row[name] is None]
    if remaining:
        published = _published_timestamp(documents)
        starts, bound_cols = (
            [row[name] for row in remaining]
            for name in ("published_from", "published_to")
        )
        after_start = (
            published.isNotNull()
            if None in starts
            else published >= timestamp_micros(lit(min(starts)))
        )
        before_end = (
            lit(True)
            if None in bound_cols
            else published <= timestamp_micros(lit(max(bound_cols)))
        )
        predicate |= after_start & before_end
    return documents.filter(predicate)


def apply_filters(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the matching documents for each ``request_id`` that sets at least one filter.

    Uses an equi-join to avoid a nested loop join. Each request has a bitmask of the keyword fields it filters
    on (``shape``), and its day range is decomposed into ``(level, period)`` buckets. Each document is exploded
    into one row per bitmask and level in use, then joined to the requests on its keyword values and bucket.
    False positives can only occur on a range's first and last day, and an exact timestamp check removes them.
    """
    field_mask = sum(
        col(name).isNotNull().cast("int") * (1 << bit)
        for bit, name in enumerate(KEYWORD_FILTERS)
    )
    start = col("published_from")
    end = col("published_to")
    published = col("published")
    has_time_filter = start.isNotNull() | end.isNotNull()
    active_requests = requests.filter((field_mask > 0) | has_time_filter)

    day_range = struct(
        _day_index("published_from", FIRST_DAY).alias("first"),
        _day_index("published_to", LAST_DAY).alias("last"),
    )
    any_time = array(_period(ANY_TIME, lit(0)))
    periods = when(
        has_time_filter, _covering_periods(col("first"), col("last"))
    ).otherwise(any_time)
    with_days = active_requests.select("*", evaluate_struct_once(day_range))
    request_keys = with_days.select(
        "request_id",
        start,
        end,
        _keyword_join_key(field_mask).alias("values"),
        inline(periods),
    )
    mask_levels = request_keys.select(
        collect_set(struct("values.shape", "level"))
    ).scalar()

    filter_cols = evaluate_struct_once(struct(*get_filter_columns(documents)))
    candidates = _prefilter_documents(documents, active_requests).select(
        "doc_id", "title", filter_cols
    )
    exploded = candidates.withColumns(
        {"day": _day_index("published"), "forms": mask_levels}
    ).select("*", inline("forms"))
    period = call_function("shiftright", col("day"), PERIOD_BITS * col("level"))
    document_keys = exploded.select(
        *("doc_id", "title", "published", "level"),
        when(col("level") == ANY_TIME, 0).otherwise(period).alias("period"),
        _keyword_join_key(col("shape")).alias("values"),
    )
    in_range = (start.isNull() | (published >= start)) & (
        end.isNull() | (published <= end)
    )
    matches = join_lookup(
        document_keys, request_keys, ["values", "level", "period"], ["doc_id"]
    ).filter(in_range)
    return matches.select("request_id", "doc_id", "title", "published")
