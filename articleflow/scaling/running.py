"""Running aggregates, row indexes and time-range matching that avoid sorting all of a key's rows in one task."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from articleflow.functions.dates import micros
from articleflow.functions.expressions import floor_div
from articleflow.scaling.scratch import materialize

# Each entry is an aggregate and a function that merges its running value with the total of the preceding blocks.
_RUNNING_AGGREGATES: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, lambda current, preceding: current + coalesce(preceding, lit(0))),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: tuple[str, Column],
) -> DataFrame:
    """Add running aggregates per key, specified as ``name=("sum" | "min" | "max", value)``.

    A window partitioned by the keys would sort a hot key in one task. Instead, rows are range-partitioned
    into evenly sized blocks; one window runs within each block, and another over the block totals.
    The blocks are materialized first, so both windows see the same boundaries even if executors are lost.
    ``order`` must be unique within a key.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_block", spark_partition_id())
    )
    block_keys = [*keys, "_block"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Join on a struct to preserve rows with null keys.
    join_key = struct(*block_keys).alias("_part")
    block_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    total_cols, offset_cols, running_cols = [], [], {}
    for name, (agg_type, value) in aggregates.items():
        aggregate, merge = _RUNNING_AGGREGATES[agg_type]
        total_cols.append(aggregate(value).alias(name))
        offset_cols.append(
            aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
        )
        running_cols[name] = merge(
            aggregate(value).over(block_window), col(f"_earlier_{name}")
        )

    offsets = (
        blocks.groupBy(*block_keys).agg(*total_cols).select(join_key, *offset_cols)
    )
    return (
        blocks.select("*", join_key)
        .join(offsets, "_part")
        .withColumns(running_cols)
        .select(*df.columns, *aggregates)
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index per key, or across the whole table if ``keys`` is empty."""
    numbered = with_running_aggregates(df, keys, order, **{output_col: ("sum", lit(1))})
    return numbered.withColumn(output_col, col(output_col) - 1)


def count_matches_within(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """For each left row, count the right rows with the same keys and a time within ``tolerance``.

    Both sides need the keys, a unique ``id`` and ``time``. The result has ``id``, ``matches`` and
    ``first_match``, the smallest matching id. To avoid a pairwise range join, time is split into buckets
    as wide as the range, so every range is a suffix of one bucket plus a prefix of the next. Running
    aggregates from both ends of each bucket then evaluate all ranges at once (van Herk 1992).
    """
    tolerance_us = micros(tolerance)
    bucket_width = 2 * tolerance_us + 1
    time = unix_micros("time")

    def to_events(
        df: DataFrame, is_query: bool, start: Column, end: Column
    ) -> DataFrame:
        """Emit two events per row, for a bucket's backward scan (even ``lane``) and forward scan (odd ``lane``)."""
        start_bucket = floor_div(start, bucket_width)
        end_bucket = start_bucket + 1 if is_query else start_bucket
        backward = struct((2 * start_bucket).alias("lane"), (-start).alias("place"))
        forward = struct((2 * end_bucket + 1).alias("lane"), end.alias("place"))
        return df.select(
            *keys, "id", lit(is_query).alias("asks"), inline(array(backward, forward))
        )

    events = to_events(right, False, time, time).unionByName(
        to_events(left, True, time - tolerance_us, time + tolerance_us)
    )
    is_candidate = ~col("asks")
    running_matches = with_running_aggregates(
        events,
        [*keys, "lane"],
        ["place", "asks", "id"],
        matches=("sum", is_candidate.cast("long")),
        first_match=("min", when(is_candidate, col("id"))),
    )
    by_query = running_matches.filter("asks").groupBy("id")
    return by_query.agg(
        F.sum("matches").alias("matches"), F.min("first_match").alias("first_match")
    )
