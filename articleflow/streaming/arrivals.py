"""Persistent logs of a stream's arrivals, from which each micro-batch reads only the time ranges it needs."""

import operator
from datetime import timedelta
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from articleflow.functions.dates import micros, time_bucket
from articleflow.scaling.bounded import collect_if_small
from articleflow.sources.store import Store

ARRIVALS_TABLE = "arrivals"
MIN_PERIOD = timedelta(minutes=1)
MAX_PUSHDOWN_RANGES = 32


def read_arrival_log(store: Store) -> DataFrame | None:
    """Return the current arrival log, or ``None`` before the first micro-batch."""
    return store.read(ARRIVALS_TABLE) if ARRIVALS_TABLE in store.tables else None


def log_arrivals(store: Store, df: DataFrame) -> DataFrame:
    """Stage rows with a ``time`` column in the arrival log and return them as written.

    Rows are sorted by epoch microseconds so that Parquet statistics can be used for data skipping.
    """
    sorted_df = df.withColumn("micros", unix_micros("time")).sortWithinPartitions(
        "micros"
    )
    return store.append(ARRIVALS_TABLE, sorted_df).drop("micros")


def prefilter_log_by_time(
    log: DataFrame, df: DataFrame, margin: timedelta = timedelta()
) -> DataFrame:
    """Return a superset of the log entries within ``margin`` of any ``time`` in ``df``.

    The timestamps are covered by a few range predicates that are pushed down to the scan. Ranges are split at the
    widest gaps, so one very late row adds only a narrow range around its own timestamp.
    """
    time_micros = unix_micros("time")
    bucket = time_bucket("time", max(margin, MIN_PERIOD))
    buckets = collect_if_small(
        df.groupBy(bucket).agg(
            F.min(time_micros).alias("first"), F.max(time_micros).alias("last")
        )
    )
    if buckets is None:
        return log.drop("micros")
    if not len(buckets):
        return log.drop("micros").limit(0)
    starts = np.sort(buckets["first"]) - micros(margin)
    ends = np.sort(buckets["last"]) + micros(margin)
    gaps = starts[1:] - ends[:-1]
    split_indices = np.sort(
        np.argsort(-gaps)[: min(MAX_PUSHDOWN_RANGES - 1, np.count_nonzero(gaps > 0))]
    )
    ranges = zip(
        starts[[0, *split_indices + 1]].tolist(), ends[[*split_indices, -1]].tolist()
    )
    return log.filter(
        reduce(operator.or_, (col("micros").between(*bounds) for bounds in ranges))
    ).drop("micros")
