"""Sessionize deliveries into runs: consecutive deliveries of the same text within a maximum time gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from articleflow.functions.dates import micros, time_bucket

RUN_SCHEMA = "doc_key STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, records BIGINT"


def as_runs(deliveries: DataFrame) -> DataFrame:
    """Convert each ``(doc_key, time)`` row into a single-record run."""
    timestamp = col("time")
    record_count = lit(1).cast("long")
    return deliveries.select(
        "doc_key",
        timestamp.alias("first_seen"),
        timestamp.alias("last_seen"),
        record_count.alias("records"),
    )


def merge_runs(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge runs of the same text that overlap or are at most ``max_gap`` apart.

    Runs that start in the same time bucket of width ``max_gap`` always merge, so they are pre-aggregated before
    the shuffle. The window then processes one row per bucket, regardless of how often the text was delivered.
    """
    run_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
    )
    buckets = runs.groupBy(
        "doc_key", time_bucket("first_seen", max_gap).alias("bucket")
    ).agg(*run_aggs)
    bucket_window = Window.partitionBy("doc_key").orderBy("bucket")
    previous_end = F.max("last_seen").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = unix_micros("first_seen") - unix_micros(previous_end) > micros(max_gap)
    with_run_id = buckets.withColumn("opens", is_new_run).withColumn(
        "run", count_if("opens").over(bucket_window)
    )
    return with_run_id.groupBy("doc_key", "run").agg(*run_aggs).drop("run")
