"""Skew-resistant repartitioning, joins and aggregations that keep a hot key from overloading one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from articleflow.scaling.bounded import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    try_broadcast,
)
from articleflow.scaling.scratch import materialize


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by a unique key before work that is expensive relative to the input size in bytes."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cluster busy. Large scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a large lookup table, salting the join key to distribute hot keys across all tasks.

    The salt is derived from ``salt_cols``, which must vary within a key. A lookup row is replicated only to
    the salts where its key occurs. ``df`` is read twice, so it should be cheap to compute or materialized.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table that is usually small, broadcasting it if possible and falling back to ``join_salted``."""
    broadcast = try_broadcast(lookup)
    return (
        join_salted(df, lookup, keys, salt_cols, how)
        if broadcast is None
        else df.join(broadcast, list(keys), how)
    )


def with_group_size(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    max_hot_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the number of rows that share each row's non-null key. ``df`` is read more than once.

    Fewer than ``max_hot_keys`` groups can each contain over ``1 / max_hot_keys`` of the rows. The sizes
    of those groups are broadcast, so only the rows of small groups are shuffled.
    """
    keys = list(keys)
    sizes = materialize(df.groupBy(*keys).agg(count("*").alias(output_col)))
    if (broadcast_sizes := try_broadcast(sizes, max_hot_keys)) is not None:
        return df.join(broadcast_sizes, keys)
    hot_key_sizes = broadcast_if_small(
        sizes.filter(col(output_col) > df.count() / max_hot_keys), max_hot_keys
    )
    return df.join(hot_key_sizes, keys).unionByName(
        df.join(hot_key_sizes, keys, "left_anti").join(sizes, keys)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. Spark limits each group before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's entire first row by ``order``, plus any extra aggregates. Uses map-side aggregation."""
    values = struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        min_by(values, struct(*order)).alias("_first"), *extra_aggs
    )
    return grouped.select("*", "_first.*").drop("_first")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream within each Arrow batch, then globally with ``dropDuplicates``.

    The streaming operator has no map-side aggregation, so without the first step every copy of a heavily
    duplicated text would be shuffled to the one task that holds its state.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], bundle_by: str | None = None
) -> DataFrame:
    """Keep one row per key in each Arrow batch.

    With ``bundle_by``, each batch emits one row per value of that column, with a ``bundle`` array holding the
    other columns of the deduplicated rows. Expensive work can then run once per value, without a shuffle.
    """

    def group_row_indices(
        batch: pa.RecordBatch, columns: Sequence[str]
    ) -> pa.TableGroupBy:
        indexed = pa.table(batch.select(columns)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        return indexed.group_by(columns, use_threads=False)

    def bundle_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = group_row_indices(batch, [bundle_by]).aggregate([("_row", "list")])
        row_indices = groups["_row_list"].combine_chunks()
        payloads = (
            batch.drop_columns([bundle_by]).take(row_indices.values).to_struct_array()
        )
        bundles = pa.ListArray.from_arrays(row_indices.offsets, payloads)
        return pa.record_batch(
            {bundle_by: groups[bundle_by].combine_chunks(), "bundle": bundles}
        )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_indices = group_row_indices(batch, keys).aggregate([("_row", "min")])
            deduplicated = batch.take(first_indices["_row_min"].combine_chunks())
            yield bundle_rows(deduplicated) if bundle_by else deduplicated

    if not bundle_by:
        return df.mapInArrow(deduplicate, df.schema)
    bundle_field = StructField("bundle", ArrayType(df.drop(bundle_by).schema))
    return df.mapInArrow(deduplicate, StructType([df.schema[bundle_by], bundle_field]))
