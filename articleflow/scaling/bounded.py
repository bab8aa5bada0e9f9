"""Size-limited collect and broadcast helpers. All collects and broadcasts of table rows go through this module."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    concat,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_PUSHDOWN_VALUES = 1_000
MAX_BLOOM_FILTER_WORDS = 1 << 20
# The Bloom filter's false positive rate is about 0.5% at KEYS_PER_WORD and over 50% at MAX_KEYS_PER_WORD.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect ``df``, or return ``None`` if it exceeds ``max_rows``. Fetches at most ``max_rows + 1`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if len(table) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model or settings table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"At most {max_rows} {description} are supported")
    return table


def try_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame | None:
    """Return a copy of ``df`` with a broadcast hint, or ``None`` if it exceeds the row or byte limit.

    Each row is weighted by its size in units of ``max_bytes / max_rows`` and preceded by one null padding row per
    extra unit. The row limit therefore also stops oversized rows before they reach the driver.
    """
    row_weight = ceil(octet_length(to_json("row")) / max_bytes * max_rows)
    null_row = lit(None).cast(df.schema.toNullable())
    padding = array_repeat(
        null_row, least(row_weight - 1, lit(max_rows + 1)).cast("int")
    )
    padded = df.select(struct("*").alias("row")).select(
        explode(concat(padding, array("row")))
    )
    if (collected := collect_if_small(padded, max_rows)) is None:
        return None
    table = pa.Table.from_struct_array(collected.column(0).drop_null().combine_chunks())
    return broadcast(df.sparkSession.createDataFrame(table, df.schema))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it is small enough; otherwise return it unchanged for a shuffle join."""
    broadcast_df = try_broadcast(df, max_rows)
    return df if broadcast_df is None else broadcast_df


def would_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df`` based on its estimated size. Does not trigger a job."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def prefilter(
    df: DataFrame, keys: DataFrame, max_values: int = MAX_PUSHDOWN_VALUES
) -> DataFrame:
    """Return a superset of the rows matching ``keys``, whose single column must also exist in ``df``.

    A small key set is pushed down to the scan as an IN predicate, so most sorted files are skipped.
    With more than ``max_values`` keys, all rows are scanned and ``bloom_prefilter`` drops most unmatched ones.
    """
    (key_col,), collected_keys = keys.columns, collect_if_small(
        keys.distinct(), max_values
    )
    return (
        bloom_prefilter(df, keys)
        if collected_keys is None
        else df.filter(col(key_col).isin(collected_keys[key_col].to_pylist()))
    )


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, max_words: int = MAX_BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows matching ``keys`` (a single column shared with ``df``), plus some false positives.

    Use before a join to keep unmatched rows out of the shuffle. Each key sets four bits in one word of a broadcast
    blocked Bloom filter (Putze et al. 2007) of at most ``max_words`` 64-bit words. If the key count exceeds the
    filter's capacity, ``df`` is returned unfiltered. ``keys`` is read twice.
    """
    (key_col,), num_keys = keys.columns, keys.count()
    if num_keys > max_words * MAX_KEYS_PER_WORD:
        return df
    key_hash = xxhash64(col(key_col).try_cast(df.schema[key_col].dataType))
    word_index = pmod(
        shiftright(key_hash, 24), lit(min(max_words, num_keys // KEYS_PER_WORD + 1))
    )
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
