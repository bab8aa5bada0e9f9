"""Stratified sharding: split a corpus into evenly sized shards that preserve its source distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from articleflow.functions.expressions import floor_div, deterministic_uniform
from articleflow.llm.corpus import deduplicate_by_id
from articleflow.scaling.running import with_row_index
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_lookup


def _interleave_strata(doc_keys: DataFrame, seed: int) -> DataFrame:
    """Assign each ``id`` a global ``position`` so that every stratum is evenly distributed.

    The row with rank r among its stratum's n randomly ordered rows gets the sort key (r + phase) / n. Each stratum
    has its own random phase from 0 to 1; a shared phase would concentrate all small strata in the same shards.
    Both row indexes are computed in evenly sized blocks, so no stratum is ever sorted in a single task.
    """
    with_counts = join_lookup(
        doc_keys, doc_keys.groupBy("stratum").count(), ["stratum"], ["id"]
    )
    ranked = with_row_index(with_counts, ["stratum"], ["draw", "id"], "rank")
    fraction = (
        col("rank") + deterministic_uniform(struct(lit(seed), "stratum"))
    ) / col("count")
    fractions = materialize(ranked.select("id", "draw", fraction.alias("fraction")))
    return with_row_index(fractions, [], ["fraction", "draw", "id"], "position")


def _shard_and_slot(position: Column, num_rows: int, num_shards: int) -> Column:
    shard = floor_div(position * num_shards, max(num_rows, 1))
    first_position = floor_div(shard * num_rows + num_shards - 1, num_shards)
    return struct(
        shard.cast("int").alias("shard"), (position - first_position).alias("slot")
    )


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 42
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. Every shard, and every contiguous range of its slots,
    approximately preserves the corpus distribution of ``stratum_col``. The order depends only on IDs,
    strata and the seed; ties are broken by the seeded hash and then by the smaller ID.

    Null values form their own stratum. Text is passed through unchanged and is not deduplicated. Existing
    ``shard`` and ``slot`` columns are replaced. With fewer documents than shards, some shards are empty.
    See ``corpus.deduplicate_by_id`` for the handling of null and duplicate IDs.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = deduplicate_by_id(docs.drop("shard", "slot"))
    doc_keys = materialize(
        docs.select(
            col("doc_id").alias("id"),
            struct(col(stratum_col).alias("value")).alias("stratum"),
            xxhash64(lit(seed), "doc_id").alias("draw"),
        )
    )
    assignments = _interleave_strata(doc_keys, seed).select(
        "id",
        _shard_and_slot(col("position"), doc_keys.count(), num_shards).alias("place"),
    )
    nested_df = docs.select(col("doc_id").alias("id"), struct("*").alias("row"))
    return nested_df.join(assignments, "id").select("row.*", "place.*")


def write_shards(sharded_docs: DataFrame, location: str) -> None:
    """Write ``assign_shards`` output partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(location)
