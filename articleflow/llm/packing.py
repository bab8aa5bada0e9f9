"""Best-fit decreasing packing of document pieces into training sequences, with optimality checks.

Pieces are hashed into partitions of bounded size, which are packed independently. A partition whose
sequence count equals its lower bound is provably optimal. The remaining partitions are paired,
repacked together, and checked against their new lower bounds.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    least,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from articleflow.llm.batches import lengths_to_offsets
from articleflow.llm.corpus import ceil_div, hash_bucket
from articleflow.scaling.running import with_row_index
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import repartition_by_keys

PIECES_PER_PARTITION = 20_000
MAX_REPACK_ROUNDS = 3
NUM_DUAL_FEASIBLE_FUNCTIONS = 20
PLACEMENT_SCHEMA = (
    "doc_id BIGINT, piece INT, length BIGINT, partition BIGINT, sequence BIGINT, offset BIGINT,"
    " partition_sequences BIGINT, partition_bound BIGINT"
)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the fullest sequence they fit in. Return each item's sequence and offset."""
    sequences = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    # Bit r of ``free_space_mask`` is set while some sequence has room for exactly r more tokens.
    sequences_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            sequence = num_sequences
            free_space = capacity
            num_sequences = num_sequences + 1
        sequences[item], offsets[item] = sequence, capacity - free_space
        sequences_by_free_space[free_space - length].append(sequence)
        free_space_mask |= 1 << (free_space - length)
    return sequences, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of sequences required (Fekete and Schepers 2001).

    A dual feasible function maps lengths so that any feasible set stays feasible; the mapped total divided by
    the mapped capacity is then a lower bound. This evaluates the identity and staircase functions composed with
    every threshold function, which drops items below a threshold t and rounds those above capacity - t up to capacity.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    staircases = [
        np.where(
            sizes * (k + 1) % capacity == 0,
            sizes * k,
            sizes * (k + 1) // capacity * capacity,
        )
        for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
    ]
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for mapped_sizes in [sizes, *staircases]:
        prefix_sums = lengths_to_offsets(mapped_sizes * counts)
        range_sums = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound,
            int(
                (large_item_counts + ceil_div(range_sums, mapped_sizes[capacity])).max()
            ),
        )
    return best_bound


def _assign_sequences(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    if not pieces["length"].between(1, capacity).all():
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    pieces = pieces.sort_values(["doc_id", "piece"])
    sequences, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return pieces.assign(sequence=sequences, offset=offsets)


def _with_packing_stats(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber one partition's sequences from 0 and add its sequence count and lower bound."""
    unique_sequences, sequence_indices = np.unique(
        placements["sequence"], return_inverse=True
    )
    bound = lower_bound(placements["length"].to_numpy(), capacity)
    return placements.assign(
        sequence=sequence_indices,
        partition_sequences=len(unique_sequences),
        partition_bound=bound,
    )


def _repack_partitions(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack partitions together and redistribute the sequences round-robin, unless that needs more sequences."""
    repacked = _assign_sequences(placements, capacity)
    partition_ids = np.unique(placements["partition"])
    if (
        repacked["sequence"].nunique()
        > placements.groupby(["partition", "sequence"]).ngroups
    ):
        return placements
    repacked["partition"] = partition_ids[repacked["sequence"] % len(partition_ids)]
    return pd.concat(
        [
            _with_packing_stats(group, capacity)
            for _, group in repacked.groupby("partition")
        ]
    )


def _apply_per_group(
    df: DataFrame, key: str, pack_fn: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    return (
        repartition_by_keys(df, key)
        .groupBy(key)
        .applyInPandas(pack_fn, PLACEMENT_SCHEMA)
    )


def _refine_packing(placements: DataFrame, capacity: int, exchanges: int) -> DataFrame:
    """Repack partitions that exceed their lower bound, in new pairs each round, while the sequence count decreases."""

    def repack_pair(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_partitions(pair_pdf.drop(columns="pair"), capacity)

    has_gap = col("partition_sequences") > col("partition_bound")
    previous_total = None
    for iteration in range(exchanges):
        partitions = placements.where((col("sequence") == 0) & (col("offset") == 0))
        total, num_candidates = partitions.agg(
            F.sum("partition_sequences"), count_if(has_gap)
        ).first()
        if num_candidates < 2 or total == previous_total:
            break
        candidates = partitions.where(has_gap).select(
            "partition", xxhash64("partition", lit(iteration)).alias("draw")
        )
        # With an odd number of candidates, the leftover partition is added to the last pair.
        pair_id = least(floor(col("place") / 2), lit(num_candidates // 2 - 1)).alias(
            "pair"
        )
        pairs = with_row_index(candidates, [], ["draw", "partition"], "place").select(
            "partition", pair_id
        )
        repacked = _apply_per_group(
            placements.join(pairs, "partition"), "pair", repack_pair
        )
        placements = materialize(placements.where(~has_gap).unionByName(repacked))
        previous_total = total
    return placements


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = MAX_REPACK_ROUNDS,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each piece from ``token_pieces.tokenize_into_pieces``.

    Also adds ``partition``, ``partition_sequences`` and ``partition_bound``; when the last two are equal, the
    partition's packing is provably optimal. Packing uses only ``doc_id``, ``piece`` and ``length``. Other
    columns are preserved unless an output column has the same name. Length ties are broken by ID, so the
    result does not depend on input order. Empty input produces no rows.
    """

    def pack_partition(partition: pd.DataFrame) -> pd.DataFrame:
        return _with_packing_stats(_assign_sequences(partition, capacity), capacity)

    output_cols = [
        "sequence_id",
        "offset",
        "partition",
        "partition_sequences",
        "partition_bound",
    ]
    pieces = materialize(pieces.drop(*output_cols))
    num_partitions = max(1, ceil_div(pieces.count(), partition_pieces))
    partitioned = pieces.select(
        "doc_id",
        "piece",
        "length",
        hash_bucket(num_partitions, "doc_id", "piece").alias("partition"),
    )
    placements = _refine_packing(
        materialize(_apply_per_group(partitioned, "partition", pack_partition)),
        capacity,
        exchanges,
    )
    with_sequence_id = placements.withColumn(
        "sequence_id", col("sequence") * num_partitions + col("partition")
    )
    return pieces.join(
        with_sequence_id.select("doc_id", "piece", *output_cols), ["doc_id", "piece"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``pieces`` metadata for attention masks."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))
    )
