"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil 2001).

The index partitions rows into blocks. For each dimension and each bit position of its quantized values,
a block stores one *slice*: a bitmap with one bit per row. Query scores are summed from those slices
using AND, OR and XOR, 64 rows per machine word, and are themselves bit-sliced.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
    transform,
)

from articleflow.llm.batches import columns_to_numpy, list_lengths
from articleflow.llm.corpus import ceil_div, hash_bucket, deduplicate_by_id
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import (
    repartition_by_keys,
    get_shuffle_partitions,
    top_per_group,
)

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 512
TILE_SIDE = 32
TILES_PER_TASK = 4
# Score queries in small batches so that the bitmaps being added stay in the CPU cache.
WORDS_PER_BATCH = 1 << 17
INDEX_SCHEMA = (
    "block BIGINT, ids BINARY, lowest ARRAY<BIGINT>, digits INT, slices BINARY"
)
HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(
    vectors: DataFrame, scale: int = 64, column: str = "embedding"
) -> DataFrame:
    """Quantize each component x to ``floor(scale * x)``, returning ``vec_id`` and ``values`` for valid vectors.

    A vector is dropped if it is null, has a null or non-finite component, or its inner product with
    itself would overflow 63 bits. See ``corpus.deduplicate_by_id`` for null and duplicate id handling.
    """
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", col(column).alias("values")), "vec_id"
    )
    scaled = transform("values", lambda value: value.cast("double") * scale)
    # A null component makes the sum null, and NaN compares as larger than any number.
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, value: acc + F.pow(F.abs(value) + 1, 2)
    )
    valid_vectors = deduplicated.filter(squared_norm_bound < float(2**63))
    return valid_vectors.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("values"),
    )


def _to_padded_matrix(vectors: pa.Array, dims: int | None = None) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dims`` (default: the maximum length)."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), max(lengths.max(), dims or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dims]


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps at one bit position, returning the sum slice and the outgoing carries. Overwrites ``addends``."""
    carries = []
    while len(addends) > 2:
        third = len(addends) // 3
        a = addends[:third]
        b = addends[third : 2 * third]
        c = addends[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        addends = addends[2 * third :]
    if len(addends) == 2:
        return addends[0] ^ addends[1], [*carries, addends[:1] & addends[1:]]
    return addends[0].copy(), carries


@dataclass(frozen=True)
class Block:
    """An index block with rows sorted by ``ids``. ``slices[bit, dimension]`` encodes their values minus ``lowest``."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of_vectors(cls, ids: np.ndarray, values: np.ndarray) -> "Block":
        order = np.argsort(ids)
        min_values = values.min(axis=0)
        deltas = (values[order] - min_values).T
        num_bits = max(1, int(deltas.max()).bit_length())
        return cls(
            ids[order],
            min_values,
            np.stack(
                [_pack_bitmaps(deltas >> bit & 1 == 1) for bit in range(num_bits)]
            ),
        )

    @classmethod
    def of_row(cls, row: dict) -> "Block":
        slices = np.frombuffer(row["slices"], "<u8").reshape(
            row["digits"], len(row["lowest"]), -1
        )
        return cls(np.frombuffer(row["ids"], "<i8"), np.array(row["lowest"]), slices)

    def as_row(self) -> dict:
        row = {"ids": self.ids.astype("<i8").tobytes(), "lowest": self.lowest}
        return row | {
            "digits": np.int32(len(self.slices)),
            "slices": self.slices.tobytes(),
        }

    def _weighted_sums(
        self, weights: np.ndarray, signed_slices: np.ndarray
    ) -> np.ndarray:
        """Compute bit-sliced scores, minus a per-query constant, indexed as ``[bit, query, word]``.

        Each set bit of a weight adds its dimension's slices, shifted by that bit's position.
        """
        num_bits, dims, num_words = self.slices.shape
        slice_idx = np.arange(dims) + dims * (weights < 0)
        magnitudes = np.abs(weights)
        slice_idx_by_shift = []
        for shift in range(int(magnitudes.max()).bit_length()):
            is_set = magnitudes >> shift & 1 == 1
            slice_idx_by_shift.append(
                np.sort(np.where(is_set, slice_idx, 2 * dims))[
                    :, : max(1, is_set.sum(axis=1).max())
                ].T
            )
        sums = []
        carries = [np.zeros((1, len(weights), num_words), np.uint64)]
        for bit in range(
            max(1, (int(magnitudes.sum(axis=1).max()) * (2**num_bits - 1)).bit_length())
        ):
            shifts = range(
                max(0, bit - num_bits + 1), min(bit + 1, len(slice_idx_by_shift))
            )
            addends = [
                signed_slices[bit - shift][slice_idx_by_shift[shift]]
                for shift in shifts
            ]
            total, carries = _carry_save_add(np.concatenate(carries + addends))
            sums.append(total)
        return np.stack(sums)

    def _best_rows(
        self, sums: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of each query's top ``k`` rows, scanning from the most significant slice."""
        tied = _pack_bitmaps(self.ids != query_ids[:, None])
        selected = np.zeros_like(tied)
        for bit_slice in sums[::-1]:
            candidates = selected | tied & bit_slice
            exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
            selected = np.where(exceeds_k, selected, candidates)
            tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
        # Rows that are still tied all have the cutoff score, so break ties by smallest id.
        query_idx, word_idx = np.nonzero(selected | tied)
        pair_idx, bit_idx = np.nonzero(
            (selected | tied)[query_idx, word_idx, None]
            >> np.arange(64, dtype=np.uint64)
            & 1
        )
        query_idx = query_idx[pair_idx]
        row_idx = 64 * word_idx[pair_idx] + bit_idx
        order = np.lexsort(
            (
                row_idx,
                tied[query_idx, word_idx[pair_idx]] >> bit_idx.astype(np.uint64) & 1,
                query_idx,
            )
        )
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_idx[top_idx], row_idx[top_idx]

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` rows in this block, excluding the row with the query's own id."""
        num_bits, dims, num_words = self.slices.shape
        # Negative weights use the value's complement; an all-zero slice pads queries that have fewer addends.
        signed_slices = np.concatenate(
            [self.slices, ~self.slices, np.zeros((num_bits, 1, num_words), np.uint64)],
            axis=1,
        )
        score_offsets = weights @ self.lowest + np.minimum(weights, 0).sum(axis=1) * (
            2**num_bits - 1
        )
        hits = []
        batch_size = max(1, WORDS_PER_BATCH // (dims * num_words))
        for start in range(0, len(weights), batch_size):
            sums = self._weighted_sums(
                weights[start : start + batch_size], signed_slices
            )
            query_idx, row_idx = self._best_rows(
                sums, query_ids[start : start + batch_size], k
            )
            bits = (
                sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
                & 1
            )
            scores = (
                (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
                .sum(axis=0)
                .view(np.int64)
            )
            hits.append(
                [
                    query_ids[start + query_idx],
                    self.ids[row_idx],
                    scores + score_offsets[start + query_idx],
                ]
            )
        return pa.record_batch(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build a persistable bit-sliced index from ``quantize`` output, one row per block of about ``block_rows`` vectors."""

    def build_block(key: tuple, group: pa.Table) -> pa.Table:
        block = Block.of_vectors(
            group["vec_id"].to_numpy(),
            _to_padded_matrix(group["values"].combine_chunks()),
        )
        return pa.Table.from_pylist([{"block": key[0].as_py(), **block.as_row()}])

    num_blocks = max(1, ceil_div(vectors.count(), block_rows))
    partitioned = repartition_by_keys(
        vectors.withColumn("block", hash_bucket(num_blocks, "vec_id")), "block"
    )
    return materialize(
        partitioned.groupBy("block").applyInArrow(build_block, INDEX_SCHEMA)
    )


def _top_k_hits(hit_batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    hits = pa.concat_batches(hit_batches)
    query_ids, vec_ids, scores = columns_to_numpy(hits, "query_id", "vec_id", "score")
    order = np.lexsort((vec_ids, -scores, query_ids))
    return hits.take(
        order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
    )


def _search_tile(
    records: Iterator[pa.StructScalar], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a tile's query blocks, which must come first, then stream its index blocks, keeping the top ``k`` hits per query."""
    query_blocks = []
    for record in records:
        if record["asked"].is_valid:
            query_blocks.append((record["asked"].values, []))
            continue
        block = Block.of_row(record["stored"].as_py())
        for queries, top_hits in query_blocks:
            weights = _to_padded_matrix(queries.field("values"), len(block.lowest))
            top_hits[:] = [
                _top_k_hits(
                    [
                        *top_hits,
                        block.search(*columns_to_numpy(queries, "vec_id"), weights, k),
                    ],
                    k,
                )
            ]
    return chain.from_iterable(top_hits for _, top_hits in query_blocks)


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int = BLOCK_QUERIES,
    max_tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the top ``k`` indexed rows by inner product for each query from ``quantize``, excluding its own id.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by smallest id.
    If there are fewer than ``k`` candidates, all are returned. Shorter vectors are treated as zero-padded.

    Work is partitioned into square tiles of up to ``max_tile_side`` query blocks and as many index blocks. Tiles
    shrink only to avoid idle tasks. Each block is shuffled once per tile, and each tile returns ``k`` rows per query.
    A task holds one tile's queries and one index block in memory at a time. Tiling does not affect the result.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for _, tile in groupby(
            records, lambda record: (record["row"], record["column"])
        ):
            yield from _search_tile(tile, k)

    num_query_blocks = max(1, ceil_div(queries.count(), block_queries))
    num_index_blocks = index.agg(coalesce(F.max("block"), lit(0))).first()[0] + 1
    tile_side = max(
        1,
        min(
            max_tile_side,
            isqrt(
                num_query_blocks
                * num_index_blocks
                // (TILES_PER_TASK * get_shuffle_partitions(index))
            ),
        ),
    )
    query_blocks = queries.groupBy(
        hash_bucket(num_query_blocks, "vec_id").alias("block")
    ).agg(collect_list(struct("vec_id", "values")).alias("asked"))

    def replicate_to_tiles(
        blocks: DataFrame,
        axis: str,
        num_blocks: int,
        other_axis: str,
        num_other_blocks: int,
    ) -> DataFrame:
        other_coords = sequence(
            lit(0).cast("long"),
            lit(ceil_div(num_other_blocks, tile_side) - 1).cast("long"),
        )
        return blocks.withColumn(
            axis, col("block") % ceil_div(num_blocks, tile_side)
        ).withColumn(other_axis, explode(other_coords))

    tiled_index = replicate_to_tiles(
        index.select("block", struct("*").alias("stored")),
        "column",
        num_index_blocks,
        "row",
        num_query_blocks,
    )
    tiles = replicate_to_tiles(
        query_blocks, "row", num_query_blocks, "column", num_index_blocks
    ).unionByName(tiled_index, allowMissingColumns=True)
    sorted_tiles = repartition_by_keys(tiles, "row", "column").sortWithinPartitions(
        "row", "column", col("asked").isNull()
    )
    top_hits = top_per_group(
        sorted_tiles.mapInArrow(search_partition, HITS_SCHEMA),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
