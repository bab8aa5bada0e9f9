"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonring search (Qin and Xiao 2018).

Each fingerprint is split into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / m bits. Chains
whose threshold is below one bit must match exactly, so they serve as the blocking key for candidate
generation. Longer chains then prune the candidates before the full Hamming distance check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from articleflow.llm.batches import (
    split_batches_by_bytes,
    columns_to_numpy,
    list_lengths,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from articleflow.llm.corpus import drop_documents, select_texts
from articleflow.scaling.components import as_stars, connected_components
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import ensure_min_partitions, join_salted

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 256
SHINGLES_PER_BATCH = 1 << 15
PAIRS_PER_BATCH = 1 << 20


def compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [compute_simhash(text, shingle_words, seed) for text in texts],
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return ensure_min_partitions(select_texts(docs)).mapInArrow(
        fingerprint_batches, "doc_id BIGINT, fingerprint BIGINT"
    )


def _low_bits(value: Column, num_bits: int) -> Column:
    return (
        value if num_bits == FINGERPRINT_BITS else value.bitwiseAND((1 << num_bits) - 1)
    )


@dataclass(frozen=True)
class SegmentRing:
    """A ring of ``2 * distance + 1`` segments over the ``width`` bits that may still differ within a bucket.

    With this segment count, a two-segment chain has a distance threshold below one bit.
    """

    width: int
    distance: int

    @property
    def segments(self) -> int:
        return 2 * self.distance + 1

    def _first_bit(self, segment: int) -> int:
        return segment * self.width // self.segments

    def chain_bits(self, length: int) -> list[int]:
        """Return the bit width of a chain of ``length`` segments for each starting segment."""
        return [
            self._first_bit(start + length) - self._first_bit(start)
            for start in range(self.segments)
        ]

    @property
    def head_bits(self) -> int:
        """The number of leading bits in a chain that must match exactly."""
        return min(self.chain_bits(2))

    def split(self, members: DataFrame) -> DataFrame:
        """Explode each member into one ``ring`` rotation per ``start`` segment and rebucket by chain prefix."""
        ring, rotations = col("ring"), []
        for start in range(self.segments):
            shift = self._first_bit(start)
            rotated = shiftrightunsigned(ring, shift).bitwiseOR(
                shiftleft(ring, self.width - shift)
            )
            rotations.append(_low_bits(rotated, self.width))
        rotated = members.select(
            "id",
            "fingerprint",
            "bucket",
            posexplode(array(*rotations)).alias("start", "ring"),
        )
        return rotated.withColumn(
            "bucket", xxhash64("bucket", "start", _low_bits(ring, self.head_bits))
        )

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidate pairs whose chains are all within their distance thresholds."""
        indices = np.arange(len(diff_bits))
        for length in range(3, self.segments):
            masks = np.array(
                [(1 << num_bits) - 1 for num_bits in self.chain_bits(length)], np.uint64
            )
            chain_distances = np.bitwise_count(
                diff_bits[indices] & masks[starts[indices]]
            )
            indices = indices[
                chain_distances <= length * self.distance // self.segments
            ]
        return indices


def _find_edges_within_buckets(members: DataFrame, ring: SegmentRing) -> DataFrame:
    """Return enough edges to connect the near-duplicates in each bucket, without shuffling candidate pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = list_lengths(batch["members"])
            ids, fingerprints, starts, rings = columns_to_numpy(
                batch["members"].flatten(), "id", "fingerprint", "start", "ring"
            )
            indices = np.arange(len(ids))
            pair_counts = (
                np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
                - indices
                - 1
            )
            for chunk in chunk_slices(pair_counts, PAIRS_PER_BATCH):
                left = np.repeat(indices[chunk], pair_counts[chunk])
                right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
                candidates = ring.viable(
                    (rings[left] ^ rings[right]).view(np.uint64), starts[left]
                )
                left, right = left[candidates], right[candidates]
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= ring.distance
                )
                yield as_stars(
                    pa.record_batch(
                        {"node": ids[left[is_match]], "parent": ids[right[is_match]]}
                    )
                )

    member = struct("id", "fingerprint", "start", "ring")
    buckets = (
        members.repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list(member).alias("members"))
    )
    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, "node BIGINT, parent BIGINT")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting distinct ``(id, fingerprint)`` rows within ``max_distance`` bits.

    Buckets larger than ``max_bucket_size`` are split recursively: their members share a chain prefix,
    so the remaining bits form a smaller ring to which the pigeonring principle also applies. No matches
    are lost, and because fingerprints are distinct, buckets shrink as the ring does.
    """
    members = fingerprints.withColumns({"bucket": lit(0), "ring": col("fingerprint")})
    ring = SegmentRing(FINGERPRINT_BITS, max_distance)
    edge_dfs = []
    while True:
        members = ring.split(members)
        next_ring = SegmentRing(ring.width - ring.head_bits, max_distance)
        oversized_buckets = materialize(
            members.groupBy("bucket").count().filter(col("count") > max_bucket_size)
        )
        if next_ring.head_bits == 0 or oversized_buckets.isEmpty():
            return reduce(
                DataFrame.unionByName,
                edge_dfs,
                _find_edges_within_buckets(members, ring),
            )
        edge_dfs.append(
            _find_edges_within_buckets(
                members.join(oversized_buckets, "bucket", "left_anti"), ring
            )
        )
        remaining = members.join(oversized_buckets, "bucket", "left_semi")
        members = materialize(
            remaining.withColumn("ring", shiftrightunsigned("ring", ring.head_bits))
        )
        ring = next_ring


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Text is split
    on ASCII whitespace and only A-Z is lowercased. Fingerprints are deduplicated before the search.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint
    zero and are matched like any other. A tied majority vote leaves the bit unset. Long texts are not
    truncated. See ``corpus.select_texts`` for the handling of null or duplicate ids and extra columns.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"shingle_words must be at least 1, and max_distance from 0 to {FINGERPRINT_BITS // 2 - 1}"
        )
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words, seed))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    if max_distance:
        components = connected_components(
            find_hamming_edges(distinct_fingerprints, max_distance, max_bucket_size)
        )
        with_parents = distinct_fingerprints.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        distinct_fingerprints = with_parents.select(
            "fingerprint", coalesce("parent", "id").alias("id")
        )
    doc_components = join_salted(
        doc_fingerprints, distinct_fingerprints, ["fingerprint"], ["doc_id"]
    )
    return doc_components.select(
        "doc_id", "fingerprint", col("id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, preserving its columns."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return drop_documents(docs, components.filter(col("doc_id") != col("component_id")))
