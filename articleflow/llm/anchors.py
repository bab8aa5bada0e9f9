"""Find candidate passages that may contain duplicate substrings, with no false negatives.

A *window* is a substring of the target length. Its *anchor* is a substring of just over half that length, selected
by content alone (mod-sampling; Groot Koerkamp and Pibiri 2024), so identical windows have identical anchors.
Consecutive windows usually share an anchor and form a *segment*. A window can only repeat if its anchor does,
and counting anchors requires one small record per segment instead of one per byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, lit, struct

from articleflow.llm.batches import (
    binary_array,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    changes,
    gather_byte_ranges,
    columns_to_numpy,
    list_array,
    list_lengths,
    lengths_to_offsets,
)
from articleflow.llm.corpus import hash_bucket
from articleflow.llm.suffix_arrays import WORD_BYTES, sliding_uint64_view
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import (
    ensure_min_partitions,
    repartition_by_keys,
    get_shuffle_partitions,
)

MAX_WINDOW = 1 << 15
SEGMENTS_PER_BUCKET = 300_000
PASSAGE_WINDOWS = 1 << 15
# Sample one in this many documents to detect frequent anchors. This affects partitioning only, never the result.
SAMPLE_EVERY = 64
FREQUENT_ANCHOR_MIN_COUNT = 8
MAX_FREQUENT_ANCHORS = 1 << 16
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SEGMENT_DTYPE = np.dtype(
    [("anchor", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)
# ``copies`` is the corpus-wide count of segments with this anchor: exact if ``counted``, otherwise an estimate.
SEGMENT_FIELDS = "start INT, windows INT, anchor BIGINT, copies BIGINT, counted BOOLEAN"
PASSAGE_SCHEMA = f"anchor BIGINT, copies BIGINT, doc_id BIGINT, start INT, text BINARY, segments ARRAY<STRUCT<{SEGMENT_FIELDS}>>"


def hash_byte_ranges(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset. ``length`` must be at least 8."""
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]:
        hashes = (hashes ^ words[starts + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _anchor_starts(data: np.ndarray, window: int, modulus: int) -> np.ndarray:
    """Return each window's anchor start: the window start plus its minimum-hash 8-byte word's offset mod ``modulus``."""
    words = sliding_uint64_view(data)
    words_per_window = window - WORD_BYTES + 1
    starts = np.empty(max(0, len(data) - window + 1), np.int32)
    for chunk_start in range(0, len(starts), MAX_WINDOW):
        chunk = words[chunk_start : chunk_start + MAX_WINDOW + words_per_window - 1]
        positions = np.arange(len(chunk), dtype=np.int32)
        rolling_min = (chunk * HASH_MULTIPLIER >> 49).astype(np.int32) << 16 | positions
        span = 1
        while span < words_per_window:
            step = min(span, words_per_window - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        min_pos = rolling_min & 0xFFFF
        starts[chunk_start : chunk_start + len(min_pos)] = (
            chunk_start
            + min_pos
            - np.int32(modulus) * (min_pos - positions[: len(min_pos)] >= modulus)
        )
    return starts


def _extract_segments(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return ``SEGMENT_DTYPE`` records covering every window in a batch of documents."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    modulus = (window - WORD_BYTES) // 2 + 1
    anchor_starts = _anchor_starts(data, window, modulus)
    is_segment_start = changes(anchor_starts)
    is_segment_start[offsets[offsets < len(is_segment_start)]] = True
    starts = np.flatnonzero(is_segment_start)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[doc_idx + 1]
    starts = starts[in_bounds]
    doc_idx = doc_idx[in_bounds]
    anchors = hash_byte_ranges(data, anchor_starts[starts], window - modulus + 1)

    # Periodic text produces runs of the same anchor; two segments per run are enough to detect the duplicate.
    is_run_start = changes(anchors, doc_idx, starts // PASSAGE_WINDOWS)
    keep_mask = is_run_start | np.roll(is_run_start, 1)
    starts = starts[keep_mask]
    doc_idx = doc_idx[keep_mask]
    segments = np.empty(len(starts), SEGMENT_DTYPE)
    segments["anchor"], segments["doc_id"] = (
        anchors[keep_mask],
        batch["doc_id"].to_numpy()[doc_idx],
    )
    segments["start"] = starts - offsets[doc_idx]
    segments["windows"] = (
        np.minimum(np.append(starts[1:], len(data)), offsets[doc_idx + 1] - window + 1)
        - starts
    )
    return segments


@dataclass(frozen=True)
class _AnchorStats:
    """Sample-based estimates of the number of ``segments`` and the counts (``copies``) of the most ``frequent`` anchors."""

    segments: int
    frequent: np.ndarray
    copies: np.ndarray

    def copies_of(self, anchors: np.ndarray) -> np.ndarray:
        """Return the estimated count of each anchor, or zero if it is not a frequent anchor."""
        indices = np.searchsorted(self.frequent, anchors)
        return np.append(self.copies, 0)[indices] * (
            np.append(self.frequent, 0)[indices] == anchors
        )


def _estimate_anchor_stats(texts: DataFrame, window: int) -> _AnchorStats:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield pa.record_batch(
                {"anchor": _extract_segments(batch, window)["anchor"].copy()}
            )

    sample = texts.filter(hash_bucket(SAMPLE_EVERY, "doc_id") == 0)
    counts = materialize(
        sample.mapInArrow(extract_anchors, "anchor BIGINT").groupBy("anchor").count()
    )
    total = counts.agg(coalesce(F.sum("count"), lit(0))).first()[0]
    top_anchors = (
        counts.filter(col("count") >= FREQUENT_ANCHOR_MIN_COUNT)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_FREQUENT_ANCHORS)
    )
    frequent_anchors, sample_counts = columns_to_numpy(
        top_anchors.toArrow().sort_by("anchor"), "anchor", "count"
    )
    return _AnchorStats(
        total * SAMPLE_EVERY, frequent_anchors, sample_counts * SAMPLE_EVERY
    )


def _find_repeated_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    Segments are bucketed by anchor and shuffled as packed records. Frequent anchors are already known to
    repeat, so their segments are salted across all buckets to avoid skew.
    """
    stats = _estimate_anchor_stats(texts, window)
    num_buckets = max(
        4 * get_shuffle_partitions(texts), stats.segments // SEGMENTS_PER_BUCKET
    )

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            segments = _extract_segments(batch, window)
            salts = (
                segments["doc_id"].astype(np.uint64) * HASH_MULTIPLIER >> 32
            ).astype(np.int64) + segments["start"]
            bucket_ids = (
                segments["anchor"] + salts * (stats.copies_of(segments["anchor"]) > 0)
            ) % num_buckets
            order = np.argsort(bucket_ids)
            bucket_starts = np.flatnonzero(changes(bucket_ids[order]))
            records = binary_array(
                segments[order], np.append(bucket_starts, len(order))
            )
            yield pa.record_batch(
                {"bucket": bucket_ids[order[bucket_starts]], "records": records}
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        segments = get_bytes_and_offsets(bucket["records"].combine_chunks())[0].view(
            SEGMENT_DTYPE
        )
        anchors, anchor_idx, local_counts = np.unique(
            segments["anchor"], return_inverse=True, return_counts=True
        )
        estimates = stats.copies_of(anchors)
        counts = np.where(estimates > 0, estimates, local_counts)
        is_duplicate = counts[anchor_idx] > 1
        columns = {name: segments[name][is_duplicate] for name in SEGMENT_DTYPE.names}
        anchor_idx = anchor_idx[is_duplicate]
        return pa.table(
            columns
            | {"copies": counts[anchor_idx], "counted": estimates[anchor_idx] == 0}
        )

    packed = repartition_by_keys(
        ensure_min_partitions(texts).mapInArrow(
            bucket_segments, "bucket BIGINT, records BINARY"
        ),
        "bucket",
    )
    return packed.groupBy("bucket").applyInArrow(
        find_duplicates, f"doc_id BIGINT, {SEGMENT_FIELDS}"
    )


def _build_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(batch["text"])
    segments = batch["segments"].flatten()
    doc_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["segments"]))
    segments = segments.take(np.lexsort((segments.field("start").to_numpy(), doc_idx)))
    starts, window_counts, anchors, anchor_counts = columns_to_numpy(
        segments, "start", "windows", "anchor", "copies"
    )
    is_passage_start = changes(doc_idx, starts // PASSAGE_WINDOWS)
    is_passage_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    first_idx = np.flatnonzero(is_passage_start)
    sizes = np.add.reduceat(window_counts, first_idx) + window - 1
    min_anchor_idx = np.lexsort((anchors, np.cumsum(is_passage_start)))[first_idx]
    return pa.record_batch(
        {
            "anchor": anchors[min_anchor_idx],
            "copies": anchor_counts[min_anchor_idx],
            "doc_id": batch["doc_id"].take(doc_idx[first_idx]),
            "start": starts[first_idx],
            "text": binary_array(
                gather_byte_ranges(
                    data, offsets[doc_idx[first_idx]] + starts[first_idx], sizes
                ),
                lengths_to_offsets(sizes),
            ),
            "segments": list_array(segments, np.append(first_idx, len(segments))),
        }
    )


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``PASSAGE_SCHEMA`` rows such that every occurrence of a duplicated window is in exactly one row.

    A passage is a bounded-length run of adjacent repeated segments. Its ``anchor`` is the minimum anchor of
    those segments, so passages that share most of their text are likely to have the same one.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_passages(batch, window)
            for batch in split_batches_by_bytes(batches, "text")
        )

    segment = struct("start", "windows", "anchor", "copies", "counted")
    by_document = (
        _find_repeated_segments(texts, window).repartition("doc_id").groupBy("doc_id")
    )
    return texts.join(
        by_document.agg(collect_list(segment).alias("segments")), "doc_id"
    ).mapInArrow(extract_passages, PASSAGE_SCHEMA)
