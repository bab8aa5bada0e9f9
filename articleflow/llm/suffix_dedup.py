"""Exact substring deduplication with suffix arrays (based on Lee et al. 2022).

Candidate passages are partitioned into bounded-size shards, with similar passages co-located. Each shard's suffix
and LCP arrays identify its local duplicates, retaining the first occurrence of each string. Strings that may also
occur in another shard are shuffled as *slices* of the suffix array, using a routing key that co-locates equal
strings, and merged by binary search. Hashes are used only for routing; every match is verified by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from articleflow.functions.expressions import let
from articleflow.llm.anchors import (
    MAX_WINDOW,
    find_candidate_passages,
    hash_byte_ranges,
)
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
    chunk_slices,
    concat_ranges,
)
from articleflow.llm.corpus import ceil_div, replace_texts, select_texts
from articleflow.llm.suffix_arrays import (
    POSITION_BITS,
    WORD_BYTES,
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from articleflow.scaling.skew import repartition_by_keys

# Keep shards small so their arrays fit in the CPU cache.
SHARD_BYTES = 1 << 18
MAX_SHARD_BYTES = 1 << POSITION_BITS - 1
MERGE_BYTES = 16 << 20
# Anchors with more occurrences than these limits are salted across tasks: passages by document, strings by content.
MAX_SHARD_OCCURRENCES = 256
OCCURRENCES_PER_ROUTE = 2_048

SPAN_SCHEMA = "doc_id BIGINT, start BIGINT, size BIGINT"
# ``suffixes`` are offsets into ``text``, the concatenated ``spans``. Rows with null text hold confirmed duplicate spans.
SLICE_SCHEMA = f"route BIGINT, spans ARRAY<STRUCT<{SPAN_SCHEMA}>>, text BINARY, suffixes ARRAY<INT>"


class _ExcerptBuffer:
    """Document excerpts concatenated in ``data``, with a mapping from each byte to its source position."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        origins: pa.StructArray | pa.RecordBatch,
    ):
        self.data, self.offsets = data, offsets
        self.doc_ids, self.starts = columns_to_numpy(origins, "doc_id", "start")

    def origin(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map buffer positions to document ids and byte offsets within those documents."""
        excerpt_ids = np.searchsorted(self.offsets, positions, "right") - 1
        return (
            self.doc_ids[excerpt_ids],
            self.starts[excerpt_ids] + positions - self.offsets[excerpt_ids],
        )

    def spans(self, positions: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [*self.origin(positions), sizes], ["doc_id", "start", "size"]
        )

    def covered_by(self, positions: np.ndarray, window: int) -> pa.StructArray:
        """Return the spans covered by windows starting at ``positions``, one per run of consecutive positions."""
        is_marked = np.zeros(len(self.data) + 2, bool)
        is_marked[positions + 1] = True
        boundaries = np.flatnonzero(is_marked[1:] != is_marked[:-1])
        return self.spans(
            boundaries[::2], boundaries[1::2] - boundaries[::2] + window - 1
        )


def _spans_to_slice_batch(spans: pa.StructArray) -> pa.RecordBatch:
    null_columns = {
        "text": pa.nulls(len(spans), pa.binary()),
        "suffixes": pa.nulls(len(spans), pa.list_(pa.int32())),
    }
    routes = spans.field("doc_id")
    return pa.record_batch(
        {"route": routes, "spans": list_array(spans, np.arange(len(spans) + 1))}
        | null_columns
    )


def _build_slices(
    shard: _ExcerptBuffer, suffixes: np.ndarray, routes: np.ndarray, window: int
) -> pa.RecordBatch:
    """Group sorted ``suffixes`` into one slice per route, preserving order and including the text they reference."""
    route_order = np.argsort(routes, kind="stable")
    suffixes = suffixes[route_order]
    routes = routes[route_order]
    slice_bounds = np.append(np.flatnonzero(changes(routes)), len(routes))
    slice_ids = np.cumsum(changes(routes)) - 1

    position_order = np.argsort(slice_ids * len(shard.data) + suffixes)
    positions = suffixes[position_order]
    is_span_start = changes(routes) | (np.diff(positions, prepend=0) >= window)
    span_ids = np.cumsum(is_span_start) - 1
    span_starts = positions[is_span_start]
    sizes = positions[np.roll(is_span_start, -1)] - span_starts + window
    span_bounds = np.append(span_ids, len(span_starts))[slice_bounds]
    span_offsets = lengths_to_offsets(sizes)
    text_offsets = span_offsets[span_bounds]
    suffix_offsets = np.empty(len(positions), np.int32)
    suffix_offsets[position_order] = (
        span_offsets[span_ids]
        + positions
        - span_starts[span_ids]
        - text_offsets[slice_ids]
    )
    return pa.record_batch(
        {
            "route": routes[slice_bounds[:-1]],
            "spans": list_array(shard.spans(span_starts, sizes), span_bounds),
            "text": binary_array(
                gather_byte_ranges(shard.data, span_starts, sizes), text_offsets
            ),
            "suffixes": list_array(suffix_offsets, slice_bounds),
        }
    )


def _search_shard(
    passages: pa.RecordBatch, window: int, occurrences_per_route: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's local duplicate spans, then the slices to merge with those of other shards."""
    # Sort into corpus order so the earliest occurrence of each string comes first in the suffix array.
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    shard = _ExcerptBuffer(*get_bytes_and_offsets(passages["text"]), passages)
    segments = passages["segments"].flatten()
    window_counts, anchors, occurrences, is_counted = columns_to_numpy(
        segments, "windows", "anchor", "copies", "counted"
    )
    segment_ids = np.full(len(shard.data), -1, np.int32)
    window_starts = concat_ranges(
        shard.offsets[:-1], np.diff(shard.offsets) - window + 1
    )
    segment_ids[window_starts] = np.repeat(np.arange(len(segments)), window_counts)

    suffix_array = build_suffix_array(shard.data, window)
    string_ids = np.cumsum(build_lcp_array(shard.data, suffix_array, window) < window)
    is_full_window = segment_ids[suffix_array] >= 0
    suffix_array = suffix_array[is_full_window]
    is_first = changes(string_ids[is_full_window])
    yield _spans_to_slice_batch(shard.covered_by(suffix_array[~is_first], window))

    _, anchor_indices, local_occurrences = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    needs_merge = ~is_counted | (local_occurrences[anchor_indices] < occurrences)
    first_positions = suffix_array[is_first]
    suffixes = first_positions[needs_merge[segment_ids[first_positions]]]
    routes = anchors[segment_ids[suffixes]]
    num_salts = ceil_div(occurrences, occurrences_per_route)[segment_ids[suffixes]]
    routes[num_salts > 1] += (
        hash_byte_ranges(shard.data, suffixes[num_salts > 1], window)
        % num_salts[num_salts > 1]
    )
    yield _build_slices(shard, suffixes, routes, window)


def _merge_slices(
    slices: pa.RecordBatch, window: int
) -> tuple[pa.StructArray, pa.RecordBatch]:
    """Merge slices that are sorted by route.

    Returns the duplicate spans and the last route's merged slice, since that route may continue in the next batch.
    """
    data, text_offsets = get_bytes_and_offsets(slices["text"])
    spans = slices["spans"].flatten()
    routes = slices["route"].to_numpy()
    suffix_counts = list_lengths(slices["suffixes"])
    buffer = _ExcerptBuffer(
        data, lengths_to_offsets(spans.field("size").to_numpy()), spans
    )
    suffixes = slices["suffixes"].flatten().to_numpy() + np.repeat(
        text_offsets[:-1], suffix_counts
    )
    list_ids = np.repeat(
        np.arange(len(routes)) - np.searchsorted(routes, routes), suffix_counts
    )
    routes, (doc_ids, starts) = np.repeat(routes, suffix_counts), buffer.origin(
        suffixes
    )
    corpus_order = np.searchsorted(np.unique(buffer.doc_ids), doc_ids) << 32 | starts

    retained = merge_sorted(
        sliding_window_view(data, window), suffixes, routes, list_ids, corpus_order
    )
    carryover = retained[routes[retained] == routes[-1]]
    return buffer.covered_by(np.delete(suffixes, retained), window), _build_slices(
        buffer, suffixes[carryover], routes[carryover], window
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, occurrences_per_route: int
) -> DataFrame:
    """Return possibly overlapping ``SPAN_SCHEMA`` rows covering exactly the windows that have an earlier occurrence."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches_by_bytes(batches, "text", shard_bytes):
            yield from _search_shard(shard, window, occurrences_per_route)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                batch.filter(batch["text"].is_null())["spans"].flatten()
            )
            slices = batch.filter(batch["text"].is_valid())
            for chunk in chunk_slices(
                list_lengths(slices["suffixes"]), MERGE_BYTES // window
            ):
                spans, last_slice = _merge_slices(
                    pa.concat_batches([*carryover, slices[chunk]]), window
                )
                carryover = [last_slice.cast(slices.schema)]
                yield pa.RecordBatch.from_struct_array(spans)

    salt = pmod(
        xxhash64("doc_id", "start"), ceil(col("copies") / MAX_SHARD_OCCURRENCES)
    )
    # The sort keys define a total order, so a retried task produces the same shards.
    passages = repartition_by_keys(
        find_candidate_passages(texts, window), "anchor", salt
    )
    slices = passages.sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        search_shards, SLICE_SCHEMA
    )
    return (
        repartition_by_keys(slices, "route")
        .sortWithinPartitions("route")
        .mapInArrow(merge_partition, SPAN_SCHEMA)
    )


def _merge_overlapping_spans(repeated_spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array for each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = (
        repeated_spans.withColumn("end", col("start") + col("size"))
        .withColumn("begins", col("start") > previous_max_end)
        .withColumn("run", count_if("begins").over(window_spec))
    )
    merged_spans = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def mark_repeats(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = SHARD_BYTES,
    occurrences_per_route: int = OCCURRENCES_PER_ROUTE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and duplicate ``spans`` (UTF-8 byte offsets ``start`` and ``end``).

    A byte is marked for removal if it lies in a ``window``-byte substring that also occurs earlier: in a document
    with a smaller id, or at a lower offset in the same document, even if the two overlap. The first occurrence
    never counts as a duplicate, and substrings never cross document boundaries. ``shard_bytes`` and
    ``occurrences_per_route`` affect performance only.

    Null texts are treated as empty, and texts shorter than ``window`` have no spans. Long texts are searched in full
    across multiple shards. See ``corpus.select_texts`` for the handling of null or duplicate ids and extra columns.
    """
    if not WORD_BYTES <= window <= MAX_WINDOW or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"window must be from {WORD_BYTES} to {MAX_WINDOW}, and shard_bytes at most {MAX_SHARD_BYTES}"
        )
    texts = select_texts(docs)
    with_spans = texts.join(
        _merge_overlapping_spans(
            _find_repeated_spans(texts, window, shard_bytes, occurrences_per_route)
        ),
        "doc_id",
        "left",
    )
    return with_spans.withColumn("spans", coalesce("spans", array()))


def remove_spans(whole_characters: bool) -> Column:
    """Return a binary column containing ``text`` with its ``spans`` removed.

    A span may start or end inside a multi-byte character. If ``whole_characters`` is set, the entire character
    is removed so that the result is valid UTF-8.
    """

    def concat_remaining_bytes(text: Column) -> Column:
        def align_offset(
            offset: Column, step: int, max_steps: int = 3 if whole_characters else 0
        ) -> Column:
            if not max_steps:
                return offset
            is_continuation_byte = substr(text, offset + 1, lit(1)).between(
                b"\x80", b"\xbf"
            )
            return when(
                is_continuation_byte, align_offset(offset + step, step, max_steps - 1)
            ).otherwise(offset)

        def extract_range(start: Column, end: Column) -> Column:
            return substr(
                text,
                align_offset(start, 1) + 1,
                align_offset(end, -1) - align_offset(start, 1),
            ).cast("string")

        parts = zip_with(
            array_prepend("spans.end", 0),
            array_append("spans.start", length(text)),
            extract_range,
        )
        return array_join(parts, "").cast("binary")

    return let(col("text").cast("binary"), concat_remaining_bytes)


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each document, including partially covered characters.

    All columns are preserved. See ``corpus.replace_texts`` for details, including documents that become empty.
    """
    deduplicated = mark_repeats(docs, window).withColumn(
        "text", remove_spans(whole_characters=True).cast("string")
    )
    return replace_texts(docs, deduplicated, size("spans") > 0)
