"""NumPy routines for building per-shard suffix and LCP arrays and merging sorted lists across shards."""

import numpy as np

from articleflow.llm.batches import changes

# Each 64-bit sort key packs either two ranks and a position, or the initial prefix and a position.
POSITION_BITS = 21
INITIAL_PREFIX_BYTES = 5
WORD_BYTES = 8


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes starting at each position as a uint64."""
    return np.ndarray(
        (max(0, len(data) - WORD_BYTES + 1),), f"{byte_order}u8", data, strides=(1,)
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses prefix doubling (Larsson and Sadakane 2007). A suffix's rank is the start index of the group of suffixes
    sharing its prefix. Each pass sorts only the groups that still have ties, by the rank of the suffix one
    prefix length ahead, which doubles the sorted prefix length. The data is padded with trailing zeros.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(depth + WORD_BYTES, np.uint8)])
    if depth < INITIAL_PREFIX_BYTES or len(padded) > 1 << POSITION_BITS:
        raise ValueError(
            f"Needs a depth of {INITIAL_PREFIX_BYTES} or more, and fewer than 2^{POSITION_BITS} bytes"
        )
    # The all-zero suffix at ``size`` is a sentinel for every position past the end of the data.
    suffix_array = np.arange(size + 1)
    rank = np.zeros(size + 1, np.int32)
    unsorted = suffix_array.copy()
    prefix_length = INITIAL_PREFIX_BYTES
    prefixes = (
        sliding_uint64_view(padded, ">")[: size + 1]
        >> 8 * (WORD_BYTES - INITIAL_PREFIX_BYTES)
    ).astype(np.int64)
    keys = np.sort(prefixes << POSITION_BITS | suffix_array)
    while True:
        suffixes = keys & (1 << POSITION_BITS) - 1
        is_group_start = changes(keys >> POSITION_BITS)
        group_ranks = np.maximum.accumulate(unsorted * is_group_start)
        suffix_array[unsorted], rank[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if prefix_length == depth or not len(tied):
            return suffix_array[suffix_array < size]
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        step = min(prefix_length, depth - prefix_length)
        keys = (
            group_ranks[tied] << POSITION_BITS | rank.take(suffixes + step, mode="clip")
        ) << POSITION_BITS | suffixes
        # The groups are already in order, which the merge-based stable sort takes advantage of.
        keys.sort(kind="stable")
        prefix_length += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``depth``.

    As in Kasai et al. (2001), suffixes are processed in text order and each match is reused for the next: when a
    suffix and its predecessor both advance past one equal byte, their LCP decreases by exactly one. Bytes are
    compared only at the end of each such chain. The data is padded with trailing zeros.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(depth + 2 * WORD_BYTES, np.uint8)])
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    continues_chain = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == padded[predecessors[:-1]]
    )
    chain_ends = np.flatnonzero(np.append(~continues_chain, size > 0))

    words = sliding_uint64_view(padded)
    chain_lcp = np.zeros(len(chain_ends), np.int64)
    matching = np.arange(len(chain_ends))
    for offset in range(0, depth, WORD_BYTES):
        positions = chain_ends[matching]
        diff_bits = words[positions + offset] ^ words[predecessors[positions] + offset]
        chain_lcp[matching] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
        matching = matching[diff_bits == 0]

    permuted_lcp = np.repeat(
        chain_lcp + chain_ends, np.diff(chain_ends, prepend=-1)
    ) - np.arange(size)
    lcp = np.minimum(permuted_lcp, depth).astype(np.int32)[suffix_array]
    lcp[:1] = 0
    return lcp


def _searchable(
    strings: np.ndarray, row_indices: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    """Build search keys by prefixing each selected string with its pair id, so all pairs share one sorted array."""
    keys = np.concatenate(
        [pair_ids.astype(">u4")[:, None].view(np.uint8), strings[row_indices]], axis=1
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def merge_sorted(
    strings: np.ndarray,
    row_indices: np.ndarray,
    group_ids: np.ndarray,
    list_ids: np.ndarray,
    tie_breakers: np.ndarray,
) -> np.ndarray:
    """Merge and deduplicate each group's sorted lists of distinct strings, returning the retained entries' indices.

    Entry i is row ``row_indices[i]`` of ``strings``. Entries must be ordered by group, then by zero-based list id
    within the group, then by string. Adjacent lists are merged pairwise using binary search until one remains.
    When two strings are equal, the one with the lower value in ``tie_breakers`` is retained.
    """
    entries, merged = np.arange(len(row_indices)), []
    while len(entries):
        group_indices = np.cumsum(changes(group_ids[entries])) - 1
        is_merged = np.bincount(group_indices, list_ids > 0)[group_indices] == 0
        merged.append(entries[is_merged])
        entries, list_ids = entries[~is_merged], list_ids[~is_merged]

        pair_ids = np.cumsum(changes(group_ids[entries], list_ids // 2))
        left, right = np.flatnonzero(list_ids % 2 == 0), np.flatnonzero(
            list_ids % 2 == 1
        )
        left_keys, right_keys = (
            _searchable(strings, row_indices[entries[side]], pair_ids[side])
            for side in (left, right)
        )
        insertion_points = np.searchsorted(left_keys, right_keys)
        is_duplicate = left_keys.take(insertion_points, mode="clip") == right_keys
        prefer_right = is_duplicate & (
            tie_breakers[entries[right]]
            < tie_breakers[entries[left.take(insertion_points, mode="clip")]]
        )
        left[insertion_points[prefer_right]] = right[prefer_right]
        retained = np.insert(
            left, insertion_points[~is_duplicate], right[~is_duplicate]
        )
        entries, list_ids = entries[retained], list_ids[retained] // 2
    return np.concatenate([entries, *merged])
