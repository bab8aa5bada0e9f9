"""Shared tokenizer utilities for broadcasting vocabulary files and caching word encodings."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from articleflow.llm.batches import (
    binary_array,
    list_array,
    list_lengths,
    lengths_to_offsets,
)

MAX_VOCABULARY_BYTES = 64 << 20
MEMO_BYTES = 32 << 20
WORDS_PER_BATCH = 4_096
TOKEN_DTYPE = np.dtype("<u4")

Tokenizer = TypeVar("Tokenizer")


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class BroadcastTokenizer(Generic[Tokenizer]):
    """A tokenizer whose vocabulary file is size-checked and broadcast from the driver.

    Each Python worker builds the tokenizer once and caches it alongside the broadcast bytes, so its
    encoding cache is reused by all tasks on that worker.
    """

    def __init__(
        self, spark: SparkSession, path: str, build: Callable[[bytes], Tokenizer]
    ):
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
        self._build = build

    def get(self) -> Tokenizer:
        worker_cache = self._shared.value
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = self._build(worker_cache["file"])
        return worker_cache["tokenizer"]


class CachedWordEncoder:
    """Encodes texts word by word, caching up to about ``MEMO_BYTES`` of words and their token ids.

    A word is the span between two split points. The tokenizer must only split where doing so cannot change its output.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def _encoded(self, words: pa.Array) -> pa.Array:
        ids = self._encode_words(
            [word.decode(errors="replace") for word in words.to_pylist()]
        )
        return binary_array(
            ids.flatten().to_numpy().astype(TOKEN_DTYPE),
            lengths_to_offsets(list_lengths(ids)),
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        new_ids = [
            self._encoded(cache_misses[start : start + WORDS_PER_BATCH])
            for start in range(0, len(cache_misses), WORDS_PER_BATCH)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words, self._ids = distinct_words, ids
        return ids

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Return token ids for the UTF-8 texts delimited by ``offsets``. ``split_mask[i]`` splits after byte i."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[offsets] = split_mask, True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = (
            lengths_to_offsets(pc.binary_length(ids).to_numpy()) // TOKEN_DTYPE.itemsize
        )
        values = np.frombuffer(ids.buffers()[2] or b"", "<i4", token_offsets[-1])
        return list_array(values, token_offsets[np.searchsorted(boundaries, offsets)])
