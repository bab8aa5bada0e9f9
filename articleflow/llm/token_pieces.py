"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from articleflow.llm.batches import (
    binary_array,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from articleflow.llm.corpus import select_texts
from articleflow.llm.vocabulary import (
    TOKEN_DTYPE,
    BroadcastTokenizer,
    CachedWordEncoder,
)
from articleflow.scaling.skew import ensure_min_partitions

WORDS_PER_GROUP = 64
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always splits, regardless of context.

    Boundaries lie between a visible character and a space or line feed, and between an ASCII letter and a period
    or comma. Visible characters are printable ASCII and U+00C0 to U+07FF, detected by their leading byte.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    lowercased = prev_byte | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return is_visible & ((next_byte == 0x20) | (next_byte == 0x0A)) | is_letter & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level and its input can safely be split at ``_find_word_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    has_simple_added_tokens = not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(r"[^!-~]|[.,]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_byte_level and tokenizer.normalizer is None and has_simple_added_tokens


class TextEncoder:
    """Encodes text with a tokenizer file, matching the ``tokenizers`` library's ids without adding special tokens."""

    def __init__(self, file: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(self._tokenizer)
        self._memo = CachedWordEncoder(self._encode_words)
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def _encode(self, inputs: list, is_split: bool) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_split, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in groups to reduce overhead, then use token byte lengths to recover each word's ids."""
        groups = [
            words[start : start + WORDS_PER_GROUP]
            for start in range(0, len(words), WORDS_PER_GROUP)
        ]
        token_ids = self._encode(groups, is_split=True).flatten().to_numpy()
        return list_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]),
                get_bytes_and_offsets(pa.array(words))[1],
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_words:
            return self._encode(texts.to_pylist(), is_split=False)
        data, offsets = get_bytes_and_offsets(texts)
        return self._memo.encode(data, offsets, _find_word_boundaries(data))


def _split_token_ids(
    doc_ids: pa.Array, token_ids: pa.Array, max_length: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_lengths = list_lengths(token_ids).astype(np.int64) + 1
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_token_id
    ).astype(TOKEN_DTYPE)
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch(
        columns | {"ids": binary_array(tokens, lengths_to_offsets(lengths))}
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and return ``PIECE_SCHEMA`` rows of at most ``max_length`` tokens.

    Only longer documents are split, and every piece except the first is full. ``start`` is the piece's token offset
    in the document, and ``ids`` holds its token ids as little-endian uint32 values. Tokenization needs no shuffle.

    A null or empty text yields one piece containing only ``eos_token_id``. See ``corpus.select_texts`` for the
    handling of null or duplicate ids and extra columns.
    """
    encoder = BroadcastTokenizer(docs.sparkSession, tokenizer_file, TextEncoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield _split_token_ids(
                batch["doc_id"],
                encoder.get().encode(batch["text"]),
                max_length,
                eos_token_id,
            )

    return ensure_min_partitions(select_texts(docs)).mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )
