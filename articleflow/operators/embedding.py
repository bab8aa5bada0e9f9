"""Text embedding encoders. Documents and queries must be embedded with the same encoder."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from articleflow.functions.expressions import evaluate_struct_once
from articleflow.functions.text import normalize_words, words
from articleflow.functions.vectors import (
    from_matrix,
    l2_normalize,
    sum_vectors,
    to_matrix,
)
from articleflow.scaling.bounded import collect_if_small
from articleflow.scaling.portions import in_portions
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted
from articleflow.schemas import DIMS

BROADCAST_VOCABULARY_BYTES = 256 << 20

_EMBEDDING_FIELDS = ("n_words", "n_known", "vector")
_EMBEDDING_SCHEMA = "n_words INT, n_known INT, vector ARRAY<FLOAT>"

# Maps the embedding struct to a struct of output columns. If it is a UDF, Spark chains it with the encoder's
# UDF in a single Python call, which avoids serializing the vectors to the JVM and back.
EmbeddingTransform = Callable[[Column], Column]


class Encoder(Protocol):
    """Interface for encoding text as ``dims``-dimensional vectors."""

    dims: int
    # Whether ``embed`` is a cheap narrow transformation that a streaming query can apply before a shuffle.
    is_light: bool

    def describe(self) -> dict:
        """Return the settings that identify the vector space. They are saved with indexes and classifiers."""

    def embed(
        self,
        df: DataFrame,
        text_col: str = "text",
        then: EmbeddingTransform | None = None,
    ) -> DataFrame:
        """Add the columns ``vector``, ``n_words`` and ``n_known`` (the number of in-vocabulary words)."""


def _add_embedding(
    df: DataFrame, embedding: Column, then: EmbeddingTransform | None
) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name not in _EMBEDDING_FIELDS]
    return df.select(
        *passthrough_cols, evaluate_struct_once(then(embedding) if then else embedding)
    )


def _build_embedding_array(
    n_words: np.ndarray, n_known: np.ndarray, vectors: np.ndarray
) -> pa.Array:
    columns = [
        pa.array(n_words, pa.int32()),
        pa.array(n_known, pa.int32()),
        from_matrix(vectors.astype(np.float32)),
    ]
    return pa.StructArray.from_arrays(columns, _EMBEDDING_FIELDS)


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize a batch of ``normalize_words`` values. Return each word's row index and the flattened words."""
    word_lists = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")
    return pc.list_parent_indices(word_lists).to_numpy(), word_lists.flatten()


class TokenVectorEncoder:
    """Encode text as the mean of its pretrained word vectors, or as zeros if no word is in the vocabulary.

    ``table`` has ``token`` and ``vector`` columns, and its size is checked once. A small table is broadcast, making
    embedding a narrow transformation. A larger one is joined on ``token``, with the same result.
    """

    def __init__(
        self,
        table: DataFrame,
        dims: int = DIMS,
        broadcast_bytes: int = BROADCAST_VOCABULARY_BYTES,
    ):
        self.dims = dims
        self._table = table.select("token", "vector")
        hashed = self._table.withColumn("hash", xxhash64("token", "vector"))
        collected = collect_if_small(hashed, broadcast_bytes // (4 * dims))
        if collected is None:
            self._shared = None
            self._fingerprint = hashed.agg(bit_xor("hash")).first()[0]
        else:
            vocabulary = collected["token"].combine_chunks(), to_matrix(
                collected["vector"], dims
            ).astype(np.float32)
            self._shared = table.sparkSession.sparkContext.broadcast(vocabulary)
            self._fingerprint = np.bitwise_xor.reduce(collected["hash"].to_numpy())

    @property
    def is_light(self) -> bool:
        return self._shared is not None

    def describe(self) -> dict:
        return {
            "kind": "token-vectors",
            "dims": self.dims,
            "fingerprint": str(self._fingerprint),
        }

    def embed(
        self,
        df: DataFrame,
        text_col: str = "text",
        then: EmbeddingTransform | None = None,
    ) -> DataFrame:
        if self._shared is None:
            return self._embed_by_join(df, text_col, then)
        broadcast_vocabulary = self._shared

        @arrow_udf(_EMBEDDING_SCHEMA)
        @in_portions
        def mean_word_vector(texts: pa.Array) -> pa.Array:
            vocabulary, matrix = broadcast_vocabulary.value
            encoded = texts.dictionary_encode(null_encoding="encode")
            n_texts = len(encoded.dictionary)
            row_idx, all_words = _split_lines(encoded.dictionary)
            token_ids = (
                pc.index_in(all_words, value_set=vocabulary).fill_null(-1).to_numpy()
            )
            in_vocab = token_ids >= 0
            # Count each text's tokens first so that the sum is independent of word order.
            pair_keys, counts = np.unique(
                row_idx[in_vocab] * len(matrix) + token_ids[in_vocab],
                return_counts=True,
            )
            offsets = np.searchsorted(pair_keys, np.arange(n_texts + 1) * len(matrix))
            token_ids = pair_keys % max(len(matrix), 1)
            counts = counts.astype(np.float64)
            sums = np.zeros((n_texts, matrix.shape[1]))
            for i, (start, stop) in enumerate(pairwise(offsets)):
                sums[i] = counts[start:stop] @ matrix[token_ids[start:stop]]
            n_known = np.bincount(row_idx[in_vocab], minlength=n_texts)
            means = sums / np.maximum(n_known, 1)[:, None]
            return _build_embedding_array(
                np.bincount(row_idx, minlength=n_texts), n_known, means
            ).take(encoded.indices)

        return _add_embedding(df, mean_word_vector(normalize_words(text_col)), then)

    def _embed_by_join(
        self, df: DataFrame, text_col: str, then: EmbeddingTransform | None
    ) -> DataFrame:
        with_row_id = materialize(
            df.drop(*_EMBEDDING_FIELDS).withColumn(
                "_row", monotonically_increasing_id()
            )
        )
        tokens = with_row_id.select("_row", explode(words(text_col)).alias("token"))
        matched = join_salted(
            materialize(tokens.groupBy("_row", "token").count()),
            self._table,
            ["token"],
            ["_row"],
        )
        weighted_sum = sum_vectors(col("vector"), col("count").cast("double"))
        sums = matched.groupBy("_row").agg(
            F.sum("count").alias("_known"), weighted_sum.alias("_sum")
        )
        mean = transform("_sum", lambda total: total / col("_known"))
        embedding = struct(
            size(words(text_col)).alias("n_words"),
            coalesce("_known", lit(0)).cast("int").alias("n_known"),
            coalesce(mean, array_repeat(lit(0.0), self.dims))
            .cast("array<float>")
            .alias("vector"),
        )
        return _add_embedding(
            with_row_id.join(sums, "_row", "left"), embedding, then
        ).drop("_row", "_known", "_sum")


class HashingEncoder:
    """Encode text with signed feature hashing of words (Weinberger et al. 2009) and L2 normalization.

    Requires no pretrained weights and is language-agnostic, but is purely lexical and does not capture synonyms.
    """

    is_light = True

    def __init__(self, dims: int = DIMS):
        self.dims = dims

    def describe(self) -> dict:
        return {"kind": "hashing", "dims": self.dims}

    def embed(
        self,
        df: DataFrame,
        text_col: str = "text",
        then: EmbeddingTransform | None = None,
    ) -> DataFrame:
        dims = self.dims

        @arrow_udf(_EMBEDDING_SCHEMA)
        @in_portions
        def hash_words(texts: pa.Array) -> pa.Array:
            row_idx, all_words = _split_lines(texts)
            encoded = all_words.dictionary_encode()
            vocabulary = encoded.dictionary.to_pylist()
            digests = [
                hashlib.md5(word.encode(), usedforsecurity=False).hexdigest()
                for word in vocabulary
            ]
            buckets = np.array(
                [int(digest[:8], 16) % dims for digest in digests], dtype=np.int64
            )
            signs = np.array(
                [-1.0 if int(digest[8], 16) % 2 else 1.0 for digest in digests]
            )
            token_ids = encoded.indices.to_numpy()
            sums = np.bincount(
                row_idx * dims + buckets[token_ids],
                signs[token_ids],
                minlength=len(texts) * dims,
            )
            n_words = np.bincount(row_idx, minlength=len(texts))
            return _build_embedding_array(
                n_words, n_words, l2_normalize(sums.reshape(len(texts), dims))
            )

        return _add_embedding(df, hash_words(normalize_words(text_col)), then)


class TokenModel(Protocol):
    """Interface for a pretrained contextual model, such as ``sources.external_models.OnnxTokenModel``."""

    def windows(self, text: str) -> list[list[int]]:
        """Tokenize the full text and split the token ids into windows that fit the model's input length."""

    def token_vectors(self, windows: list[list[int]]) -> list[np.ndarray]:
        """Return an embedding matrix for each window, with one row per token."""


class ContextualEncoder:
    """Encode text by mean-pooling a transformer's token vectors across all of the text's windows.

    ``load_model`` runs once per task, on the executor. ``n_words`` and ``n_known`` count model tokens.
    """

    is_light = False

    def __init__(
        self,
        name: str,
        load_model: Callable[[], TokenModel],
        dims: int = DIMS,
        windows_per_call: int = 32,
    ):
        self.name, self.dims = name, dims
        self._load_model = load_model
        self._windows_per_call = windows_per_call

    def describe(self) -> dict:
        return {"kind": "contextual", "dims": self.dims, "name": self.name}

    def embed(
        self,
        df: DataFrame,
        text_col: str = "text",
        then: EmbeddingTransform | None = None,
    ) -> DataFrame:
        dims = self.dims
        load_model = self._load_model
        batch_size = self._windows_per_call

        @arrow_udf(_EMBEDDING_SCHEMA)
        def mean_token_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                non_empty = (
                    (row_idx, text)
                    for row_idx, text in enumerate(texts.to_pylist())
                    if text
                )
                indexed_windows = [
                    (row_idx, window)
                    for row_idx, text in non_empty
                    for window in model.windows(text)
                ]
                # Batch windows of similar length together to minimize padding.
                indexed_windows.sort(key=lambda item: len(item[1]))
                sums = np.zeros((len(texts), dims))
                counts = np.zeros(len(texts), dtype=np.int64)
                for start in range(0, len(indexed_windows), batch_size):
                    row_indices, windows = zip(
                        *indexed_windows[start : start + batch_size]
                    )
                    for row_idx, vectors in zip(
                        row_indices, model.token_vectors(list(windows))
                    ):
                        sums[row_idx] += vectors.sum(axis=0, dtype=np.float64)
                        counts[row_idx] += len(vectors)
                yield _build_embedding_array(
                    counts, counts, sums / np.maximum(counts, 1)[:, None]
                )

        return _add_embedding(df, mean_token_vector(col(text_col)), then)
