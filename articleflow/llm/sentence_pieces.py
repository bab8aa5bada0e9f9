"""SentencePiece encoding (using a streaming Viterbi search) and decoding.

For a unigram model, the best path has the highest total score. A BPE model has no path scores, but its
segmentation is the only path where applying merges to any two adjacent pieces' text yields the same two pieces.
The same search finds it by forbidding all other transitions, so both model types reproduce their training token IDs.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from articleflow.llm.batches import (
    split_batches_by_bytes,
    get_bytes_and_offsets,
    list_array,
    list_lengths,
    lengths_to_offsets,
    chunk_slices,
)
from articleflow.llm.corpus import select_texts
from articleflow.llm.vocabulary import BroadcastTokenizer, CachedWordEncoder
from articleflow.scaling.skew import ensure_min_partitions

# The symbol that represents a space in SentencePiece model files.
SPACE_MARK = "\u2581"
STEP_CACHE_SIZE = 1 << 16
NEIGHBOUR_CACHE_SIZE = 1 << 18
TOKENS_PER_BATCH = 1 << 20


class StreamingViterbi:
    """Segments a character stream using a vocabulary of scored pieces. Each unknown character becomes its own piece."""

    def __init__(self, scores: dict[str, float], by_merges: bool):
        self._scores, self._by_merges = scores, by_merges
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - 10
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._step = lru_cache(STEP_CACHE_SIZE)(self._endings)
        self._stay_apart = lru_cache(NEIGHBOUR_CACHE_SIZE)(self._survive_merging)

    def _endings(self, context: str) -> tuple[str, tuple, tuple]:
        """Match suffixes to pieces. Return the longest partial match, all partial match lengths, and lattice edges."""
        suffixes = [context[start:] for start in range(len(context))]
        partial_matches = [suffix for suffix in suffixes if suffix in self._beginnings]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        edges = tuple(
            (piece, len(piece), self._scores.get(piece, self._unknown_score))
            for piece in pieces
        )
        return (
            partial_matches[0] if partial_matches else "",
            tuple(map(len, partial_matches)),
            edges,
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) on ``left + right`` yield these pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path as soon as later input can no longer change it.

        A sliding window holds the most recent boundaries, up to the maximum piece length. Each entry stores its
        best path's score, last piece and backpointer bitmap, where bit d marks a boundary d characters back.
        Survivor paths end at the current position or at the start of a partial match, and a boundary shared by
        all survivor paths is final. Ties are broken by choosing the shortest last piece.
        """
        step = self._step
        is_valid_transition = self._stay_apart
        by_merges = self._by_merges
        window = deque([(0.0, "", 0)], self._longest)
        context, pending, path = "", "", 0
        for character in chain(characters, [""]):
            if character:
                pending += character
                context, partial_lengths, edges = step(context + character)
                best_score = None
                for piece, length, score in edges:
                    prev_score, prev_piece, prev_path = window[-length]
                    if by_merges:
                        if is_valid_transition(prev_piece, piece):
                            best_score = prev_score
                            last_piece = piece
                            path = prev_path << length | 1
                            break
                    elif best_score is None or prev_score + score >= best_score:
                        best_score = prev_score + score
                        last_piece = piece
                        path = prev_path << length | 1
                final_boundaries = path = path & (1 << len(pending)) - 1
                window.append((best_score, last_piece, path))
                for length in partial_lengths:
                    final_boundaries &= window[-1 - length][2] << length
            else:
                final_boundaries = path & (1 << len(pending)) - 1
            while final_boundaries:
                remaining_chars = final_boundaries.bit_length() - 1
                piece_length = len(pending) - remaining_chars
                yield pending[:piece_length]
                pending = pending[piece_length:]
                final_boundaries = final_boundaries ^ 1 << remaining_chars


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays using a serialized unigram or BPE model."""

    def __init__(self, file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(file)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = model.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that put spaces before words are supported"
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )

        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for token_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                text = piece.piece.replace(SPACE_MARK, " ")
                self._ids[text], scores[text] = (token_id,), piece.score
                surfaces.append(text.encode())
            elif piece.type == piece_types.BYTE:
                self._byte_ids[byte := int(piece.piece.strip("<>"), 16)] = token_id
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._unknown_id = trainer.unk_id

        self._prefix = " " if normalizer.add_dummy_prefix else ""
        needs_normalization = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self._rewriter = (
            SentencePieceProcessor(model_proto=file) if needs_normalization else None
        )
        self._viterbi = StreamingViterbi(
            scores, by_merges=trainer.model_type == trainer.BPE
        )
        self._memo = CachedWordEncoder(self._encode_words)

        # A character boundary is a safe split point if the byte pair spanning it appears in no piece.
        self._paths_meet = np.ones((256, 256), bool)
        self._paths_meet[:, 0x80:0xC0] = False
        for pair in {
            pair for text in map(str.encode, scores) for pair in zip(text, text[1:])
        }:
            self._paths_meet[pair] = False

    def _fallback(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        lookup_ids = self._ids.get
        segment = self._viterbi.segment
        ids = [
            [
                n
                for piece in segment(word)
                for n in lookup_ids(piece) or self._fallback(piece)
            ]
            for word in words
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _normalized(self, text: bytes) -> bytes:
        normalized = (
            self._rewriter.normalize(text)
            if self._rewriter
            else text and self._prefix.encode() + text
        )
        return normalized.replace(SPACE_MARK.encode(), b" ")

    def _unknown_runs_as_one(self, ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(list_lengths(ids))
        keep_mask = np.ones(len(values) + 1, bool)
        keep_mask[1:-1] = (values[1:] != self._unknown_id) | (
            values[:-1] != self._unknown_id
        )
        keep_mask[offsets] = True
        return list_array(
            values[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._normalized(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = get_bytes_and_offsets(pa.array(normalized, pa.large_binary()))
        ids = self._memo.encode(data, offsets, self._paths_meet[data[:-1], data[1:]])
        return ids if self._byte_ids else self._unknown_runs_as_one(ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        values = ids.flatten().fill_null(self._unknown_id).to_numpy()
        in_vocabulary = (values >= 0) & (values < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocabulary, values, self._unknown_id)
        )
        joined = pc.binary_join(
            list_array(surfaces, lengths_to_offsets(list_lengths(ids))), b""
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in joined
            ],
            pa.string(),
        )


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``ids`` and ``round_trip`` (whether decoding restores the exact text).

    The round trip fails when encoding is lossy: normalization changes the text, an unknown character has no byte
    fallback, or the text contains the space marker U+2581. No data is shuffled. Null or empty text produces no
    tokens, and long text is never truncated. See ``corpus.select_texts`` for the handling of null IDs,
    duplicate IDs and extra columns.
    """
    codec = BroadcastTokenizer(docs.sparkSession, model_file, SentencePieceCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids = codec.get().encode(batch["text"])
            round_trip = pc.equal(codec.get().decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    return ensure_min_partitions(select_texts(docs)).mapInArrow(
        encode_batches, "doc_id BIGINT, ids ARRAY<INT>, round_trip BOOLEAN"
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``, ignoring other columns.

    Null lists and control IDs produce no text. Null or out-of-vocabulary IDs are treated as the unknown piece.
    Byte pieces that are not valid UTF-8 become U+FFFD.
    """
    codec = BroadcastTokenizer(encoded.sparkSession, model_file, SentencePieceCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(list_lengths(batch["ids"]), TOKENS_PER_BATCH):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": codec.get().decode(batch["ids"][chunk]),
                    }
                )

    tokens_df = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")
