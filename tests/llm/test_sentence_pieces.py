"""Tests for streaming Viterbi segmentation against exhaustive search and the SentencePiece library."""

import random
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from articleflow.llm.queries import SENTENCEPIECE_MODEL, sentence_piece_ids
from articleflow.llm.sentence_pieces import (
    SentencePieceCodec,
    StreamingViterbi,
    decode,
    encode,
)
from articleflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import collect_by_id, generate_text
from tests.support import make_df

LONGER_PIECES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
)
SCORES = LONGER_PIECES.map(lambda scores: scores | {"a": -5, "b": -4})


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path(SENTENCEPIECE_MODEL)


def best_score(text: str, scores: dict[str, int]) -> int:
    prefixes = [piece for piece in scores if text.startswith(piece)]
    return max(
        (scores[piece] + best_score(text[len(piece) :], scores) for piece in prefixes),
        default=0,
    )


def reference_bpe_merge(text: str, scores: dict[str, int]) -> list[str]:
    pieces = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        _, i = min(candidates)
        pieces[i : i + 2] = ["".join(pieces[i : i + 2])]
    return pieces


def test_sample_token_ids_match_sentencepiece_and_round_trip(
    spark, data_dir, sample_texts, model_file
):
    reference = SentencePieceProcessor(model_file=model_file)
    expected = {
        doc_id: (len(ids := reference.encode(text)), ids, True)
        for doc_id, text in sample_texts.items()
    }
    assert (
        collect_by_id(
            sentence_piece_ids(spark, data_dir), "n_tokens", "ids", "round_trip"
        )
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SCORES, st.text("ab", max_size=11))
def test_segmentation_matches_exhaustive_search_and_reference_bpe(scores, text):
    pieces = list(StreamingViterbi(scores, by_merges=False).segment(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_score(
        text, scores
    )
    assert list(
        StreamingViterbi(scores, by_merges=True).segment(f"{text}?{text}")
    ) == reference_bpe_merge(f"{text}?{text}", scores)


@pytest.mark.parametrize("by_merges", [False, True])
def test_emits_pieces_incrementally_from_unbounded_stream(by_merges):
    viterbi = StreamingViterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "ca": -4}, by_merges
    )
    assert "".join(islice(viterbi.segment(cycle("abcb")), 50)).startswith("abcb" * 12)


def test_codec_matches_sentencepiece_on_edge_case_texts(model_file):
    codec = SentencePieceCodec(Path(model_file).read_bytes())
    reference = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(1)
    fragments = [
        *"ae.-=9\n\r\t\x00é漢😀𐍈▁",
        " ",
        " ",
        " " * 7,
        "the",
        "ing",
        "<s>",
        "<0x41>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_unigram_model_without_byte_fallback_matches_sentencepiece(model_file):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = rng.uniform(-14, -6)
    texts = [
        "",
        "𐍈",
        "𐍈",
        "  two  𐍈𐍈 unknown\n",
        *(generate_text(seed, 12) for seed in range(100)),
    ]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert SentencePieceCodec(model.SerializeToString()).encode(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)


def test_handles_edge_case_rows_and_empty_input(odd_corpus, model_file):
    assert (
        collect_by_id(decode(encode(odd_corpus.docs, model_file), model_file), "text")
        == odd_corpus.texts
    )
    assert decode(encode(odd_corpus.docs.limit(0), model_file), model_file).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, model_file):
    ids_df = make_df(
        spark,
        "doc_id INT, ids ARRAY<INT>",
        enumerate([None, [], [1, 2], [None, 99_999], [3 + 0xC3]]),
    )
    assert collect_by_id(decode(ids_df, model_file), "text") == {
        0: "",
        1: "",
        2: "",
        3: "⁇  ⁇ ",
        4: "�",
    }
