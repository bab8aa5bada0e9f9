"""Tests for keyword extraction and text embeddings."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from articleflow.operators.embedding import ContextualEncoder, TokenVectorEncoder
from articleflow.operators.keyword_tagger import KeywordTagger
from articleflow.operators.keywords import extract_keywords, score_terms
from articleflow.sources.external_models import OnnxTokenModel
from tests.support import make_df, collect_sorted_tuples

TEXTS = [
    "Solar power and the Solar grid. NASA says the grid of Solar power grows (fast), fast!",
    "go go go go",
    "the of and",
    "ÉTÉ à İzmir: 3.5% 😀 東京 ΟΔΟΣ\r\nété",
    "alpha beta. " * 3000 + "The Very End. " * 4000,
    "?! ...",
    "",
    None,
]


def make_texts_df(spark, texts):
    return make_df(spark, "id BIGINT, text STRING", enumerate(texts))


@pytest.fixture
def stopwords(spark):
    return make_df(spark, "term STRING", [("the",), ("of",), ("and",)])


def test_term_scores_match_hand_computed_values(spark, stopwords):
    scores = collect_sorted_tuples(
        score_terms(make_texts_df(spark, ["Rain falls. the Rain"]), stopwords, "id"),
        "term",
        "tf",
        "score",
    )
    rain_score = 3 * math.log(math.log(3.5)) / (1 / (1 + math.log(2)) + (1 + 1) / 3)
    falls_score = 1.5 * math.log(math.log(3)) / ((0.5 + 0.5) / 1.5)
    assert scores == [
        ("falls", 1, pytest.approx(falls_score)),
        ("rain", 2, pytest.approx(rain_score)),
    ]


def test_keyword_tagger_matches_extract_keywords(spark, stopwords):
    ranked = collect_sorted_tuples(
        extract_keywords(make_texts_df(spark, TEXTS), stopwords, "id"),
        "id",
        "rank",
        "phrase",
    )
    expected = [
        (n, [phrase for doc_id, _, phrase in ranked if doc_id == n])
        for n in range(len(TEXTS))
    ]
    for texts_df in (
        make_texts_df(spark, TEXTS).coalesce(1),
        make_texts_df(spark, TEXTS).repartitionByRange(len(TEXTS), "id"),
    ):
        assert (
            collect_sorted_tuples(
                KeywordTagger(stopwords).tag(texts_df), "id", "unique_keywords"
            )
            == expected
        )
    assert sorted(expected[1][1]) == ["go", "go go", "go go go"]
    assert "very end" in expected[4][1]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "joined"])
def test_embedding_averages_in_vocabulary_token_occurrences(spark, broadcast_bytes):
    vocabulary_df = make_df(
        spark,
        "token STRING, vector ARRAY<FLOAT>",
        [("a", [3.0, 0.0]), ("é", [0.0, 6.0])],
    )
    texts_df = make_texts_df(
        spark,
        ["A, a-É unknown", "unknown", "", None, "x " * 50_000 + "a", "A, a-É unknown"],
    )
    embedded_df = TokenVectorEncoder(vocabulary_df, 2, broadcast_bytes).embed(texts_df)
    assert collect_sorted_tuples(embedded_df, "id", "n_words", "n_known", "vector") == [
        (0, 4, 3, [2.0, 2.0]),
        (1, 1, 0, [0.0, 0.0]),
        (2, 0, 0, [0.0, 0.0]),
        (3, 0, 0, [0.0, 0.0]),
        (4, 50_001, 1, [3.0, 0.0]),
        (5, 4, 3, [2.0, 2.0]),
    ]


def test_contextual_embedding_pools_all_windows(spark):
    class FakeTokenModel:
        def windows(self, text):
            return [
                [int(digit) for digit in text[start : start + 2]]
                for start in range(0, len(text), 2)
            ]

        def token_vectors(self, windows):
            return [
                np.array([[token, len(window)] for token in window])
                for window in windows
            ]

    embedded_df = ContextualEncoder(
        "digits", FakeTokenModel, 2, windows_per_call=2
    ).embed(make_texts_df(spark, ["12345", "8", None]))
    expected = [
        (0, 5, pytest.approx([3.0, 1.8])),
        (1, 1, [8.0, 1.0]),
        (2, 0, [0.0, 0.0]),
    ]
    assert collect_sorted_tuples(embedded_df, "id", "n_words", "vector") == expected


def test_onnx_adapter_adds_special_tokens_per_window_and_strips_padding(
    tmp_path, monkeypatch
):
    tokenizers = pytest.importorskip("tokenizers")
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "<": 1, ">": 2, "a": 3, "b": 4}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing((">", 2), ("<", 1))
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    fake_session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ],
        run=lambda _, inputs: [
            np.stack([inputs["input_ids"], inputs["attention_mask"]], axis=-1)
        ],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: fake_session)

    model = OnnxTokenModel(str(tmp_path), window=4)
    windows = model.windows("a b a")
    assert (windows, model.windows(" ")) == ([[1, 3, 4, 2], [1, 3, 2]], [])
    assert [
        vectors[:, 0].tolist() for vectors in model.token_vectors(windows)
    ] == windows
