"""Tests for toxicity features, boosted trees, calibration and held-out accuracy. The insults are synthetic."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from articleflow.llm import toxicity
from articleflow.llm.boosting import fit_isotonic, fit_trees
from articleflow.llm.queries import toxicity_scores
from articleflow.llm.toxicity_features import FEATURES, Lexicon, build_feature_matrix
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import make_df, read_rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, tiny_dir):
    largest_sample_dir = str(Path(tiny_dir).with_name("sf0.1"))
    predictions = collect_by_id(
        toxicity_scores(spark, largest_sample_dir).filter("held_out"), "predicted"
    )
    held_out_labels = [
        row
        for row in read_rows(largest_sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]] for row in held_out_labels if row["toxic"] == 1]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]] for row in held_out_labels if row["toxic"] == 0]
        )
        <= 0.005
    )


def test_scores_every_document_without_held_out_label_leakage(
    spark, data_dir, tmp_path, sample_texts
):
    scored = collect_by_id(
        toxicity_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    assert scored.keys() == sample_texts.keys()
    for doc_id, (held_out, score, predicted) in scored.items():
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )

    labels = read_rows(data_dir, "labels")
    altered_labels = [
        row | {"toxic": 1} if scored[row["doc_id"]][0] else row for row in labels
    ]
    schema = pq.read_schema(f"{data_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(altered_labels, schema), tmp_path / "labels.parquet"
    )
    documents(spark, sample_texts).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_by_id(
            toxicity_scores(spark, str(tmp_path)), "held_out", "score", "predicted"
        )
        == scored
    )


def test_features_capture_obfuscated_terms_and_second_person_proximity():
    lexicon = Lexicon(pa.array(["snorfle", "snor*"]), np.array([[1.0], [0.5]]))
    texts = [
        "You big SNORFLE!!",
        "sn0rfl3 s.n.o.r.f.l.e snooorfle snoring?",
        "snorfle",
        "you",
        "",
    ]
    rows = [
        dict(zip(FEATURES, row))
        for row in build_feature_matrix(pa.array(texts), lexicon, np.zeros(5, int))
    ]

    def select_features(row: dict, *names: str) -> list[float]:
        return [row[name] for name in names]

    uppercase_features = select_features(
        rows[0],
        "word_density_0.95",
        "second_person_closeness",
        "capital_word_rate",
        "exclamation_rate",
    )
    assert uppercase_features == pytest.approx([1 / 3, 1 / 2, 1 / 3, 2 / 3])
    obfuscation_features = select_features(
        rows[1],
        "word_density_0.95",
        "stem_density_0.4",
        "disguised_rate",
        "stretched_rate",
    )
    assert obfuscation_features == pytest.approx([3 / 4, 1, 1 / 2, 1 / 4])
    assert select_features(rows[2], "word_top_weight", "second_person_closeness") == [
        1,
        0,
    ]
    assert not any(rows[4].values())


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    assert (
        np.mean(
            (fit_trees(features[:2_000], labels[:2_000]).log_odds(features[2_000:]) > 0)
            == labels[2_000:]
        )
        > 0.95
    )


def test_isotonic_calibration_pools_ties_and_adjacent_violators():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 1, 0, 0, 1])
    )
    assert calibration(np.array([-9, 1, 1.5, 2, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]


def test_detects_obfuscated_insult_with_limited_training_rows_and_lexicon(spark):
    texts = {n: generate_text(n, 30) + " snorfle" * (n % 4 == 0) for n in range(400)}
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in texts])
    model = toxicity.train(
        documents(spark, texts), labels_df, fit_rows=150, lexicon_terms=50
    )
    unseen_texts = {
        1: generate_text(901, 30),
        2: f"{generate_text(902, 30)} Sn0rfle!",
        3: f"snorrrrfle {generate_text(903, 30)}",
        4: None,
    }
    assert collect_by_id(
        toxicity.score(documents(spark, unseen_texts), model), "predicted"
    ) == {1: 0, 2: 1, 3: 1, 4: 0}


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0),
        ([(1, 0), (7, 0), (3, None), (None, 1), (5, 7), (404, 1)], 0),
        ([(3, 1), (3, 1), (-7, 0), (6, 1)], 1),
    ],
)
def test_handles_edge_case_rows_with_empty_or_single_class_labels(
    spark, odd_corpus, labels, expected
):
    model = toxicity.train(odd_corpus.docs, make_df(spark, LABEL_SCHEMA, labels))
    assert collect_by_id(
        toxicity.score(odd_corpus.docs, model), "score"
    ) == dict.fromkeys(odd_corpus.texts, expected)
    assert toxicity.score(odd_corpus.docs.limit(0), model).isEmpty()
