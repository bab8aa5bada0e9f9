"""Tests for training, saving and loading the category classifier."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from articleflow.operators.embedding import HashingEncoder
from articleflow.plans import training
from articleflow.queries import classification
from articleflow.schemas import CATEGORIES
from articleflow.sources.models import import_mllib_classifier, load_classifier
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    table,
    collect_sorted_tuples,
)


def count_labeled_examples(data_dir: str) -> Counter:
    rows = read_rows(data_dir, "labeled_texts")
    pairs = ((row["text"], row["category"]) for row in rows)
    return Counter(
        (text, category)
        for text, category in pairs
        if text is not None and category in CATEGORIES
    )


def test_training_splits_by_text_and_meets_accuracy_threshold(spark, data_dir):
    report = collect_rows(classification.train_category_classifier(spark, data_dir))
    example_counts = count_labeled_examples(data_dir)
    texts = {row["text"] for row in report}
    held_out = {
        example: count
        for example, count in example_counts.items()
        if example[0] in texts
    }
    assert Counter((row["text"], row["category"]) for row in report) == held_out
    assert 0.1 < len(report) / example_counts.total() < 0.2
    assert len({row["row_id"] for row in report}) == len(report)
    accuracy = np.mean([row["label"] == row["prediction"] for row in report])
    assert accuracy >= 0.75
    assert [row["accuracy"] for row in report] == pytest.approx(
        [accuracy] * len(report)
    )


def test_tuning_flags_single_best_candidate(spark, data_dir):
    report = collect_rows(classification.tune_classifier(spark, data_dir))
    report.sort(
        key=lambda row: (-row["accuracy"], row["iterations"], len(row["hidden"]))
    )
    assert len({(row["hidden"], row["iterations"]) for row in report}) == 4
    assert [row["best"] for row in report] == [True, False, False, False]
    assert report[0]["accuracy"] >= 0.75
    assert report[0]["n_rows"] == count_labeled_examples(data_dir).total()
    assert 0.2 < report[0]["n_test"] / report[0]["n_rows"] < 0.4


def test_relabeling_mostly_agrees_with_stored_categories(spark, data_dir):
    relabeled = collect_sorted_tuples(
        classification.retrain_and_relabel_index(spark, data_dir)
    )
    stored = sorted(
        (row["doc_id"], row["category"]) for row in read_rows(data_dir, "article_index")
    )
    assert [row[:2] for row in relabeled] == stored
    assert {new for _, _, new in relabeled} <= set(CATEGORIES)
    assert (
        np.mean([old == new for _, old, new in relabeled if old in CATEGORIES]) >= 0.7
    )


def test_retraining_replaces_model_and_labels_together(spark, tmp_path):
    encoder = HashingEncoder(16)
    model_path = str(tmp_path)
    invalid_rows = [
        {"text": None, "category": "other"},
        {"text": "goal", "category": "Sport"},
        {"text": "goal"},
    ]
    embedded_df = encoder.embed(make_df(spark, "text STRING", [("chip",), ("goal",)]))
    for majority_label, minority_label in (("tech", "sport"), ("politics", "business")):
        rows = (
            [{"text": "chip", "category": majority_label}] * 9
            + [{"text": "goal", "category": minority_label}] * 8
            + invalid_rows
        )
        training.retrain_classifier(
            table(spark, "labeled_texts", rows), encoder, model_path
        )
        model = load_classifier(spark, model_path, encoder)
        assert model.labels == (majority_label, minority_label)
        assert collect_sorted_tuples(
            model.classify(embedded_df), "text", "category"
        ) == [("chip", majority_label), ("goal", minority_label)]
    with pytest.raises(ValueError, match="was built with encoder"):
        load_classifier(spark, model_path, HashingEncoder(32))


def test_training_without_labeled_rows_raises_and_saves_nothing(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled rows"):
        training.retrain_classifier(
            table(spark, "labeled_texts", [{"text": "a"}]),
            HashingEncoder(4),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_imported_model_matches_mllib_predictions(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(60, 4))
    labeled_rows = [(point.tolist(), "abc"[point[:3].argmax()]) for point in points]
    labeled_df = make_df(
        spark, "vector ARRAY<FLOAT>, name STRING", labeled_rows
    ).withColumn("id", F.hash("vector"))
    indexer = StringIndexer(inputCol="name", outputCol="label").fit(labeled_df)
    features_df = indexer.transform(labeled_df).withColumn(
        "features", array_to_vector("vector")
    )
    mllib_model = MultilayerPerceptronClassifier(
        layers=[4, 6, 5, 3], maxIter=8, seed=1
    ).fit(features_df)
    mllib_model.save(f"{tmp_path}/network")
    indexer.save(f"{tmp_path}/indexer")

    encoder = HashingEncoder(4)
    import_mllib_classifier(
        spark,
        f"{tmp_path}/network",
        f"{tmp_path}/indexer",
        f"{tmp_path}/model",
        encoder,
    )
    imported_model = load_classifier(spark, f"{tmp_path}/model", encoder)
    probability = array_max(vector_to_array("probability")).alias("probability")
    expected_df = mllib_model.transform(features_df).select(
        "id", col("prediction").cast("int"), probability
    )
    assert_same_rows(
        imported_model.classify(labeled_df).select("id", "prediction", "probability"),
        expected_df,
    )
    assert list(imported_model.labels) == indexer.labels
