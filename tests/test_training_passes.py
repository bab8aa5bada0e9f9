"""Tests for classifier training: fitted weights, number of passes over the data, and partition sizing."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from articleflow.functions.vectors import from_matrix, to_features
from articleflow.operators import classifier
from articleflow.operators.classifier import Classifier, fit_classifier, fit_classifiers
from articleflow.operators.descent import minimize_lbfgs
from articleflow.operators.embedding import HashingEncoder
from articleflow.operators.gradients import cached_blocks, mean_loss
from articleflow.plans import training
from articleflow.plans.indexing import relabel_index
from articleflow.schemas import CATEGORIES, SEED
from articleflow.sources.index import open_index
from tests.support import document, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def points(spark):
    values = np.random.default_rng(0).normal(size=(600, 13)).astype(np.float32)
    labels = (values[:, :5] + values[:, 8:]).argmax(axis=1)
    columns = {
        "vector": from_matrix(values[:, :8]),
        "category": np.array(CATEGORIES)[labels],
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def test_fitted_weights_match_mllib_for_every_candidate(points):
    candidates = [(3, (6,)), (3, (7, 6, 5)), (10, (6,)), (10, (7, 6, 5))]
    features_df = points.withColumn("features", to_features(points["vector"]))
    for (max_iter, hidden), model in zip(
        candidates, fit_classifiers(points, CATEGORIES, candidates, dims=8)
    ):
        mllib_model = MultilayerPerceptronClassifier(
            layers=[8, *hidden, 5], maxIter=max_iter, seed=SEED
        ).fit(features_df)
        for layer, expected in zip(
            model.layers,
            Classifier.from_mllib(mllib_model, CATEGORIES).layers,
            strict=True,
        ):
            np.testing.assert_allclose(
                np.column_stack(layer), np.column_stack(expected), rtol=1e-5, atol=1e-6
            )


def test_blocks_are_stacked_and_cached_deserialized(points):
    with cached_blocks(points.coalesce(1), points["label"]) as blocks:
        assert blocks.map(lambda stack: len(stack[0])).collect() == [512, 88]
        assert blocks.getStorageLevel().deserialized


def test_stacked_block_weighting_matches_mllib_with_empty_partition(points):
    # One partition has two full stacks and a third that ends in a partial block.
    train_df = (
        points.union(points).repartition(2, lit(0)).sortWithinPartitions("vector")
    )
    assert sorted(train_df.rdd.glom().map(len).collect()) == [0, 1_200]
    features_df = train_df.withColumn("features", to_features(train_df["vector"]))
    mllib_model = MultilayerPerceptronClassifier(
        layers=[8, 7, 6, 5], maxIter=3, seed=SEED
    ).fit(features_df)
    model = fit_classifier(train_df, CATEGORIES, (7, 6), 3, dims=8)
    for layer, expected in zip(
        model.layers, Classifier.from_mllib(mllib_model, CATEGORIES).layers, strict=True
    ):
        np.testing.assert_allclose(
            np.column_stack(layer), np.column_stack(expected), rtol=1e-5, atol=1e-6
        )


def test_lbfgs_continues_while_near_zero_loss_decreases():
    *_, prev_weights, final_weights = minimize_lbfgs(
        lambda w: (np.exp(-w[0]), -np.exp(-w)), np.zeros(1)
    )
    assert np.exp(-final_weights[0]) <= 1e-8 < np.exp(-prev_weights[0])


def test_candidate_with_fewer_iterations_adds_no_training_passes(points, monkeypatch):
    loss_spy = Mock(wraps=mean_loss)
    monkeypatch.setattr(classifier, "mean_loss", loss_spy)
    baseline_model = fit_classifier(points, CATEGORIES, (6,), 3, dims=8)
    baseline_passes = loss_spy.call_count
    _, longer_run_model = fit_classifiers(
        points, CATEGORIES, [(2, (6,)), (3, (6,))], dims=8
    )
    assert loss_spy.call_count == 2 * baseline_passes > 0
    assert longer_run_model.version == baseline_model.version


@pytest.mark.parametrize("count", [600, 1_800])
def test_training_partition_size_stays_bounded_as_corpus_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TRAINING_TASK", 100)
    corpus_df = table(
        spark, "labeled_texts", [{"text": "chip", "category": "tech"}] * count
    )
    train_df = training._Examples.embed(corpus_df, HashingEncoder(4)).for_training(
        hold_out=False
    )
    partition_sizes = train_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == count
    assert max(partition_sizes) <= 125


@pytest.mark.parametrize(("count", "words"), [(600, 1), (60, 400)])
def test_embedding_partition_size_stays_bounded_for_many_or_long_texts(
    spark, monkeypatch, count, words
):
    monkeypatch.setattr(training, "MAX_BYTES_PER_EMBEDDING_TASK", 20_000, raising=False)
    rows = [
        {"text": "chip " * words + str(n), "category": "tech"} for n in range(count)
    ]
    embedded_df = training._Examples.embed(
        table(spark, "labeled_texts", rows).coalesce(1), HashingEncoder(64)
    ).rows
    # Each task writes one file.
    sizes_df = embedded_df.groupBy("_metadata.file_path").agg(
        F.sum(octet_length("text") + 4 * F.size("vector"))
    )
    assert max(size for _, size in sizes_df.collect()) <= 20_000
    assert collect_sorted_tuples(embedded_df, "text") == sorted(
        (row["text"],) for row in rows
    )


def test_retraining_uses_all_rows_with_more_partitions_than_cores(
    spark, monkeypatch, tmp_path
):
    fit_spy = Mock(wraps=partial(fit_classifier, hidden=(4,), iterations=5))
    monkeypatch.setattr(training, "fit_classifier", fit_spy)
    monkeypatch.setattr(training, "MAX_ROWS_PER_TRAINING_TASK", 50)
    rows = [{"text": "chip", "category": "tech"}] * 160 + [
        {"text": "goal", "category": "sport"}
    ] * 140
    model = training.retrain_classifier(
        table(spark, "labeled_texts", rows), HashingEncoder(), f"{tmp_path}/model"
    )
    partition_sizes = fit_spy.call_args.args[0].rdd.glom().map(len).collect()
    assert (
        sum(partition_sizes) == len(rows)
        and len(partition_sizes) > spark.sparkContext.defaultParallelism
    )

    index_df = table(spark, "article_index", [document(1, "goal"), document(2, "chip")])
    relabeled_df = relabel_index(
        index_df, HashingEncoder(), model, open_index(spark, f"{tmp_path}/index")
    )
    assert collect_sorted_tuples(relabeled_df, "doc_id", "category") == [
        (1, "sport"),
        (2, "tech"),
    ]
