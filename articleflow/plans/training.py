"""Jobs that train the category classifier. Texts are embedded once, and every fit reuses the materialized vectors."""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from articleflow.operators import labels
from articleflow.operators.classifier import (
    HIDDEN_LAYERS,
    Classifier,
    accuracy,
    fit_classifier,
    fit_classifiers,
)
from articleflow.operators.embedding import Encoder
from articleflow.scaling.bounded import collect_bounded
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import get_shuffle_partitions
from articleflow.sources.models import LABELS_TABLE, load_classifier, save_classifier
from articleflow.sources.store import Store, publish_table

CORPUS = "corpus"
# Each task returns a full gradient on every iteration, so smaller tasks are not worth the overhead.
MIN_ROWS_PER_TRAINING_TASK = 500
# About 77 MB of 384-dimensional vectors. A core gets more than one task only if its rows would exceed this.
MAX_ROWS_PER_TRAINING_TASK = 50_000
# Counts both text and vector bytes, so that neither long texts nor many short ones overload a task.
MAX_BYTES_PER_EMBEDDING_TASK = 128 << 20

log = logging.getLogger(__name__)


def _estimate_embedding_partitions(examples: DataFrame, dims: int) -> int:
    """Return the shuffle partition count, or a multiple of it for a large corpus. Scans the texts to measure size."""
    n_rows, text_bytes = examples.agg(F.count("*"), F.sum(octet_length("text"))).first()
    total_bytes = (text_bytes or 0) + n_rows * 4 * dims
    shuffle_partitions = get_shuffle_partitions(examples)
    return shuffle_partitions * max(
        1, math.ceil(total_bytes / (shuffle_partitions * MAX_BYTES_PER_EMBEDDING_TASK))
    )


@dataclass(frozen=True)
class _Examples:
    """Embedded ``rows``, each with a ``row_id`` and a ``held_out`` flag, and their label dictionary."""

    rows: DataFrame
    dictionary: pa.Table
    encoder: Encoder

    @classmethod
    def embed(cls, examples: DataFrame, encoder: Encoder) -> "_Examples":
        embedded = encoder.embed(
            examples.repartition(_estimate_embedding_partitions(examples, encoder.dims))
        )
        df = materialize(
            labels.with_row_id(embedded).withColumn(
                "held_out", ~labels.in_training_set()
            )
        )
        dictionary = collect_bounded(
            labels.build_label_dictionary(df), labels.MAX_LABELS, "categories"
        ).sort_by("label")
        for entry in dictionary.to_pylist():
            log.info(
                "label %(label)d, %(category)s: %(n_rows)d rows, %(n_embedded)d of them embedded",
                entry,
            )
        return cls(df, dictionary, encoder)

    @property
    def count(self) -> int:
        return sum(self.dictionary["n_rows"].to_pylist())

    @property
    def names(self) -> list[str]:
        return self.dictionary["category"].to_pylist()

    def for_training(self, hold_out: bool) -> DataFrame:
        train_df = self.rows.filter(~col("held_out")) if hold_out else self.rows
        n_cores = train_df.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(self.count / (n_cores * MAX_ROWS_PER_TRAINING_TASK))
        if tasks_per_core > 1:
            # Coalesce can only reduce the partition count. Sort to keep row order deterministic on recomputation.
            return train_df.repartition(
                n_cores * tasks_per_core, "row_id"
            ).sortWithinPartitions("row_id")
        return train_df.coalesce(
            min(n_cores, 1 + self.count // MIN_ROWS_PER_TRAINING_TASK)
        )

    def fit(self, hold_out: bool) -> Classifier:
        return fit_classifier(
            self.for_training(hold_out), self.names, dims=self.encoder.dims
        )

    def save(self, classifier: Classifier, location: str) -> Classifier:
        """Save the classifier with its label dictionary, and return it reloaded as the enrichment jobs will load it."""
        spark = self.rows.sparkSession
        save_classifier(
            location,
            classifier,
            spark.createDataFrame(self.dictionary).coalesce(1),
            self.encoder,
        )
        return load_classifier(spark, location, self.encoder)


def import_corpus(corpus: DataFrame, location: str) -> DataFrame:
    """Store the rows in the allowed categories, assigning each a stable ``row_id``."""
    return publish_table(
        location, CORPUS, labels.with_row_id(labels.filter_categories(corpus))
    )


def save_dictionary(dictionary: DataFrame, location: str) -> DataFrame:
    """Save a label dictionary, overwriting any existing one, and return the reloaded copy."""
    publish_table(location, LABELS_TABLE, dictionary)
    return Store(dictionary.sparkSession, location).read(LABELS_TABLE)


def train_classifier(
    corpus: DataFrame,
    encoder: Encoder,
    location: str,
    sample_fraction: float = labels.SAMPLE_FRACTION,
) -> DataFrame:
    """Fit on 70% of a sample and save the model with its labels.

    Returns the reloaded model's predictions for the held-out 30%, with the overall ``accuracy`` on every row.
    """
    examples = _Examples.embed(
        labels.get_labeled_examples(corpus).filter(labels.in_sample(sample_fraction)),
        encoder,
    )
    predictions = examples.save(examples.fit(hold_out=True), location).score(
        examples.rows.filter("held_out")
    )
    report = materialize(
        predictions.select(
            "row_id", "text", "category", "label", "prediction", "correct"
        )
    )
    test_accuracy = report.agg(accuracy()).first()[0]
    log.info("held-out accuracy: %s", test_accuracy)
    return report.drop("correct").withColumn(
        "accuracy", lit(test_accuracy).cast("double")
    )


def retrain_classifier(
    corpus: DataFrame, encoder: Encoder, location: str
) -> Classifier:
    """Fit on the whole corpus, replace the saved model and labels, and return the reloaded model."""
    examples = _Examples.embed(labels.get_labeled_examples(corpus), encoder)
    return examples.save(examples.fit(hold_out=False), location)


def tune_classifier(
    corpus: DataFrame,
    encoder: Encoder,
    location: str,
    hidden_layer_grid: Sequence[Sequence[int]] = ((64,), HIDDEN_LAYERS),
    iteration_grid: Sequence[int] = (20, 60),
) -> DataFrame:
    """Grid search hidden layer sizes and iteration counts on a single held-out set, and save the best model.

    Ties are broken by fewest iterations, then by smallest network.
    """
    spark = corpus.sparkSession
    examples = _Examples.embed(labels.get_labeled_examples(corpus), encoder)
    held_out = examples.rows.filter("held_out")

    def evaluate(classifier: Classifier) -> float | None:
        return classifier.score(held_out).agg(accuracy()).first()[0]

    param_grid = list(
        product(sorted(iteration_grid), sorted(hidden_layer_grid, key=sum))
    )
    classifiers = fit_classifiers(
        examples.for_training(hold_out=True), examples.names, param_grid, encoder.dims
    )
    with ThreadPoolExecutor(len(param_grid)) as pool:
        accuracies = list(
            pool.map(inheritable_thread_target(spark)(evaluate), classifiers)
        )
    best_index = max(range(len(param_grid)), key=lambda i: accuracies[i] or 0.0)
    examples.save(classifiers[best_index], location)

    n_test = held_out.count()
    report = [
        (
            "-".join(map(str, hidden_layers)),
            iterations,
            examples.count,
            n_test,
            accuracies[i],
            i == best_index,
        )
        for i, (iterations, hidden_layers) in enumerate(param_grid)
    ]
    schema = "hidden STRING, iterations INT, n_rows BIGINT, n_test BIGINT, accuracy DOUBLE, best BOOLEAN"
    return spark.createDataFrame(report, schema)
