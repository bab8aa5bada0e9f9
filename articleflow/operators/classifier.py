"""The category classifier: a multilayer perceptron over embeddings.

Training follows MLlib's algorithm but uses NumPy's faster matrix multiplication on the executors. The model is
stored as a portable table with one row per unit, and inference runs as matrix multiplications on Arrow batches.
"""

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from articleflow.functions.expressions import evaluate_struct_once
from articleflow.functions.vectors import from_matrix, to_features, to_matrix
from articleflow.operators.descent import minimize_lbfgs
from articleflow.operators.embedding import Encoder
from articleflow.operators.gradients import as_layers, cached_blocks, mean_loss
from articleflow.operators.labels import decode_labels, encode_labels
from articleflow.scaling.bounded import collect_bounded
from articleflow.scaling.portions import in_portions
from articleflow.schemas import CATEGORIES, DIMS, SEED, TABLE_SCHEMAS

HIDDEN_LAYERS = (256, 128, 64)
ITERATIONS = 20
MAX_UNITS = 8_192

# (maximum iterations, hidden layer sizes)
HyperparameterCandidate = tuple[int, Sequence[int]]


@dataclass(frozen=True)
class Classifier:
    """A trained MLP: a weight matrix (one row per unit) and bias vector per layer, plus the output labels."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    labels: tuple[str | None, ...]

    @classmethod
    def from_units(cls, units: DataFrame) -> "Classifier":
        """Load a classifier from a DataFrame with the ``classifier_units`` schema."""
        table = collect_bounded(units, MAX_UNITS, "classifier units").sort_by("unit_no")
        if not len(table):
            raise ValueError("The table of classifier units is empty")
        layers = [
            table.filter(pc.equal(table["layer"], layer_no))
            for layer_no in pc.unique(table["layer"]).sort()
        ]
        weights = tuple(
            (to_matrix(layer["weights"]), layer["bias"].to_numpy().astype(np.float64))
            for layer in layers
        )
        return cls(weights, tuple(layers[-1]["label"].to_pylist()))

    @classmethod
    def from_mllib(
        cls,
        model: MultilayerPerceptronClassificationModel,
        labels: Sequence[str | None],
    ) -> "Classifier":
        """Build a classifier from a fitted MLlib model."""
        return cls.from_weights(model.weights.toArray(), model.getLayers(), labels)

    @classmethod
    def from_weights(
        cls,
        flat_weights: np.ndarray,
        sizes: Sequence[int],
        labels: Sequence[str | None],
    ) -> "Classifier":
        """Build a classifier from flat weights. Output units beyond ``labels`` are dropped and never predicted."""
        rounded_weights = flat_weights.astype(np.float32).astype(np.float64)
        layers = [
            (weights.T, bias) for weights, bias in as_layers(rounded_weights, sizes)
        ]
        layers[-1] = tuple(param[: len(labels)] for param in layers[-1])
        return cls(tuple(layers), tuple(labels))

    def to_units(self, spark: SparkSession) -> DataFrame:
        """Serialize the classifier to a DataFrame that ``from_units`` can load."""
        tables, first_id = [], 0
        for layer_no, (weights, bias) in enumerate(self.layers, start=1):
            unit_no = np.arange(len(bias), dtype=np.int32)
            columns = {
                "unit_id": first_id + unit_no.astype(np.int64),
                "layer": np.full_like(unit_no, layer_no),
                "unit_no": unit_no,
                "weights": from_matrix(weights.astype(np.float32)),
                "bias": bias.astype(np.float32),
                "label": pa.array(
                    self.labels if layer_no == len(self.layers) else [None] * len(bias),
                    pa.string(),
                ),
            }
            tables.append(pa.table(columns))
            first_id += len(bias)
        return spark.createDataFrame(
            pa.concat_tables(tables), TABLE_SCHEMAS["classifier_units"]
        ).coalesce(1)

    @cached_property
    def version(self) -> str:
        """A short fingerprint of the weights and labels, stored with the documents they classify."""
        digest = hashlib.sha256(repr(self.labels).encode())
        for weights, bias in self.layers:
            digest.update(weights.tobytes() + bias.tobytes())
        return digest.hexdigest()[:12]

    @property
    def dims(self) -> int:
        return self.layers[0][0].shape[1]

    def classify(self, df: DataFrame, category: str = "category") -> DataFrame:
        """Classify ``vector``, adding ``probabilities``, the ``prediction``, its ``probability`` and its category name.

        Ties go to the lowest class index. All outputs are null unless the vector has ``dims`` finite values.
        """

        @arrow_udf("prediction INT, probability DOUBLE, probabilities ARRAY<DOUBLE>")
        @in_portions
        def predict(vectors: pa.Array) -> pa.Array:
            return self._predict(vectors)

        return self._named(
            df.select("*", evaluate_struct_once(predict("vector"))), category
        )

    def classify_texts(self, df: DataFrame, encoder: Encoder) -> DataFrame:
        """Embed and classify ``text`` in one step, adding ``vector``, ``prediction`` and ``category``."""

        @arrow_udf("vector ARRAY<FLOAT>, prediction INT")
        @in_portions
        def with_prediction(embeddings: pa.Array) -> pa.Array:
            vectors = embeddings.field("vector")
            columns = [vectors, pc.struct_field(self._predict(vectors), "prediction")]
            return pa.StructArray.from_arrays(columns, ["vector", "prediction"])

        return self._named(encoder.embed(df, then=with_prediction), "category")

    def _named(self, predictions: DataFrame, category: str) -> DataFrame:
        prediction = col("prediction")
        return predictions.withColumn(
            category,
            when(prediction.isNotNull(), decode_labels(prediction, self.labels)),
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the true ``label``, ``prediction``, ``predicted_category`` and ``correct`` to embedded examples."""
        predictions = self.classify(examples, "predicted_category")
        labeled = predictions.withColumn(
            "label", encode_labels(col("category"), self.labels)
        )
        return labeled.withColumn("correct", col("label") == col("prediction"))

    def _predict(self, vectors: pa.Array) -> pa.Array:
        *hidden_layers, (output_weights, output_bias) = self.layers
        has_expected_dims = (
            pc.list_value_length(vectors).fill_null(-1).to_numpy() == self.dims
        )
        activations = np.full((len(vectors), self.dims), np.nan)
        activations[has_expected_dims] = to_matrix(
            vectors.filter(has_expected_dims), self.dims
        )
        is_invalid = ~np.isfinite(activations).all(axis=1)
        activations[is_invalid] = 0
        for weights, bias in hidden_layers:
            # Compute the sigmoid via tanh to avoid overflow.
            activations = 0.5 + 0.5 * np.tanh(0.5 * (activations @ weights.T + bias))
        logits = activations @ output_weights.T + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        # Round off floating-point noise in the matrix products, which varies with a row's position in its batch.
        probs = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).round(12)
        columns = [
            pa.array(logits.argmax(axis=1), pa.int32()),
            pa.array(probs.max(axis=1)),
            from_matrix(probs),
        ]
        names = ["prediction", "probability", "probabilities"]
        return pa.StructArray.from_arrays(columns, names, mask=pa.array(is_invalid))


def fit_classifier(
    examples: DataFrame,
    labels: Sequence[str],
    hidden: Sequence[int] = HIDDEN_LAYERS,
    iterations: int = ITERATIONS,
    dims: int = DIMS,
    seed: int = SEED,
) -> Classifier:
    """Train on rows with a ``vector`` and a ``category`` that is one of ``labels``."""
    return fit_classifiers(examples, labels, [(iterations, hidden)], dims, seed)[0]


def fit_classifiers(
    examples: DataFrame,
    labels: Sequence[str],
    candidates: Sequence[HyperparameterCandidate],
    dims: int = DIMS,
    seed: int = SEED,
) -> list[Classifier]:
    """Train a classifier for each hyperparameter candidate, reusing one cached copy of the examples.

    Architectures train concurrently. Candidates that differ only in iteration count are snapshots of a single run.
    """
    if examples.isEmpty():
        raise ValueError("There are no labelled rows to train on")
    spark = examples.sparkSession
    architectures = list(dict.fromkeys(tuple(hidden) for _, hidden in candidates))

    def train(hidden: tuple[int, ...]) -> dict[int, Classifier]:
        sizes = [dims, *hidden, max(len(labels), len(CATEGORIES))]
        iteration_counts = {
            iterations
            for iterations, architecture in candidates
            if tuple(architecture) == hidden
        }
        weights = _initial_weights(spark, sizes, seed)
        snapshots = {}
        steps = minimize_lbfgs(partial(mean_loss, blocks, sizes), weights)
        for start_iter, end_iter in pairwise([0, *sorted(iteration_counts)]):
            for _ in range(start_iter, end_iter):
                weights = next(steps, weights)
            snapshots[end_iter] = Classifier.from_weights(weights, sizes, labels)
        return snapshots

    with (
        cached_blocks(examples, encode_labels(col("category"), labels)) as blocks,
        ThreadPoolExecutor(len(architectures)) as pool,
    ):
        models = dict(
            zip(
                architectures,
                pool.map(inheritable_thread_target(spark)(train), architectures),
            )
        )
    return [models[tuple(hidden)][iterations] for iterations, hidden in candidates]


def _initial_weights(spark: SparkSession, sizes: list[int], seed: int) -> np.ndarray:
    """Return MLlib's initial weights for ``seed``. A zero-iteration fit returns them regardless of the input rows."""
    features = to_features(array_repeat(lit(0.0), sizes[0]))
    dummy_data = spark.range(0, 1, 1, 1).select(
        features.alias("features"), lit(0.0).alias("label")
    )
    return (
        MultilayerPerceptronClassifier(layers=sizes, maxIter=0, seed=seed)
        .fit(dummy_data)
        .weights.toArray()
    )


def accuracy() -> Column:
    """Aggregate scored rows into the fraction of correct predictions."""
    return avg(col("correct").cast("double"))


def evaluate(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the confusion matrix row, precision, recall and overall accuracy per class, including unused classes."""
    class_ids = range(len(labels))

    def aggregate_counts(class_id: int) -> Column:
        is_class = col("label") == class_id
        confusion = [
            count_if(is_class & (col("prediction") == predicted_id))
            for predicted_id in class_ids
        ]
        return struct(
            lit(labels[class_id]).alias("category"),
            count_if(is_class).alias("support"),
            count_if(col("prediction") == class_id).alias("predicted"),
            confusion[class_id].alias("correct"),
            array(*confusion).alias("confusion"),
        )

    totals = scored.agg(
        array(*map(aggregate_counts, class_ids)).alias("classes"),
        accuracy().alias("accuracy"),
    )
    return totals.select(explode("classes").alias("counts"), "accuracy").select(
        "counts.*",
        try_divide("counts.correct", "counts.predicted").alias("precision"),
        try_divide("counts.correct", "counts.support").alias("recall"),
        "accuracy",
    )
