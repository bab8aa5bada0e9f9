"""Queries that prepare the labelled corpus and train, apply and evaluate the classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from articleflow.operators import labels
from articleflow.operators.classifier import evaluate
from articleflow.plans import training
from articleflow.plans.indexing import relabel_index
from articleflow.queries.inputs import classifier, documents, encoder, open_new_index
from articleflow.scaling.scratch import new_scratch_location
from articleflow.scaling.skew import ensure_min_partitions
from articleflow.sources.tables import read_table


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_texts")


def _embed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoder(spark, data_dir).embed(
        ensure_min_partitions(
            labels.get_labeled_examples(_read_corpus(spark, data_dir))
        )
    )


def sample_and_split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct labelled text to the unused (50%), train (35%) or test (15%) split.

    The assignment depends only on the text, so duplicates of a training text cannot leak into the test set, and
    adding rows never changes existing assignments.
    """
    return labels.assign_splits(
        labels.get_labeled_examples(_read_corpus(spark, data_dir))
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories by frequency and save the label dictionary.

    Compare ``n_rows`` with ``n_embedded`` to find classes that the encoder's vocabulary covers poorly.
    """
    embedded = encoder(spark, data_dir).embed(
        ensure_min_partitions(labels.filter_categories(_read_corpus(spark, data_dir)))
    )
    return training.save_dictionary(
        labels.build_label_dictionary(embedded), new_scratch_location(spark, "labels")
    )


def encode_and_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document's category as a label index using the saved dictionary, then decode it.

    Null and unseen categories share one extra index, which decodes to ``unknown``.
    """
    dictionary = labels.index_categories(
        labels.filter_categories(_read_corpus(spark, data_dir))
    )
    label_names = labels.get_label_names(
        training.save_dictionary(dictionary, new_scratch_location(spark, "labels"))
    )
    categories = documents(spark, data_dir).select("doc_id", "category")
    encoded = categories.withColumn(
        "label", labels.encode_labels(col("category"), label_names)
    )
    return encoded.withColumn(
        "decoded", labels.decode_labels(col("label"), label_names)
    )


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category and its probability for each backlog article with content, using the saved classifier."""
    backlog = (
        read_table(spark, data_dir, "news_backlog")
        .filter(col("content").isNotNull())
        .select("seq", "content")
    )
    classified = classifier(spark, data_dir).classify(
        encoder(spark, data_dir).embed(ensure_min_partitions(backlog), "content")
    )
    return classified.select(
        "seq", col("prediction").alias("class_index"), "category", "probability"
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled text with its true and predicted class, for error analysis."""
    scored = classifier(spark, data_dir).score(_embed_examples(spark, data_dir))
    return scored.select(
        "text", "category", "label", "prediction", "predicted_category", "correct"
    )


def evaluate_saved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix, precision, recall and accuracy on the labelled corpus."""
    model = classifier(spark, data_dir)
    return evaluate(model.score(_embed_examples(spark, data_dir)), model.labels)


def train_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, and report its predictions and accuracy on held-out rows.

    Uses the same train/test split as ``sample_and_split_corpus``.
    """
    return training.train_classifier(
        _read_corpus(spark, data_dir),
        encoder(spark, data_dir),
        new_scratch_location(spark, "model"),
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two network architectures and two iteration limits by held-out accuracy, and save the best model."""
    return training.tune_classifier(
        _read_corpus(spark, data_dir),
        encoder(spark, data_dir),
        new_scratch_location(spark, "model"),
    )


def retrain_and_relabel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the full corpus, relabel the index, and return each document's old and new category."""
    text_encoder = encoder(spark, data_dir)
    model = training.retrain_classifier(
        _read_corpus(spark, data_dir),
        text_encoder,
        new_scratch_location(spark, "model"),
    )
    relabeled = relabel_index(
        documents(spark, data_dir), text_encoder, model, open_new_index(spark)
    )
    return relabeled.select(
        "doc_id", "old_category", col("category").alias("new_category")
    )
