"""Commands that train and evaluate the category classifier."""

from pyspark.sql import DataFrame, SparkSession

from articleflow.operators.classifier import evaluate as evaluate_scored
from articleflow.operators.labels import get_labeled_examples
from articleflow.plans import training
from articleflow.sources.landing import read_labeled_csv
from articleflow.sources.models import (
    import_mllib_classifier,
    load_classifier,
    load_encoder,
)
from articleflow.sources.tables import read_parquet


def _read_corpus(spark: SparkSession, location: str, csv: bool) -> DataFrame:
    return (
        read_labeled_csv(spark, location)
        if csv
        else read_parquet(spark, location, "labeled_texts")
    )


def import_corpus(
    spark: SparkSession, corpus: str, output: str, csv: bool = False
) -> DataFrame:
    """Import labeled rows in the allowed categories, assigning each a stable ID."""
    return (
        training.import_corpus(_read_corpus(spark, corpus, csv), output)
        .groupBy("category")
        .count()
    )


def train(
    spark: SparkSession, corpus: str, encoder: str, output: str, csv: bool = False
) -> DataFrame:
    """Train a classifier on a sample of the corpus, save it, and show held-out predictions and accuracy."""
    return training.train_classifier(
        _read_corpus(spark, corpus, csv), load_encoder(spark, encoder), output
    )


def retrain(
    spark: SparkSession, corpus: str, encoder: str, output: str, csv: bool = False
) -> str:
    """Train a classifier on the full corpus and save it."""
    classifier_model = training.retrain_classifier(
        _read_corpus(spark, corpus, csv), load_encoder(spark, encoder), output
    )
    return f"Saved classifier {classifier_model.version}"


def tune(
    spark: SparkSession, corpus: str, encoder: str, output: str, csv: bool = False
) -> DataFrame:
    """Tune the network architecture and number of training iterations, and save the best classifier."""
    return training.tune_classifier(
        _read_corpus(spark, corpus, csv), load_encoder(spark, encoder), output
    )


def import_classifier(
    spark: SparkSession,
    network: str,
    indexer: str,
    output: str,
    encoder: str | None = None,
) -> str:
    """Import an MLlib multilayer perceptron and its labels, saving them in the format the enrich command loads."""
    classifier_model = import_mllib_classifier(
        spark, network, indexer, output, encoder and load_encoder(spark, encoder)
    )
    return f"Saved classifier {classifier_model.version}"


def evaluate(
    spark: SparkSession, corpus: str, encoder: str, classifier: str, csv: bool = False
) -> DataFrame:
    """Show a saved classifier's confusion matrix, precision, recall and accuracy on a corpus."""
    encoder_model = load_encoder(spark, encoder)
    classifier_model = load_classifier(spark, classifier, encoder_model)
    return evaluate_scored(
        classifier_model.score(
            encoder_model.embed(get_labeled_examples(_read_corpus(spark, corpus, csv)))
        ),
        classifier_model.labels,
    )
