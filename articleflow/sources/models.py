"""Saving and loading the models used for enrichment."""

from functools import partial
from itertools import chain, islice, repeat

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

from articleflow.operators.classifier import Classifier
from articleflow.operators.documents import Enricher
from articleflow.operators.embedding import (
    ContextualEncoder,
    Encoder,
    HashingEncoder,
    TokenVectorEncoder,
)
from articleflow.operators.keyword_tagger import KeywordTagger
from articleflow.operators.keywords import get_stopwords
from articleflow.sources.external_models import OnnxTokenModel
from articleflow.sources.index import require_matching_encoder
from articleflow.sources.store import Store
from articleflow.sources.tables import read_parquet

UNITS_TABLE = "units"
LABELS_TABLE = "labels"


def save_classifier(
    location: str, classifier: Classifier, labels_df: DataFrame, encoder: Encoder | None
) -> None:
    """Save a classifier, its label mapping and its encoder settings in one commit, replacing any previous version."""
    store = Store(labels_df.sparkSession, location)
    store.replace(UNITS_TABLE, classifier.to_units(store.spark))
    store.replace(LABELS_TABLE, labels_df)
    store.commit(encoder=encoder and encoder.describe())


def load_classifier(spark: SparkSession, location: str, encoder: Encoder) -> Classifier:
    """Load a classifier saved by ``save_classifier`` for this encoder, or from a plain Parquet table of units."""
    store = Store(spark, location)
    require_matching_encoder(store, encoder.describe())
    units = (
        store.read(UNITS_TABLE)
        if store.exists
        else read_parquet(spark, location, "classifier_units")
    )
    return Classifier.from_units(units)


def import_mllib_classifier(
    spark: SparkSession,
    model_path: str,
    indexer_path: str,
    location: str,
    encoder: Encoder | None = None,
) -> Classifier:
    """Import a saved MLlib multilayer perceptron and its ``StringIndexerModel``, and return the stored classifier.

    If the training ``encoder`` is given, loading the classifier with any other encoder will fail.
    """
    labels = StringIndexerModel.load(indexer_path).labels
    model = MultilayerPerceptronClassificationModel.load(model_path)
    # Keep every output unit so that predictions do not change; unlabeled outputs map to the unknown category.
    classifier = Classifier.from_mllib(
        model, list(islice(chain(labels, repeat(None)), model.getLayers()[-1]))
    )
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "label INT, category STRING"
    ).coalesce(1)
    save_classifier(location, classifier, labels_df, encoder)
    return Classifier.from_units(Store(spark, location).read(UNITS_TABLE))


def load_encoder(spark: SparkSession, uri: str) -> Encoder:
    """Load an encoder from ``hashing``, ``onnx:<model_dir>`` (see ``OnnxTokenModel``) or a token vector table path."""
    if uri == "hashing":
        return HashingEncoder()
    if uri.startswith("onnx:"):
        model_dir = uri.removeprefix("onnx:").rstrip("/")
        return ContextualEncoder(
            model_dir.rpartition("/")[2], partial(OnnxTokenModel, model_dir)
        )
    return TokenVectorEncoder(read_parquet(spark, uri, "token_vectors"))


def load_enricher(
    spark: SparkSession,
    encoder_uri: str,
    classifier_path: str,
    stopwords_path: str | None = None,
) -> Enricher:
    """Load the enrichment models. Stopwords come from the token vector table at ``stopwords_path`` or the encoder's."""
    encoder = load_encoder(spark, encoder_uri)
    if not stopwords_path and not isinstance(encoder, TokenVectorEncoder):
        raise ValueError(
            f"Encoder '{encoder_uri}' lists no stopwords; name a table of token vectors that does"
        )
    tagger = KeywordTagger(
        get_stopwords(
            read_parquet(spark, stopwords_path or encoder_uri, "token_vectors")
        )
    )
    return Enricher(encoder, load_classifier(spark, classifier_path, encoder), tagger)
