"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The feature lexicon is learned from all labelled texts, so it supports any language that has labels. The texts are
split into folds, and each fold's features use a lexicon learned from the other folds. This prevents target
leakage: the trees train on out-of-fold features, and the calibration is fitted on out-of-fold predictions.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    greatest,
    lit,
    make_valid_utf8,
    md5,
    sqrt,
    when,
)

from articleflow.functions.expressions import once
from articleflow.llm.batches import (
    split_batches_by_bytes,
    changes,
    columns_to_numpy,
    list_array,
)
from articleflow.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from articleflow.llm.corpus import hash_bucket, deduplicate_by_id, select_texts
from articleflow.llm.toxicity_features import (
    FEATURES,
    WEIGHT_TIERS,
    Lexicon,
    Tokens,
    build_feature_matrix,
)
from articleflow.scaling.bounded import broadcast_if_small, bloom_prefilter
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import ensure_min_partitions

NUM_FOLDS = 5
MAX_LEXICON_TERMS = 20_000
MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.7
# Z-score for the Wilson lower bound, which discounts the toxicity rate of terms that occur in few texts.
WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. Its lexicon has one out-of-fold version per fold, then one learned from all folds."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        components = {
            name: {
                field: value if np.isscalar(value) else value.tolist()
                for field, value in vars(component).items()
            }
            for name, component in vars(self).items()
        }
        return json.dumps({"features": FEATURES, **components})

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        payload = json.loads(text)
        if payload["features"] != FEATURES:
            raise ValueError("The model was trained on other features")
        terms = payload["lexicon"]["terms"]
        weights = payload["lexicon"]["weights"]
        lexicon = Lexicon(
            pa.array(terms, pa.string()),
            np.reshape(weights, (len(terms), NUM_FOLDS + 1)),
        )
        trees, calibration = (
            map(np.array, payload[name].values()) for name in ("trees", "calibration")
        )
        return cls(lexicon, BoostedTrees(*trees), Calibration(*calibration))

    def score_of(self, text: Column) -> Column:
        """Return the toxicity probability, computed from the full text alone. Null is treated as empty."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            raw_scores = [
                self.trees.log_odds(
                    build_feature_matrix(
                        batch["text"], self.lexicon, np.full(len(batch), NUM_FOLDS)
                    )
                )
                for batch in split_batches_by_bytes(
                    [pa.record_batch({"text": texts})], "text"
                )
            ]
            return pa.array(self.calibration(np.concatenate([[], *raw_scores])))

        return probability(make_valid_utf8(coalesce(text, lit(""))))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts and add ``digest``, ``fold`` and ``toxic`` (1 if at least half the labels are toxic).

    Most documents are unlabelled, so they are filtered out during the scan, even if the labels are too large to broadcast.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    candidates = bloom_prefilter(select_texts(docs), valid_labels.select("doc_id"))
    labelled = candidates.join(broadcast_if_small(valid_labels), "doc_id").withColumn(
        "text", make_valid_utf8("text")
    )
    deduplicated = labelled.groupBy(md5("text").alias("digest")).agg(
        F.min("text").alias("text"), (avg("toxic") >= 0.5).cast("int").alias("toxic")
    )
    return materialize(
        deduplicated.withColumn(
            "fold", hash_bucket(NUM_FOLDS, "digest")
        ).sortWithinPartitions("fold", "toxic")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch and ``cell``, where ``cell = 2 * fold + label``."""
    for batch in split_batches_by_bytes(batches, "text"):
        tokens, (folds, labels) = Tokens(batch["text"]), columns_to_numpy(
            batch, "fold", "toxic"
        )
        for terms in tokens.terms():
            encoded = terms.dictionary_encode()
            term_doc_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[tokens.kind] * len(batch)
                + tokens.doc
            )
            term_ids, doc_indices = np.divmod(
                term_doc_keys[changes(term_doc_keys)], len(batch)
            )
            term_cell_keys, doc_counts = np.unique(
                term_ids * 2 * NUM_FOLDS + (2 * folds + labels)[doc_indices],
                return_counts=True,
            )
            term_ids, cells = np.divmod(term_cell_keys, 2 * NUM_FOLDS)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary.take(term_ids),
                    "cell": cells,
                    "texts": doc_counts,
                }
            )


def _term_weight(toxic_count: Column, doc_count: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxicity rate, rescaled from [base_rate, 1] to [0, 1] and clipped at 0."""
    margin = WILSON_Z_SCORE * sqrt(
        toxic_count * (1 - toxic_count / greatest(doc_count, lit(1)))
        + WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (toxic_count + WILSON_Z_SCORE**2 / 2 - margin) / (
        doc_count + WILSON_Z_SCORE**2
    )
    return greatest((lower_bound - base_rate) / (1 - base_rate), lit(0.0))


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    base_rate = examples.agg(count_if(col("toxic") == 1) / (count("*") + 1)).first()[0]
    term_counts = ensure_min_partitions(examples).mapInArrow(
        _count_terms, "term STRING, cell BIGINT, texts BIGINT"
    )
    cell_sums = [
        F.sum(when(col("cell") == n, col("texts")).otherwise(0)).alias(f"in_{n}")
        for n in range(2 * NUM_FOLDS)
    ]
    toxic_counts = [col(f"in_{2 * fold + 1}") for fold in range(NUM_FOLDS)]
    doc_counts = [
        col(f"in_{2 * fold}") + toxic_counts[fold] for fold in range(NUM_FOLDS)
    ]
    held_out_counts = [*zip(toxic_counts, doc_counts), (0, 0)]
    weights = array(
        *(
            _term_weight(col("toxic") - num_toxic, col("texts") - num_docs, base_rate)
            for num_toxic, num_docs in held_out_counts
        )
    )
    totals = (
        term_counts.groupBy("term")
        .agg(*cell_sums)
        .withColumns({"toxic": sum(toxic_counts), "texts": sum(doc_counts)})
    )
    is_candidate = (col("toxic") > 1) & ~col("term").isin("", "*")
    weighted_terms = totals.filter(is_candidate).select(
        "term", weights.alias("weights")
    )
    ranked_terms = weighted_terms.filter(
        array_max("weights") >= WEIGHT_TIERS[0]
    ).orderBy(array_max("weights").desc(), "term")
    table = ranked_terms.limit(max_terms).toArrow()
    return Lexicon(
        table["term"].combine_chunks(),
        _lists_to_matrix(table["weights"], NUM_FOLDS + 1),
    )


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def train(
    docs: DataFrame,
    labels: DataFrame,
    fit_rows: int = MAX_TRAINING_ROWS,
    lexicon_terms: int = MAX_LEXICON_TERMS,
) -> ToxicityModel:
    """Train a model using only the texts of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Terms are counted on the cluster across all labelled texts, and the top ``lexicon_terms`` by weight form the
    lexicon. The trees and calibration are fitted on at most ``fit_rows`` distinct texts, sampled by hash.

    Null and invalid labels are ignored. Duplicate texts count once, and tied labels resolve to toxic. If only one
    class is present, every score equals that label. With no labels, every score is zero.
    """
    examples = _build_training_examples(docs, labels)
    lexicon = _learn_lexicon(examples, lexicon_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            matrix = build_feature_matrix(
                batch["text"], lexicon, batch["fold"].to_numpy()
            )
            features = list_array(
                matrix.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
            )
            yield batch.select(["digest", "fold", "toxic"]).append_column(
                "features", features
            )

    cutoff_digest = (
        examples.select("digest")
        .orderBy("digest")
        .limit(fit_rows)
        .agg(F.max("digest"))
        .first()[0]
    )
    sampled_examples = ensure_min_partitions(
        examples.filter(col("digest") <= lit(cutoff_digest))
    )
    with_features = sampled_examples.mapInArrow(
        extract_features,
        "digest STRING, fold BIGINT, toxic INT, features ARRAY<DOUBLE>",
    )
    sample = with_features.toArrow().sort_by("digest")
    x_train, (folds, y_train) = _lists_to_matrix(
        sample["features"], len(FEATURES)
    ), columns_to_numpy(sample, "fold", "toxic")
    out_of_fold_scores = np.zeros(len(x_train))
    for fold in range(NUM_FOLDS):
        out_of_fold_scores[folds == fold] = fit_trees(
            x_train[folds != fold], y_train[folds != fold]
        ).log_odds(x_train[folds == fold])
    return ToxicityModel(
        lexicon, fit_trees(x_train, y_train), fit_isotonic(out_of_fold_scores, y_train)
    )


def is_held_out() -> Column:
    """Return whether a document is in the evaluation holdout set: a third of documents, selected by id hash."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run ``train`` without the holdout set, so that it can be used to evaluate the model's predictions."""
    return train(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, probability ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    No text is shuffled. See ``corpus.select_texts`` for the handling of null or duplicate ids and extra columns.
    """
    scored = ensure_min_partitions(select_texts(docs)).select(
        "doc_id", once(model.score_of(col("text")), "score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def reject_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Apply ``corpus.deduplicate_by_id`` and keep documents scoring below ``threshold``, preserving their columns."""
    return deduplicate_by_id(docs).filter(model.score_of(col("text")) < threshold)
