"""Toxicity scoring with sparse logistic regression.

Each text is represented as a set of hashed features: unigrams, stems, bigrams and skip-grams (word
pairs with one or two words between them). Features are scaled by their absolute log-count ratio
between the two classes (Wang and Manning, 2012). FTRL-Proximal (McMahan et al., 2013) uses
per-feature learning rates and keeps uninformative weights at exactly zero, so the broadcast model
is small. Training runs in one task on a bounded sample; scoring scans all rows without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    distinct_per_list,
    logistic,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallymill.llm.sampling import sample_per_group
from tallymill.llm.tasks import annotate, prepare_tasks, slice_batches
from tallymill.llm.words import SPLIT_ON_ASCII_SYMBOLS, Words
from tallymill.operators.columns import named, unique_column_name
from tallymill.storage import materialize, scratch_released

# Unigrams and stems hash into the lower half of the feature space, word pairs into the upper half.
_FEATURE_HASH_BITS = 22
_NUM_FEATURES = 2 << _FEATURE_HASH_BITS
_FEATURES_PER_BATCH = 1 << 16
# Prefix lengths in bytes. Prefixes act as stems, so inflections of a word share features.
_STEM_LENGTHS = (4, 6)
_PAIR_DISTANCES = (1, 2, 3)
# Word pairs are numerous and sparse. Downweight them so they need more evidence than unigrams.
_PAIR_VALUE = 0.3
# Additive smoothing: a pseudocount per class that dampens the log-count ratio of rare features.
_SMOOTHING = 30
# Start from the prior that a text is non-toxic.
_INITIAL_INTERCEPT = -2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_per_label: Maximum number of training documents per class.
        alpha, beta: The per-feature learning rate is ``alpha / (beta + sqrt(sum(gradient ** 2)))``.
        l1: L1 penalty. A weight stays zero until its accumulated gradient exceeds this value.
        l2: L2 penalty.
    """

    max_per_label: int = 8_000
    epochs: int = 6
    alpha: float = 3.0
    beta: float = 0.5
    l1: float = 4.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model with an intercept and at most 2^23 nonzero weights."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    @cached_property
    def _effects(self) -> np.ndarray:
        dense_weights = np.zeros(_NUM_FEATURES, np.float32)
        dense_weights[self.slots] = self.weights
        return dense_weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_ids, offsets = _extract_features(texts)
        sums = np.bincount(
            offsets_to_parent_indices(offsets), self._effects[feature_ids], len(texts)
        )
        return logistic(self.intercept + sums)


@scratch_released()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``, joined on ``key``.

    Null keys and other label values are ignored. Duplicate keys are reduced to their maximum text
    and are toxic if any of their labels is 1. With no training data, every text scores about 0.12.
    """
    prepare_tasks(docs.sparkSession)
    deduped_labels = (
        labels.select(
            named(key).alias("key"), named(label).try_cast("int").alias("label")
        )
        .filter(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = materialize(
        sample_per_group(deduped_labels, "label", "key", training.max_per_label)
    )
    examples = (
        docs.select(named(key).alias("key"), named(text).cast("string").alias("text"))
        .join(F.broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, targets = [], []
        for batch in slice_batches(batches, "text"):
            feature_ids, offsets = _extract_features(batch["text"])
            features += np.split(feature_ids, offsets[1:-1])
            targets += batch["label"].to_pylist()
        model = _fit_ftrl(features, targets, training)
        yield pa.record_batch(
            {
                "intercept": [model.intercept],
                "slots": [model.slots],
                "weights": [model.weights],
            }
        )

    model_rows = (
        examples.repartition(1)
        .sortWithinPartitions("key")
        .mapInArrow(
            fit_partition, "intercept DOUBLE, slots ARRAY<BIGINT>, weights ARRAY<FLOAT>"
        )
        .collect()
    )
    intercept, feature_ids, weights = (
        model_rows[0] if model_rows else (_INITIAL_INTERCEPT, [], [])
    )
    return ToxicityModel(
        intercept, np.array(feature_ids, np.int32), np.array(weights, np.float32)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, replacing any existing column of that name.

    Texts are not truncated. Null and empty texts are scored on the intercept alone.
    """
    return _with_scores(docs, model, text, "toxicity")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name("toxicity", docs)
    return (
        _with_scores(docs, model, text, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _with_scores(
    docs: DataFrame, model: ToxicityModel, text: str, score_col: str
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        {text: "STRING"},
        lambda texts: [broadcast_model.value.scores(texts)],
        f"{score_col} DOUBLE",
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature IDs as a flat array with per-text offsets."""
    words = Words.of(texts, SPLIT_ON_ASCII_SYMBOLS)
    hashes, text_starts = words.padded_hashes(max(_PAIR_DISTANCES))
    positions = concat_ranges(text_starts, words.counts)
    word_hashes = mix64(hashes[positions])
    shift = np.uint64(64 - _FEATURE_HASH_BITS)
    unigrams = [
        word_hashes,
        *(mix64(words.stem_hashes(length)) for length in _STEM_LENGTHS),
    ]
    feature_ids = np.empty(
        (len(positions), len(unigrams) + len(_PAIR_DISTANCES)), np.int32
    )
    for column, unigram_hashes in enumerate(unigrams):
        feature_ids[:, column] = unigram_hashes >> shift
    for column, distance in enumerate(_PAIR_DISTANCES, start=len(unigrams)):
        pair_hashes = mix64(
            word_hashes + hashes[positions + distance] + np.uint64(distance > 1)
        )
        feature_ids[:, column] = (pair_hashes >> shift) + np.uint64(_NUM_FEATURES // 2)
    return distinct_per_list(feature_ids.ravel(), words.offsets * feature_ids.shape[1])


def _select_candidate_features(
    features: Sequence[np.ndarray], targets: Sequence[int], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and log-count ratio values of the features that could get a nonzero weight.

    A feature's gradient at each step is bounded by its value. If the sum over all steps cannot
    exceed ``l1``, its weight always stays zero, so pruning it does not affect the model.
    """
    counts = np.zeros((2, _NUM_FEATURES), np.min_scalar_type(len(targets)))
    for feature_ids, target in zip(features, targets):
        counts[target, feature_ids] += 1
    class_totals = counts.sum(axis=1, keepdims=True)
    class_weights = class_totals.sum() / np.maximum(class_totals, 1)
    candidates = []
    for start in range(0, _NUM_FEATURES, _FEATURES_PER_BATCH):
        feature_ids = start + np.flatnonzero(
            counts[:, start : start + _FEATURES_PER_BATCH].any(axis=0)
        )
        batch_counts = counts[:, feature_ids]
        log_nontoxic, log_toxic = np.log(batch_counts * class_weights + _SMOOTHING)
        values = np.abs(log_toxic - log_nontoxic) * np.where(
            feature_ids < _NUM_FEATURES // 2, 1, _PAIR_VALUE
        )
        is_candidate = values * batch_counts.sum(axis=0) * training.epochs > training.l1
        candidates.append(
            (feature_ids[is_candidate], values[is_candidate].astype(np.float32))
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _fit_ftrl(
    features: Sequence[np.ndarray], targets: Sequence[int], training: TrainingConfig
) -> ToxicityModel:
    """Run FTRL-Proximal on examples shuffled with a fixed seed. The intercept is not regularized.

    The returned weights are premultiplied by their feature values, so scoring only sums them.
    """
    candidates, feature_values = _select_candidate_features(features, targets, training)
    is_candidate = np.zeros(_NUM_FEATURES, bool)
    is_candidate[candidates] = True
    examples = [
        candidates.searchsorted(ids[is_candidate[ids]]).astype("i4") for ids in features
    ]
    linear_accum, squared_accum = np.zeros((2, len(candidates)), np.float32)
    intercept = _INITIAL_INTERCEPT
    intercept_sq_sum = 0.0

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -training.l1, training.l1) - linear
        return thresholded / (
            (training.beta + grad_norm) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for example_idx in rng.permutation(len(targets)):
            indices = examples[example_idx].astype(np.intp)
            values, linear, sq_sum = (
                feature_values[indices],
                linear_accum[indices],
                squared_accum[indices],
            )
            grad_norm = np.sqrt(sq_sum)
            weights = compute_weights(linear, grad_norm)
            error = float(logistic(intercept + weights @ values)) - targets[example_idx]
            gradient = error * values
            sq_sum += gradient * gradient
            linear_accum[indices] = (
                linear
                + gradient
                - (np.sqrt(sq_sum) - grad_norm) / training.alpha * weights
            )
            squared_accum[indices] = sq_sum
            intercept_sq_sum += error * error
            intercept -= (
                training.alpha * error / (training.beta + math.sqrt(intercept_sq_sum))
            )
    indices = np.flatnonzero(np.abs(linear_accum) > training.l1)
    weights = compute_weights(linear_accum[indices], np.sqrt(squared_accum[indices]))
    return ToxicityModel(
        intercept, candidates[indices], weights * feature_values[indices]
    )
