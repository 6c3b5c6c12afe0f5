"""A text classifier: sparse multinomial logistic regression on hashed TF-IDF features.

The weights are learned by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et
al., "Ad Click Prediction: a View from the Trenches", 2013), which leaves most of them exactly zero.
Temperature scaling then calibrates the posteriors on a holdout set (Guo et al., "On Calibration of
Modern Neural Networks", 2017).

Document frequencies and class priors are computed over all rows. Only the weights and the
temperature are fitted on a sample, of at most ``sample_rows`` distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import make_scalar_udf, values
from playlake.llm.tables import text_or_empty
from playlake.llm.totals import sum_over_batches

FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS

# Together with the feature count, this bounds the size of the model sent to every executor.
MAX_CLASSES = 256

# Every Nth sampled text of each class is held out from training and used for calibration.
CALIBRATION_INTERVAL = 5

# Maps a text to feature indices below ``FEATURES``, one per feature occurrence.
type Featurizer = Callable[[str], np.ndarray]

# A sparse vector: distinct feature indices and their counts or values.
type Sparse = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``rate`` and ``smoothing`` are FTRL's alpha and beta."""

    sample_rows: int = 4000
    epochs: int = 3
    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.05
    l2: float = 0.001


@dataclass(frozen=True)
class Classifier:
    """A fitted model. ``weights[slots[feature]]`` has a weight per class; slot 0 is all zeros."""

    classes: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    prior_shift: np.ndarray
    temperature: float = 1.0

    def logits(self, vector: Sparse) -> np.ndarray:
        """Return the raw score of each class for a TF-IDF vector."""
        indices, feature_values = vector
        return (
            feature_values @ self.weights.take(self.slots.take(indices), axis=0)
            + self.bias
        )

    def posteriors(self, occurrences: np.ndarray) -> np.ndarray:
        """Return the calibrated class probabilities for a featurized text."""
        logits = self.logits(tf_idf(count_features(occurrences), self.idf))
        return softmax(logits / self.temperature + self.prior_shift)


def class_sizes(labelled: DataFrame) -> dict[str, int]:
    """Return the row count for each ``label``, sorted by label."""
    counts = labelled.groupBy(F.col("label").cast("string").alias("name")).count()
    sizes = dict(counts.orderBy("name").take(MAX_CLASSES + 1))
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"A classifier tells at most {MAX_CLASSES} classes apart.")
    return sizes


def balanced_sample(
    labelled: DataFrame, by: str, sizes: dict[str, int], n_rows: int
) -> DataFrame:
    """Return a class-balanced sample of about ``n_rows`` rows, chosen by hashing column ``by``."""
    size_map = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))
    # Scaling the hash by the class size approximates the row's rank in a random order of its class.
    rank = (F.xxhash64(by) / 2.0**64 + 0.5) * size_map[F.col("label").cast("string")]
    return labelled.where(rank <= _per_class_quota(list(sizes.values()), n_rows))


def compute_idf(docs: DataFrame, featurize: Featurizer) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency over the ``text`` column."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        frequencies = np.zeros(FEATURES)
        for text in values(batch["text"]):
            # NumPy increments a repeated index only once, so a feature counts once per document.
            frequencies[featurize(text)] += 1
        return np.append(frequencies, len(batch))

    texts = docs.select(text_or_empty().alias("text"))
    counts = 1 + sum_over_batches(texts, count_doc_frequencies, (FEATURES + 1,))
    return (1 + np.log(counts[-1] / counts[:-1])).astype(np.float32)


def fit_classifier(
    sample: DataFrame,
    sizes: dict[str, int],
    featurize: Featurizer,
    idf: np.ndarray,
    config: TrainingConfig,
    true_priors: bool = False,
) -> Classifier:
    """Train a classifier to predict ``label`` from ``text`` on a ``balanced_sample``.

    With ``true_priors``, the posteriors are corrected to the class distribution in ``sizes``.
    """
    labels, feature_counts = _collect_examples(
        sample, featurize, list(sizes), config.sample_rows
    )
    vectors = [tf_idf(counts, idf) for counts in feature_counts]
    is_holdout = np.zeros(len(labels), dtype=bool)
    for label in range(len(sizes)):
        class_indices = np.flatnonzero(labels == label)
        is_holdout[class_indices[CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL]] = (
            True
        )

    train_examples = [(vectors[i], labels[i]) for i in np.flatnonzero(~is_holdout)]
    weights = fit_ftrl(train_examples, len(sizes), config)
    is_active = weights[:FEATURES].any(axis=1)
    sample_sizes = np.maximum(np.bincount(labels, minlength=len(sizes)), 1)
    model = Classifier(
        classes=list(sizes),
        idf=idf,
        slots=(np.cumsum(is_active) * is_active).astype(np.int32),
        weights=np.pad(weights[:FEATURES][is_active], ((1, 0), (0, 0))),
        bias=weights[FEATURES].copy(),
        prior_shift=true_priors * np.log(np.array(list(sizes.values())) / sample_sizes),
    )
    logits = np.array([model.logits(vectors[i]) for i in np.flatnonzero(is_holdout)])
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_ftrl(
    examples: Sequence[tuple[Sparse, int]], n_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with FTRL, with the intercepts as an extra last row.

    The optimiser state is the sum of past gradients, adjusted for the changing learning rates, and
    the sum of their squares. Each weight is the closed-form minimiser of the linearised losses plus
    the elastic-net penalty.
    """
    linear, grad_squares = np.zeros((2, FEATURES + 1, n_classes), dtype=np.float32)

    def solve_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -config.l1, config.l1) - linear
        return thresholded / ((config.smoothing + grad_norm) / config.rate + config.l2)

    shuffle = np.random.default_rng(0).permutation
    for _ in range(config.epochs):
        for i in shuffle(len(examples)):
            (indices, inputs), label = examples[i]
            indices = np.append(indices, FEATURES)
            inputs = np.append(inputs, np.float32(1))
            grad_sum = linear.take(indices, axis=0)
            square_sum = grad_squares.take(indices, axis=0)
            grad_norm = np.sqrt(square_sum)
            weights = solve_weights(grad_sum, grad_norm)
            errors = softmax(inputs @ weights)
            errors[label] -= 1
            gradient = np.outer(inputs, errors)
            grad_squares[indices] = square_sum = square_sum + gradient**2
            sigma = (np.sqrt(square_sum) - grad_norm) / config.rate
            linear[indices] = grad_sum + gradient - sigma * weights
    return solve_weights(linear, np.sqrt(grad_squares))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Label smoothing adds one uniform pseudo-observation, so that a perfectly classified sample does
    not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_classes = logits.shape[1]
    targets = (len(labels) * np.eye(n_classes)[labels] + 1 / n_classes) / (
        len(labels) + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            (np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)).sum()
        )

    return float(min(np.geomspace(1 / 32, 32, 401), key=loss))


def count_features(occurrences: np.ndarray) -> Sparse:
    """Return a text's distinct feature indices and their counts."""
    return np.unique(occurrences.astype(np.int32, copy=False), return_counts=True)


def tf_idf(counts: Sparse, idf: np.ndarray) -> Sparse:
    """Compute an L2-normalized TF-IDF vector with sublinear term frequencies."""
    indices, frequencies = counts
    feature_values = (1 + np.log(frequencies, dtype=np.float32)) * idf.take(indices)
    return indices, feature_values / (np.linalg.norm(feature_values) or 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities proportional to their exponentials."""
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _collect_examples(
    examples: DataFrame, featurize: Featurizer, classes: list[str], max_rows: int
) -> tuple[np.ndarray, list[Sparse]]:
    """Collect the class indices and feature counts of at most ``max_rows`` distinct examples."""
    label = F.array_position(F.lit(classes), F.col("label").cast("string")) - 1
    count = make_scalar_udf(
        lambda text: list(count_features(featurize(text))), "array<array<int>>"
    )
    sample = (
        examples.select(text_or_empty().alias("text"), label.alias("label"))
        .distinct()
        .select(
            "label",
            F.xxhash64("label", "text").alias("place"),
            count("text").alias("counts"),
        )
        .orderBy("place")
        .limit(max_rows)
        .toArrow()
    )
    counts = [
        tuple(array.values.to_numpy() for array in row) for row in sample["counts"]
    ]
    return sample["label"].to_numpy(), counts


def _per_class_quota(sizes: list[int], n_rows: int) -> float:
    """Return the per-class cap that yields ``n_rows`` rows when smaller classes are taken whole."""
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) >= n_rows:
            return n_rows / (len(sizes) - i)
        n_rows -= size
    return max(sizes)
