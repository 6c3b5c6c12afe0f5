"""Resample a corpus to target domain shares using probabilistic domain labels.

A classifier trained on a label table gives each document a posterior over the domains. Sampling a
document at a given rate adds ``rate * tokens * posterior`` to each domain's expected token count.
The rates are fitted to the targets by least squares, using projected gradient descent to keep them
within bounds.

Each step is one pass over the documents that returns a few aggregates. A document's gradient is
the dot product of its posterior and one small vector, so its rate can be recomputed from the list
of these vectors. No rate table is rewritten between passes, and a retried task replays the list.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import classifier
from playlake.llm.batches import make_batch_udf, make_scalar_udf
from playlake.llm.classifier import FEATURES, TrainingConfig
from playlake.llm.steps import materialize
from playlake.llm.tables import document_key, to_keyed_rows, text_or_empty, word_count
from playlake.llm.totals import sum_over_batches
from playlake.operators.skew import broadcast_if_small

log = logging.getLogger(__name__)

# Repeating training data has little benefit beyond about four epochs.
MAX_RATE = 4.0

# A few rare words can determine a domain, so their weights must be able to grow quickly.
TRAINING_CONFIG = TrainingConfig(sample_rows=12_000, rate=10.0, smoothing=0.02, l1=0.3)

# Stop when every domain's error is within TOLERANCE (a fraction of the budget), when the relative
# loss improvement falls below MIN_PROGRESS, or after MAX_STEPS steps.
TOLERANCE = 1e-4
MIN_PROGRESS = 0.01
MAX_STEPS = 120

# Each pass runs a line search over these step sizes. The first is always safe.
_STEP_LENGTHS = 2.0 ** np.arange(0, 10, 0.5)
_EPSILON = 1e-15

# Each pass also tries aggressive steps, which assume only these fractions of the documents at a
# bound will move. These can change individual rates sharply, so they are accepted only if the new
# loss is at most _BOLD_LOSS times the current loss.
_MOVING_SHARES = 4.0 ** -np.arange(1, 11)
_BOLD_LOSS = 0.5

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_NON_PUNCTUATION = bytes(byte for byte in range(256) if byte not in _PUNCTUATION)
_VARIETY_LEVELS = 8


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rates as a function of the posterior, defined by a list of projected gradient steps.

    A document's minimum rate is the entry in ``floors`` for its most likely domain.
    """

    start: float
    floors: np.ndarray
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute the sampling rate for each row of ``posteriors``."""
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = self.projected(rates - posteriors @ step, posteriors)
        return rates

    def projected(self, rates: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Clip the rates to their bounds."""
        return np.clip(rates, self.floors[posteriors.argmax(axis=1)], self.max_rate)

    def is_free(self, rates: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Return a mask of the rates that are strictly within their bounds."""
        return (self.floors[posteriors.argmax(axis=1)] < rates) & (
            rates < self.max_rate
        )


def compute_mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    *,
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    keep_scarce: bool = False,
    tokens: Column | None = None,
    training: TrainingConfig = TRAINING_CONFIG,
) -> DataFrame:
    """Compute per-document sampling rates that give each domain its target share of a token budget.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` maps some ``doc_id`` values to a
    ``domain``. ``budget`` defaults to the corpus size, and ``tokens`` to the word count. Returns
    each row's ``doc_id``, ``n_tokens``, ``posterior`` by domain, ``rate``, ``copies`` (the rate
    after hash-based stochastic rounding) and the join ``key`` used by ``apply_mixture``.

    With ``keep_scarce``, a document whose most likely domain needs upsampling gets a rate of at
    least 1. This protects it from classifier uncertainty, but may make the targets infeasible.

    Null text is treated as empty, and rows without tokens get rate 0. Duplicate rows get the same
    rate. Labels that are null or not in ``targets`` are ignored, and an id with several labels uses
    the first alphabetically. With no usable labels, posteriors and rates are uniform. Infeasible
    targets are approximated as closely as the rate bounds allow. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    weights = np.array(list(targets.values()), dtype=float)
    if (weights < 0).any() or not weights.sum() > 0:
        raise ValueError(
            "Target weights must not be negative, and one must be positive."
        )
    n_tokens = F.greatest(
        word_count() if tokens is None else tokens.cast("long"), F.lit(0)
    )
    posterior = _predict_domain_posterior(docs, labels, list(targets), training)
    scored = materialize(
        docs.select(
            document_key(), n_tokens.alias("n_tokens"), posterior.alias("posterior")
        ),
        "posteriors",
    )
    rates = fit_rates(scored, weights / weights.sum(), budget, max_rate, keep_scarce)
    rate = make_batch_udf(lambda rows: rates.of(np.array(rows)), "double")("posterior")
    uniform_draw = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2.0**53
    return scored.withColumn(
        "rate", F.when(F.col("n_tokens") > 0, rate).otherwise(0.0)
    ).select(
        "key.doc_id",
        "n_tokens",
        F.map_from_arrays(F.lit(list(targets)), "posterior").alias("posterior"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("copies"),
        "key",
    )


def apply_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` as many times as its ``copies`` in ``rates``, keeping all columns.

    This also applies to each duplicate row and to rows with a null id.
    """
    copy_counts = rates.where("copies > 0").select("key", "copies").distinct()
    return (
        to_keyed_rows(docs)
        .join(materialize(copy_counts, "copies"), "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def fit_rates(
    scored: DataFrame,
    shares: np.ndarray,
    budget: float | None,
    max_rate: float,
    keep_scarce: bool,
) -> SamplingRates:
    """Fit sampling rates to rows of ``n_tokens`` and ``posterior``, starting from a uniform rate.

    Errors are preconditioned with the inverse Gram matrix of the posteriors, so rare domains
    converge as fast as common ones and the first step is exact unless a rate hits a bound.
    Convergence slows once many rates are at a bound, so the Gram matrix of the documents still
    strictly within bounds is tried as well.
    """
    scored = scored.select("n_tokens", "posterior")
    n_domains = len(shares)

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        posteriors, domain_tokens = _unpack_batch(batch)
        return posteriors.T @ domain_tokens

    gram = sum_over_batches(scored, compute_gram, (n_domains, n_domains))
    available = gram.sum(axis=0)
    if not available.any():
        return SamplingRates(0.0, np.zeros(n_domains), max_rate)
    target = shares * (available.sum() if budget is None else budget)
    start = min(target.sum() / available.sum(), max_rate)
    rates = SamplingRates(
        start, keep_scarce * (target >= available) * min(1.0, max_rate), max_rate
    )
    inverse_gram = _pseudo_inverse(gram)

    # The uniform rate may be below some floors, so the first step is accepted regardless of loss.
    error = start * available - target
    loss = np.inf
    free_gram = gram
    while (
        np.abs(error).max() > TOLERANCE * target.sum() and len(rates.steps) < MAX_STEPS
    ):
        aggressive_steps = (
            _pseudo_inverse(
                free_gram + np.multiply.outer(_MOVING_SHARES, gram - free_gram)
            )
            @ error
        )
        steps = np.vstack(
            [np.outer(_STEP_LENGTHS, inverse_gram @ error), aggressive_steps]
        )
        expected_tokens, free_gram = _evaluate_steps(scored, rates, steps)
        errors = expected_tokens - target
        losses = ((errors @ inverse_gram) * errors).sum(axis=1)
        best = losses.argmin()
        if losses[best] > _BOLD_LOSS * loss:
            best = losses[: len(_STEP_LENGTHS)].argmin()
        if losses[best] >= (1 - MIN_PROGRESS) * loss - _EPSILON * available.sum():
            break
        rates = replace(rates, steps=(*rates.steps, steps[best]))
        error, loss = errors[best], losses[best]
    log.info(
        "After %d steps the domains are %s tokens off %s",
        len(rates.steps),
        error,
        target,
    )
    return rates


def domain_features(text: str) -> np.ndarray:
    """Extract hashed word, punctuation and lexical diversity features from the full text."""
    lowered = text.lower().encode()
    words = lowered.translate(_PUNCTUATION_TO_SPACES).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    features = (hashes % FEATURES).astype(np.int32)
    punctuation = np.frombuffer(lowered.translate(None, _NON_PUNCTUATION), np.uint8)
    n_distinct = np.count_nonzero(np.diff(np.sort(features)))
    diversity = 256 + _VARIETY_LEVELS * n_distinct // max(len(words), 1)
    return np.concatenate(
        [features, punctuation, np.full(len(words), diversity, dtype=np.int32)]
    )


def _predict_domain_posterior(
    docs: DataFrame, labels: DataFrame, domains: Sequence[str], config: TrainingConfig
) -> Column:
    """Train a classifier on the labels and return a column of domain probabilities for ``text``."""
    valid_labels = materialize(
        labels.where(F.col("domain").isin(*domains))
        .groupBy("doc_id")
        .agg(F.min("domain").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id"),
        "labels",
    )
    class_sizes = classifier.class_sizes(valid_labels)
    if not class_sizes:
        return F.lit([1 / len(domains)] * len(domains))
    # Sample a bounded number of ids and broadcast them to avoid shuffling the texts.
    sample_ids = classifier.balanced_sample(
        valid_labels, "doc_id", class_sizes, config.sample_rows
    )
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(sample_ids), "doc_id")
    )
    idf = classifier.compute_idf(docs, domain_features)
    model = classifier.fit_classifier(
        sample, class_sizes, domain_features, idf, config, true_priors=True
    )
    class_to_domain = np.array(
        [[label == domain for domain in domains] for label in model.classes]
    )
    predict = make_scalar_udf(
        lambda text: model.posteriors(domain_features(text)) @ class_to_domain,
        "array<double>",
    )
    return predict(text_or_empty())


def _evaluate_steps(
    scored: DataFrame, rates: SamplingRates, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected domain tokens per candidate step, and the Gram matrix of the free rates."""
    n_candidates, n_domains = steps.shape

    def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
        posteriors, domain_tokens = _unpack_batch(batch)
        current = rates.of(posteriors)
        updated = rates.projected(current - steps @ posteriors.T, posteriors)
        return (
            np.vstack([updated, posteriors.T * rates.is_free(current, posteriors)])
            @ domain_tokens
        )

    sums = sum_over_batches(
        scored, evaluate_batch, (n_candidates + n_domains, n_domains)
    )
    return sums[:n_candidates], sums[n_candidates:]


def _pseudo_inverse(grams: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(grams, rcond=1e-9, hermitian=True)


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's posterior and its expected token count per domain."""
    posteriors = batch["posterior"].flatten().to_numpy().reshape(len(batch), -1)
    return posteriors, posteriors * batch["n_tokens"].to_numpy()[:, None]
