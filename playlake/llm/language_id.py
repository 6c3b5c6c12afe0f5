"""Language identification using character n-grams, trained on the corpus's own labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import classifier
from playlake.llm.batches import make_scalar_udf
from playlake.llm.classifier import FEATURE_BITS, Classifier, TrainingConfig
from playlake.llm.tables import text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# Keep a document if its top language is at least as likely as all others combined.
MIN_SCORE = 0.5

# 32-bit golden ratio constant, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def character_ngrams(text: str) -> np.ndarray:
    """Return the hashed character 1- to 3-grams of the full text, lowercased and space-padded."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        previous = hashes[-1][:-1]
        hashes.append(
            ((previous ^ (previous >> 15)) + code_points[offset:]) * _HASH_MULTIPLIER
        )
    return (np.concatenate(hashes) >> (32 - FEATURE_BITS)).view(np.int32)


def fit_language_classifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier | None:
    """Fit a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Returns None if there are no such rows.
    """
    examples = docs.selectExpr("text", "lang AS label").where(
        _has_letter() & F.isnotnull("label")
    )
    class_sizes = classifier.class_sizes(examples)
    if not class_sizes:
        return None
    sample = classifier.balanced_sample(
        examples, "text", class_sizes, config.sample_rows
    )
    idf = classifier.compute_idf(examples, character_ngrams)
    return classifier.fit_classifier(sample, class_sizes, character_ngrams, idf, config)


def identify_languages(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use the full ``text`` and ignore other columns. A text that is null or has no
    letters gets ``und`` with score 0, as does every text when ``model`` is None. Ties are broken
    alphabetically. Duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    prediction = _predict_language(model)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: Classifier | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``.

    ``lang`` is set to the predicted language and all other columns are preserved. Without a model
    there are no scores, so only rows with no letters are dropped.
    """
    if model is None:
        return docs.where(_has_letter())
    return (
        docs.select(F.struct("*").alias("row"), _predict_language(model).alias("guess"))
        .where(
            (F.col("guess.lang_pred") != UNDETERMINED)
            & (F.col("guess.score") >= min_score)
        )
        .select(F.col("row").withField("lang", F.col("guess.lang_pred")).alias("row"))
        .select("row.*")
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: Classifier | None) -> Column:
    if model is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict(text: str) -> tuple[str, float]:
        if not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        posteriors = model.posteriors(character_ngrams(text))
        return model.classes[posteriors.argmax()], float(posteriors.max())

    return make_scalar_udf(predict, "struct<lang_pred: string, score: double>")(
        text_or_empty()
    )
