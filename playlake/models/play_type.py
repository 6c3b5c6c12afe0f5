"""Classify play descriptions to repair missing or non-standard play types."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.football import STANDARD_TYPES, has_type
from playlake.models import HELD_OUT_SEASON
from playlake.operators.copies import latest_plays
from playlake.schemas import PLAY_KEY
from playlake.sources import storage
from playlake.sources.lake import materialize_temp_table

WORD_BUCKETS = 2**14
SMOOTHING = 1e-4

_CAPITALIZED_WORD = r"(?:\p{Lu}\p{Punct})?\p{Lu}\p{Ll}\p{L}*"


def predict_types(plays: DataFrame, cutoff_season: int = HELD_OUT_SEASON) -> DataFrame:
    """Return a standard ``predicted_type`` for each play with text outside the training set.

    Naive Bayes is trained on plays before ``cutoff_season`` that have a standard type. Plays with
    the same type and tokens are pre-aggregated into one weighted row.
    """
    columns = ("season", "play_type", _words().alias("words"))
    tokenized_df = materialize_temp_table(
        latest_plays(plays, *columns, where=F.isnotnull("play_text")), "words"
    )
    is_standard = F.isnotnull("play_type") & has_type(*STANDARD_TYPES)
    is_training_row = (F.col("season") < cutoff_season) & is_standard
    train_df, aggregates = storage.checkpoint_with_aggregates(
        tokenized_df.where(is_training_row).groupBy("play_type", "words").count(),
        types=F.sort_array(F.collect_set("play_type")),
    )
    inference_df = tokenized_df.where(~is_training_row)
    output_columns = [*PLAY_KEY, "season", "play_type"]
    if not aggregates["types"]:
        return inference_df.select(
            *output_columns, F.lit(STANDARD_TYPES[0]).alias("predicted_type")
        )

    play_types = F.lit(aggregates["types"])
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
    )
    labelled_df = train_df.withColumn(
        "label", F.array_position(play_types, F.col("play_type")) - 1
    )
    model = NaiveBayes(weightCol="count", smoothing=SMOOTHING).fit(
        hashing_tf.transform(labelled_df)
    )
    predictions = model.transform(hashing_tf.transform(inference_df))
    return predictions.select(
        *output_columns,
        play_types[F.col("prediction").cast("int")].alias("predicted_type"),
    )


def _words() -> Column:
    """Tokenize the full play text into a sorted array of distinct lowercase words.

    Capitalized words are treated as names and dropped to avoid overfitting to specific players.
    """
    text_without_names = F.lower(F.regexp_replace("play_text", _CAPITALIZED_WORD, " "))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text_without_names, F.lit(r"\p{L}+"), 0))
    )
