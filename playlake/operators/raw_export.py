"""Export typed plays back to raw JSON files.

A file is never materialized as a single value. It is written in fragments and read back one object
at a time, so a pull of any size is one file and memory use is bounded by its largest play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import object_keys
from playlake.operators import raw_plays
from playlake.schemas import SOURCE_FIELDS, to_ddl

# Prefix of every exported object. Quotes in string values are escaped, so no value contains it.
OBJECT_START = f'{{"{SOURCE_FIELDS[0].member}":'

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_fragments(plays: DataFrame) -> DataFrame:
    """Serialize each play to a fragment (``piece``) with its file's ``object_key`` and ``position``.

    Concatenated by ``position``, a file's fragments form one JSON array in ``record_id`` order.
    """
    source_record = F.struct(
        *(F.col(field.column).alias(field.member) for field in SOURCE_FIELDS)
    )
    file_window = Window.partitionBy("object_key").orderBy("record_id")
    position = F.row_number().over(file_window)
    is_last = F.lead(F.lit(False), 1, True).over(file_window)
    fragment = F.concat(
        F.when(position == 1, "[").otherwise(","),
        "object",
        F.when(is_last, "]").otherwise(""),
    )
    return plays.select(
        object_keys.pull_key("pulled_team").alias("object_key"),
        "record_id",
        F.to_json(source_record, _LOSSLESS_JSON_OPTIONS).alias("object"),
    ).select("object_key", position.alias("position"), fragment.alias("piece"))


def summarize_pulls(fragments: DataFrame) -> DataFrame:
    """Compute control totals per pull from exported files split on ``OBJECT_START``."""
    parsed_record = F.from_json(
        F.concat(F.lit(OBJECT_START), "piece"), to_ddl(raw_plays.member_types())
    )
    return (
        fragments.where(F.col("piece") != "[")
        .withColumn("element", parsed_record)
        .select("object_key", *raw_plays.typed_columns())
        .groupBy("object_key")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("game_id").alias("games"),
            F.sum("yards_gained").alias("total_yards"),
            F.sum(F.length("play_text")).alias("text_chars"),
            F.max("wallclock").alias("last_wallclock"),
        )
    )
