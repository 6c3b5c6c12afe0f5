"""Data quality checks on raw files: malformed records, schema drift and missing pulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import json_text
from playlake.operators import raw_plays
from playlake.operators.ingest import SEASONS, WEEKS, build_request_grid
from playlake.schemas import (
    PROCESSED_SCHEMA,
    REQUEST_KEY,
    SOURCE_FIELDS,
    WEEK_KEY,
    to_ddl,
    get_source_fields,
)

# Parsing a single field is the cheapest way to validate that all elements are objects.
_MINIMAL_OBJECT_SCHEMA = "STRUCT<id STRING>"


def count_records(files: DataFrame) -> int:
    """Return the expected row count after conversion: one per element or unparsable file."""
    parsed = raw_plays.parse_files(raw_plays.play_files(files), _MINIMAL_OBJECT_SCHEMA)
    return (
        parsed.agg(F.sum(F.coalesce(F.array_size("elements"), F.lit(1)))).first()[0]
        or 0
    )


def classify_records(files: DataFrame) -> DataFrame:
    """Assign a quality ``grade`` to each play file element, and to each file without elements.

    An element is ``rejected`` if it has no valid key, ``damaged`` if one of its values was coerced
    to null, and ``clean`` otherwise. A file without elements is ``empty`` or ``unparsable``.
    Rejected and unparsable rows include a ``reason`` and their raw JSON in ``record``.
    """
    text = F.col("text")
    is_damaged = F.col("is_ill_typed")
    for post_validated_field in ("ppa", "wallclock"):
        is_present = F.isnotnull(f"element.{post_validated_field}")
        is_damaged |= is_present & F.isnull(post_validated_field)
    is_unparsable = F.isnotnull("unparsed")
    is_empty = F.isnull("position")
    reason = (
        F.when(is_unparsable, "not a JSON array of objects")
        .when(is_empty, None)
        .when(F.isnull("game_id"), "gameId is not an integer")
        .when(
            F.isnull("play_id") & F.isnull(F.get_json_object(text, "$.id")),
            "id is missing",
        )
    )
    grade = (
        F.when(is_unparsable, "unparsable")
        .when(is_empty, "empty")
        .when(F.isnotnull("reason"), "rejected")
        .when(is_damaged, "damaged")
        .otherwise("clean")
    )
    return (
        _parse_elements(_explode_json_elements(files))
        .select("*", *raw_plays.typed_columns())
        .withColumn("reason", reason)
        .select(
            "object_key",
            (F.col("position") + 1).alias("element_no"),
            grade.alias("grade"),
            "reason",
            F.when(F.isnotnull("reason"), F.coalesce(text, "unparsed")).alias("record"),
            *PROCESSED_SCHEMA,
        )
    )


def _explode_json_elements(files: DataFrame) -> DataFrame:
    """Explode files into one row per element, with its raw JSON in ``text``.

    A file without elements also gets a row, with its content in ``unparsed`` if parsing failed.
    """
    content = F.col("content")
    is_parsable = F.isnotnull("elements")
    validated = raw_plays.parse_files(
        raw_plays.play_files(files), _MINIMAL_OBJECT_SCHEMA
    ).select(
        "object_key",
        *WEEK_KEY,
        F.when(~is_parsable, content).alias("unparsed"),
        F.when(is_parsable, json_text.parse_json_array(content, "STRING")).alias(
            "texts"
        ),
    )
    return validated.select(
        "*", F.posexplode_outer("texts").alias("position", "text")
    ).drop("texts")


def _parse_elements(raw_elements: DataFrame) -> DataFrame:
    """Parse each ``text`` into ``element`` and flag field type mismatches in ``is_ill_typed``.

    Parsing elements individually scopes Spark's corrupt-record flag to the element, not the file.
    """
    schema = to_ddl({**raw_plays.member_types(), "_corrupt": "string"})
    options = {**json_text.STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"}
    lenient = F.col("_lenient")
    values = F.col("_values")
    as_variants = F.from_json("text", raw_plays.text_variants())
    strict = F.when(values.isNotNull(), raw_plays.strictly_typed(lenient, values))
    has_nulled_text = raw_plays.text_count(F.col("element")) < raw_plays.text_count(
        lenient
    )
    return (
        raw_elements.withColumn("_lenient", F.from_json("text", schema, options))
        .withColumn(
            "_values", F.when(raw_plays.has_doubtful_text(lenient), as_variants)
        )
        .withColumn("element", strict.otherwise(lenient.dropFields("_corrupt")))
        .withColumn("is_ill_typed", lenient["_corrupt"].isNotNull() | has_nulled_text)
    )


def count_grades_by_file(classified_records: DataFrame) -> DataFrame:
    """Return each file's parse status and element counts by grade."""
    grade = F.col("grade")
    file_status = F.when(F.isnull("element_no"), grade).otherwise("parsed")
    return classified_records.groupBy(
        "object_key", file_status.alias("file_status")
    ).agg(
        F.count("element_no").alias("elements"),
        *(
            F.count_if(grade == name).alias(name)
            for name in ("clean", "damaged", "rejected")
        ),
    )


def infer_schema(files: DataFrame) -> DataFrame:
    """Return each field's inferred type, non-null count and whether it is declared, by season.

    Values are read as variants, so all seasons are profiled in one pass and no schema is assumed.
    """
    parsed = raw_plays.parse_files(raw_plays.play_files(files), "MAP<STRING, VARIANT>")
    outer_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    type_counts = (
        raw_plays.each_element(parsed)
        .select("season", F.explode("element").alias("member", "value"))
        .groupBy("season", "member", outer_type.alias("variant_type"))
        .count()
    )
    variant_type = F.col("variant_type")
    kind = F.col("kind")
    # A variant stores a number as a decimal if it has a fractional part or overflows a bigint.
    normalized_type = (
        F.when(variant_type.rlike(r"^DECIMAL\((19|[23][0-9]),0\)"), "bigint")
        .when(variant_type.startswith("DECIMAL"), "double")
        .when(variant_type == "OBJECT", "struct")
        .when(variant_type != "VOID", F.lower(variant_type))
    )
    inferred_type = (
        F.when(F.min(kind) == F.max(kind), F.min(kind))
        .when(F.bool_and(kind.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        type_counts.withColumn("kind", normalized_type)
        .groupBy("season", "member")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum(F.when(kind.isNotNull(), F.col("count")).otherwise(0)).alias(
                "filled"
            ),
        )
        .withColumn(
            "declared", F.col("member").isin([field.member for field in SOURCE_FIELDS])
        )
    )


def check_landing_completeness(
    teams: DataFrame,
    files: DataFrame,
    calendar: DataFrame,
    seasons: Iterable[int] = SEASONS,
    weeks: Iterable[int] = WEEKS,
) -> DataFrame:
    """Return total, usable and late file counts and missing weeks per tracked team and season.

    A bye week normally has no file. A week is only reported missing if the team has no usable file
    and another tracked team's file for that week lists it as the home or away team.
    """
    file_summaries = raw_plays.parse_plays(
        files, get_source_fields("home", "away")
    ).select(
        "object_key",
        "landed_at",
        F.zeroifnull(F.array_size("elements")).alias("plays"),
        F.array_compact(F.array_union("elements.home", "elements.away")).alias("sides"),
    )
    # Fan out each request to its own team and to every other team referenced in its file.
    related_teams = F.array_union(F.array("owner"), F.coalesce("sides", F.array()))
    is_own_request = F.col("owner") == F.col("team")
    requests = (
        build_request_grid(teams, seasons, weeks)
        .withColumnRenamed("team", "owner")
        .join(file_summaries, "object_key", "left")
        .join(calendar, list(WEEK_KEY), "left")
        .withColumn("team", F.explode(related_teams))
        .groupBy(*REQUEST_KEY)
        .agg(
            F.bool_or(is_own_request).alias("is_tracked"),
            F.bool_or(~is_own_request).alias("is_named"),
            F.max(F.when(is_own_request, F.col("plays"))).alias("plays"),
            F.bool_or(is_own_request & (F.col("landed_at") >= F.col("ends_at"))).alias(
                "is_late"
            ),
        )
        .where("is_tracked")
    )
    missing_week = F.when(
        F.col("is_named") & (F.zeroifnull("plays") == 0), F.col("week")
    )
    return requests.groupBy("team", "season").agg(
        F.count("plays").alias("files"),
        F.count_if(F.col("plays") > 0).alias("usable_files"),
        F.zeroifnull(F.sum("plays")).alias("plays"),
        F.count_if("is_late").alias("late_files"),
        F.sort_array(F.collect_list(missing_week)).alias("missing_weeks"),
    )
