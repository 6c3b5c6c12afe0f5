"""Strict JSON and ISO 8601 parsing. Malformed input yields null and never fails a job."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized field name, so that input text cannot spoof the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Components of a full ISO 8601 timestamp in extended format.
_DATE = r"(?:[0-9]{4}|[+-][0-9]{4,6})-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"

# Matches an ordinal date (year, day of year) or week date (year, week, weekday), plus any time part.
_ORDINAL_OR_WEEK_DATE = r"(?s)^(\d{4})(-?)(?:(\d{3})|W(\d\d)\2([1-7]))((?:[T ].*)?)\z"

# Rewrites that normalize other variants to the full extended format: basic format (no separators),
# a decimal comma, a missing time, minute or second, and a missing time zone.
_TIMESTAMP_REWRITES = (
    (r"^(\d{4})(\d\d)(\d\d)(?=T|\z)", "$1-$2-$3"),
    (r"(?<=T\d\d|T\d{4})(?=\d)", ":"),
    (",", "."),
    (rf"^{_DATE}\z", "$0T00"),
    (r"[T ]\d\d(?=[Z+-]|\z)", "$0:00"),
    (r"[T ]\d\d:\d\d(?=[Z+-]|\z)", "$0:00"),
    (rf"{_TIME}\z", "$0Z"),
)

# Formats a double of any magnitude without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def parse_json_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array of ``element_type``; null unless the entire text is such an array.

    A field with a type mismatch becomes null without affecting the rest of its element.
    """
    envelope = _parse_with_sentinel(
        text, f"body ARRAY<{element_type}>, {_END_SENTINEL} BOOLEAN"
    )
    # Bind the result to a lambda variable so the text is parsed once despite the two references.
    return F.transform(
        F.array(envelope), lambda x: F.when(x[_END_SENTINEL], x["body"])
    )[0]


def json_array_size(text: Column) -> Column:
    """Return the length of a JSON array without materializing it; null for any other text."""
    is_valid = _parse_with_sentinel(text, f"{_END_SENTINEL} BOOLEAN")[_END_SENTINEL]
    return F.when(is_valid, F.json_array_length(text))


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    """Parse the text as the ``body`` field of an envelope whose only other field is the sentinel.

    On its own, ``from_json`` ignores content after the first value and accepts a single object as a
    one-element array. The envelope rejects both. If the text closes the envelope early, the
    sentinel is never parsed; if it extends the envelope, it adds a third field.
    """
    envelope = F.concat(F.lit('{"body":'), text, F.lit(f',"{_END_SENTINEL}":true}}'))
    is_single_value = F.array_size(F.json_object_keys(envelope)) == 2
    return F.when(is_single_value, F.from_json(envelope, schema, STRICT_JSON))


def may_be_non_string(parsed: Column) -> Column:
    """True if a parsed string may be a stringified boolean, object, array or very long number."""
    is_nested = parsed.startswith("{") | parsed.startswith("[")
    return parsed.isin("true", "false") | is_nested | _is_scientific(parsed)


def coerce_to_string(parsed: Column, variant: Column) -> Column:
    """Normalize a parsed string, checking its JSON type against the same value as a ``variant``.

    Strings are unchanged, numbers use plain decimal notation, and anything else becomes null.
    """
    is_string = F.schema_of_variant(variant) == "STRING"
    digits = F.call_function(
        "format_number", parsed.try_cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(is_string | ~may_be_non_string(parsed), parsed).when(
        _is_scientific(parsed), digits
    )


def _is_scientific(parsed: Column) -> Column:
    # The substring check is only an optimization that skips the regex for most values.
    return parsed.substr(2, 2).contains(".") & parsed.rlike(r"^-?\d\.\d+E-?\d+\z")


def strip_line_breaks(text: Column) -> Column:
    """Remove line breaks from valid JSON, where they can only occur between tokens."""
    has_breaks = text.contains("\n") | text.contains("\r")
    return F.when(has_breaks, F.regexp_replace(text, r"[\r\n]\s*", "")).otherwise(text)


def is_blank(text: Column) -> Column:
    """True if the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def is_empty_array(text: Column) -> Column:
    """True if the text is an empty JSON array."""
    whitespace = r"[ \t\r\n]*"
    return text.rlike(rf"^{whitespace}\[{whitespace}\]{whitespace}\z")


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    iso_regex = rf"^{_DATE}{_TIME}{_ZONE}\z"
    normalized = _with_calendar_date(text)
    for pattern, replacement in _TIMESTAMP_REWRITES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    valid = F.when(text.rlike(iso_regex), text).otherwise(
        F.regexp_extract(normalized, iso_regex, 0)
    )
    return valid.try_cast("timestamp_ltz")


def _with_calendar_date(text: Column) -> Column:
    """Rewrite a leading ordinal date or week date as a year-month-day calendar date.

    ISO week 1 contains January 4, and a week belongs to the year its Thursday falls in.
    """
    year, day, week, weekday = (
        F.regexp_extract(text, _ORDINAL_OR_WEEK_DATE, group).try_cast("int")
        for group in (1, 3, 4, 5)
    )
    prev_year_end = F.make_date(year - 1, F.lit(12), F.lit(31))
    anchor_date = F.coalesce(
        F.date_add(prev_year_end, day),
        F.next_day(prev_year_end, "Thu") + 7 * (week - 1),
    )
    date = F.when(F.year(anchor_date) == year, anchor_date + F.zeroifnull(weekday - 4))
    return F.coalesce(
        F.concat(date.cast("string"), F.regexp_extract(text, _ORDINAL_OR_WEEK_DATE, 6)),
        text,
    )
