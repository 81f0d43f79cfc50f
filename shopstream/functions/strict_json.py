"""Strict, standards-compliant JSON parsing.

By default, `from_json` accepts single quotes and `NaN`, ignores content after the first value and
coerces numbers to strings. These expressions enforce strict parsing without leaving the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'

# Within a single JSON value, "}" followed by "{" can only occur inside a string.
_UP_TO_NEXT_OBJECT_PATTERN = rf'(?s)(?!{_WHITESPACE_PATTERN}\z)(?:{_STRING_PATTERN}|[^"}}]++|\}}(?!{_WHITESPACE_PATTERN}\{{))*+\}}?'


def _starts_with_brace(text: Column) -> Column:
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{")


def is_object(text: Column) -> Column:
    """Check whether the string is exactly one valid JSON object, ignoring surrounding whitespace.

    The input is wrapped in an array, followed by a sentinel object containing the input's hash.
    The sentinel appears at index 1 only if the parser consumed the input as a single value.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed_sentinel = get(
        from_json(wrapped_json, "array<struct<_seal bigint>>", _STRICT_JSON_OPTIONS), 1
    )["_seal"]
    return _starts_with_brace(text) & parsed_sentinel.eqNullSafe(sentinel)


def starts_with_object(text: Column) -> Column:
    """Check whether the string starts with a valid JSON object, ignoring trailing content."""
    parsed = from_json(
        text,
        "_unreadable string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unreadable"},
    )
    return _starts_with_brace(text) & parsed["_unreadable"].isNull()


def split_objects(text: Column | str) -> Column:
    """Split concatenated JSON objects into an array of strings without validating them."""
    return regexp_extract_all(text, lit(_UP_TO_NEXT_OBJECT_PATTERN), 0)


def members(text: Column | str, keys: Sequence[str]) -> Column:
    """Extract the object's top-level `keys` into a struct of variants, preserving their JSON types."""
    return from_json(
        text, ", ".join(f"`{key}` variant" for key in keys), _STRICT_JSON_OPTIONS
    )


def as_string(variant: Column | str) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(variant) == "STRING", try_variant_get(variant, "$", "string")
    )


def as_integer(variant: Column | str) -> Column:
    """Return the variant's value if it is a JSON integer that fits in a bigint, otherwise null."""
    return when(
        schema_of_variant(variant) == "BIGINT", try_variant_get(variant, "$", "bigint")
    )
