"""Strict JSON parsing that rejects input ``from_json`` accepts: trailing text, single quotes and unquoted NaN."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_array_elements(text: Column) -> Column:
    """Return each element as a string if the text is exactly one JSON array, otherwise null.

    The text is parsed as the first item of a two-element array that ends in a random sentinel. The input cannot
    forge the sentinel, which is parsed as the second item only if the array is complete and has no trailing text.
    """
    sentinel = uuid4().hex
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',["{sentinel}"]]')),
        "array<array<string>>",
        _STRICT_OPTIONS,
    )
    return F.get(
        F.get(
            F.filter(
                F.array(wrapped), lambda arrays: F.get(arrays, 1) == F.lit([sentinel])
            ),
            0,
        ),
        0,
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Malformed JSON nulls every field; a type mismatch nulls only that field."""
    is_single_value = (
        F.size(_parse_array_elements(F.concat(F.lit("["), text, F.lit("]")))) == 1
    )
    return F.from_json(F.when(text.rlike(r"^\s*\{") & is_single_value, text), schema)


def split_objects(text: Column) -> Column:
    """Split a JSON array of objects into one JSON string per object, returning null for any other input."""
    objects = F.from_json(text, "array<struct<unread:string>>", _STRICT_OPTIONS)
    return F.when(
        F.forall(objects, lambda obj: obj.isNotNull()), _parse_array_elements(text)
    )
