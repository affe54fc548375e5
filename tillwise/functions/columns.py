"""Null-safe helpers for string and array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MAX_ARRAY_LENGTH = 2**31 - 16


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_else(value: ColumnOrName, default: object) -> Column:
    """Replace null with a literal default."""
    return F.coalesce(value, F.lit(default))


def or_empty(array_col: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array_col, F.array())


def posexplode_once(array_col: ColumnOrName) -> Column:
    """Apply ``posexplode`` to an expensive array expression, evaluating it only once.

    For a bare column, Spark infers a non-empty filter and pushes it down, evaluating the array three times.
    """
    return F.posexplode(F.slice(array_col, 1, _MAX_ARRAY_LENGTH))


def size_or_zero(collection: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 for null, regardless of ANSI mode."""
    return F.greatest(F.size(collection), F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_else(F.sum(value), 0)


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def try_parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse an integer of ``data_type``, returning null for padded, fractional, out-of-range or non-numeric text."""
    return F.when(to_column(text).rlike(r"^[+-]?\d+\z"), to_column(text)).try_cast(
        data_type
    )
