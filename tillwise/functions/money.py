"""Exact money arithmetic.

Input amounts are doubles that represent whole cents. They are summed as decimals so that totals do not
depend on task completion order, and are cast back to doubles only in a job's final result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwise.functions.columns import ColumnOrName, to_column, or_else

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def exact(amount: ColumnOrName, data_type: str = AMOUNT_TYPE) -> Column:
    """Cast an amount to a decimal type, rounding half-up (to cents by default). NaN and infinity become null.

    A finite amount that overflows the type fails the job, since dropping it would make totals incorrect.
    """
    value = to_column(amount)
    error_message = F.concat(
        value.cast("string"),
        F.lit(f" is too large for exact arithmetic in {data_type}"),
    )
    return F.coalesce(
        value.try_cast(data_type),
        F.when(F.abs(value) < float("inf"), F.raise_error(error_message)),
    )


def decimal_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal rounded to cents, treating a missing value as 0."""
    return or_else(exact(amount), 0)


def sum_amount_array(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts exactly, treating null elements and a null array as 0."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    total = F.aggregate(
        amounts,
        zero,
        lambda acc, amount: (acc + decimal_or_zero(amount)).cast(TOTAL_TYPE),
    )
    return F.coalesce(total, zero)


def safe_ratio(numerator: ColumnOrName, denom: ColumnOrName) -> Column:
    """Return ``numerator / denom`` as a double if ``denom`` is positive, otherwise 0."""
    return F.when(
        to_column(denom) > 0, to_column(numerator).cast("double") / to_column(denom)
    ).otherwise(0.0)


def percent(numerator: ColumnOrName, denom: ColumnOrName) -> Column:
    """Return an unrounded percentage if ``denom`` is positive, otherwise 0."""
    return safe_ratio(numerator, denom) * 100


def rounded_percent(numerator: ColumnOrName, denom: ColumnOrName) -> Column:
    """Round a percentage half-up using decimals; return 0 unless ``numerator`` is non-null and ``denom`` positive."""
    numerator = to_column(numerator).cast("decimal(20,2)")
    denom = to_column(denom).cast("decimal(20,2)")
    return or_else(F.when(denom > 0, F.round(numerator * 100 / denom, 2)), 0).cast(
        "double"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double to match the type of the input amounts."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
