"""Numeric parsing helpers that never fail the job on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
# Spark's own cast is more lenient: it accepts '12d', 'NaN', hexadecimal floats and tabs.
NUMERIC_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
NUMERIC_LIMIT = 1e12
# Fast path: most values are short integers that need no floating-point parsing or limit check.
_DIGITS_PATTERN = r"\A[0-9]{1,12}+\z"


def number(column: str) -> Column:
    """Parse a numeric string as a double; return null if it is invalid or out of range."""
    text = F.col(column)
    value = text.try_cast("double")
    is_numeric = text.rlike(NUMERIC_PATTERN) & (F.abs(value) < NUMERIC_LIMIT)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(
        text.rlike(_DIGITS_PATTERN), text.try_cast("long").cast("double")
    ).when(is_numeric, value + 0.0)


def parse_integer(column: str) -> Column:
    """Parse a numeric string and truncate toward zero; return null if it is invalid or out of range."""
    return number(column).cast("long")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero of the same data type."""
    return F.coalesce(value, F.lit(0))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or zero if it is undefined."""
    return null_to_zero(F.try_divide(numerator, denominator))
