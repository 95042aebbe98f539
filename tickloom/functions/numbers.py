"""Parsing, formatting, scaling and comparing prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import PRICE

# ASCII digits with an optional sign, decimal point and exponent. A cast alone would also accept 'NaN' or '1.5d'.
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Fast path for the common case: these numbers are too short to overflow, so they need no magnitude check.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,20}+(?:\.\d{1,20}+)?\z"

# Added to standard deviations and divisors to avoid division by zero for constant or zero prices.
EPSILON = 1e-8


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, and these filters support Parquet pushdown."""
    value = F.col(value) if isinstance(value, str) else value
    return (value > float("-inf")) & (value < float("inf"))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number as a double; null for any other text."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN)
        | (text.rlike(_DECIMAL_NUMBER_PATTERN) & is_finite(number)),
        number,
    )


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to six decimal places; null if invalid or out of range."""
    # Handle extreme exponents before the decimal cast, which would expand them to every digit.
    magnitude = F.abs(text.try_cast("double"))
    price = F.when(magnitude < 1e-7, F.lit(0).cast(PRICE)).when(
        magnitude < 1e7, text.try_cast(PRICE)
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(PRICE)).when(
        text.rlike(_DECIMAL_NUMBER_PATTERN), price
    )


def format_price(value: Column) -> Column:
    """Format a double to six decimal places, rounding half to even based on its exact binary value."""
    formatted = F.call_function("format_number", value, F.lit("0.000000"))
    return F.when(is_finite(value), formatted).otherwise(value.cast("string"))


def zscore(price: Column, mu: Column, sigma: Column) -> Column:
    return (price - mu) / sigma


def inverse_zscore(z: Column, mu: Column, sigma: Column) -> Column:
    """Convert a z-score back to the original scale."""
    return z * sigma + mu


def percentage_error(predicted: Column, actual: Column) -> Column:
    """Return the absolute percentage error; null when the actual value is zero."""
    return F.try_divide(100 * F.abs(predicted - actual), F.abs(actual))
