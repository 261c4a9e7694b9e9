"""Numeric column expressions for measurements, forecasts and errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number with optional sign, decimal point and exponent, and no surrounding characters.
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\z"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregations ignore them."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a finite double, or null if invalid. A plain cast would accept ``1d`` and `` 1``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def log_transform(value: Column, inverse: bool = False) -> Column:
    """Apply ``ln(1 + x)`` to dampen spikes, or the inverse transform if ``inverse`` is set."""
    return F.expm1(value) if inverse else F.log1p(value)


def denormalize(scaled: Column, mean: Column, scale: Column) -> Column:
    """Convert a standardized log value back to its original units, clipping negative results to zero."""
    value = log_transform(scaled * scale + mean, inverse=True)
    return F.when(value < 0, 0.0).otherwise(value)


def percent_improvement(baseline: Column, error: Column) -> Column:
    """Return the percentage reduction from ``baseline`` to ``error``, or null if the baseline is 0 or null."""
    return F.try_divide(baseline - error, baseline) * 100
