"""Numeric column expressions that return null or a default instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column

_PLAIN_DECIMAL_PATTERN = r"\A\s*([+-]?\d+)\.\d*\s*\z"
_ANY_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\s*\z"


def whole_number(text: ColumnOrName, sql_type: str = "int") -> Column:
    """Cast a decimal string to an integer, truncating toward zero. Return null on non-numeric input or overflow."""
    return F.coalesce(
        as_column(text).try_cast(sql_type),
        F.regexp_extract(text, _PLAIN_DECIMAL_PATTERN, 1).try_cast(sql_type),
        F.regexp_substr(text, F.lit(_ANY_DECIMAL_PATTERN))
        .try_cast("double")
        .try_cast(sql_type),
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded HALF_UP to one decimal, or null if ``total`` is 0."""
    # Round in tenths of a percent, where ties are exact in floating point: 23 of 80 gives 28.8, not 28.7.
    return F.round(F.try_divide(as_column(part) * 1000.0, total)) / 10


def rounded_mean(values: ColumnOrName) -> Column:
    """Return the group's mean, rounded HALF_UP to an integer."""
    return F.round(F.avg(values)).cast("bigint")


def has_multiple_values(values: ColumnOrName) -> Column:
    """Check whether the group has multiple distinct values, avoiding the floating-point error of a variance check."""
    return F.min(values) < F.max(values)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation for a group of non-null pairs, or null if either column is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )


def tier(
    value: ColumnOrName, thresholds: Sequence[tuple[int, str]], default: str
) -> Column:
    """Return the label of the first threshold the value meets, or ``default`` if it meets none or is null."""
    value = as_column(value)
    return F.coalesce(
        *(F.when(value >= threshold, label) for threshold, label in thresholds),
        F.lit(default),
    )
