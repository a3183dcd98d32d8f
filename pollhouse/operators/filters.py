"""Optional filters driven by user input. Empty input leaves the DataFrame unfiltered."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.text import matches, quote_pattern


def where_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return the rows where ``column`` is in ``values``, or all rows if ``values`` is empty."""
    return df.filter(F.col(column).isin(list(values))) if values else df


def search(
    df: DataFrame, columns: Sequence[str], text: str, regex: bool = True
) -> DataFrame:
    """Return the rows where any of ``columns`` contains a case-insensitive match for ``text``. Nulls never match.

    ``text`` is a Java regular expression unless ``regex`` is false. An invalid pattern fails the query.
    """
    if not text:
        return df
    pattern = text if regex else quote_pattern(text)
    return df.filter(reduce(or_, (matches(column, pattern) for column in columns)))
