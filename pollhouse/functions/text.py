"""Column expressions for repository names, URLs, titles and text search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName

# Unicode whitespace and the four ASCII separators, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Placeholder domain for stories without a URL.
SELF_DOMAIN = "self"


def repo_owner(repo_name: ColumnOrName) -> Column:
    """Extract the owner from ``owner/name``, or return the whole string if it has no slash."""
    return F.substring_index(repo_name, "/", 1)


def repo_short_name(repo_name: ColumnOrName) -> Column:
    """Extract the name from ``owner/name``, or return an empty string if it is missing."""
    return F.split_part(repo_name, F.lit("/"), F.lit(2))


def link_domain(url: ColumnOrName) -> Column:
    """Extract the domain between the scheme and the first slash, or return ``self`` for a null or empty URL.

    Domains are intentionally not normalized: ``www.``, ports and case are all preserved.
    """
    non_empty_url = F.nullif(url, F.lit(""))
    without_scheme = F.replace(
        F.replace(non_empty_url, F.lit("https://")), F.lit("http://")
    )
    return F.coalesce(F.substring_index(without_scheme, "/", 1), F.lit(SELF_DOMAIN))


def extract_repo_name(url: ColumnOrName, base_url: str) -> Column:
    """Extract ``owner/name`` from a URL under ``base_url``, or return null for any other URL."""
    return F.nullif(
        F.regexp_extract(url, rf"\A{quote_pattern(base_url)}([^/?#]+/[^/?#]+)", 1),
        F.lit(""),
    )


def strip_white_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # The lookbehind ensures each whitespace run is tried only once, keeping matching linear on long strings.
    return F.regexp_replace(
        text, rf"\A[{WHITE_SPACE}]++|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z", ""
    )


def quote_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regex."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text contains a match for a Java regex, using Unicode case-insensitive matching."""
    return F.rlike(text, F.lit(f"(?iUd){pattern}"))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase words, each starting with a Unicode letter."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0)
    )
