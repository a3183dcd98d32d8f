"""Column expressions for parsing URLs and extracting canonical links and meta refresh redirects from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.llm.text import ascii_lower

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER = r"&(?:utm_\w*|fbclid|gclid|msclkid)(?:=[^&]*)?(?=&|\z)"

# Match comments and scripts without capturing them, so that any tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
_MAX_PARENT_STEPS = 8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that servers conventionally ignore or remove by redirect; null if there is no host.

    Removes the scheme, ``www.``, default ports, an index page or trailing slash, tracking parameters and the fragment.
    """
    host = F.nullif(
        F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)\z", ""), F.lit("")
    )
    path = F.regexp_replace(url_path(url), r"/(?:index\.html?)?\z", "")
    parameters = F.concat(F.lit("&"), F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1))
    query = F.regexp_replace(
        F.regexp_replace(parameters, _TRACKING_PARAMETER, ""), "^&", ""
    )
    return F.concat(host, path, F.lit("?"), query)


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            F.regexp_extract(tag, _CANONICAL, 1), F.regexp_extract(tag, _REFRESH, 1)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.array_distinct(
            F.transform(F.regexp_extract_all(html, F.lit(_TAGS)), extract_target)
        ),
        "",
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL, collapsing up to eight ``..`` segments."""
    origin = F.regexp_extract(base_url, r"^([^/?#]*://[^/?#]*)", 1)
    base_dir = F.regexp_extract(url_path(base_url), r"(?s)^(.*)/", 1)
    prefix = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), F.regexp_extract(base_url, r"^([^:/?#]*:)", 1))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), F.concat(origin, url_path(base_url)))
        .when(link.startswith("#"), F.substring_index(base_url, "#", 1))
        .otherwise(F.concat(origin, base_dir, F.lit("/")))
    )
    url = F.regexp_replace(F.concat(prefix, link), r"/\.(?=/)", "")
    for _ in range(_MAX_PARENT_STEPS):
        url = F.regexp_replace(
            url, r"^([^/?#]*://[^/?#]*+[^?#]*?)(?:/[^/?#]*+)??/\.\.(?=/|\z)", "$1"
        )
    return url
