"""URL allowlist and blocklist filtering that follows redirects and canonical links, using only DataFrame operations.

A blocked site can reappear under another URL. URLs connected transitively by redirects or canonical links, in either
direction, therefore form one equivalence class, and pages with no matching rule inherit the verdict of their class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.equivalence import equivalence_classes
from pollhouse.llm.text import ascii_lower
from pollhouse.llm.urls import (
    normalize_url,
    extract_alias_links,
    resolve_url,
    url_host,
    url_path,
)
from pollhouse.operators.lookup import broadcast_if_small
from pollhouse.storage.scratch import checkpoint


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule has an ``action`` (allow or block), a ``host`` and a ``path``. It matches URLs on that host or its subdomains
    by path prefix. ``redirects`` optionally supplies redirects observed by the crawler, as ``url`` and ``target``.

    1. The longest matching ``rule`` applies, with allow taking precedence on ties.
    2. Otherwise the rules matching the page's aliases apply, crawled or not, with an explicit allow overriding any block.
       ``inherited_rule`` records the rule that was applied.
    3. Otherwise the page is allowed.

    The result also includes ``page_id``, ``host``, ``path`` and ``alias_class``, the representative URL of the class.
    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases, and is allowed. Null HTML
    yields no links. Duplicate rows and rows with null ids are each classified. Rules with a null host or an unknown
    action are ignored, and a null rule path matches every path. Empty input produces an empty result.
    """
    pages = checkpoint(
        pages.select(
            "page_id", "url", extract_alias_links(F.col("html")).alias("targets")
        )
    )
    links = pages.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = checkpoint(
        links.withColumn(
            "target", resolve_url(F.col("url"), F.col("target"))
        ).distinct()
    )
    classes = equivalence_classes(
        links.select(
            normalize_url(links.url).alias("src"),
            normalize_url(links.target).alias("dst"),
        )
    )

    linked_urls = links.selectExpr(
        "explode(array(url, target)) AS url", "false AS is_page"
    ).distinct()
    urls = pages.selectExpr("page_id", "url", "true AS is_page").unionByName(
        linked_urls, allowMissingColumns=True
    )
    url = F.col("url")
    urls = urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "node": normalize_url(url)}
    ).drop("url")
    urls = checkpoint(
        urls.join(classes, "node", "left")
        .withColumn("root", F.nvl("root", "node"))
        .drop("node")
    )
    urls = checkpoint(
        urls.join(
            broadcast_if_small(_match_longest_rules(urls, rules)),
            ["host", "path"],
            "left",
        )
    )

    class_rules = (
        urls.filter("rule IS NOT NULL")
        .groupBy("root")
        .agg(
            F.expr("min(action) AS class_action"),
            F.expr("min((action, rule)).rule AS class_rule"),
        )
    )
    return (
        urls.filter("is_page")
        .join(broadcast_if_small(class_rules), "root", "left")
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            "coalesce(action, class_action, 'allow') AS verdict",
            "if(rule IS NULL, class_rule, NULL) AS inherited_rule",
            "trim(TRAILING '?' FROM root) AS alias_class",
        )
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` and its ``action`` for each matched ``host`` and ``path``, joining on host suffix."""
    rules = broadcast_if_small(
        rules.filter("action IN ('allow', 'block') AND host <> ''").select(
            ascii_lower(F.col("host")).alias("suffix"),
            F.expr("nvl(path, '') AS prefix"),
            "action",
        )
    )
    max_labels = rules.selectExpr("nvl(max(size(split(suffix, '[.]'))), 1)").first()[0]
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    return (
        urls.selectExpr("host", "path", f"explode({suffixes}) AS suffix")
        .join(rules, "suffix")
        .filter("startswith(path, prefix)")
        .withColumn("rule", F.concat("suffix", "prefix"))
        .groupBy("host", "path")
        .agg(F.expr("min((-length(rule), action, rule)) AS longest"))
        .select("host", "path", "longest.rule", "longest.action")
    )
