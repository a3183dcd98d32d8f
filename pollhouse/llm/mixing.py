"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

The token budget is allocated top-down over a tree of domains, languages and sources. Siblings split their parent's
budget by weight. Budget that exceeds a node's capacity is redistributed to its siblings, and only their combined
shortfall goes to the parent's siblings. Each leaf then fills its budget with a prefix of its deterministically
shuffled epochs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.cumulative import add_preceding_sums
from pollhouse.operators.lookup import broadcast_if_small
from pollhouse.storage.scratch import checkpoint, checkpoint_with_metrics

LEVELS = ("domain", "lang", "source")

# Weights are stored as integer millionths so that budgets sum exactly.
_WEIGHT_UNITS = 10**6


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target data mix.

    Attributes:
        weights: Per level, each name's weight relative to its siblings. Unlisted names default to 1; 0 excludes a name.
        domains: Mapping from source to domain.
        default_domain: Domain for sources not listed in ``domains``.
        tokens: Total token budget. Defaults to ``corpus_share`` times the corpus token count.
        corpus_share: See ``tokens``.
        max_epochs: Maximum number of times a document can be sampled.
        seed: Seed for the document order within each epoch.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights are given for {LEVELS}, not for {sorted(unknown)}"
            )
        if self.max_epochs < 1 or any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("max_epochs must be positive and no weight negative")


class MixResult(NamedTuple):
    """The result of :func:`mix_sources`.

    Attributes:
        draws: One row each time a document is sampled: ``doc_id``, zero-based ``epoch``, the three levels, ``n_tokens``
            and ``sort_key``, which orders the documents within an epoch.
        budgets: One row per leaf: the three levels, ``rows`` (row count), ``available`` (token count) and ``budget``.
    """

    draws: DataFrame
    budgets: DataFrame


def mix_sources(
    documents: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> MixResult:
    """Sample documents by ``source`` and ``lang`` until every leaf's token budget is filled.

    ``n_tokens`` is each row's length and defaults to the word count of ``text``. The document that crosses a budget is
    included in full. If the corpus cannot fill the mix, every row with positive weight is sampled ``max_epochs`` times.

    A null source or language is treated as an empty string. A null or empty text uses no budget and is sampled based on
    its position in the sort order. Ties are broken by ascending ``doc_id``. Rows with a null id are dropped, and
    duplicate rows are sampled separately. Empty input returns empty DataFrames.
    """
    if n_tokens is None:
        n_tokens = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    lang, source = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("lang", "source")
    )
    df, metrics = checkpoint_with_metrics(
        documents.filter("doc_id IS NOT NULL").select(
            "doc_id",
            _map_lookup(config.domains, source, config.default_domain).alias("domain"),
            lang.alias("lang"),
            source.alias("source"),
            F.greatest(n_tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        ),
        tokens="nvl(sum(n_tokens), 0)",
    )
    total_budget = (
        round(metrics["tokens"] * config.corpus_share)
        if config.tokens is None
        else config.tokens
    )
    leaves = checkpoint(
        df.groupBy(*LEVELS).agg(
            F.count("*").alias("rows"), F.sum("n_tokens").alias("available")
        )
    )
    budgets = broadcast_if_small(_compute_leaf_budgets(leaves, total_budget, config))
    return MixResult(
        _sample_documents(df.join(budgets, list(LEVELS)), config.seed), budgets
    )


def _compute_leaf_budgets(
    leaves: DataFrame, total_budget: int, config: MixConfig
) -> DataFrame:
    weights = {}
    for level in LEVELS:
        scaled_weights = {
            name: round(weight * _WEIGHT_UNITS)
            for name, weight in config.weights.get(level, {}).items()
        }
        weights[level] = _map_lookup(scaled_weights, F.col(level), _WEIGHT_UNITS).cast(
            "long"
        )
    capacity = F.when(
        F.least(*weights.values()) > 0, F.col("available") * config.max_epochs
    ).otherwise(0)

    parents = None
    for depth, level in enumerate(LEVELS):
        nodes = (
            leaves.groupBy(*LEVELS[: depth + 1])
            .agg(F.sum(capacity).alias("capacity"))
            .filter("capacity > 0")
        )
        nodes = (
            nodes.join(parents, list(LEVELS[:depth]))
            if depth
            else nodes.withColumn("budget", F.lit(total_budget))
        )
        parents = _allocate_budget(
            nodes.withColumn("weight", weights[level]), LEVELS[:depth], level
        )
    return leaves.join(parents, list(LEVELS), "left").fillna({"budget": 0})


def _allocate_budget(
    nodes: DataFrame, parent_keys: tuple[str, ...], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each node's share of it, using weighted water-filling.

    Siblings are ordered by capacity-to-weight ratio. A node is saturated if its capacity fits within its share of the
    budget left by preceding siblings. Unsaturated nodes split the remainder by weight, rounded to preserve the total.
    """
    partition = f"PARTITION BY {', '.join(parent_keys)}" if parent_keys else ""
    running_window = f"{partition} ORDER BY capacity / weight, {level} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    remaining_weight = (
        f"sum(weight) OVER ({partition}) - sum(weight) OVER ({running_window}) + weight"
    )

    def multiply(left: str, right: str) -> str:
        return f"(CAST({left} AS decimal(18)) * CAST({right} AS decimal(18)))"

    remaining_budget = f"budget - sum(capacity) OVER ({running_window}) + capacity"
    is_saturated = f"{multiply('capacity', remaining_weight)} <= {multiply(remaining_budget, 'weight')}"
    share = f"{multiply('rest', 'upto')} div open_weight - {multiply('rest', 'upto - weight')} div open_weight"
    return (
        nodes.withColumn("is_full", F.expr(is_saturated))
        .selectExpr(
            "*",
            f"budget - sum(if(is_full, capacity, 0)) OVER ({partition}) AS rest",
            f"sum(if(is_full, 0, weight)) OVER ({partition}) AS open_weight",
            f"sum(if(is_full, 0, weight)) OVER ({running_window}) AS upto",
        )
        .selectExpr(
            *parent_keys,
            level,
            f"if(is_full, capacity, least(capacity, {share})) AS budget",
        )
    )


def _sample_documents(df: DataFrame, seed: int) -> DataFrame:
    """Fill each leaf's budget with full epochs, followed by a partial epoch for any remainder.

    Full epochs need no sorting. Only the partial epoch needs a running sum, which is computed in buckets. A leaf has
    about as many buckets as rows per bucket, so window size stays around the square root of the source's row count.
    """
    df = df.filter("budget > 0").withColumn(
        "whole_epochs", F.expr("budget div greatest(available, 1)")
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    full_df = df.filter("whole_epochs > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, int(whole_epochs) - 1))")
    )
    partial_df = (
        df.selectExpr(
            "*",
            "int(whole_epochs) AS epoch",
            "budget - whole_epochs * available AS rest",
        )
        .filter("rest > 0")
        .withColumn("sort_key", sort_key)
    )
    order_by = ["sort_key", "doc_id", "n_tokens"]
    bucket = F.expr("shiftright(sort_key, 63 - int(log2(rows) / 2))")
    partial_df = add_preceding_sums(
        partial_df, LEVELS, order_by, bucket, {"before": "n_tokens"}
    ).filter("before < rest")
    columns = ["doc_id", "epoch", *LEVELS, "n_tokens", "sort_key"]
    return (
        full_df.withColumn("sort_key", sort_key)
        .select(*columns)
        .union(partial_df.select(*columns))
    )


def _map_lookup(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    map_column = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(map_column, key), F.lit(default))
