"""Approximate aggregates using fixed-size sketches, for when shuffling every distinct value is too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# The frequent-items sketch error is at most 3.5 / (items tracked) of the row count, here 0.035%.
_MAX_ITEMS_TRACKED = 10_000

# Sketches are pre-merged in groups of this many tasks to keep the final merge small.
_TASKS_PER_MERGE = 512


def estimate_active_actors(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct actors, repositories and trailing-window actors for each day with events.

    Events are scanned once: the trailing count (a week by default) comes from a union of the daily sketches.
    """

    def build_sketch_sql(column: str) -> str:
        # The sketch ignores empty strings, which are valid names here, so prefix every value.
        return f"hll_sketch_agg('.' || {column}, {_HLL_LG_CONFIG_K})"

    same_day_filter = "FILTER (WHERE days_later = 0)"
    return (
        events.filter("created_at IS NOT NULL")
        .groupBy(F.expr("to_date(created_at) AS event_day"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"{build_sketch_sql('actor_login')} AS actors"),
            F.expr(f"hll_sketch_estimate({build_sketch_sql('repo_name')}) AS repos"),
        )
        .selectExpr("*", f"explode(sequence(0, {trailing_days - 1})) AS days_later")
        .groupBy(F.expr("date_add(event_day, days_later) AS event_day"))
        .agg(
            F.expr(f"max(events) {same_day_filter} AS events"),
            F.expr(f"max(hll_sketch_estimate(actors)) {same_day_filter} AS day_actors"),
            F.expr(f"max(repos) {same_day_filter} AS day_repos"),
            F.expr("hll_sketch_estimate(hll_union_agg(actors)) AS week_actors"),
        )
        .filter("events IS NOT NULL")
    )


def estimate_score_quantiles(
    stories: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``score`` and ``comment_count`` per story type. Each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        stories.unpivot("story_type", ["score", "comment_count"], "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("story_type", "measure")
        .agg(
            F.expr("count(*) AS value_count"),
            F.percentile_approx("value", fractions, _RANK_ACCURACY).alias("estimates"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percentile", "estimate"
            ),
        )
        .select("story_type", "measure", "percentile", "value_count", "estimate")
    )


def find_heavy_hitters(
    events: DataFrame, columns: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """For each ``kind: column``, find every ``name`` accounting for at least ``min_share`` of the non-null values.

    There are no false negatives. False positives may be up to twice the sketch's error below ``min_share``.
    """
    threshold = min_share - 3.5 / _MAX_ITEMS_TRACKED
    if threshold * _MAX_ITEMS_TRACKED < 2:
        raise ValueError(f"a share of {min_share} is below what the sketch can resolve")
    candidates_sql = f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})"
    return (
        events.unpivot(
            [],
            [F.col(column).alias(kind) for kind, column in columns.items()],
            "kind",
            "name",
        )
        .filter("name IS NOT NULL")
        .withColumn(
            "task_group", F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
        )
        .groupBy("kind", "task_group")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr(f"approx_top_k_accumulate(name, {_MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.expr("sum(seen) AS seen"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .selectExpr(
            "kind",
            f"inline({candidates_sql}) AS (name, estimated_events)",
            "seen AS considered_events",
        )
        .filter(f"estimated_events >= {threshold}D * considered_events")
    )
