"""Feed health metrics: run reliability, ingestion lag and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.dashboard.events import count_by_hour
from pollhouse.functions.times import MICROS_PER_SECOND, micros_between
from pollhouse.operators.percentiles import exact_percentiles
from pollhouse.storage.scratch import checkpoint

# Lookback window for the hourly baseline. It is odd so that the median is an observed count.
BASELINE_DAYS = 7


def run_reliability(runs: DataFrame) -> DataFrame:
    """Compute the success rate, insert rate and mean duration of staged runs per feed and start date."""
    non_null_filter = (
        "FILTER (WHERE records_inserted IS NOT NULL AND records_fetched IS NOT NULL)"
    )
    return (
        runs.filter("started_at IS NOT NULL")
        .groupBy("pipeline", F.expr("to_date(started_at) AS run_day"))
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(status = 'success') AS succeeded"),
            F.expr("count_if(status = 'failed') AS failed"),
            F.expr(
                "count_if(status = 'success' AND records_fetched = 0) AS empty_runs"
            ),
            F.expr("count_if(status = 'success') / count(*) AS success_rate"),
            F.expr(
                f"try_divide(sum(records_inserted) {non_null_filter}, sum(records_fetched) {non_null_filter}) AS insert_rate"
            ),
            F.expr("avg(duration_seconds) AS avg_duration_seconds"),
        )
    )


def ingestion_lag(events: DataFrame, target_seconds: int = 300) -> DataFrame:
    """Count events loaded within the target and compute the exact median, p95 and maximum lag per load day."""
    lags = events.filter("created_at IS NOT NULL AND ingested_at IS NOT NULL").select(
        F.expr("to_date(ingested_at) AS load_day"),
        micros_between("created_at", "ingested_at").alias("lag"),
    )
    totals = lags.groupBy("load_day").agg(
        F.expr("count(*) AS events"),
        F.expr(f"count_if(lag <= {target_seconds * MICROS_PER_SECOND}) AS on_time"),
        F.expr("max(lag) AS max_lag"),
    )
    percentiles = exact_percentiles(
        lags, "load_day", "lag", {"median_lag": 50, "p95_lag": 95}
    )
    seconds_exprs = (
        f"{name} / {MICROS_PER_SECOND} AS {name}_seconds"
        for name in ("median_lag", "p95_lag", "max_lag")
    )
    return totals.join(percentiles, "load_day").selectExpr(
        "load_day", "events", "on_time", *seconds_exprs
    )


def detect_volume_anomalies(events: DataFrame, factor: int = 3) -> DataFrame:
    """Find hours with counts above ``baseline * factor`` (``burst``) or below ``baseline / factor`` (``drop``).

    The baseline is the median count for the same hour over the previous seven days. The first week and hours
    with a zero baseline are skipped. Each hourly count is exploded to the later hours whose baseline includes it.
    This covers hours with no events without a full date spine, which a single outlier date would make huge.
    """
    hourly_counts = checkpoint(count_by_hour(events))
    time_range = hourly_counts.selectExpr(
        "struct(min(hour_start) AS first, max(hour_start) AS last)"
    )
    # Zero counts are missing from the list, so index the median in descending order.
    median = f"nvl(get(sort_array(collect_list(events) FILTER (WHERE days_later > 0), false), {BASELINE_DAYS // 2}), 0)"
    return (
        hourly_counts.selectExpr(
            "*", f"explode(sequence(0, {BASELINE_DAYS})) AS days_later"
        )
        .groupBy(F.expr("hour_start + make_dt_interval(days_later) AS hour_start"))
        .agg(
            F.expr("sum(if(days_later = 0, events, 0)) AS events"),
            F.expr(f"{median} AS baseline"),
        )
        .withColumn("span", time_range.scalar())
        .filter(
            f"hour_start BETWEEN span.first + INTERVAL {BASELINE_DAYS} DAYS AND span.last"
        )
        .filter(
            f"baseline > 0 AND (events > {factor} * baseline OR {factor} * events < baseline)"
        )
        .selectExpr(
            "hour_start",
            "events",
            "baseline",
            "if(events > baseline, 'burst', 'drop') AS kind",
        )
    )
