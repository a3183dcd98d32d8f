"""Load run metrics from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.summaries import value_counts
from pollhouse.operators.topk import numbered_top_k, top_k


def latest_runs(runs: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most recent load runs, sorting null start times first."""
    return top_k(runs, k, F.desc_nulls_first("started_at"), "id")


def volumes(runs: DataFrame, k: int = 10) -> DataFrame:
    """Unpivot the fetched and inserted record counts of the latest ``k`` runs. Run 0 is the most recent."""
    latest = numbered_top_k(runs, k, F.desc_nulls_first("started_at"), "id").withColumn(
        "run", F.expr("position - 1")
    )
    return latest.unpivot(
        "run", ["records_fetched", "records_inserted"], "metric", "records"
    )


def count_by_status(runs: DataFrame) -> DataFrame:
    """Count runs by feed and status, excluding null statuses."""
    return value_counts(runs, ["pipeline", "status"], "runs")
