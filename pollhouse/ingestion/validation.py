"""Classify raw records as valid, invalid or duplicate.

Records have a ``seq`` (arrival order) and a ``batch_id``, and each batch is validated independently. The first
failing check determines the result: missing id, duplicate id within the batch, then the feed's content check.
If the first record with an id is invalid, a later valid one still counts as a duplicate and neither is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.ingestion.feeds import Feed
from pollhouse.operators.dedup import flag_duplicates, keep_first


def validate(records: DataFrame, feed: Feed) -> DataFrame:
    """Add ``verdict`` and ``reason`` to records in batches of any size. ``seq`` must be unique across batches."""
    flagged_df = records.withColumn("defective", F.expr(feed.defect))
    return _with_verdict(
        flag_duplicates(flagged_df, ["batch_id", "id"], "seq", "repeated"), feed
    )


def validate_polls(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate records like :func:`validate`, where each batch is one poll and ``seq`` is the position within it.

    A poll is bounded by its page or story limit and is already in a single partition, so a window function
    can flag duplicates without a shuffle.
    """
    is_duplicate = F.expr(
        "row_number() OVER (PARTITION BY batch_id, id ORDER BY seq) > 1"
    )
    return _with_verdict(
        records.withColumns(
            {"defective": F.expr(feed.defect), "repeated": is_duplicate}
        ),
        feed,
    )


def validate_distinct(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate records like :func:`validate`, assuming ids are already unique within each batch."""
    return _with_verdict(
        records.withColumns(
            {"defective": F.expr(feed.defect), "repeated": F.lit(False)}
        ),
        feed,
    )


def filter_valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that pass :func:`validate`. Rejected records are not classified, so one shuffle suffices."""
    with_id_df = records.filter(f"NOT ({feed.lacks_id})")
    return keep_first(with_id_df, ["batch_id", "id"], ["seq"]).filter(
        f"NOT ({feed.defect})"
    )


def report(validated_df: DataFrame, feed: Feed, *extra_aggs: Column) -> DataFrame:
    """Compute ``total``, ``valid``, ``invalid`` and ``duplicates_removed`` counts per batch, plus ``extra_aggs``.

    Rows with a null ``verdict`` are not counted, but ensure their batch appears in the report.
    """
    return validated_df.groupBy(F.lit(feed.name).alias("source"), "batch_id").agg(
        F.expr("count(verdict) AS total"),
        F.expr("count_if(verdict = 'valid') AS valid"),
        F.expr("count_if(verdict = 'invalid') AS invalid"),
        F.expr("count_if(verdict = 'duplicate') AS duplicates_removed"),
        *extra_aggs,
    )


def issues(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one ``message`` for each rejected record whose reason is in ``feed.messages``."""
    cases = " ".join(
        f"WHEN '{reason}' THEN {message}" for reason, message in feed.messages.items()
    )
    rejected_df = validated_df.filter(F.col("reason").isin(*feed.messages))
    return rejected_df.selectExpr(
        f"'{feed.name}' AS source",
        "seq",
        "batch_id",
        f"CASE reason {cases} END AS message",
    )


def _with_verdict(flagged_df: DataFrame, feed: Feed) -> DataFrame:
    reason_expr = f"""
        CASE WHEN {feed.lacks_id} THEN 'missing_id'
             WHEN repeated THEN 'repeated_id'
             WHEN defective THEN '{feed.defect_reason}' END
    """
    verdict_expr = "CASE WHEN reason IS NULL THEN 'valid' WHEN reason = 'repeated_id' THEN 'duplicate' ELSE 'invalid' END"
    return flagged_df.selectExpr(
        "* EXCEPT (defective, repeated)",
        f"{reason_expr} AS reason",
        f"{verdict_expr} AS verdict",
    )
