"""Load saved polls into warehouse tables.

Polls are loaded in bulk, with the same result as applying each one atomically in order. This works because
a poll's failure depends only on its own content. Responses are parsed once into a staging table, from which
the target rows, validation results and audit rows are written.

A poll can safely be reloaded at any time, such as after an interruption or when late data arrives. Target rows
record the poll that inserted them, so the counts in each poll's audit row stay correct.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import utc_now
from pollhouse.ingestion import audit, validation
from pollhouse.ingestion.constraints import conform, refusal
from pollhouse.ingestion.conversion import (
    flatten_event_records,
    normalize_story_records,
)
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED, Feed
from pollhouse.ingestion.writers import upsert_feed_rows
from pollhouse.operators.lookup import broadcast_if_small
from pollhouse.operators.merge import build_in_predicate, collect_distinct_if_small
from pollhouse.operators.summaries import union_by_name
from pollhouse.schemas import VALIDATION_ISSUES, VALIDATION_REPORTS
from pollhouse.session import run_concurrently
from pollhouse.sources.event_feed import DEFAULT_PAGES, poll_events
from pollhouse.sources.story_feed import DEFAULT_STORY_LIMIT, top_stories
from pollhouse.sources.tables import read_table_or_empty
from pollhouse.storage.scratch import checkpoint, checkpoint_with_metrics, staged
from pollhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_VALIDATION_COLUMNS = ("batch_id", "seq", "id", "verdict", "reason")
_REPORT_COUNT_COLUMNS = ("total", "valid", "invalid", "duplicates_removed")


@dataclass(frozen=True)
class LoadOptions:
    """Per-poll limits on event pages and stories, plus the load timestamp, which defaults to the current time."""

    max_pages: int = DEFAULT_PAGES
    story_limit: int = DEFAULT_STORY_LIMIT
    load_time: datetime | None = None


@dataclass(frozen=True)
class PollLoadResult:
    """Aggregate counts and validation issues for one load.

    ``records`` covers all polls, while ``total`` and the counts after it exclude failed polls.
    Per-poll counts are in the audit log and validation tables.
    """

    feed: str
    polls: int
    failed_polls: int
    records: int
    total: int
    valid: int
    invalid: int
    duplicates_removed: int
    inserted: int
    audited: bool
    issues: DataFrame = field(repr=False)

    @property
    def skipped(self) -> int:
        """Number of valid records that were not inserted, including story updates."""
        return self.valid - self.inserted


def validate_event_polls(
    pages_df: DataFrame, max_pages: int = DEFAULT_PAGES
) -> DataFrame:
    """Return each poll's events as typed rows with validation results. ``batch_id`` is the poll id."""
    records = poll_events(pages_df, max_pages, keep_payload=False).selectExpr(
        "* EXCEPT (poll_id)",
        "poll_id AS batch_id",
        "row_number() OVER (PARTITION BY poll_id ORDER BY page, position) AS seq",
    )
    return flatten_event_records(
        validation.validate_distinct(records, EVENT_FEED), *_VALIDATION_COLUMNS
    )


def validate_story_polls(
    rankings_df: DataFrame, items_df: DataFrame, limit: int = DEFAULT_STORY_LIMIT
) -> DataFrame:
    """Return top stories as typed rows with validation results and ``fetched_at``. ``batch_id`` is the poll id."""
    records = top_stories(rankings_df, items_df, limit).withColumnsRenamed(
        {"poll_id": "batch_id", "position": "seq"}
    )
    return normalize_story_records(
        validation.validate_polls(records, STORY_FEED),
        *_VALIDATION_COLUMNS,
        "fetched_at",
    )


def load_event_polls(
    warehouse: Warehouse,
    pages_df: DataFrame,
    max_pages: int = DEFAULT_PAGES,
    load_time: datetime | None = None,
) -> PollLoadResult:
    """Insert new events from saved pages, deduplicating by earliest poll. Existing rows are never updated."""
    return _load_validated_polls(
        warehouse,
        EVENT_FEED,
        pages_df,
        validate_event_polls(pages_df, max_pages),
        load_time,
    )


def load_story_polls(
    warehouse: Warehouse,
    rankings_df: DataFrame,
    items_df: DataFrame,
    limit: int = DEFAULT_STORY_LIMIT,
    load_time: datetime | None = None,
) -> PollLoadResult:
    """Upsert ranked stories, keeping their first-seen attributes and latest score and comment count."""
    return _load_validated_polls(
        warehouse,
        STORY_FEED,
        rankings_df,
        validate_story_polls(rankings_df, items_df, limit),
        load_time,
    )


def load_saved_polls(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    options: LoadOptions,
    polls_df: DataFrame | None = None,
) -> PollLoadResult:
    """Load all saved responses for each ``poll_id`` in ``polls_df``, or for every poll if it is omitted."""
    response_dfs = [
        read_table_or_empty(warehouse.spark, landing_dir, spec)
        for spec in feed.responses
    ]
    if (
        polls_df is not None
        and (poll_ids := collect_distinct_if_small(polls_df, "poll_id")) is not None
    ):
        response_dfs = [
            df.filter(build_in_predicate("poll_id", poll_ids)) for df in response_dfs
        ]
    elif polls_df is not None:
        poll_ids_df = broadcast_if_small(polls_df.select("poll_id").distinct())
        in_range = F.col("poll_id").between(
            *poll_ids_df.selectExpr("min(poll_id)", "max(poll_id)").first()
        )
        response_dfs = [
            df.filter(in_range).join(poll_ids_df, "poll_id", "left_semi")
            for df in response_dfs
        ]
    if feed is EVENT_FEED:
        return load_event_polls(
            warehouse, *response_dfs, options.max_pages, options.load_time
        )
    return load_story_polls(
        warehouse, *response_dfs, options.story_limit, options.load_time
    )


def _load_validated_polls(
    warehouse: Warehouse,
    feed: Feed,
    responses_df: DataFrame,
    validated_df: DataFrame,
    load_time: datetime | None,
) -> PollLoadResult:
    started_at = utc_now()
    warehouse.create_tables([feed.table])
    with staged(_with_poll_errors(validated_df, feed)) as records:
        valid_df = records.filter("verdict = 'valid' AND error_message IS NULL")
        conformed_df = conform(
            valid_df, feed.table, load_time or started_at, "batch_id"
        )
        inserted, (reports_df, totals, issues_df) = run_concurrently(
            warehouse.spark,
            lambda: upsert_feed_rows(
                warehouse, feed, conformed_df, "batch_id", poll_id=F.col("batch_id")
            ).count(),
            lambda: _write_validation_results(warehouse, feed, responses_df, records),
        )
    # The range filter lets Parquet min/max statistics skip files written by other polls.
    in_range = f"BETWEEN {totals.pop('first_poll')} AND {totals.pop('last_poll')}"
    target_df = warehouse.table(feed.table).read().filter(f"first_poll_id {in_range}")
    audited = audit.log_polls(
        warehouse,
        feed,
        _poll_audit_counts(reports_df, target_df),
        started_at,
        f"poll_id {in_range}",
    )
    result = PollLoadResult(
        feed.name, **totals, inserted=inserted, audited=audited, issues=issues_df
    )
    logger.info("%s", result)
    return result


def _write_validation_results(
    warehouse: Warehouse, feed: Feed, responses_df: DataFrame, records: DataFrame
) -> tuple[DataFrame, dict[str, int], DataFrame]:
    """Replace the validation report and issues for every poll with a response, including polls with no records."""
    report_input_df = union_by_name(
        [
            responses_df.selectExpr("poll_id AS batch_id"),
            records.select("batch_id", "verdict", "error_message"),
        ]
    )
    reports_df, totals = checkpoint_with_metrics(
        validation.report(
            report_input_df, feed, F.min("error_message").alias("error_message")
        ),
        polls="count(*)",
        failed_polls="count(error_message)",
        records="nvl(sum(total), 0)",
        **{
            column: f"nvl(sum(if(error_message IS NULL, {column}, 0)), 0)"
            for column in _REPORT_COUNT_COLUMNS
        },
        first_poll="nvl(min(batch_id), 0)",
        last_poll="nvl(max(batch_id), 0)",
    )
    _, issues_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(VALIDATION_REPORTS).upsert(reports_df),
        lambda: warehouse.table(VALIDATION_ISSUES).upsert(
            checkpoint(validation.issues(records, feed)), reports_df
        ),
    )
    return reports_df, totals, issues_df.select(*VALIDATION_ISSUES.columns)


def _with_poll_errors(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Flag each poll's first valid record that violates a constraint, and set ``error_message`` for the whole poll."""
    violation_expr = (
        "if(verdict = 'valid' AND refusal IS NOT NULL, struct(seq, refusal), NULL)"
    )
    return (
        validated_df.withColumn("refusal", refusal(feed.table))
        .selectExpr("*", f"min({violation_expr}) OVER (PARTITION BY batch_id) AS fault")
        .selectExpr(
            "* EXCEPT (refusal, fault)",
            "seq = fault.seq AS fails_poll",
            "'record ' || fault.seq || ': ' || fault.refusal AS error_message",
        )
    )


def _poll_audit_counts(reports_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compute audit counts per reported poll. ``inserted`` is cumulative, while the rest cover only this load."""
    return (
        union_by_name([reports_df, target_df.selectExpr("first_poll_id AS batch_id")])
        .groupBy(F.col("batch_id").alias("poll_id"))
        .agg(
            F.expr("sum(if(error_message IS NULL, total, 0)) AS fetched"),
            F.expr("sum(if(error_message IS NULL, valid, 0)) AS accepted"),
            F.expr("count_if(total IS NULL) AS inserted"),
            F.expr("min(error_message) AS error_message"),
        )
        .filter("fetched IS NOT NULL")
        .withColumn("skipped", F.expr("greatest(accepted - inserted, 0)"))
    )
