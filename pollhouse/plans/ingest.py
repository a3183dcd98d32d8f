"""Ingestion job that loads both feeds concurrently and independently."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pollhouse.functions.times import utc_now
from pollhouse.ingestion import audit
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED, Feed
from pollhouse.ingestion.polls import LoadOptions, PollLoadResult, load_saved_polls
from pollhouse.operators.summaries import create_small_df, union_by_name
from pollhouse.plans.outcome import Outcome
from pollhouse.schemas import VALIDATION_ISSUES
from pollhouse.session import describe_error, run_concurrently
from pollhouse.sources.tables import table_path
from pollhouse.storage import files
from pollhouse.storage.warehouse import Warehouse
from pollhouse.streaming.loads import stream_polls

logger = logging.getLogger(__name__)

TOTALS = (
    "polls",
    "failed_polls",
    "total",
    "valid",
    "invalid",
    "duplicates_removed",
    "inserted",
    "skipped",
)

_REPORT_SCHEMA = f"pipeline string, {' bigint, '.join(TOTALS)} bigint, status string, error string, audited boolean"


@dataclass(frozen=True)
class IngestOutcome(Outcome):
    """Outcome of an ingestion run, including the validation ``issues`` of the loaded polls.

    The report has one row per feed: ``pipeline``, the ``TOTALS`` for this run, ``status``, ``error`` (set if the feed
    raised an exception) and ``audited`` (whether its audit rows were written).
    """

    issues: DataFrame | None = None


def ingest_feeds(
    warehouse: Warehouse,
    landing_dir: str,
    options: LoadOptions = LoadOptions(),
    rescan: bool = False,
) -> IngestOutcome:
    """Load every poll with a new response in ``landing_dir`` since the last run, including late-arriving ones.

    Other polls are reprocessed only if ``rescan`` is set. A feed that raises gets a failed audit row and is retried on
    the next run, without affecting the other feed. The job fails if any feed or individual poll fails. A failed audit
    write only produces a warning, and a rescan backfills the missing rows.
    """
    warehouse.create_tables()
    feeds = (EVENT_FEED, STORY_FEED)
    runs = run_concurrently(
        warehouse.spark,
        *(
            partial(_ingest_feed, warehouse, f, landing_dir, options, rescan)
            for f in feeds
        ),
    )
    report = []
    failures = {}
    warnings = {}
    issue_dfs = [warehouse.read(VALIDATION_ISSUES).limit(0)]
    for feed, (load_results, error) in zip(feeds, runs):
        totals = {
            name: sum(getattr(result, name) for result in load_results)
            for name in TOTALS
        }
        if error or totals["failed_polls"]:
            failures[feed.name] = (
                error or f"{totals['failed_polls']} of its polls failed"
            )
        if not (audited := all(result.audited for result in load_results)):
            warnings[feed.name] = (
                "its audit rows could not be written; rescan to add them"
            )
        status = "failed" if feed.name in failures else "success"
        report.append(
            {
                "pipeline": feed.name,
                **totals,
                "status": status,
                "error": error,
                "audited": audited,
            }
        )
        issue_dfs += [result.issues for result in load_results]
    report = create_small_df(warehouse.spark, _REPORT_SCHEMA, report)
    return IngestOutcome(
        "ingest", report, failures, warnings, union_by_name(issue_dfs)
    ).logged()


def _ingest_feed(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    options: LoadOptions,
    rescan: bool,
) -> tuple[list[PollLoadResult], str | None]:
    """Ingest one feed and return the results of its completed loads and the error message, if any."""
    started_at, load_results = utc_now(), []
    try:
        if not files.exists(
            warehouse.spark, path := table_path(landing_dir, feed.responses[0])
        ):
            raise FileNotFoundError(f"nothing has been saved at {path}")
        if rescan:
            load_results.append(load_saved_polls(warehouse, feed, landing_dir, options))
        else:
            stream_polls(
                warehouse, feed, landing_dir, options, on_load=load_results.append
            ).query.awaitTermination()
    except Exception as error:
        logger.exception("could not load %s", feed.name)
        audit.log_load(warehouse, feed, started_at, error_message=describe_error(error))
        return load_results, describe_error(error)
    return load_results, None
