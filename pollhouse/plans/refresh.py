"""Startup job that runs the ingest, transform and test stages end to end."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pollhouse.ingestion.polls import LoadOptions
from pollhouse.plans.data_tests import check_warehouse
from pollhouse.plans.ingest import ingest_feeds
from pollhouse.plans.outcome import Outcome
from pollhouse.plans.transform import publish_models
from pollhouse.session import describe_error
from pollhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    options: LoadOptions = LoadOptions(),
    rescan: bool = False,
) -> list[Outcome]:
    """Run the three stages in order and return their outcomes. ``options`` and ``rescan`` apply to ingestion.

    Later stages still run after a failure, because marts built from the available data are better than none.
    Every stage is safe to rerun, so recover from an interruption by rerunning the whole job.
    """
    return [
        _run_stage(
            "ingest", lambda: ingest_feeds(warehouse, landing_dir, options, rescan)
        ),
        _run_stage("transform", lambda: publish_models(warehouse)),
        _run_stage("test", lambda: check_warehouse(warehouse)),
    ]


def _run_stage(stage_name: str, stage_fn: Callable[[], Outcome]) -> Outcome:
    try:
        return stage_fn()
    except Exception as error:
        logger.exception("the %s stage broke down", stage_name)
        return Outcome(stage_name, failures={"stage": describe_error(error)})
