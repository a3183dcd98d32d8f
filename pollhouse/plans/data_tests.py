"""Data quality job that runs the declared not-null and uniqueness tests on stored tables and published marts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pollhouse.models.catalog import STORED_SPECS, mart_table
from pollhouse.operators.checks import count_failures
from pollhouse.operators.summaries import create_small_df
from pollhouse.plans.outcome import Outcome
from pollhouse.schemas import DATA_TEST_RESULTS
from pollhouse.session import describe_error, run_concurrently
from pollhouse.storage.warehouse import Warehouse


class Expectation(NamedTuple):
    """A table's constraints: the columns that must not be null and, optionally, one of them that must be unique."""

    table: str
    not_null: tuple[str, ...]
    unique: str | None = None


class _TestResult(NamedTuple):
    table_name: str
    column_name: str
    check_name: str
    failures: int | None
    passed: bool
    detail: str


EXPECTATIONS = (
    Expectation("github_events_raw", ("event_id", "event_type"), unique="event_id"),
    Expectation("hn_stories_raw", ("hn_id", "title"), unique="hn_id"),
    Expectation("ingestion_log", ("id", "pipeline", "status"), unique="id"),
    Expectation("mart_github_summary", ("event_date", "event_type", "total_events")),
    Expectation("mart_hn_top_stories", ("hn_id", "title"), unique="hn_id"),
    Expectation("mart_combined_activity", ("activity_date",)),
    Expectation(
        "mart_repo_leaderboard", ("repo_name", "total_events"), unique="repo_name"
    ),
    Expectation("mart_run_health", ("id", "pipeline", "status"), unique="id"),
)


def check_warehouse(warehouse: Warehouse) -> Outcome:
    """Run every test, write the results to the warehouse and report them. The job fails if any test fails.

    ``failures`` counts null rows or distinct duplicated values. Tests on a missing or unreadable table
    fail with a null count, and the remaining tests still run.
    """
    per_table = run_concurrently(
        warehouse.spark,
        *(partial(_test_table, warehouse, expected) for expected in EXPECTATIONS),
    )
    results = [result for table_results in per_table for result in table_results]
    report = create_small_df(
        warehouse.spark,
        DATA_TEST_RESULTS.ddl(),
        [result._asdict() for result in results],
    )
    failures = {
        f"{result.check_name} {result.table_name}.{result.column_name}": result.detail
        for result in results
        if not result.passed
    }
    return Outcome(
        "test", warehouse.table(DATA_TEST_RESULTS).replace(report), failures
    ).logged()


def _test_table(warehouse: Warehouse, expected: Expectation) -> list[_TestResult]:
    name = expected.table
    tests = [(name, column, "not_null") for column in expected.not_null]
    if expected.unique:
        tests.append((name, expected.unique, "unique"))

    table = (
        warehouse.table(STORED_SPECS[name])
        if name in STORED_SPECS
        else mart_table(warehouse, name)
    )
    if not table.exists():
        return [_TestResult(*test, None, False, "no such table") for test in tests]
    try:
        failure_counts = count_failures(
            table.read(), expected.not_null, expected.unique
        )
    except Exception as error:
        return [
            _TestResult(*test, None, False, describe_error(error)) for test in tests
        ]
    return [
        _TestResult(*test, count, count == 0, f"{count} failures")
        for test, count in zip(tests, failure_counts)
    ]
