"""Predefined validation and load queries for a data directory. Loads run on a copy and never modify the source."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pollhouse.functions import documents
from pollhouse.ingestion import constraints, conversion, polls, validation
from pollhouse.ingestion.batches import LoadCounts, load_batch, load_batch_audited
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED, Feed
from pollhouse.ingestion.repos import load_repos_from_events
from pollhouse.operators.checks import count_nulls, find_duplicate_values
from pollhouse.operators.summaries import create_small_df, union_by_name
from pollhouse.schemas import (
    AUDIT_LOG,
    EVENT_BATCH,
    EVENT_PAGES,
    EVENT_RECORDS,
    EVENTS,
    REPOS,
    STORIES,
    STORY_BATCH,
    STORY_ITEMS,
    STORY_RANKINGS,
    STORY_RECORDS,
    TableSpec,
)
from pollhouse.session import run_concurrently
from pollhouse.sources.tables import read_table
from pollhouse.storage.warehouse import Warehouse

# Loads into a warehouse copy use a fixed timestamp so their results are reproducible.
SAMPLE_LOAD_TIME = datetime(2025, 4, 8)
SAMPLE_LOAD_OPTIONS = polls.LoadOptions(load_time=SAMPLE_LOAD_TIME)

_RECORD_TABLES = ((EVENT_FEED, EVENT_RECORDS), (STORY_FEED, STORY_RECORDS))
_BATCH_TABLES = ((EVENT_FEED, EVENT_BATCH), (STORY_FEED, STORY_BATCH))
_VALIDATION_COLUMNS = ("seq", "batch_id", "id", "verdict", "reason")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw event record."""
    return validation.validate(
        read_table(spark, data_dir, EVENT_RECORDS), EVENT_FEED
    ).select(*_VALIDATION_COLUMNS)


def validate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw story record."""
    return validation.validate(
        read_table(spark, data_dir, STORY_RECORDS), STORY_FEED
    ).select(*_VALIDATION_COLUMNS)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and duplicate records per batch for both feeds."""
    return union_by_name(
        validation.report(
            validation.validate(read_table(spark, data_dir, spec), feed), feed
        )
        for feed, spec in _RECORD_TABLES
    )


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error message for each rejected record in both feeds, where its reason has one."""
    return union_by_name(
        validation.issues(
            validation.validate(read_table(spark, data_dir, spec), feed), feed
        )
        for feed, spec in _RECORD_TABLES
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid event records into typed rows."""
    records = conversion.with_payload_size(read_table(spark, data_dir, EVENT_RECORDS))
    return conversion.flatten_event_records(
        validation.filter_valid_records(records, EVENT_FEED), "seq"
    )


def normalize_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid story records into typed rows with defaults applied."""
    records = read_table(spark, data_dir, STORY_RECORDS)
    return conversion.normalize_story_records(
        validation.filter_valid_records(records, STORY_FEED), "seq"
    )


def literal_payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each event payload's Python string representation."""
    records = read_table(spark, data_dir, EVENT_RECORDS)
    return records.select(
        "seq", documents.literal_payload_size("payload").alias("payload_size")
    )


def conform_raw_table(
    spark: SparkSession, data_dir: str, load_time: datetime = SAMPLE_LOAD_TIME
) -> DataFrame:
    """Create the tables in a new warehouse and conform the event batch to the event table's schema."""
    Warehouse.copy_of(spark, data_dir).create_tables()
    return constraints.conform(
        read_table(spark, data_dir, EVENT_BATCH), EVENTS, load_time, "seq"
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all not-null, length and uniqueness violations in both flat batches."""

    def check_batch(feed: Feed, spec: TableSpec) -> DataFrame:
        batch_df = read_table(spark, data_dir, spec)
        target_df = read_table(spark, data_dir, feed.table)
        return constraints.find_violations(batch_df, target_df, feed.table)

    return union_by_name(
        run_concurrently(
            spark, *(partial(check_batch, feed, spec) for feed, spec in _BATCH_TABLES)
        )
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each data column of both flat batches."""
    return union_by_name(
        count_nulls(
            read_table(spark, data_dir, spec),
            [name for name in spec.columns if name != "seq"],
        ).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in (EVENT_BATCH, STORY_BATCH)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in both flat batches and duplicate names in the repository table."""
    return union_by_name(
        find_duplicate_values(read_table(spark, data_dir, spec), column).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec, column in (
            (EVENT_BATCH, "event_id"),
            (STORY_BATCH, "hn_id"),
            (REPOS, "repo_name"),
        )
    )


def insert_new_events(
    spark: SparkSession, data_dir: str, load_time: datetime = SAMPLE_LOAD_TIME
) -> DataFrame:
    """Insert new events from the flat batch and return the resulting event table."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS)
    load_batch(
        warehouse, EVENT_FEED, read_table(spark, data_dir, EVENT_BATCH), load_time
    )
    return warehouse.read(EVENTS)


def merge_stories(
    spark: SparkSession, data_dir: str, load_time: datetime = SAMPLE_LOAD_TIME
) -> DataFrame:
    """Upsert the flat story batch and return the resulting story table."""
    warehouse = Warehouse.copy_of(spark, data_dir, STORIES)
    load_batch(
        warehouse, STORY_FEED, read_table(spark, data_dir, STORY_BATCH), load_time
    )
    return warehouse.read(STORIES)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both flat batches and return their inserted, skipped, updated and rejected row counts."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS, STORIES, AUDIT_LOG)
    schema = "target string, batch_rows bigint, refused bigint, inserted bigint, skipped bigint, updated bigint"
    return create_small_df(
        spark,
        schema,
        [asdict(counts) for counts in _load_both_batches(warehouse, data_dir)],
    )


def append_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both flat batches and return the audit log without its nondeterministic ids and timestamps."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS, STORIES, AUDIT_LOG)
    _load_both_batches(warehouse, data_dir)
    return warehouse.read(AUDIT_LOG).drop("id", "started_at", "finished_at")


def ingest_events(
    spark: SparkSession, data_dir: str, load_time: datetime = SAMPLE_LOAD_TIME
) -> DataFrame:
    """Load all saved event polls and return the resulting event table."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS)
    polls.load_event_polls(
        warehouse, read_table(spark, data_dir, EVENT_PAGES), load_time=load_time
    )
    return warehouse.read(EVENTS)


def ingest_stories(
    spark: SparkSession, data_dir: str, load_time: datetime = SAMPLE_LOAD_TIME
) -> DataFrame:
    """Load all saved story polls and return the resulting story table."""
    warehouse = Warehouse.copy_of(spark, data_dir, STORIES)
    rankings_df = read_table(spark, data_dir, STORY_RANKINGS)
    items_df = read_table(spark, data_dir, STORY_ITEMS)
    polls.load_story_polls(warehouse, rankings_df, items_df, load_time=load_time)
    return warehouse.read(STORIES)


def load_repos(
    spark: SparkSession, data_dir: str, load_time: datetime = SAMPLE_LOAD_TIME
) -> DataFrame:
    """Insert new repositories from the event table and return the resulting repository table."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS, REPOS)
    load_repos_from_events(warehouse, load_time)
    return warehouse.read(REPOS)


def _load_both_batches(warehouse: Warehouse, data_dir: str) -> list[LoadCounts]:
    spark = warehouse.spark
    load_tasks = (
        partial(
            load_batch_audited,
            warehouse,
            feed,
            read_table(spark, data_dir, spec),
            SAMPLE_LOAD_TIME,
        )
        for feed, spec in _BATCH_TABLES
    )
    return run_concurrently(spark, *load_tasks)
