"""Schemas and constraints for every table that the library reads or writes.

All timestamps are timezone-naive and in UTC. Input schemas are never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

# Stores each row's bucket in bucketed tables, so that scans can skip data from other buckets.
BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    If a batch lacks the column, it is filled with ``default``, or with the load timestamp if ``load_stamp`` is set.
    ``max_length`` is measured in characters.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: bool | int | str | None = None
    load_stamp: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and key.

    Three kinds of columns are stored but hidden from readers. ``lineage`` columns record which poll wrote a row.
    Each timestamp in ``pruned_by`` gets a derived ``NAME_day`` column, because Spark can skip Parquet data by date
    but not by ``timestamp_ntz``. ``bucket`` is a SQL expression that assigns a row to a key range; a load reads and
    rewrites only the buckets that contain its keys.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    lineage: tuple[Field, ...] = ()
    pruned_by: tuple[str, ...] = ()
    bucket: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the visible columns."""
        return [field.name for field in self.fields]

    @property
    def hidden(self) -> tuple[Field, ...]:
        """The hidden lineage, date and bucket columns."""
        date_fields = (
            Field(f"{timestamp_col}_day", "date") for timestamp_col in self.pruned_by
        )
        return (
            *self.lineage,
            *date_fields,
            *([Field(BUCKET_COLUMN, "bigint")] if self.bucket else []),
        )

    def ddl(self, hidden: bool = False) -> str:
        """Return the schema as a DDL string, optionally including the hidden columns."""
        fields = self.fields + self.hidden if hidden else self.fields
        return ", ".join(f"{field.name} {field.type}" for field in fields)


# Saved responses. A poll is one scheduled fetch; poll_id increases over time and a null body marks a failed request.

EVENT_PAGES = TableSpec(
    "event_pages",
    (
        Field("poll_id", "bigint"),
        Field("page", "int"),
        Field("fetched_at", "timestamp_ntz"),
        Field("body", "string"),
    ),
)

STORY_RANKINGS = TableSpec(
    "story_rankings",
    (
        Field("poll_id", "bigint"),
        Field("fetched_at", "timestamp_ntz"),
        Field("body", "string"),
    ),
)

STORY_ITEMS = TableSpec(
    "story_items",
    (Field("poll_id", "bigint"), Field("item_id", "bigint"), Field("body", "string")),
)

# Raw records and flattened batches. seq is the arrival order and is unique within a table.

EVENT_RECORDS = TableSpec(
    "event_records",
    (
        Field("seq", "bigint"),
        Field("batch_id", "bigint"),
        Field("id", "string"),
        Field("type", "string"),
        Field("actor", "struct<id: bigint, login: string>"),
        Field("repo", "struct<id: bigint, name: string>"),
        Field("public", "boolean"),
        Field("created_at", "string"),
        Field("payload", "string"),
    ),
)

STORY_RECORDS = TableSpec(
    "story_records",
    (
        Field("seq", "bigint"),
        Field("batch_id", "bigint"),
        Field("id", "bigint"),
        Field("type", "string"),
        Field("title", "string"),
        Field("url", "string"),
        Field("score", "string"),
        Field("by_user", "string"),
        Field("descendants", "string"),
        Field("unix_time", "bigint"),
    ),
)

EVENT_BATCH = TableSpec(
    "event_batch",
    (
        Field("seq", "bigint"),
        Field("event_id", "string"),
        Field("event_type", "string"),
        Field("actor_login", "string"),
        Field("repo_name", "string"),
        Field("created_at", "timestamp_ntz"),
    ),
)

STORY_BATCH = TableSpec(
    "story_batch",
    (
        Field("seq", "bigint"),
        Field("hn_id", "bigint"),
        Field("title", "string"),
        Field("url", "string"),
        Field("score", "int"),
        Field("author", "string"),
        Field("comment_count", "int"),
        Field("story_type", "string"),
    ),
)

# Stored tables.

EVENTS = TableSpec(
    "github_events_raw",
    (
        Field("event_id", "string", required=True, max_length=64),
        Field("event_type", "string", required=True, max_length=64),
        Field("actor_id", "bigint"),
        Field("actor_login", "string", max_length=255),
        Field("repo_id", "bigint"),
        Field("repo_name", "string", max_length=512),
        Field("public", "boolean", default=True),
        Field("created_at", "timestamp_ntz"),
        Field("payload_size", "int"),
        Field("ingested_at", "timestamp_ntz", load_stamp=True),
    ),
    key=("event_id",),
    lineage=(Field("first_poll_id", "bigint"),),
    pruned_by=("ingested_at", "created_at"),
    # Most IDs are increasing integers and are bucketed by range. The rest are hashed into separate buckets.
    bucket="nvl(shiftright(try_cast(event_id AS bigint), 20), -1 - pmod(hash(event_id), 1024))",
)

REPOS = TableSpec(
    "github_repos_raw",
    (
        Field("repo_id", "bigint", required=True),
        Field("repo_name", "string", required=True, max_length=512),
        Field("owner", "string", max_length=255),
        Field("language", "string", max_length=64),
        Field("stars", "int", default=0),
        Field("forks", "int", default=0),
        Field("open_issues", "int", default=0),
        Field("description", "string"),
        Field("html_url", "string", max_length=512),
        Field("created_at", "timestamp_ntz"),
        Field("updated_at", "timestamp_ntz"),
        Field("ingested_at", "timestamp_ntz", load_stamp=True),
    ),
    key=("repo_id",),
)

STORIES = TableSpec(
    "hn_stories_raw",
    (
        Field("hn_id", "bigint", required=True),
        Field("title", "string", required=True),
        Field("url", "string"),
        Field("score", "int", default=0),
        Field("author", "string", max_length=255),
        Field("comment_count", "int", default=0),
        Field("story_type", "string", max_length=32, default="story"),
        Field("time_posted", "timestamp_ntz"),
        Field("ingested_at", "timestamp_ntz", load_stamp=True),
    ),
    key=("hn_id",),
    lineage=(Field("first_poll_id", "bigint"), Field("last_poll_id", "bigint")),
    bucket="pmod(shiftright(nvl(hn_id, 0), 17), 16384)",
)

AUDIT_LOG = TableSpec(
    "ingestion_log",
    (
        Field("id", "bigint", required=True),
        Field("pipeline", "string", required=True, max_length=64),
        Field("source", "string", required=True, max_length=64),
        Field("records_fetched", "int", default=0),
        Field("records_inserted", "int", default=0),
        Field("records_skipped", "int", default=0),
        Field("status", "string", max_length=32, default="running"),
        Field("error_message", "string"),
        Field("started_at", "timestamp_ntz", load_stamp=True),
        Field("finished_at", "timestamp_ntz"),
    ),
    key=("id",),
    lineage=(Field("poll_id", "bigint"),),
    bucket="nvl(pmod(shiftright(poll_id, 14), 16384), -1)",
)

STORED_TABLES = (EVENTS, REPOS, STORIES, AUDIT_LOG)

# Data quality results from loads and data tests. In the validation tables, batch_id is the poll ID.

VALIDATION_REPORTS = TableSpec(
    "validation_reports",
    (
        Field("source", "string"),
        Field("batch_id", "bigint"),
        Field("total", "bigint"),
        Field("valid", "bigint"),
        Field("invalid", "bigint"),
        Field("duplicates_removed", "bigint"),
    ),
    key=("source", "batch_id"),
    bucket="pmod(shiftright(batch_id, 14), 16384)",
)

VALIDATION_ISSUES = TableSpec(
    "validation_issues",
    (
        Field("source", "string"),
        Field("seq", "bigint"),
        Field("batch_id", "bigint"),
        Field("message", "string"),
    ),
    key=VALIDATION_REPORTS.key,
    bucket=VALIDATION_REPORTS.bucket,
)

DATA_TEST_RESULTS = TableSpec(
    "data_test_results",
    (
        Field("table_name", "string"),
        Field("column_name", "string"),
        Field("check_name", "string"),
        Field("failures", "bigint"),
        Field("passed", "boolean"),
    ),
)

QUALITY_TABLES = (VALIDATION_REPORTS, VALIDATION_ISSUES, DATA_TEST_RESULTS)
