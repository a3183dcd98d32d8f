"""Convert raw records to typed warehouse rows. Invalid values fall back to defaults and no rows are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.documents import payload_size
from pollhouse.functions.numbers import whole_number
from pollhouse.functions.text import strip_white_space
from pollhouse.functions.times import from_epoch_seconds, parse_iso_time


def with_payload_size(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_size``. Apply this first to avoid shuffling payloads."""
    return records.withColumn("payload_size", payload_size("payload")).drop("payload")


def flatten_event_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten event records, retaining ``passthrough_columns``. The input must already have ``payload_size``."""
    return records.withColumn("created_at", parse_iso_time("created_at")).selectExpr(
        *passthrough_columns,
        "id AS event_id",
        "type AS event_type",
        "actor.id AS actor_id",
        "actor.login AS actor_login",
        "repo.id AS repo_id",
        "repo.name AS repo_name",
        "nvl(public, true) AS public",
        "created_at",
        "payload_size",
    )


def normalize_story_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Normalize story records into typed columns, retaining ``passthrough_columns``."""
    typed_columns = {
        "title": strip_white_space("title"),
        "score": F.zeroifnull(whole_number("score")),
        "comment_count": F.zeroifnull(whole_number("descendants")),
        "time_posted": from_epoch_seconds("unix_time"),
    }
    return records.withColumns(typed_columns).selectExpr(
        *passthrough_columns,
        "id AS hn_id",
        "title",
        "url",
        "score",
        "by_user AS author",
        "comment_count",
        "nvl(type, 'story') AS story_type",
        "time_posted",
    )
