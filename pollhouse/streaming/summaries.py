"""Incremental streaming aggregations whose cost scales with new events rather than the full history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions.times import hour_start, parse_iso_time
from pollhouse.ingestion.feeds import EVENT_FEED
from pollhouse.models.intermediate import attributed_events, with_name_parts
from pollhouse.models.marts import LEADERBOARD_SIZE
from pollhouse.models.staging import staged_events
from pollhouse.operators.dedup import keep_last, deduplicate_locally
from pollhouse.operators.summaries import most_frequent, union_by_name
from pollhouse.storage.warehouse import Warehouse
from pollhouse.streaming.runner import RunningStream, start_stream


def stream_summary(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> RunningStream:
    """Maintain the daily summary in ``live_github_summary`` from a stream of stored events arriving in any order."""
    name = "live_github_summary"
    keys = ["event_date", "event_type"]
    distinct_cols = {"unique_actors": "actor_login", "unique_repo_owners": "repo_owner"}
    summary_df = _running_counts(
        attributed_events(staged_events(events)), keys, distinct_cols
    )
    table = warehouse.mart(name, schema=summary_df.schema)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(
            keep_last(batch_df.unionByName(table.read()), keys, ["total_events"])
        )

    return RunningStream(
        start_stream(warehouse, name, summary_df, merge_batch, interval), table.read
    )


def stream_leaderboard(
    warehouse: Warehouse,
    events: DataFrame,
    k: int = LEADERBOARD_SIZE,
    interval: str | None = None,
) -> RunningStream:
    """Maintain the top ``k`` repositories by event count in ``live_repo_leaderboard`` from a stream of stored events.

    State is kept for every repository, so one that enters the top ``k`` later has complete counts. Counts never
    decrease, so only the previous top ``k`` and the repositories updated in the batch need to be ranked.
    """
    name = "live_repo_leaderboard"
    repo_stats_df = _running_counts(
        staged_events(events).filter("repo_name IS NOT NULL"),
        ["repo_name"],
        {"unique_contributors": "actor_login", "event_type_count": "event_type"},
        F.expr("min(created_at) AS first_event_at"),
        F.expr("max(created_at) AS last_event_at"),
    ).transform(with_name_parts)
    table = warehouse.mart(name, schema=repo_stats_df.schema)

    def get_top_repos(df: DataFrame) -> DataFrame:
        return most_frequent(df, "repo_name", "total_events", k)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        candidates_df = get_top_repos(batch_df).unionByName(table.read())
        table.replace(
            get_top_repos(keep_last(candidates_df, ["repo_name"], ["total_events"]))
        )

    return RunningStream(
        start_stream(warehouse, name, repo_stats_df, merge_batch, interval), table.read
    )


def stream_timeline(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> RunningStream:
    """Maintain hourly event counts in ``live_hourly_timeline`` from a stream of raw records in ``seq`` order.

    Events are deduplicated by id, keeping the first record that has both an id and a type. Each hourly row
    stores the id of the last micro-batch applied to it, which makes replays idempotent.
    """
    name = "live_hourly_timeline"
    table = warehouse.mart(
        name,
        schema=StructType.fromDDL(
            "hour_start timestamp_ntz, events bigint, batch_id bigint"
        ),
    )
    # dropDuplicates would keep an arbitrary duplicate within a micro-batch. In a stream, current_timestamp() is
    # the micro-batch timestamp, so an id is new if all its records have the same seen_at.
    deduped_df = (
        records.filter(f"NOT ({EVENT_FEED.lacks_id} OR {EVENT_FEED.defect})")
        .withColumns(
            {
                "created_at": parse_iso_time("created_at"),
                "seen_at": F.current_timestamp(),
            }
        )
        .groupBy("id")
        .agg(
            F.expr("min_by(created_at, seq) AS created_at"),
            F.expr("min(seen_at) = max(seen_at) AS is_new"),
        )
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = batch_df.filter("is_new AND created_at IS NOT NULL")
        combined_df = union_by_name(
            [
                new_events_df.select(hour_start("created_at").alias("hour_start")),
                table.read(),
            ]
        )
        increment_sql = (
            f"if(max(batch_id) >= {batch_id}, 0, count_if(batch_id IS NULL))"
        )
        event_count = F.expr(f"nvl(max(events), 0) + {increment_sql} AS events")
        table.replace(
            combined_df.groupBy("hour_start").agg(
                event_count, F.expr(f"{batch_id}L AS batch_id")
            )
        )

    return RunningStream(
        start_stream(warehouse, name, deduped_df, merge_batch, interval),
        lambda: table.read().drop("batch_id"),
    )


def _running_counts(
    df: DataFrame, keys: Sequence[str], distinct_cols: Mapping[str, str], *aggs: Column
) -> DataFrame:
    """Compute ``total_events`` per key, plus an exact distinct count for each ``name: column`` in ``distinct_cols``.

    Streaming does not support distinct aggregations, and a set per key would grow without bound for a hot key.
    Instead, each key-value pair gets its own state entry, and only its first occurrence is counted.
    """
    stack_args = ", ".join(
        f"{measure}, {column}" for measure, column in enumerate(distinct_cols.values())
    )
    unpivoted_df = df.selectExpr(
        *keys, f"stack({len(distinct_cols)}, {stack_args}) AS (measure, value)"
    )
    deduped_df = deduplicate_locally(
        unpivoted_df.filter("value IS NOT NULL")
    ).dropDuplicates()
    distinct_counts = (
        F.expr(f"count_if(measure = {measure}) AS {name}")
        for measure, name in enumerate(distinct_cols)
    )
    total_events = F.expr("count_if(measure IS NULL) AS total_events")
    return (
        union_by_name([df, deduped_df])
        .groupBy(*keys)
        .agg(total_events, *distinct_counts, *aggs)
    )
