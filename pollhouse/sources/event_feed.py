"""Parse saved event feed pages into event records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.documents import (
    has_round_trip_unsafe_numbers,
    parse_json_strictly,
    payload_size,
    quote_numbers,
    unescape_surrogates,
    unquote_numbers,
)

DEFAULT_PAGES = 3

# Schema of one event in a page. The free-form payload is read as a compact JSON string.
EVENT_JSON = (
    "struct<id: string, type: string, actor: struct<id: bigint, login: string>, "
    "repo: struct<id: bigint, name: string>, public: boolean, created_at: string, payload: string>"
)


def poll_events(
    pages_df: DataFrame, max_pages: int = DEFAULT_PAGES, keep_payload: bool = True
) -> DataFrame:
    """Return each poll's events with ``poll_id``, ``page``, 1-based ``position`` and the :data:`EVENT_JSON` fields.

    Pages 1 to ``max_pages`` are read in order, stopping at the first missing, failed, malformed or empty page.
    Events without an ID are dropped, and the rest are deduplicated by ID within each poll, keeping the first.

    If ``keep_payload`` is false, ``payload_size`` replaces the payload before the only shuffle, since payloads would
    otherwise dominate the shuffle size. Pages are also deduplicated before that shuffle, which limits each poll to
    ``max_pages`` responses.
    """
    if max_pages < 1:
        raise ValueError("a poll has at least one page")

    def transform_payload(event: Column) -> Column:
        payload = unescape_surrogates(event["payload"])
        if keep_payload:
            return event.withField("payload", payload)
        return event.withField("payload_size", payload_size(payload)).dropFields(
            "payload"
        )

    ordered_pages_sql = ", ".join(
        f"first(events) FILTER (WHERE page = {page})"
        for page in range(1, max_pages + 1)
    )
    first_invalid_page_sql = "array_position(array_append(transform(pages, page -> nvl(array_size(page), 0)), 0), 0)"
    return (
        pages_df.filter(f"page BETWEEN 1 AND {max_pages}")
        .withColumn(
            "events", F.transform(_parse_page_events("body"), transform_payload)
        )
        .groupBy("poll_id")
        .agg(F.expr(f"array({ordered_pages_sql}) AS pages"))
        .selectExpr(
            "poll_id",
            f"posexplode(slice(pages, 1, {first_invalid_page_sql} - 1)) AS (page_index, events)",
        )
        .selectExpr(
            "poll_id",
            "page_index + 1 AS page",
            "posexplode(events) AS (event_index, event)",
        )
        .selectExpr("poll_id", "page", "event_index + 1 AS position", "event.*")
        .filter("id <> ''")
        .withColumn(
            "copy",
            F.expr(
                "row_number() OVER (PARTITION BY poll_id, id ORDER BY page, position)"
            ),
        )
        .filter("copy = 1")
        .drop("copy")
    )


def _parse_page_events(body_col: str) -> Column:
    """Parse a response body into an array of events, or null if it is not a well-formed JSON array.

    If an element does not match the schema, the page falls back to slower per-element parsing to preserve the others.
    Payloads are also parsed per element if the page contains numbers that would change in a JSON round trip.
    """
    elements = parse_json_strictly(body_col, "array<string>")
    fallback_events = F.transform(
        elements, lambda element: F.from_json(element, EVENT_JSON)
    )
    events = F.coalesce(
        parse_json_strictly(body_col, f"array<{EVENT_JSON}>"), fallback_events
    )

    def with_exact_payload(event: Column, quoted_event: Column) -> Column:
        payload = unquote_numbers(
            F.from_json(quoted_event, "payload string")["payload"]
        )
        return F.when(F.isnull(quoted_event), event).otherwise(
            event.withField("payload", payload)
        )

    quoted_events = F.when(
        has_round_trip_unsafe_numbers(body_col),
        F.from_json(quote_numbers(body_col), "array<string>"),
    )
    return F.zip_with(events, F.coalesce(quoted_events, F.array()), with_exact_payload)
