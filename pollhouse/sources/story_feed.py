"""Parse saved story feed rankings and item lookups into story records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.documents import parse_json_strictly, json_skeleton
from pollhouse.functions.numbers import whole_number

DEFAULT_STORY_LIMIT = 100

# Item types that count as stories. Jobs, polls and comments are excluded.
STORY_TYPES = ("story", "ask", "show")

# Number of ranked IDs to look up per requested story, since some do not resolve to valid stories.
LOOKUPS_PER_STORY = 2

# Numeric fields are read as strings, because the feed sometimes quotes them or includes a fractional part.
ITEM_JSON = (
    "struct<id: string, type: string, title: string, url: string, score: string, by: string, "
    "descendants: string, time: string>"
)


def ranked_ids(rankings_df: DataFrame, limit: int = DEFAULT_STORY_LIMIT) -> DataFrame:
    """Explode each ranking's first ``limit`` entries into ``poll_id``, ``fetched_at``, ``position`` and ``item_id``.

    Positions are 1-based. Non-integer elements occupy a position but produce no row. Invalid rankings produce no rows.
    """
    # VARIANT rejects objects with duplicate keys, so fall back to simplified JSON to preserve the other elements.
    simplified_json = F.when(
        F.isnotnull(parse_json_strictly("body", "array<string>")), json_skeleton("body")
    )
    elements = F.coalesce(
        parse_json_strictly("body", "array<variant>"),
        F.from_json(simplified_json, "array<variant>"),
    )
    elements = F.slice(elements, 1, limit)
    integer_ids_sql = "transform(elements, e -> if(schema_of_variant(e) = 'BIGINT', try_cast(e AS bigint), NULL))"
    return (
        rankings_df.withColumn("elements", elements)
        .selectExpr("poll_id", "fetched_at", f"{integer_ids_sql} AS ids")
        .dropDuplicates(["poll_id"])
        .selectExpr("poll_id", "fetched_at", "posexplode(ids) AS (index, item_id)")
        .filter("item_id IS NOT NULL")
        .selectExpr("poll_id", "fetched_at", "index + 1 AS position", "item_id")
    )


def top_stories(
    rankings_df: DataFrame, items_df: DataFrame, limit: int = DEFAULT_STORY_LIMIT
) -> DataFrame:
    """Return each poll's first ``limit`` valid stories, with the :func:`ranked_ids` and raw story record columns.

    An ID is valid if its lookup in the same poll returned an object with a story type and a non-empty title.
    Each poll's window partition has at most ``LOOKUPS_PER_STORY * limit`` rows.
    """
    # Force a sort-merge join: Spark estimates this side from the much smaller rankings and must not broadcast it.
    ranked_df = ranked_ids(rankings_df, LOOKUPS_PER_STORY * limit).hint("merge")
    # Use a generator so that the optimizer cannot inline the fields into the filters and reparse each body.
    parsed_df = items_df.select(
        "poll_id", "item_id", F.inline(F.array(parse_json_strictly("body", ITEM_JSON)))
    )
    valid_df = (
        parsed_df.filter(F.col("type").isin(*STORY_TYPES))
        .filter("title <> ''")
        .dropDuplicates(["poll_id", "item_id"])
    )
    return (
        ranked_df.join(valid_df, ["poll_id", "item_id"])
        .select(*ranked_df.columns, *parsed_df.columns[2:])
        .withColumn(
            "usable_so_far",
            F.expr("count(*) OVER (PARTITION BY poll_id ORDER BY position)"),
        )
        .filter(f"usable_so_far <= {limit}")
        .withColumns(
            {"id": whole_number("id", "bigint"), "time": whole_number("time", "bigint")}
        )
        .withColumnsRenamed({"by": "by_user", "time": "unix_time"})
        .drop("usable_so_far")
    )
