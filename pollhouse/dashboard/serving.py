"""Serve dashboard pages from the warehouse, applying the user's filters and search. All queries are read-only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pollhouse.dashboard import events, pages, stories
from pollhouse.functions.times import day_of
from pollhouse.models.catalog import compute_model
from pollhouse.operators.summaries import union_by_name
from pollhouse.plans.serving import serve_model
from pollhouse.schemas import AUDIT_LOG, EVENTS
from pollhouse.storage.warehouse import Warehouse

PAGES = ("home", "events", "stories", "combined")
ACTOR_FACET_LIMIT = 20


@dataclass(frozen=True)
class Filters:
    """User-selected filters for the events and stories pages. An empty list or search string disables that filter."""

    event_types: Sequence[str] = ()
    actors: Sequence[str] = ()
    min_score: int = 0
    story_types: Sequence[str] = ()
    search: str = ""


def serve_page(
    warehouse: Warehouse, page: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the data for one of ``PAGES``, with one ``value`` per ``figure`` and ``label``.

    The events and stories pages add a ``match`` row for each filtered record matching the search. The events page also
    lists the top actors for the selected types as ``actor_choice``. Stories are read from their mart if it has rows.
    """
    if page == "events":
        type_filtered = events.select_events(
            warehouse.read(EVENTS), filters.event_types
        )
        filtered = events.select_events(type_filtered, actors=filters.actors)
        matches = pages.figure(
            "match", events.find_events(filtered, filters.search), "event_id", "1"
        )
        actor_facet = pages.figure(
            "actor_choice",
            events.top_actors(type_filtered, ACTOR_FACET_LIMIT),
            "actor_login",
            "events",
        )
        return union_by_name([pages.events_page(filtered), matches, actor_facet])
    if page == "stories":
        filtered = stories.select_stories(
            _get_staged_stories(warehouse), filters.min_score, filters.story_types
        )
        matches = pages.figure(
            "match", stories.find_stories(filtered, filters.search), "hn_id", "1"
        )
        return union_by_name([pages.stories_page(filtered), matches])
    if page not in PAGES:
        raise ValueError(f"there is no page {page!r}; choose from {PAGES}")
    build_page = pages.home_page if page == "home" else pages.combined_page
    return build_page(
        warehouse.read(EVENTS),
        _get_staged_stories(warehouse),
        warehouse.read(AUDIT_LOG),
    )


def _get_staged_stories(warehouse: Warehouse) -> DataFrame:
    df, source = serve_model(warehouse, "mart_hn_top_stories")
    if source == "mart":
        return df.withColumn("posted_day", day_of("time_posted"))
    return compute_model(warehouse, "stg_hn_stories")
