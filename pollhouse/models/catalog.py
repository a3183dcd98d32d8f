"""Catalog of published models, with their names, layers and dependencies."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pollhouse.models import intermediate, marts, staging
from pollhouse.schemas import STORED_TABLES
from pollhouse.storage.table import ParquetTable
from pollhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A transformation of the stored tables and models in ``inputs``. Marts are tables; other models are views.

    ``key`` and ``bucket`` are the key columns and bucket expression for marts that support incremental updates.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...] = ()
    bucket: str = "0"

    @property
    def kind(self) -> str:
        """The materialisation type: ``table`` or ``view``."""
        return "table" if self.layer == "marts" else "view"


# In topological order: each model is listed after its dependencies.
MODELS = {
    "stg_github_events": Model(
        "staging", staging.staged_events, ("github_events_raw",)
    ),
    "stg_hn_stories": Model("staging", staging.staged_stories, ("hn_stories_raw",)),
    "stg_ingestion_log": Model("staging", staging.staged_runs, ("ingestion_log",)),
    "int_github_event_counts": Model(
        "intermediate", intermediate.event_counts, ("stg_github_events",)
    ),
    "int_repo_activity": Model(
        "intermediate", intermediate.repo_activity, ("stg_github_events",)
    ),
    "int_actor_activity": Model(
        "intermediate", intermediate.actor_activity, ("stg_github_events",)
    ),
    "int_hn_domain_stats": Model(
        "intermediate", intermediate.domain_stats, ("stg_hn_stories",)
    ),
    "mart_github_summary": Model(
        "marts",
        marts.github_summary,
        ("stg_github_events",),
        ("event_date",),
        "unix_date(to_date(event_date))",
    ),
    "mart_repo_leaderboard": Model(
        "marts", marts.repo_leaderboard, ("stg_github_events",)
    ),
    "mart_hn_summary": Model("marts", marts.story_summary, ("stg_hn_stories",)),
    "mart_hn_top_stories": Model(
        "marts", marts.stories_with_domain_stats, ("stg_hn_stories",)
    ),
    "mart_run_health": Model("marts", marts.run_health, ("stg_ingestion_log",)),
    "mart_combined_activity": Model(
        "marts", marts.combined_activity, ("mart_github_summary", "stg_hn_stories")
    ),
    "mart_combined_trending": Model(
        "marts", marts.combined_trending, ("mart_repo_leaderboard", "stg_hn_stories")
    ),
}

STORED_SPECS = {spec.name: spec for spec in STORED_TABLES}


def compute_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored table, or recompute a model from the stored tables, ignoring any published results."""
    if name in STORED_SPECS:
        return warehouse.read(STORED_SPECS[name])
    model = MODELS[name]
    return model.build(*(compute_model(warehouse, source) for source in model.inputs))


def mart_table(warehouse: Warehouse, name: str) -> ParquetTable:
    """Return the target table for a mart."""
    return warehouse.mart(name, MODELS[name].key, MODELS[name].bucket)


def rebuild_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Fully refresh a mart from the stored tables and read back the result."""
    return mart_table(warehouse, name).replace(compute_model(warehouse, name))
