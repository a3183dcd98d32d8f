"""Whole dashboard pages, as one ``value`` per ``figure`` and ``label``.

Figures that need the same columns are rolled up together, so a page does not read a column once per figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.dashboard import runs as run_figures
from pollhouse.dashboard.events import count_by_type, with_day_and_hour
from pollhouse.dashboard.overview import overview_kpis, platform_kpis
from pollhouse.operators.summaries import (
    category_share,
    most_frequent,
    compute_rollups,
    union_by_name,
    value_counts,
    with_share,
)

MAX_PIE_CHART_TYPES = 8
TOP_DOMAINS_LIMIT = 10
TOP_ACTORS_LIMIT = 15


def home_page(events: DataFrame, stories: DataFrame, runs: DataFrame) -> DataFrame:
    """Headline counts, the volumes of the latest runs and the shares of the commonest event types."""
    volumes = run_figures.volumes(runs)
    return union_by_name(
        [
            _unpivot_kpis(overview_kpis(events, stories, runs)),
            volumes.selectExpr(
                "metric AS figure", "string(run) AS label", "double(records) AS value"
            ),
            figure(
                "type_share",
                category_share(events, "event_type", MAX_PIE_CHART_TYPES),
                "value",
                "share",
            ),
        ]
    )


def events_page(events: DataFrame) -> DataFrame:
    """Headline counts, type shares, daily and hourly activity, and the most active actors."""
    cells = (
        with_day_and_hour(events)
        .groupBy("event_type", "event_day", "event_hour")
        .count()
    )
    types, days, hours, day_types = compute_rollups(
        cells,
        [["event_type"], ["event_day"], ["event_hour"], ["event_day", "event_type"]],
        F.expr("sum(count) AS events"),
    )
    actors = value_counts(events, ["actor_login"], "events")
    return union_by_name(
        [
            _unpivot_kpis(
                types.selectExpr(
                    "nvl(sum(events), 0) AS total_events", "count(*) AS event_types"
                )
            ),
            # By using the counts, this shares its scan and shuffle with the list of actors.
            _unpivot_kpis(actors.selectExpr("count_if(events > 0) AS unique_actors")),
            _unpivot_kpis(
                events.selectExpr("count(DISTINCT repo_name) AS unique_repos")
            ),
            figure("type", types, "event_type", "events"),
            figure(
                "type_share",
                with_share(types, "event_type", "events"),
                "event_type",
                "share",
            ),
            figure("day", days, "event_day", "events"),
            figure("hour", hours, "lpad(event_hour, 2, '0')", "events"),
            figure("day_type", day_types, "event_day || '|' || event_type", "events"),
            figure(
                "actor",
                most_frequent(actors, "actor_login", "events", TOP_ACTORS_LIMIT),
                "actor_login",
                "events",
            ),
        ]
    )


def stories_page(stories: DataFrame) -> DataFrame:
    """Headline figures, daily volume and score, type shares and the top domains of staged stories."""
    total, days, types, domains, authors = compute_rollups(
        stories,
        [[], ["posted_day"], ["story_type"], ["domain"], ["author"]],
        F.expr("count(*) AS stories"),
        F.expr("avg(score) AS avg_score"),
        F.expr("avg(comment_count) AS avg_comments"),
        F.expr("max(score) AS max_score"),
    )
    figures = (
        f"max({name}) AS {name}" for name in ("avg_score", "avg_comments", "max_score")
    )
    return union_by_name(
        [
            _unpivot_kpis(
                total.selectExpr("nvl(max(stories), 0) AS stories", *figures)
            ),
            _unpivot_kpis(authors.selectExpr("count(*) AS unique_authors")),
            figure("day_stories", days, "posted_day", "stories"),
            figure("day_avg_score", days, "posted_day", "avg_score"),
            figure("type", types, "story_type", "stories"),
            figure(
                "type_share",
                with_share(types, "story_type", "stories"),
                "story_type",
                "share",
            ),
            figure(
                "domain",
                most_frequent(domains, "domain", "stories", TOP_DOMAINS_LIMIT),
                "domain",
                "stories",
            ),
        ]
    )


def combined_page(events: DataFrame, stories: DataFrame, runs: DataFrame) -> DataFrame:
    """Both feeds' headline figures, event types, the shares of the top domains, and run outcomes."""
    types = count_by_type(events)
    return union_by_name(
        [
            _unpivot_kpis(platform_kpis(events, stories)),
            figure("type", types, "event_type", "events"),
            figure(
                "type_share",
                with_share(types, "event_type", "events", MAX_PIE_CHART_TYPES),
                "event_type",
                "share",
            ),
            figure(
                "domain_share",
                category_share(stories, "domain", TOP_DOMAINS_LIMIT),
                "value",
                "share",
            ),
            figure(
                "runs",
                run_figures.count_by_status(runs),
                "pipeline || '|' || status",
                "runs",
            ),
        ]
    )


def figure(name: str, rows: DataFrame, label: str, value: str) -> DataFrame:
    """The rows as the figure ``name``; ``label`` and ``value`` are SQL over them."""
    return rows.selectExpr(
        f"'{name}' AS figure", f"string({label}) AS label", f"double({value}) AS value"
    )


def _unpivot_kpis(one_row: DataFrame) -> DataFrame:
    """Each column of a one-row frame as a label of the figure ``kpi``."""
    by_name = ", ".join(f"'{name}', double({name})" for name in one_row.columns)
    return one_row.selectExpr(
        "'kpi' AS figure", f"explode(map({by_name})) AS (label, value)"
    )
