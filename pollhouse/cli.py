"""Command-line interface with one subcommand per job. The exit code is 1 if any part of the job failed."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pollhouse.dashboard.serving import PAGES, Filters, serve_page
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED
from pollhouse.ingestion.polls import LoadOptions
from pollhouse.models.catalog import MODELS, STORED_SPECS
from pollhouse.plans.data_tests import check_warehouse
from pollhouse.plans.exchange import export_table, import_table
from pollhouse.plans.incremental import update_summary
from pollhouse.plans.ingest import ingest_feeds
from pollhouse.plans.outcome import Outcome
from pollhouse.plans.refresh import refresh
from pollhouse.plans.serving import run_sql
from pollhouse.plans.transform import publish_models
from pollhouse.schemas import EVENT_RECORDS, EVENTS
from pollhouse.session import build_session
from pollhouse.sources.event_feed import DEFAULT_PAGES
from pollhouse.sources.relational import SETTINGS_PREFIX, Database
from pollhouse.sources.story_feed import DEFAULT_STORY_LIMIT
from pollhouse.sources.tables import stream_table
from pollhouse.storage.warehouse import Warehouse
from pollhouse.streaming import loads, summaries
from pollhouse.streaming.runner import RunningStream

_QUERY_PACKAGES = (
    "plans",
    "ingestion",
    "sources",
    "models",
    "dashboard",
    "streaming",
    "insights",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"pollhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pollhouse").setLevel(logging.INFO)
    outcomes = args.run(spark or build_session(), args) or []
    return 0 if all(outcome.succeeded for outcome in outcomes) else 1


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing stored tables."""
    warehouse = (
        Warehouse.adopt(spark, args.warehouse, args.adopt)
        if args.adopt
        else Warehouse(spark, args.warehouse)
    )
    warehouse.create_tables()


def _ingest(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Ingest polls with newly landed responses from both feeds."""
    outcome = ingest_feeds(
        Warehouse(spark, args.warehouse), args.landing, _load_options(args), args.rescan
    )
    outcome.report.show(truncate=60)
    return [outcome]


def _transform(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Rebuild all marts."""
    return [publish_models(Warehouse(spark, args.warehouse))]


def _test(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Run the data tests."""
    return [check_warehouse(Warehouse(spark, args.warehouse))]


def _refresh(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Ingest, transform and test."""
    return refresh(
        Warehouse(spark, args.warehouse), args.landing, _load_options(args), args.rescan
    )


def _update_summary(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily summary, recomputing only the days with newly loaded events."""
    update_summary(Warehouse(spark, args.warehouse), args.loaded_since)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a stored table or a live summary."""
    _start_stream(Warehouse(spark, args.warehouse), args).query.awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the stored tables and models. Bind each :NAME placeholder with --param."""
    _write_or_show(
        run_sql(Warehouse(spark, args.warehouse), args.statement, dict(args.param)),
        args,
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import a table from a relational database into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    counts = import_table(
        warehouse,
        _get_database(spark),
        STORED_SPECS[args.table],
        args.source,
        args.split_by,
    ).counts
    print(*(f"{outcome}: {count}" for outcome, count in counts.items()), sep="\n")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored table or a model to a relational database."""
    export_table(Warehouse(spark, args.warehouse), _get_database(spark), args.table)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into one directory and list the superseded directories."""
    table = Warehouse(spark, args.warehouse).table(STORED_SPECS[args.table])
    table.compact()
    print(*table.superseded(), sep="\n")


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List all superseded table and mart directories that can be expired."""
    print(*Warehouse(spark, args.warehouse).superseded(), sep="\n")


def _page(spark: SparkSession, args: Namespace) -> None:
    """Query the warehouse for a dashboard page's data."""
    filters = Filters(
        args.event_type, args.actor, args.min_score, args.story_type, args.search
    )
    _write_or_show(
        serve_page(Warehouse(spark, args.warehouse), args.page, filters), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of Parquet tables. Override its arguments with --param."""
    query_kwargs = {name: json.loads(value) for name, value in args.param}
    _write_or_show(
        discover_queries()[args.name](spark, args.data_dir, **query_kwargs), args
    )


def _start_stream(warehouse: Warehouse, args: Namespace) -> RunningStream:
    if args.job in ("summary", "leaderboard"):
        start_job = (
            summaries.stream_summary
            if args.job == "summary"
            else summaries.stream_leaderboard
        )
        return start_job(
            warehouse,
            warehouse.stream(EVENTS, args.job, args.files_per_batch),
            interval=args.interval,
        )

    if not args.landing:
        raise SystemExit(f"the {args.job} stream needs --landing")
    if args.job == "timeline":
        records = stream_table(
            warehouse.spark, args.landing, EVENT_RECORDS, args.files_per_batch
        )
        return summaries.stream_timeline(warehouse, records, interval=args.interval)
    feed = EVENT_FEED if args.job == "events" else STORY_FEED
    return loads.stream_polls(
        warehouse,
        feed,
        args.landing,
        _load_options(args),
        args.interval,
        args.files_per_batch,
    )


def _load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(args.pages, args.stories)


def _get_database(spark: SparkSession) -> Database:
    if database := Database.configured(spark):
        return database
    raise SystemExit(f"name the database in the Spark setting {SETTINGS_PREFIX}url")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the warehouse folder")
    polls = ArgumentParser(add_help=False)
    polls.add_argument(
        "--pages", type=int, default=DEFAULT_PAGES, help="event pages read per poll"
    )
    polls.add_argument(
        "--stories", type=int, default=DEFAULT_STORY_LIMIT, help="stories kept per poll"
    )
    landing = ArgumentParser(add_help=False)
    landing.add_argument("landing", help="the folder of saved responses")
    landing.add_argument(
        "--rescan",
        action="store_true",
        help="load all saved polls again, not only those with news",
    )
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise print this many rows",
    )

    parser = ArgumentParser(prog="pollhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    init = add_command("init", _init, warehouse)
    init.add_argument(
        "--adopt",
        metavar="DIR",
        help="start from the Parquet tables in this folder, read in place",
    )

    add_command("ingest", _ingest, warehouse, polls, landing)
    add_command("transform", _transform, warehouse)
    add_command("test", _test, warehouse)
    add_command("refresh", _refresh, warehouse, polls, landing)

    update = add_command("update-summary", _update_summary, warehouse)
    update.add_argument(
        "loaded_since",
        type=datetime.fromisoformat,
        help="the UTC load time from which events are new",
    )

    stream = add_command("stream", _stream, warehouse, polls)
    stream.add_argument(
        "job", choices=["events", "stories", "summary", "leaderboard", "timeline"]
    )
    stream.add_argument(
        "--landing",
        metavar="DIR",
        help="the folder in which the input of the job lands",
    )
    stream.add_argument(
        "--interval", help="keep running at this interval, such as '30 minutes'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="take in a backlog this many files at a time",
    )

    sql = add_command("sql", _sql, warehouse, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--param", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )

    importer = add_command("import", _import, warehouse)
    importer.add_argument("table", choices=STORED_SPECS)
    importer.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="an integer column that orders and splits the rows",
    )
    importer.add_argument(
        "--source",
        metavar="TABLE",
        help="the table's name in the database, if it differs",
    )

    add_command("export", _export, warehouse).add_argument(
        "table", choices=[*STORED_SPECS, *MODELS]
    )
    add_command("compact", _compact, warehouse).add_argument(
        "table", choices=STORED_SPECS
    )
    add_command("superseded", _superseded, warehouse)

    page = add_command("page", _page, warehouse, output)
    page.add_argument("page", choices=PAGES)
    for flag in ("--event-type", "--actor", "--story-type"):
        page.add_argument(
            flag, action="append", default=[], help="keep only these; may be repeated"
        )
    page.add_argument(
        "--min-score",
        type=int,
        default=0,
        help="keep only the stories that reach this score",
    )
    page.add_argument(
        "--search",
        default="",
        help="a regular expression that the listed matches must hold",
    )

    query = add_command("query", _query, output)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="a folder of NAME.parquet tables")
    query.add_argument(
        "--param", type=_assignment, action="append", default=[], metavar="NAME=JSON"
    )
    return parser
