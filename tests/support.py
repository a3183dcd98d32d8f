"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import os
import shutil
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollhouse.models import staging
from pollhouse.schemas import EVENTS, STORIES, TableSpec

NOON = datetime(2025, 1, 15, 12)
LOAD_TIME = datetime(2025, 4, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<id: bigint, login: string>": pa.struct(
        [("id", pa.int64()), ("login", pa.string())]
    ),
    "struct<id: bigint, name: string>": pa.struct(
        [("id", pa.int64()), ("name", pa.string())]
    ),
}


def make_arrow_table(spec: TableSpec, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records), pa.schema([(f.name, _ARROW_TYPES[f.type]) for f in spec.fields])
    )


def make_table_df(
    spark: SparkSession, spec: TableSpec, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, records), spec.ddl())


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_staged_events(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a staged events DataFrame, with defaults for ``event_id`` and ``event_type``."""
    events = [
        {"event_id": str(i), "event_type": "PushEvent", **record}
        for i, record in enumerate(records)
    ]
    return staging.staged_events(make_table_df(spark, EVENTS, events))


def make_stored_stories(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a stories DataFrame, with defaults for ``hn_id`` (sequential from 0) and ``title``."""
    stories = [{"hn_id": i, "title": "t", **record} for i, record in enumerate(records)]
    return make_table_df(spark, STORIES, stories)


def make_staged_stories(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return staging.staged_stories(make_stored_stories(spark, records))


def write_table(
    folder: Path | str, spec: TableSpec, records: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet part file to a table, with a later modification time than the previous parts."""
    table_dir = Path(folder) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_file = table_dir / ".incoming"
    pq.write_table(make_arrow_table(spec, records), temp_file)
    os.utime(temp_file, (1_700_000_000 + part_number,) * 2)
    temp_file.rename(table_dir / f"part-{part_number:03d}.parquet")


def read_records(folder: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{folder}/{spec.name}.parquet").to_pylist()


def page(poll_id: int, page_number: int, body) -> dict:
    """Build an event page record. A string or None body is stored as is; anything else is serialized to JSON."""
    return {
        "poll_id": poll_id,
        "page": page_number,
        "fetched_at": NOON + timedelta(hours=poll_id),
        "body": _serialize_body(body),
    }


def ranking(poll_id: int, body) -> dict:
    return {
        "poll_id": poll_id,
        "fetched_at": NOON + timedelta(hours=poll_id),
        "body": _serialize_body(body),
    }


def item(poll_id: int, item_id: int, **overrides) -> dict:
    story = {"id": item_id, "type": "story", "title": f"story {item_id}"} | overrides
    return {"poll_id": poll_id, "item_id": item_id, "body": _serialize_body(story)}


def event(event_id, **overrides) -> dict:
    return {"id": event_id, "type": "PushEvent"} | overrides


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_duckdb(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        *(sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected))
    ):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def brute_force_pagerank(edges: Iterable[tuple], iterations: int) -> list[tuple]:
    """Return the name, degree and approximate PageRank of each left-side node in a bipartite graph."""
    neighbours = defaultdict(set)
    for left, right in edges:
        if left is not None and right is not None:
            neighbours["left", left].add(("right", right))
            neighbours["right", right].add(("left", left))
    ranks = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contribs = {node: rank / len(neighbours[node]) for node, rank in ranks.items()}
        ranks = {
            node: 0.15 / len(ranks)
            + 0.85 * sum(contribs[src] for src in neighbours[node])
            for node in ranks
        }
    left = sorted(node for node in ranks if node[0] == "left")
    return [
        (node[1], len(neighbours[node]), pytest.approx(ranks[node])) for node in left
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def result_size_limit(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily set ``spark.driver.maxResultSize`` so that jobs fail if their total results exceed ``size``."""
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_size = conf.get(key, "1g")
    conf.set(key, size)
    try:
        yield
    finally:
        conf.set(key, original_size)


@contextmanager
def unwritable(folder: str) -> Iterator[None]:
    """Make writes to a table fail by putting a file where its directory would be created."""
    blocking_file = Path(folder)
    blocking_file.parent.mkdir(parents=True, exist_ok=True)
    blocking_file.touch(exist_ok=False)
    try:
        yield
    finally:
        blocking_file.unlink()


def expire_folders(folders: Iterable[str]) -> None:
    """Delete directories from the test's own warehouse to simulate a retention job."""
    for folder in folders:
        shutil.rmtree(folder)


def _serialize_body(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
