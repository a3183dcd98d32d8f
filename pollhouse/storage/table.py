"""A Parquet table with atomic writes.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses the table. Each write
therefore goes to a new versioned directory, which is only treated as committed once it has Spark's success marker::

    hn_stories_raw/0000000001-full-3f2a91c0/
    hn_stories_raw/0000000002-upsert-b81e07d4/bucket=612/
    hn_stories_raw/shelf-00000001/0000000100-upsert-07d4b81e/bucket=613/

Upserts rewrite the affected buckets (copy-on-write), so reads never need a join. Commits are grouped into ``shelf-*``
directories of 100 versions, and readers only look back as far as the latest full snapshot.

Data is never modified in place or deleted. Only one process may write to a table at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.operators.merge import build_in_predicate
from pollhouse.schemas import BUCKET_COLUMN
from pollhouse.storage import files
from pollhouse.storage.scratch import checkpoint_with_metrics

FULL = "full"
COMPACT = "compact"
APPEND = "append"
UPSERT = "upsert"

_SHELF_SIZE = 100
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ENTRY = re.compile(
    rf"/((\d+)-({FULL}|{COMPACT}|{APPEND}|{UPSERT})-\w+)/(?:{_SUCCESS_MARKER}|bucket=(-?\d+))$"
)


class _Write(NamedTuple):
    number: int
    kind: str
    path: str
    buckets: frozenset[int] = frozenset()


class ParquetTable:
    """A versioned Parquet table stored at ``path``.

    If ``schema`` is omitted, it is inferred from the files. ``key`` lists the columns that :meth:`upsert` matches on.
    ``bucket`` is a non-null integer SQL expression; equal keys must share a bucket, and keys written together mostly
    should. ``seed`` is the path of existing Parquet data to initialize from; it is read in place and never modified.
    ``sort_columns`` maps column names to SQL expressions; every write computes them and sorts its files by them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        bucket: str = "0",
        seed: str | None = None,
        sort_columns: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket = f"bigint({bucket})"
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self._schema = schema.toNullable() if schema else None
        self._stores_buckets = bool(schema) and BUCKET_COLUMN in schema.names
        self._seed = seed
        self._sort_columns = dict(sort_columns or {})
        self._lock = threading.RLock()

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self._seed) or any(self._newest_first())

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        with self._lock:
            if not self.exists():
                self.replace(self.read())

    def read(
        self, buckets: Collection[int] | None = None, flag_upserts: str | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered to ``buckets``. Later writes do not affect the result.

        ``flag_upserts`` names an extra column that is true for buckets upserted since the last full snapshot.
        """
        return self._combine(self._live_writes(), buckets, flag_upserts)

    def stream(self, origin_file: str, files_per_batch: int | None = None) -> DataFrame:
        """Read all rows as a stream. The table must be append-only and have a declared schema.

        A new stream reads the latest full snapshot and all later appends. It records that snapshot in ``origin_file``
        so that a restart ignores later compactions. Directories must be retained until the stream has read them.
        """
        if not (origin := files.read_text(self.spark, origin_file)):
            snapshots = [
                (write.number, write.path)
                for write in self._live_writes()
                if write.kind in (FULL, COMPACT)
            ]
            files.write_text(
                self.spark,
                origin_file,
                origin := json.dumps(snapshots[0] if snapshots else (0, None)),
            )
        start_version, snapshot_path = json.loads(origin)
        reader = files.stream_reader(self.spark, files_per_batch).schema(self._schema)
        append_glob = f"[0-9]*-{APPEND}-*"
        version_sql = rf"bigint(regexp_extract(_metadata.file_path, r'(\d+)-{APPEND}-\w+/[^/]*$'))"
        appended_df = reader.parquet(
            f"{files.escape_glob(self.path)}/{{{append_glob},shelf-*/{append_glob}}}"
        )
        appended_df = appended_df.filter(f"{version_sql} >= {start_version}")
        return (
            appended_df.union(reader.parquet(files.stream_pattern(snapshot_path)))
            if snapshot_path
            else appended_df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read back the written rows. ``df`` may be derived from this table."""
        return self._scan([self._write(FULL, df)], self._schema or df.schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and read back the written rows. Its keys must not already be in the table."""
        return self._scan([self._write(APPEND, df)], self._schema or df.schema)

    def upsert(self, df: DataFrame, clearing: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching keys, and return the upserted rows.

        ``clearing`` optionally supplies the keys to replace: every key in ``df``, plus any keys to delete.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert on")
        with self._lock:
            if not self.exists():
                return self.replace(df)
            keys, metrics = checkpoint_with_metrics(
                clearing or df, buckets=f"collect_set({self.bucket})"
            )
            df = df if clearing else keys
            if metrics["buckets"]:
                key_col = F.struct(*self.key).alias("_key")
                retained = (
                    self.read(metrics["buckets"])
                    .select("*", key_col)
                    .join(keys.select(key_col), "_key", "anti")
                )
                merged = retained.drop("_key").unionByName(df, allowMissingColumns=True)
                self._write(UPSERT, merged, buckets=metrics["buckets"])
        return df

    def compact(self) -> None:
        """Compact the table into a single directory that any Parquet reader can use.

        Only the commits it has read are superseded, so it can run concurrently with the writer and other compactions.
        """
        if active_writes := self._live_writes():
            self._write(
                COMPACT,
                self._combine(active_writes),
                number=active_writes[0].number + 1,
            )

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to expire."""
        active_writes = self._live_writes()
        used_paths = {self._seed}
        replaced_buckets = set()
        for write in active_writes:
            if write.kind != UPSERT or write.buckets - replaced_buckets:
                used_paths.add(write.path)
            replaced_buckets |= write.buckets
        stale_writes = (
            write for write in self._newest_first() if write.path not in used_paths
        )
        return sorted(
            write.path
            for write in stale_writes
            if active_writes and write.number < active_writes[0].number
        )

    def _newest_first(self) -> Iterator[_Write]:
        """Yield committed writes, newest first. A compaction shares the next write's version but counts as older."""
        group_names = (
            path.rpartition("/")[2]
            for path in files.matching(self.spark, self.path, "shelf-*")
        )
        for parent in [
            *(f"{self.path}/{name}" for name in sorted(group_names, reverse=True)),
            self.path,
        ]:
            contents = defaultdict(set)
            for path in files.matching(
                self.spark,
                parent,
                f"{{[0-9]*/{_SUCCESS_MARKER},[0-9]*-{UPSERT}-*/bucket=*}}",
            ):
                if match := _ENTRY.search(path):
                    contents[int(match[2]), match[3], f"{parent}/{match[1]}"].add(
                        match[4] and int(match[4])
                    )
            writes = [
                _Write(*key, frozenset(entries - {None}))
                for key, entries in contents.items()
                if None in entries
            ]
            yield from sorted(
                writes,
                key=lambda write: (write.number, write.kind != COMPACT, write.path),
                reverse=True,
            )
        if self._seed:
            yield _Write(0, FULL, self._seed)

    def _live_writes(self) -> list[_Write]:
        """Return the latest full snapshot and all writes after it, newest first."""
        active_writes = []
        for write in self._newest_first():
            active_writes.append(write)
            if write.kind in (FULL, COMPACT):
                break
        return active_writes

    def _combine(
        self,
        active_writes: list[_Write],
        buckets: Collection[int] | None = None,
        flag_upserts: str | None = None,
    ) -> DataFrame:
        upsert_paths, paths_by_filter = {}, defaultdict(list)
        for write in active_writes:
            if write.kind == UPSERT:
                upsert_paths = {
                    bucket: f"{write.path}/bucket={bucket}" for bucket in write.buckets
                } | upsert_paths
            else:
                # Seed data has no bucket column, so data skipping does not apply until the table is compacted.
                bucket_sql = (
                    BUCKET_COLUMN
                    if self._stores_buckets and write.path != self._seed
                    else self.bucket
                )
                is_filtered = upsert_paths or buckets is not None
                paths_by_filter[
                    frozenset(upsert_paths), bucket_sql if is_filtered else None
                ].append(write.path)

        scans = []
        for (replaced_buckets, bucket_sql), paths in paths_by_filter.items() or [
            ((frozenset(), self.bucket), [])
        ]:
            df = self._scan(paths, self._schema)
            if buckets is not None:
                df = df.filter(
                    build_in_predicate(bucket_sql, set(buckets) - replaced_buckets)
                )
            elif replaced_buckets:
                df = df.filter(
                    f"NOT {build_in_predicate(bucket_sql, replaced_buckets)}"
                )
            scans.append((df, False))
        if paths := [
            path
            for bucket, path in upsert_paths.items()
            if buckets is None or bucket in buckets
        ]:
            scans.append((self._scan(paths, scans[0][0].schema), True))
        flagged_dfs = (
            df.withColumn(flag_upserts, F.lit(is_upsert)) if flag_upserts else df
            for df, is_upsert in scans
        )
        return reduce(DataFrame.union, flagged_dfs)

    def _scan(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if paths:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*map(files.escape_glob, paths))
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], schema).limit(0)

    def _write(
        self,
        kind: str,
        df: DataFrame,
        number: int | None = None,
        buckets: Collection[int] = (),
    ) -> str:
        derived_cols = self._sort_columns | (
            {BUCKET_COLUMN: self.bucket} if self._stores_buckets else {}
        )
        df = df.withColumns({name: F.expr(sql) for name, sql in derived_cols.items()})
        if self._schema:
            df = df.to(self._schema)
        partition_cols = ["bucket"] if kind == UPSERT else []
        if partition_cols:
            df = df.withColumn("bucket", F.expr(self.bucket))
        if partition_cols or self._stores_buckets:
            df = df.hint("rebalance", *partition_cols or [BUCKET_COLUMN])
        if derived_cols:
            df = df.sortWithinPartitions(*partition_cols, *derived_cols)
        with self._lock:
            number = (
                number or next((write.number for write in self._newest_first()), 0) + 1
            )
            parent = (
                f"{self.path}/shelf-{number // _SHELF_SIZE:08d}"
                if number >= _SHELF_SIZE
                else self.path
            )
            name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
            # Stage, then rename: streams ignore _SUCCESS, and emptied buckets need directories that Spark omits.
            path = f"{parent}/{name}"
            write_path = f"{parent}/{'_' if kind in (APPEND, UPSERT) else ''}{name}"
            df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(
                write_path, partitionBy=partition_cols
            )
            for bucket in buckets:
                files.make_folder(self.spark, f"{write_path}/bucket={bucket}")
            if write_path != path:
                files.rename(self.spark, write_path, path)
        return path
