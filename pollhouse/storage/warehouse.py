"""The warehouse directory containing stored tables, marts and job reports."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.schemas import QUALITY_TABLES, STORED_TABLES, TableSpec
from pollhouse.session import run_concurrently
from pollhouse.sources.tables import table_path
from pollhouse.storage import files, scratch
from pollhouse.storage.table import ParquetTable

_SEEDS_FILE = "seeds.json"


class Warehouse:
    """A collection of tables stored under ``root``.

    ``seeds`` maps table names to the paths of their initial Parquet data. It defaults to the seeds
    registered by :meth:`adopt`.
    """

    def __init__(
        self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        if seeds is None:
            seeds = json.loads(
                files.read_text(spark, f"{self.root}/{_SEEDS_FILE}") or "{}"
            )
        self._seeds = dict(seeds)
        self._tables: dict[str, ParquetTable] = {}

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, data_dir: str) -> Warehouse:
        """Create a warehouse at ``root`` seeded with the stored tables found in ``data_dir``, without copying them."""
        if files.exists(spark, root):
            raise FileExistsError(
                f"only a new warehouse can adopt tables, and {root} exists"
            )
        paths = {spec.name: table_path(data_dir, spec) for spec in STORED_TABLES}
        seeds = {
            name: files.qualify_path(spark, path)
            for name, path in paths.items()
            if files.exists(spark, path)
        }
        if not seeds:
            raise FileNotFoundError(f"{data_dir} has none of the stored tables")
        warehouse = cls(spark, root, seeds)
        files.write_text(
            spark, f"{warehouse.root}/{_SEEDS_FILE}", json.dumps(seeds, indent=2)
        )
        return warehouse

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, *specs: TableSpec
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory as a shallow clone of the given tables in ``data_dir``.

        The clone references the source files without copying them, and writes to it do not affect the source.
        """
        seeds = {spec.name: table_path(data_dir, spec) for spec in specs}
        return cls(spark, scratch.new_folder(spark, "warehouse"), seeds)

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return a handle to a declared table, including its hidden columns. The table need not exist yet."""
        if spec.name not in self._tables:
            table = ParquetTable(
                self.spark,
                f"{self.root}/{spec.name}",
                spec.ddl(hidden=True),
                spec.key,
                spec.bucket or "0",
                seed=self._seeds.get(spec.name),
                sort_columns={
                    f"{time_col}_day": f"to_date({time_col})"
                    for time_col in spec.pruned_by
                },
            )
            self._tables.setdefault(spec.name, table)
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a declared table, returning an empty DataFrame if it has not been created."""
        return _drop_hidden_columns(self.table(spec).read(), spec)

    def read_from_day(
        self, spec: TableSpec, time_col: str, start_date: Column
    ) -> DataFrame:
        """Read rows where ``time_col``, which must be in ``spec.pruned_by``, is on or after ``start_date``.

        Files with no matching rows are skipped. Seed files lack the date column and are fully scanned until compacted.
        """
        stored_date = F.col(f"{time_col}_day")
        pruned_df = (
            self.table(spec)
            .read()
            .filter(stored_date.isNull() | (stored_date >= start_date))
        )
        return _drop_hidden_columns(
            pruned_df.filter(F.to_date(time_col) >= start_date), spec
        )

    def mart(
        self,
        name: str,
        key: Sequence[str] = (),
        bucket: str = "0",
        schema: StructType | None = None,
    ) -> ParquetTable:
        """Return a handle to a derived table. ``schema`` defaults to that of the query that built it."""
        return ParquetTable(
            self.spark, f"{self.root}/marts/{name}", schema, key, bucket
        )

    def stream(
        self, spec: TableSpec, stream_name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the existing and future rows of an append-only table as the source for ``stream_name``."""
        return self.table(spec).stream(
            f"{self.progress_folder(stream_name)}.origin.json", files_per_batch
        )

    def superseded(self) -> list[str]:
        """List the table and mart directories that new readers no longer use, for a retention job to expire."""
        marts = (
            self.mart(path.rpartition("/")[2])
            for path in files.matching(self.spark, self.root, "marts/*")
        )
        tables = [*map(self.table, STORED_TABLES + QUALITY_TABLES), *marts]
        return [path for table in tables for path in table.superseded()]

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept under the warehouse root so that it moves with the tables."""
        return f"{self.root}/progress/{stream_name}"

    def create_tables(self, specs: Sequence[TableSpec] = STORED_TABLES) -> None:
        """Create missing tables with their declared schemas, leaving existing tables unchanged."""
        missing_tables = [
            table for table in map(self.table, specs) if not table.exists()
        ]
        run_concurrently(self.spark, *(table.create for table in missing_tables))


def _drop_hidden_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.drop(*(field.name for field in spec.hidden))
