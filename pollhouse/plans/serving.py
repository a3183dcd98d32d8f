"""Read-only access to warehouse tables and models."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from pollhouse.functions.times import time_literal
from pollhouse.models.catalog import MODELS, STORED_SPECS, compute_model, mart_table
from pollhouse.storage.warehouse import Warehouse


class ServedModel(NamedTuple):
    """A model's rows and their origin: its ``mart`` table or the ``raw`` stored tables."""

    rows: DataFrame
    origin: str


def serve_model(warehouse: Warehouse, name: str) -> ServedModel:
    """Return the materialized mart, even if stale, or compute the model if its mart is missing or empty.

    Both paths return the same columns. Views and stored tables are always up to date.
    """
    if name in MODELS and MODELS[name].kind == "table":
        table = mart_table(warehouse, name)
        if table.exists() and not (mart_df := table.read()).isEmpty():
            return ServedModel(mart_df, "mart")
    return ServedModel(compute_model(warehouse, name), "raw")


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the stored tables and models, binding ``parameters`` to its ``:name`` markers.

    Values are never interpolated into the statement. Timestamps are in UTC. Invalid SQL raises an exception.
    """
    for name in (*STORED_SPECS, *MODELS):
        if re.search(rf"\b{name}\b", statement, re.IGNORECASE):
            serve_model(warehouse, name).rows.createOrReplaceTempView(name)
    bind_values = {
        name: time_literal(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return warehouse.spark.sql(statement, bind_values)
