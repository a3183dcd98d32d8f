"""Transformation job that publishes the views and rebuilds the marts."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from pollhouse.models.catalog import MODELS, STORED_SPECS, mart_table
from pollhouse.operators.summaries import union_by_name
from pollhouse.plans.outcome import Outcome
from pollhouse.session import describe_error
from pollhouse.storage.warehouse import Warehouse


def publish_models(warehouse: Warehouse) -> Outcome:
    """Fully refresh every mart and register each model as a temp view under its name.

    Each model starts as soon as its inputs are published. A failed model and its downstream models keep their
    previous tables; the others are still rebuilt. The report is evaluated lazily and has the ``model``,
    ``layer``, ``kind`` and ``row_count`` of each published model.
    """
    # Read each table once so that all models see the same snapshot, even during a concurrent load.
    input_names = {source for model in MODELS.values() for source in model.inputs}
    source_dfs = {
        name: warehouse.read(spec)
        for name, spec in STORED_SPECS.items()
        if name in input_names
    }
    futures: dict[str, Future[DataFrame]] = {}

    def resolve_input(name: str) -> DataFrame:
        return futures[name].result() if name in MODELS else source_dfs[name]

    def publish_model(name: str) -> DataFrame:
        model = MODELS[name]
        model_df = model.build(*map(resolve_input, model.inputs))
        if model.kind == "table":
            model_df = mart_table(warehouse, name).replace(model_df)
        model_df.createOrReplaceTempView(name)
        return warehouse.spark.table(name)

    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        for name in MODELS:
            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(publish_model), name
            )

    failures = {
        name: describe_error(future.exception())
        for name, future in futures.items()
        if future.exception()
    }
    count_dfs = [
        _row_count(name, future.result())
        for name, future in futures.items()
        if name not in failures
    ]
    return Outcome(
        "transform", union_by_name(count_dfs) if count_dfs else None, failures
    ).logged()


def _row_count(name: str, model_df: DataFrame) -> DataFrame:
    model = MODELS[name]
    return model_df.selectExpr(
        f"'{name}' AS model",
        f"'{model.layer}' AS layer",
        f"'{model.kind}' AS kind",
        "count(*) AS row_count",
    )
