"""Schema and constraint enforcement for warehouse tables, which Parquet does not provide."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import time_literal
from pollhouse.operators.lookup import Lookup
from pollhouse.operators.merge import find_existing_rows
from pollhouse.schemas import Field, TableSpec


class Rule(NamedTuple):
    """A column constraint. ``broken`` is a SQL predicate that is true, never null, for violating rows."""

    column: str
    name: str
    broken: str
    message: str


def conform(
    batch_df: DataFrame, spec: TableSpec, load_time: datetime, *passthrough_columns: str
) -> DataFrame:
    """Cast a batch to the table schema, retaining ``passthrough_columns``.

    Defaults apply only to missing columns. Nulls in existing columns are preserved.
    """
    batch_columns = set(batch_df.columns)

    def get_default(field: Field) -> Column:
        return time_literal(load_time) if field.load_stamp else F.lit(field.default)

    filled_df = batch_df.withColumns(
        {
            field.name: get_default(field)
            for field in spec.fields
            if field.name not in batch_columns
        }
    )
    return filled_df.selectExpr(
        *passthrough_columns,
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in spec.fields
        ),
    )


def row_rules(spec: TableSpec) -> list[Rule]:
    """Build the row-level not-null and maximum length constraints for a table."""
    rules = []
    for field in spec.fields:
        name, max_length = field.name, field.max_length
        if field.required:
            rules.append(Rule(name, "not_null", f"{name} IS NULL", f"{name} is null"))
        if max_length is not None:
            too_long = f"nvl(length({name}), 0) > {max_length}"
            rules.append(
                Rule(
                    name,
                    "too_long",
                    too_long,
                    f"{name} is over {max_length} characters",
                )
            )
    return rules


def refusal(spec: TableSpec) -> Column:
    """Return the message for the first constraint a row violates, or null if it violates none."""
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.message}'" for rule in row_rules(spec)
    )
    return F.expr(f"CASE {cases} END")


def find_violations(
    batch_df: DataFrame, target_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return ``target``, ``seq``, ``column_name`` and ``rule`` for each constraint violation in a batch.

    Checks the row-level constraints on the batch's columns, plus ``stored_key`` (the key exists in the target
    table) and ``repeated_key`` (the key appears earlier in the batch). Null keys never match.
    """
    (key,) = spec.key
    existing_keys_df = find_existing_rows(
        target_df.select(key), batch_df, [key]
    ).selectExpr(key, "true AS is_stored")
    key_stats_df = batch_df.groupBy(key).agg(
        F.expr("min(seq) AS first_seq"), F.expr("count(*) AS copies")
    )
    lookup = Lookup(key_stats_df.join(existing_keys_df, key, "left"), key, "copies")

    rules = [
        *(rule for rule in row_rules(spec) if rule.column in batch_df.columns),
        Rule(key, "stored_key", "is_stored IS TRUE", f"{key} is stored already"),
        Rule(
            key,
            "repeated_key",
            f"{key} IS NOT NULL AND seq > first_seq",
            f"{key} is repeated",
        ),
    ]
    rule_structs = ", ".join(
        f"struct('{rule.column}', '{rule.name}', {rule.broken})" for rule in rules
    )
    return (
        lookup.attach(batch_df, "first_seq", "is_stored", spread_by="seq")
        .selectExpr(
            f"'{spec.name}' AS target",
            "seq",
            f"inline(array({rule_structs})) AS (column_name, rule, broken)",
        )
        .filter("broken")
        .drop("broken")
    )
