"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É é ß 漢字 🙂\u00a0x\x00y",
    "a " * 3000,
    "z" * 5000,
    "A.b,C;d-e f",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "score",
    "size",
    "start",
    "domain",
    "epoch",
    "n_tokens",
    "component",
    "host",
    "row",
    "toxic",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, with extra columns that collide with internal column names."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def max_text_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(
    rng: random.Random, text: str, num_edits: int, vocabulary: int = 5000
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocabulary)}"
    return " ".join(words)


def brute_force_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
