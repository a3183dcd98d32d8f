"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, mixing and tokenization.

Every stage takes the Spark session, the output of the previous stage, and the data directory, which also contains
``labels`` and ``benchmark``. All stages except the last return a subset of their input rows with the same schema.

In every stage, rows with a null ``doc_id`` are dropped, rows with the same ``doc_id`` are filtered as one document,
null and empty texts are treated as clean, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pollhouse.llm.mixing import mix_sources
from pollhouse.llm.queries import (
    MIX_CONFIG,
    measure_contamination,
    read_corpus_table,
    toxicity,
    round_trip_tokens,
)
from pollhouse.llm.selection import one_row_each, with_ids, without_ids
from pollhouse.llm.similarity import find_near_duplicates
from pollhouse.session import build_session
from pollhouse.storage.scratch import checkpoint, new_folder, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by a classifier trained on the labelled documents."""
    return without_ids(
        docs,
        toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).filter(
            "predicted = 1"
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the lowest ``doc_id``, with ties broken by text descending."""
    return one_row_each(
        docs, find_near_duplicates(docs).members.filter("doc_id = component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return without_ids(
        docs,
        measure_contamination(
            docs, read_corpus_table(spark, sf_dir, "benchmark")
        ).filter("contaminated"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIX_CONFIG``, limited to one epoch to avoid reintroducing duplicates."""
    return with_ids(docs, mix_sources(docs, replace(MIX_CONFIG, max_epochs=1)).draws)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token files, by default to the shared directory, and return each document's location in them."""
    return round_trip_tokens(docs, path or new_folder(spark, "tokens"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is staged as Parquet and deleted once the next is written."""
    docs = read_corpus_table(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for _, stage in stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return checkpoint(docs)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn a folder's documents into token files.")
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the new folder for the token files")
    args = parser.parse_args()
    stages = [
        *STAGES[:-1],
        ("token_output", partial(write_token_files, path=args.output)),
    ]
    run(build_session(), args.data_dir, stages).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
