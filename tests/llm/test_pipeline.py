"""Test the pipeline on a corpus seeded with one case per stage. All texts and labels are synthetic."""

import random

import pytest

import corpus_pipeline
from pollhouse.storage.scratch import checkpoint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

TOXIC = set(range(30))
COPIES = {201, 202}
LEAK = 203


def write_folder(spark, data_dir, documents, labels, benchmark):
    documents = make_df(
        spark, "lang string, doc_id long, text string, source string", documents
    )
    with_conflicting_columns(documents).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 30)
    texts = [
        random_text(rng, 80) + " you idiot" * (doc_id in TOXIC) for doc_id in range(201)
    ]
    texts += [
        texts[200],
        edited(rng, texts[200], 1),
        f"{random_text(rng, 50)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (rng.choice(["en", None]), i, text, rng.choice(["src0", "src1", None]))
        for i, text in enumerate(texts)
    ]
    rows += [rows[100], ("en", None, "no id", "src0")]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(5, 150)]
    return write_folder(
        spark, tmp_path_factory.mktemp("planted"), rows, labels, [(1, benchmark_text)]
    )


def test_stages_filter_expected_documents_and_match_full_run(spark, planted_dir):
    source_df = docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == source_df.dtypes and set(docs_df.collect()) <= set(
            source_df.collect()
        )
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")])

    non_toxic_ids = set(range(LEAK + 1 + len(EDGE_CASE_TEXTS))) - TOXIC
    assert ids_by_stage[:3] == [
        sorted([*non_toxic_ids, 100]),
        sorted(non_toxic_ids - COPIES),
        sorted(non_toxic_ids - COPIES - {LEAK}),
    ]
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2])
        and len(ids_by_stage[3]) > len(ids_by_stage[2]) / 2
    )

    output_rows = collect_sorted(corpus_pipeline.run(spark, planted_dir))
    assert [row[0] for row in output_rows] == ids_by_stage[3]
    assert [row[1] for row in output_rows] == [
        0,
        *(start + n_tokens for _, start, n_tokens, _ in output_rows[:-1]),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [], [])).collect()
        == []
    )
