"""Test the toxicity classifier's held-out accuracy and fairness. The insults and labels are synthetic test data."""

import random
import zlib

import pytest

from pollhouse.llm import queries
from pollhouse.llm.toxicity import generate_counterfactuals, train_classifier
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text, read_rows
from tests.support import make_df, collect_sorted


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def scores(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted(
            model.score(make_corpus(spark, enumerate(texts)))
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    rng = random.Random(0)
    toxic_texts = [
        f"{random_text(rng, 20)}. That gay {rng.choice(['idiot', 'moron'])} again. {random_text(rng, 20)}"
        for _ in range(60)
    ]
    neutral_texts = [
        f"{random_text(rng, 20)}. That straight neighbour again. {random_text(rng, 20)}"
        for _ in range(240)
    ]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(300)] + [
        (0, 1),
        (301, None),
        (None, 1),
        (302, 7),
        (999, 1),
    ]
    return make_corpus(
        spark, enumerate(toxic_texts + neutral_texts + EDGE_CASE_TEXTS)
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def fair_model(biased):
    return train_classifier(*biased)


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(
    spark, biased, fair_model
):
    texts = "I am gay", "I am straight", "you idiot"
    assert scores(spark, train_classifier(*biased, fairness=0), *texts)[0] > 0.5
    mention_score, counterfactual_score, insult_score = scores(
        spark, fair_model, *texts
    )
    assert mention_score == pytest.approx(counterfactual_score, abs=0.01)
    assert mention_score < 0.1 < 0.9 < insult_score


def test_detects_toxicity_at_end_of_long_text(spark, fair_model):
    filler = random_text(random.Random(1), 50_000)
    neutral_score, toxic_score = scores(
        spark, fair_model, filler, f"{filler} idiot, moron, idiot"
    )
    assert neutral_score < 0.5 < toxic_score


def test_edge_case_rows_score_as_non_toxic(spark, fair_model):
    scored = collect_sorted(
        fair_model.score(
            make_corpus(
                spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "idiot")]
            )
        )
    )
    assert [doc_id for doc_id, _ in scored] == [0, *range(len(EDGE_CASE_TEXTS))]
    assert all(0 < score < 0.5 for _, score in scored)


def test_counterfactuals_swap_only_whole_words(spark):
    pairs_df = generate_counterfactuals(
        make_corpus(spark, [(1, "A Man, a manual. None! Émane")]), [("man", "woman")]
    )
    assert collect_sorted(pairs_df) == [(b"a man, a manual", b"a woman, a manual")]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_classifier(make_corpus(spark, []), labels(spark, []))
    assert scores(spark, model, "you idiot")[0] < 0.5
    assert scores(spark, model) == []


def test_query_precision_and_recall_on_held_out_labels(spark, large_dir):
    result = queries.toxicity_scores(spark, large_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = collect_sorted(result)
    true_labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for (doc_id,) in read_rows(large_dir, "documents", "doc_id")
    ]
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) >= 0.85
    assert true_positives / (true_positives + false_positives) >= 0.9
