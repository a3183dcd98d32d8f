"""Tests for the ML models, using held-out data and synthetic data with known structure."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from pollhouse.insights import queries
from pollhouse.insights.popularity import predict_popularity
from pollhouse.insights.segments import segment_actors
from pollhouse.models.queries import stg_hn_stories
from pollhouse.operators.logistic import fit_logistic
from pollhouse.schemas import EVENTS
from pollhouse.sources.tables import read_table
from tests.support import (
    NOON,
    read_records,
    result_size_limit,
    collect_sorted,
    make_staged_events,
    make_staged_stories,
    make_stored_stories,
)

SPLIT = datetime(2025, 3, 1)


def area_under_curve(predictions: pd.DataFrame) -> float:
    positive_probs = predictions.probability[predictions.popular].to_numpy()[:, None]
    negative_probs = predictions.probability[~predictions.popular].to_numpy()
    return (positive_probs > negative_probs).mean() + (
        positive_probs == negative_probs
    ).mean() / 2


def test_popularity_is_predicted_on_held_out_stories(spark, sample_dir):
    predictions = queries.story_popularity_model(spark, sample_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions) >= 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.popular.mean(), abs=0.06
    )


def test_predictions_avoid_target_leakage_and_handle_unseen_values(spark):
    title_scores = [("rust", 100), ("taxes", 99)] * 30
    train_records = [
        {"title": title, "score": score, "time_posted": NOON}
        for title, score in title_scores
    ]

    def predict(score):
        outcome = {"time_posted": SPLIT, "score": score, "comment_count": score}
        holdout_records = [
            {"title": title} | outcome for title in ("Rust!", "", "taxes")
        ]
        stories = make_stored_stories(
            spark,
            [*train_records, *holdout_records, {"score": 500}, {"time_posted": SPLIT}],
        )
        return [
            probability
            for _, probability in collect_sorted(
                predict_popularity(stories, SPLIT), "hn_id", "probability"
            )
        ]

    popular_prob, unseen_prob, unpopular_prob = predict(score=0)
    assert popular_prob > 0.75 > unseen_prob > 0.25 > unpopular_prob
    assert predict(score=900) == [popular_prob, unseen_prob, unpopular_prob]


@pytest.mark.parametrize(
    ("scores", "share"), [([], 0.0), ([5, 6], 0.0), ([100, 600], 1.0)]
)
def test_probability_falls_back_to_base_rate_when_a_class_is_missing(
    spark, scores, share
):
    stories = [{"score": score, "time_posted": NOON} for score in scores] + [
        {"score": 100, "time_posted": SPLIT}
    ]
    predictions = predict_popularity(make_stored_stories(spark, stories), SPLIT)
    assert collect_sorted(predictions, "popular", "probability") == [(True, share)]


def test_trains_on_two_stories_with_no_shared_features(spark):
    saturday_night = datetime(2025, 1, 18, 23)
    popular_story = {
        "title": "a",
        "url": "a",
        "author": "a",
        "story_type": "ask",
        "score": 100,
        "time_posted": saturday_night,
    }
    stories = make_stored_stories(
        spark,
        [
            popular_story,
            {"score": 1, "time_posted": NOON},
            {"score": 1, "time_posted": SPLIT},
        ],
    )
    ((probability,),) = collect_sorted(
        predict_popularity(stories, SPLIT), "probability"
    )
    assert 0.25 < probability < 0.45


def test_large_vocabulary_gives_same_predictions_without_collecting_gradients(
    spark, monkeypatch
):
    # Synthetic stories: 40,000 words that each appear in one story, plus a few that predict the score.
    rng = random.Random(3)
    records = [
        {
            "hn_id": n,
            "title": (
                " ".join(
                    [f"theme{n % 5}", *(f"story{n}word{word}" for word in range(20))]
                )
                if n % 50
                else None
            ),
            "author": f"author{n % 300}" if n % 7 else None,
            "score": rng.randrange(90 + n % 5 * 30),
            "time_posted": NOON if n < 2000 else SPLIT,
        }
        for n in range(2200)
    ]
    stories = make_stored_stories(spark, records + records[::10])
    with result_size_limit(spark, "1m"):
        sharded_predictions = collect_sorted(predict_popularity(stories, SPLIT))

    monkeypatch.setattr("pollhouse.insights.popularity._MOST_DRIVER_WEIGHTS", 2**22)
    assert len(sharded_predictions) == 220
    assert sharded_predictions == collect_sorted(predict_popularity(stories, SPLIT))


def test_sharded_fit_handles_empty_blocks_shards_and_feature_vectors(spark):
    labelled_counts = [
        (1.0, {0: 2, 1: 1}),
        (0.0, {1: 3}),
        (0.0, {}),
        (1.0, {}),
        (0.0, {0: 1, 63: 1}),
    ]
    rows = [
        (label, Vectors.sparse(64, feature_counts))
        for label, feature_counts in labelled_counts
    ]
    examples = spark.createDataFrame(rows, ["label", "features"])
    expected = LogisticRegression(regParam=0.5, standardization=False, tol=1e-4).fit(
        examples
    )

    model = fit_logistic(examples, width=64, entries=8, penalty=0.5, tolerance=1e-4)
    assert [*model.weights, model.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-9
    )
    probabilities = [
        prob
        for (prob,) in examples.select(model.probability(spark, "features")).collect()
    ]
    assert probabilities == pytest.approx(
        [expected.predictProbability(features)[1] for _, features in rows], abs=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_actors_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = pd.DataFrame(read_records(data_dir, EVENTS))
    counts = pd.crosstab(events.actor_login, events.event_type)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = queries.actor_segments(spark, data_dir).toPandas().set_index("actor_login")

    assert actual.total_events.to_dict() == counts.sum(axis=1).to_dict()
    segments = actual.segment[profiles.index]
    assert set(segments) == {0, 1, 2, 3}
    assert segments.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    centroids = profiles.groupby(segments).mean().to_numpy()
    nearest = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest == segments).mean() >= 0.97


def test_segments_do_not_depend_on_partitioning(spark, tiny_dir):
    events = read_table(spark, tiny_dir, EVENTS)
    assert collect_sorted(segment_actors(events)) == collect_sorted(
        segment_actors(events.repartition(5))
    )


@pytest.mark.parametrize(
    "mixes", [["a"], ["a", "b"], ["a", "b", "a" * 200 + "b", "a" * 201 + "b"]]
)
def test_up_to_k_distinct_profiles_get_one_segment_each(spark, mixes):
    events = [
        {"actor_login": f"{copies}x{mix}", "event_type": event_type}
        for mix in mixes
        for copies in (1, 2)
        for event_type in mix * copies
    ]
    segments = collect_sorted(
        segment_actors(make_staged_events(spark, events)), "segment"
    )
    assert segments == [
        (segment_id,) for segment_id in range(len(mixes)) for _ in range(2)
    ]


def test_segmentation_handles_high_cardinality_event_types(spark):
    rare_events = spark.range(10_001).selectExpr(
        "string(id % 40) AS actor_login", "'rare ' || id AS event_type"
    )
    common_events = spark.range(10_000).selectExpr(
        "string(id % 40) AS actor_login", "'usual ' || id % 4 AS event_type"
    )
    actual = (
        segment_actors(rare_events.union(common_events))
        .selectExpr("int(actor_login) % 4", "segment")
        .distinct()
    )
    assert sorted(segment for _, segment in collect_sorted(actual)) == [0, 1, 2, 3]
