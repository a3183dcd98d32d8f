"""Story popularity prediction using features available at posting time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.text import link_domain, words
from pollhouse.functions.times import time_literal
from pollhouse.models.marts import POPULAR_SCORE
from pollhouse.operators.logistic import fit_logistic

# Bounds on log2 of the hashed feature dimension, which targets about eight buckets per distinct term.
_FEWEST_BITS, _MOST_BITS = 12, 22

# The L2 penalty applies to the summed loss, so its effect shrinks as the training set grows.
_REGULARIZATION_STRENGTH = 4.0

_TOLERANCE = 1e-4

# MLlib sends the full gradient to the driver on every iteration. Above 1 MB, fit the same model in shards.
_MOST_DRIVER_WEIGHTS = 2**17

# Task results are summed in nondeterministic order; rounding keeps the output reproducible.
_DECIMAL_PLACES = 6


def predict_popularity(stories: DataFrame, split_at: datetime) -> DataFrame:
    """Train on stories posted before ``split_at`` and score the rest.

    Returns ``hn_id``, the ``popular`` label and a ``probability`` predicted only from the title, link, author,
    type and posting time. If the training set has a single class, the probability is its positive rate.
    """
    examples = _build_labeled_examples(stories)
    is_train = F.col("time_posted") < time_literal(split_at)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)

    train_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(popular)"
    ).first()
    if positive_count in (0, train_count):
        return test_df.select(
            "hn_id",
            "popular",
            F.lit(positive_count / max(train_count, 1)).alias("probability"),
        )
    predictions = _train_and_score(train_df, train_count, test_df)
    return predictions.select(
        "hn_id", "popular", F.round("probability", _DECIMAL_PLACES).alias("probability")
    )


def _build_labeled_examples(stories: DataFrame) -> DataFrame:
    """Build the label and ``terms`` (title words plus one per attribute) for stories with a score and posting time."""
    attribute_terms = F.expr(r"""array(
            'site=' || regexp_replace(lower(domain), r'^www\.|[:?#].*', ''),
            'author=' || nvl(author, ''),
            'type=' || nvl(story_type, ''),
            'daypart=' || (hour(time_posted) div 6),
            'weekend=' || (weekday(to_date(time_posted)) >= 5)
        )""")
    return (
        stories.filter("score IS NOT NULL AND time_posted IS NOT NULL")
        .withColumn("domain", link_domain("url"))
        .withColumn("terms", F.concat(words(F.expr("nvl(title, '')")), attribute_terms))
        .selectExpr(
            "hn_id",
            "time_posted",
            "terms",
            f"score >= {POPULAR_SCORE} AS popular",
            "double(popular) AS label",
        )
    )


def _train_and_score(
    train_df: DataFrame, train_count: int, test_df: DataFrame
) -> DataFrame:
    """Fit a logistic regression on the ``train_count`` rows of ``train_df`` and add ``probability`` to ``test_df``."""
    vocab_size, total_terms = (
        train_df.select(F.explode("terms"))
        .agg(F.approx_count_distinct("col"), F.count("*"))
        .first()
    )
    num_features = 2 ** min(
        max((8 * vocab_size).bit_length() - 1, _FEWEST_BITS), _MOST_BITS
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    train_df = hashing_tf.transform(train_df)
    test_df = hashing_tf.transform(test_df)
    if num_features > _MOST_DRIVER_WEIGHTS:
        model = fit_logistic(
            train_df,
            num_features,
            total_terms,
            _REGULARIZATION_STRENGTH / train_count,
            _TOLERANCE,
        )
        return test_df.withColumn(
            "probability", model.probability(test_df.sparkSession, "features")
        )
    regression = LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / train_count,
        standardization=False,
        tol=_TOLERANCE,
    )
    return (
        regression.fit(train_df)
        .transform(test_df)
        .withColumn("probability", vector_to_array("probability")[1])
    )
