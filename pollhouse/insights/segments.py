"""Segmenting actors by their mix of event types."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.operators.cumulative import add_preceding_sums
from pollhouse.operators.lookup import Lookup
from pollhouse.storage.scratch import checkpoint, checkpoint_with_metrics

_PROFILES_PER_TASK = 500_000
_MIN_TASKS = 8
_MAX_FIT_ATTEMPTS = 10


def segment_actors(events: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Every login with its ``total_events`` and its ``segment``, by k-means over its shares of each event type.

    Most actors have one of a few profiles, so the distinct profiles are clustered, weighted by their actors.
    They are laid out by content first, which makes the grouping the same on any cluster and for any file layout.
    """
    actors, types = _build_actor_profiles(events)
    profiles, size = checkpoint_with_metrics(
        actors.groupBy("profile").count(), profiles="count(*)"
    )
    k = min(segments, size["profiles"])
    if k < 2:
        return actors.selectExpr("actor_login", "total_events", "0 AS segment")

    tasks = max(_MIN_TASKS, math.ceil(size["profiles"] / _PROFILES_PER_TASK))
    laid_out = profiles.repartition(tasks, "profile").sortWithinPartitions("profile")
    model = _fit_kmeans(
        laid_out.withColumn("features", _to_sparse_vector("profile", types)), k, seed
    )
    assigned = model.transform(
        actors.withColumn("features", _to_sparse_vector("profile", types))
    )
    return assigned.selectExpr("actor_login", "total_events", "prediction AS segment")


def _build_actor_profiles(events: DataFrame) -> tuple[DataFrame, int]:
    """Every login's ``total_events`` and ``profile``, a sparse vector of its types' shares, and the number of types."""
    attributed = events.filter("actor_login IS NOT NULL AND event_type IS NOT NULL")
    counts = checkpoint(attributed.groupBy("actor_login", "event_type").count())
    types = counts.groupBy("event_type").agg(
        F.count("*").alias("actors"), F.lit(1).alias("one")
    )
    numbered = add_preceding_sums(
        types,
        [],
        ["event_type"],
        F.shiftright(F.hash("event_type"), 20),
        {"index": "one"},
    )
    index = Lookup(numbered, "event_type", "actors")
    shares = "transform(entries.count, count -> count / total_events)"
    actors = (
        index.attach(counts, "int(index) AS index", spread_by="actor_login")
        .groupBy("actor_login")
        .agg(
            F.sum("count").alias("total_events"),
            F.expr("sort_array(collect_list((index, count))) AS entries"),
        )
        .selectExpr(
            "actor_login",
            "total_events",
            f"struct(entries.index AS indices, {shares} AS values) AS profile",
        )
    )
    return checkpoint(actors), index.size


def _to_sparse_vector(profile: str, size: int) -> Column:
    """No SQL function builds a sparse vector, but the JSON reader can."""
    fields = F.expr(
        f"struct(struct(0 AS type, {size} AS size, {profile}.indices, {profile}.values) AS vector)"
    )
    return F.from_json(
        F.to_json(fields), StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]


def _fit_kmeans(profiles: DataFrame, k: int, seed: int) -> KMeansModel:
    """A model that uses all ``k`` segments. A start that leaves one empty is replaced by random distinct profiles."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        start = "random" if attempt else "k-means||"
        means = KMeans(
            k=k, seed=seed + attempt, initMode=start, maxIter=100, weightCol="count"
        )
        model = means.fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means left a segment empty in {_MAX_FIT_ATTEMPTS} attempts")
