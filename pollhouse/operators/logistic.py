"""L2-regularized logistic regression for models too large to collect the gradient on the driver at every step.

Examples are split into blocks and weights into shards, one per partition. At each step, the shards send every
block the weights it uses and receive its partial gradient. The driver collects only the loss and inner products.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pollhouse.operators.descent import HISTORY_SIZE, Point, minimize
from pollhouse.storage.scratch import shared_folder

# Approximate task sizes: feature occurrences per block, and weights (with their optimizer vectors) per shard.
_ENTRIES_PER_BLOCK = 4_000_000
_WEIGHTS_PER_SHARD = 2**18
_MIN_SHARDS = 4

_STEPS_PER_CHECKPOINT = 10

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (destination partition, (source partition, payload))
_Message = tuple[int, tuple[int, Any]]

# Cached values are pickled with a reference to their class, so it must be importable on every executor.
_Block = _Shard = SimpleNamespace


class LogisticModel(NamedTuple):
    """A fitted model with one weight per feature and an intercept."""

    weights: np.ndarray
    intercept: float

    def probability(self, spark: SparkSession, features_col: str) -> Column:
        """Return the predicted probability of label 1 for a column of sparse vectors."""
        weights = spark.sparkContext.broadcast(self.weights)
        intercept = self.intercept

        @F.arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            sizes, indices, values = _flatten(vectors)
            row_indices = np.repeat(np.arange(len(sizes)), sizes)
            return pa.array(
                _sigmoid(
                    np.bincount(
                        row_indices, weights.value[indices] * values, len(sizes)
                    )
                    + intercept
                )
            )

        return probability(features_col)


def fit_logistic(
    examples: DataFrame, width: int, entries: int, penalty: float, tolerance: float
) -> LogisticModel:
    """Fit a model that predicts ``label`` from ``features``, sparse vectors of ``width`` integer counts.

    Both labels, 0 and 1, must be present.
    The model matches MLlib's ``LogisticRegression(regParam=penalty, standardization=False, tol=tolerance)``.
    ``entries`` estimates the sum of all counts and is only used to size tasks. Weights are collected once, at the end.
    """
    spark = examples.sparkSession
    shared_folder(spark)
    block_count = max(
        math.ceil(entries / _ENTRIES_PER_BLOCK), spark.sparkContext.defaultParallelism
    )
    shard_count = max(math.ceil(width / _WEIGHTS_PER_SHARD), _MIN_SHARDS)

    training_df = examples.select("label", "features").repartition(block_count)
    packed = training_df.mapInArrow(
        partial(_pack, width), "labels binary, lengths binary, features binary"
    )
    blocks = (
        packed.rdd.mapPartitionsWithIndex(
            lambda number, batches: ((number, batch) for batch in batches)
        )
        .partitionBy(block_count, int)
        .mapPartitions(
            partial(_build_block, width, shard_count), preservesPartitioning=True
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    initial_shards = (
        blocks.flatMap(lambda pair: _send_feature_stats(*pair))
        .partitionBy(shard_count, int)
        .mapPartitionsWithIndex(
            partial(_build_shard, width, penalty), preservesPartitioning=True
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached_rdds = [initial_shards]

    def move(origin: Point, mix: np.ndarray) -> Point:
        weights = origin.vectors.flatMap(lambda pair: _send_weights(mix, *pair))
        gradients = _route_messages(weights, blocks, _send_gradient, keyed_alike=False)
        shards = _route_messages(
            gradients, origin.vectors, partial(_take_step, mix), keyed_alike=True
        )
        for cached_rdd in cached_rdds:
            if cached_rdd is not origin.vectors:
                cached_rdd.unpersist()
        cached_rdds[:] = origin.vectors, shards.persist(StorageLevel.MEMORY_AND_DISK)
        steps = origin.steps + 1
        if steps and steps % _STEPS_PER_CHECKPOINT == 0:
            shards.checkpoint()
        values, products = zip(
            *shards.values().map(lambda s: (s.value, s.vectors @ s.vectors.T)).collect()
        )
        shards.cleanShuffleDependencies()
        return Point(sum(values), sum(products), shards, steps)

    try:
        initial_point = move(
            Point(math.inf, np.empty((0, 0)), initial_shards, steps=-1), np.empty(0)
        )
        fitted = minimize(initial_point, move, tolerance).vectors.values()
        weights, offset = np.zeros(width + 1), 0.0
        for features, shard_weights, shift in fitted.map(
            lambda s: (s.features, *_weights(s, s.position))
        ).collect():
            weights[features] = shard_weights
            offset += shift
        return LogisticModel(weights[:width], float(weights[width] + offset))
    finally:
        for rdd in (blocks, *cached_rdds):
            rdd.unpersist()


def _route_messages(
    messages: RDD,
    targets: RDD,
    handler: Callable[[int, Any, dict], Iterable],
    keyed_alike: bool,
) -> RDD:
    """Call ``handler`` with each partition's index, its block or shard, and its messages keyed by sender.

    Only the messages are shuffled. They are sorted by sender so that sums do not depend on arrival order.
    """

    def process_partition(number: int, pairs: Iterator[tuple]) -> Iterator:
        values = [value for _, value in pairs]
        received = dict(sorted(value for value in values if isinstance(value, tuple)))
        for value in values:
            if isinstance(value, SimpleNamespace):
                yield from handler(number, value, received)

    shuffled_messages = messages.partitionBy(targets.getNumPartitions(), int)
    return targets.union(shuffled_messages).mapPartitionsWithIndex(
        process_partition, preservesPartitioning=keyed_alike
    )


def _flatten(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of entries in each sparse vector, and the concatenated indices and values."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def _pack(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of flat arrays, adding an intercept feature at index ``width`` to every example."""
    for batch in batches:
        sizes, indices, values = _flatten(batch["features"])
        counts = values.astype(np.int64)
        ends = np.append(0, counts.cumsum())[sizes.cumsum()]
        features = np.insert(np.repeat(indices, counts), ends, width)
        arrays = {
            "labels": batch["label"].to_numpy(),
            "lengths": np.diff(ends, prepend=0) + 1,
            "features": features,
        }
        yield pa.record_batch(
            {name: [array.astype(np.int32).tobytes()] for name, array in arrays.items()}
        )


def _build_block(
    width: int, shard_count: int, pairs: Iterator[tuple[int, Row]]
) -> Iterator[tuple[int, _Block]]:
    """Concatenate examples into a block. ``entries`` index the sorted ``features``, which ``cuts`` split by shard."""
    if pairs := list(pairs):
        block_ids, batches = zip(*pairs)
        labels, lengths, feature_ids = (
            np.frombuffer(b"".join(column), np.int32) for column in zip(*batches)
        )
        is_present = np.bincount(feature_ids) > 0
        features = np.flatnonzero(is_present).astype(np.int32)
        cuts = np.searchsorted(
            features, np.arange(1, shard_count) * width // shard_count
        )
        entries = is_present.cumsum(dtype=np.int32)[feature_ids] - 1
        yield block_ids[0], _Block(
            labels=labels,
            lengths=lengths,
            entries=entries,
            features=features,
            cuts=cuts,
        )


def _send_feature_stats(number: int, block: _Block) -> Iterator[_Message]:
    """Send each shard its features' ids, sums and sums of squares, plus the block's example and positive counts."""
    # Repeated features are adjacent. The intercept separates examples, unless it is an example's only feature.
    run_starts = np.diff(block.entries, prepend=-1) != 0
    run_starts[block.lengths.cumsum()[:-1]] = True
    counts = np.diff(np.flatnonzero(run_starts), append=len(run_starts))
    sums, squares = (
        np.bincount(block.entries[run_starts], counts**power) for power in (1, 2)
    )
    for shard_id, stats in enumerate(
        zip(*(np.split(array, block.cuts) for array in (block.features, sums, squares)))
    ):
        yield shard_id, (number, (*stats, len(block.labels), int(block.labels.sum())))


def _build_shard(
    width: int, penalty: float, number: int, messages: Iterator[_Message]
) -> list[tuple[int, _Shard]]:
    """Build the shard for a range of observed features. ``routes`` maps each block to the local indices it uses.

    The optimizer works on features centered by ``mean`` and multiplied by ``scale``. ``position``, ``vectors`` and
    ``value`` are this shard's part of its state. Weights start at zero, and the intercept at the log-odds of label 1.
    """
    block_stats = dict(content for _, content in messages)
    feature_ids, sums, squares, sizes, positives = zip(*block_stats.values())
    example_count = sum(sizes)
    positive_count = sum(positives)
    features, indices = np.unique(np.concatenate(feature_ids), return_inverse=True)
    routes = dict(
        zip(
            block_stats,
            np.split(
                indices.astype(np.int32), np.cumsum([len(ids) for ids in feature_ids])
            ),
        )
    )
    sums, squares = (
        np.bincount(indices, np.concatenate(partial_sums))
        for partial_sums in (sums, squares)
    )
    mean = sums / example_count
    stddev = np.sqrt((squares - sums * mean) / (example_count - 1))
    scale = np.divide(1, stddev, out=np.zeros(len(features)), where=stddev > 0)

    is_intercept = features == width
    mean[is_intercept], scale[is_intercept] = 0, 1
    shard = _Shard(
        features=features,
        routes=routes,
        examples=example_count,
        mean=mean,
        scale=scale,
        penalty=~is_intercept * penalty,
        position=is_intercept
        * math.log(positive_count / (example_count - positive_count)),
        vectors=np.empty((0, len(features))),
        value=math.inf,
    )
    return [(number, shard)]


def _weights(shard: _Shard, position: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights on the original feature scale, and the intercept adjustment for mean centering."""
    weights = position * shard.scale
    return weights, -(weights @ shard.mean)


def _send_weights(mix: np.ndarray, number: int, shard: _Shard) -> Iterator[_Message]:
    weights, shift = _weights(shard, shard.position + mix @ shard.vectors)
    for block_id, indices in shard.routes.items():
        yield block_id, (number, (weights[indices], shift))


def _send_gradient(
    number: int, block: _Block, received: dict[int, tuple]
) -> Iterator[_Message]:
    """Send each shard its slice of the block's gradient and the total error. Only shard 0 gets the total loss."""
    weights, shifts = zip(*received.values())
    starts = block.lengths.cumsum() - block.lengths
    margins = np.add.reduceat(np.concatenate(weights)[block.entries], starts) + sum(
        shifts
    )
    errors = _sigmoid(margins) - block.labels
    total_error = errors.sum()
    loss = np.logaddexp(0, np.where(block.labels, -margins, margins)).sum()
    gradient = np.bincount(block.entries, np.repeat(errors, block.lengths))
    for shard_id, partial_gradient in enumerate(np.split(gradient, block.cuts)):
        yield shard_id, (
            number,
            (partial_gradient, total_error, 0.0 if shard_id else loss),
        )


def _take_step(
    mix: np.ndarray, number: int, shard: _Shard, received: dict[int, tuple]
) -> list[tuple[int, _Shard]]:
    step = mix @ shard.vectors
    position = shard.position + step
    weights, _ = _weights(shard, position)
    partial_gradients, errors, losses = zip(*received.values())
    gradient_sum = -sum(errors) * shard.mean
    for block_id, partial_gradient in zip(received, partial_gradients):
        gradient_sum[shard.routes[block_id]] += partial_gradient
    gradient = (gradient_sum / shard.examples + shard.penalty * weights) * shard.scale
    history = (
        [step, gradient - shard.vectors[0], *shard.vectors[1:]] if len(mix) else []
    )
    vectors = np.array([gradient, *history[: 2 * HISTORY_SIZE]])
    value = sum(losses) / shard.examples + shard.penalty @ weights**2 / 2
    return [
        (
            number,
            _Shard(
                **vars(shard)
                | {"position": position, "vectors": vectors, "value": value}
            ),
        )
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
