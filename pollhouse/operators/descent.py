"""Distributed L-BFGS. Vectors stay on the executors, and each step is chosen from their inner products alone.

The line search and convergence criteria match MLlib's, so both converge to the same solution.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import RDD

logger = logging.getLogger(__name__)

HISTORY_SIZE = 10

_MOST_STEPS, _MOST_TRIALS = 100, 10

# The optimizer has converged once the objective's change over this many steps is within tolerance.
_CONVERGENCE_STEPS = 20

# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _FLATNESS = 1e-4, 0.9


class Point(NamedTuple):
    """Optimizer state at a point: the objective ``value``, the distributed ``vectors`` and their inner ``products``.

    The vectors are the gradient followed by the history of (step, gradient difference) pairs, most recent first.
    """

    value: float
    products: np.ndarray
    vectors: RDD
    steps: int


# Takes a step from a point and returns the new point. The step is a linear combination of the origin's vectors.
Move = Callable[[Point, np.ndarray], Point]


class _LineSearchTrial(NamedTuple):
    length: float
    value: float
    slope: float


def minimize(point: Point, move: Move, tolerance: float) -> Point:
    """Minimize a smooth convex objective. Each ``move`` call starts from the previous call's origin or result."""
    recent_values = deque([math.inf], _CONVERGENCE_STEPS)
    value_tolerance = tolerance * abs(point.value)
    history_length, restarted = 0, False
    while point.steps < _MOST_STEPS:
        gradient_converged = math.sqrt(point.products[0, 0]) <= max(
            tolerance * abs(point.value), 1e-8
        )
        if (
            gradient_converged
            or abs(max(recent_values) - point.value) <= value_tolerance
        ):
            return point
        if next_point := _line_search(
            point, _search_direction(point.products, history_length), move
        ):
            point = next_point
            history_length = min(history_length + 1, HISTORY_SIZE)
            restarted = False
            recent_values.append(point.value)
        elif restarted:
            break
        else:
            history_length, restarted = 0, True
    logger.warning(
        "the descent stopped after %d steps, short of its tolerance", point.steps
    )
    return point


def _search_direction(products: np.ndarray, history_length: int) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion, as coefficients of the point's vectors."""
    coefficients = np.zeros(len(products))
    coefficients[0] = -1.0
    step_indices = range(1, 2 * history_length, 2)
    alphas = {}
    for i in step_indices:
        alphas[i] = products[i] @ coefficients / products[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    if history_length:
        coefficients *= products[1, 2] / products[2, 2]
    for i in reversed(step_indices):
        coefficients[i] += (
            alphas[i] - products[i + 1] @ coefficients / products[i, i + 1]
        )
    return coefficients


def _line_search(origin: Point, direction: np.ndarray, move: Move) -> Point | None:
    """Return a point along ``direction`` that satisfies the strong Wolfe conditions, or None if the search fails."""
    slope = origin.products[0] @ direction
    if not slope < 0:
        return None
    best = _LineSearchTrial(0.0, origin.value, slope)
    bracket_end = None
    step_length = 1.0 if origin.steps else 1 / math.sqrt(origin.products[0, 0])
    bracket_trials = zoom_trials = 0
    while (zoom_trials if bracket_end else bracket_trials) < _MOST_TRIALS:
        bracket_trials = bracket_trials + (bracket_end is None)
        zoom_trials = zoom_trials + (bracket_end is not None)
        point = move(origin, step_length * direction)
        trial = _LineSearchTrial(
            step_length, point.value, point.products[0, 1] / step_length
        )
        if (
            trial.value > origin.value + _DECREASE * step_length * slope
            or trial.value >= best.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= -_FLATNESS * slope:
            return point
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracket_end else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        step_length = (
            _cubic_interpolate(*sorted([best, bracket_end]))
            if bracket_end
            else 1.5 * step_length
        )
    return None


def _cubic_interpolate(lower: _LineSearchTrial, upper: _LineSearchTrial) -> float:
    """Return the step length minimizing the cubic through two trials, clamped to the middle 80% of the interval."""
    span = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.value - lower.value) / span
    d2 = math.sqrt(max(d1**2 - lower.slope * upper.slope, 0))
    backtrack_fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - span * min(0.9, max(0.1, backtrack_fraction))
