"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

Suffixes are initially grouped by their first byte. Phase one visits the groups in descending order. The members of a
visited group share their longest Lyndon prefix. Each appends it to the prefix of its previous smaller suffix, which
moves that suffix to a new group directly above its old one. Phase two emits the groups in ascending order, sorting each
by the rank of the already emitted suffixes that follow its common prefix.

Consecutive independent groups are processed in a single vectorized operation.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np

from pollhouse.llm.arrays import lengths_to_offsets, runs


class _SuffixBatch(NamedTuple):
    """A batch of suffixes whose Lyndon prefix is complete.

    ``grade`` is a sort key that orders by prefix, then by its repeat count. ``after`` is the position where the repeats
    end.
    """

    suffixes: np.ndarray
    grade: np.ndarray
    after: np.ndarray


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, in lexicographic order of the suffixes."""
    groups = _SuffixGroups(data)
    batches = []
    while groups.unvisited:
        batches.append(groups.visit_highest())

    order = np.empty(len(data), np.int64)
    rank = np.zeros(len(data) + 1, np.int32)
    n_emitted = 0
    for suffixes, sort_keys, successors in reversed(batches):
        suffixes = suffixes.take((sort_keys << 32 | rank.take(successors)).argsort())
        order[n_emitted : n_emitted + len(suffixes)] = suffixes
        rank[suffixes] = np.arange(
            n_emitted + 1, n_emitted + len(suffixes) + 1, dtype=np.int32
        )
        n_emitted += len(suffixes)
    return order


class _SuffixGroups:
    """Grouping state for phase one.

    ``order`` lists the suffixes by group, ``slot`` is its inverse permutation, and a group's id is its first slot.
    ``left`` and ``right`` form a doubly linked list of the unvisited suffixes in text order, so for a member of the
    highest group, the previous smaller suffix is the nearest one to its left outside that group. Position ``len(data)``
    is the sentinel for both ends.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.end = self.unvisited = len(data)
        counts = np.bincount(data, minlength=256)
        first_slots = lengths_to_offsets(counts)[:-1].astype(np.int32)
        self.order = np.argsort(data, kind="stable").astype(np.int32)
        self.slot = np.empty(self.end, np.int32)
        self.slot[self.order] = np.arange(self.end, dtype=np.int32)
        self.group = np.append(first_slots[data], np.int32(-1))
        self.size = np.zeros(self.end, np.int32)
        self.size[first_slots[counts > 0]] = counts[counts > 0]
        positions = np.arange(self.end + 1, dtype=np.int32)
        self.left = np.roll(positions, 1)
        self.right = np.roll(positions, -1)
        self._stride = 1

    def visit_highest(self) -> _SuffixBatch:
        """Remove the highest groups and extend the prefixes of their previous smaller suffixes."""
        suffixes, group, left, left_group = self._highest_independent()
        self.unvisited -= len(suffixes)
        heads = (left_group != group).nonzero()[0]
        tails = np.append(heads[1:], len(suffixes)) - 1
        predecessors = left.take(heads)
        successors = self.right.take(suffixes.take(tails))
        self.right[predecessors], self.left[successors] = successors, predecessors
        sort_keys = group.astype(np.int64)
        if len(heads) < len(suffixes):
            run_lengths = tails - heads + 1
            sort_keys += tails.repeat(run_lengths) - np.arange(len(suffixes))
            successors = successors.repeat(run_lengths)
        has_predecessor = predecessors != self.end
        self._promote(
            predecessors[has_predecessor], sort_keys.take(heads)[has_predecessor]
        )
        return _SuffixBatch(suffixes, sort_keys, successors)

    def _highest_independent(self) -> list[np.ndarray]:
        """Return, in text order, the members of the highest groups that have no neighbors in one another."""
        min_group = self.group[self.order[max(0, self.unvisited - self._stride)]]
        suffixes = np.sort(self.order[min_group : self.unvisited]).astype(np.intp)
        left = self.left.take(suffixes).astype(np.intp)
        group = self.group.take(suffixes)
        left_group = self.group.take(left)
        columns = [suffixes, group, left, left_group]
        max_dependent_group = np.minimum(group, left_group)[group != left_group].max()
        if max_dependent_group >= min_group:
            independent_indices = (group > max_dependent_group).nonzero()[0]
            columns = [column.take(independent_indices) for column in columns]
        self._stride = min(2 * len(columns[0]) + self._stride // 2, 2 * isqrt(self.end))
        return columns

    def _promote(self, suffixes: np.ndarray, extension_keys: np.ndarray) -> None:
        """Move suffixes to the top of their groups, splitting off a new group for each distinct prefix extension."""
        keys = self.group.take(suffixes).astype(np.int64) << 32 | extension_keys
        key_order = keys.argsort()
        suffixes = suffixes.take(key_order)
        keys = keys.take(key_order)
        old_group = keys >> 32
        starts, n_promoted = runs(old_group)
        source_groups = old_group.take(starts)
        self.size[source_groups] = n_remaining = (
            self.size.take(source_groups) - n_promoted
        )
        new_slots = (source_groups + n_remaining - starts).repeat(
            n_promoted
        ) + np.arange(len(keys))
        old_slots = self.slot.take(suffixes)
        occupants = self.order.take(new_slots)
        free_slots = np.sort(
            old_slots[old_slots < (source_groups + n_remaining).repeat(n_promoted)]
        )
        self.slot[suffixes] = -1
        displaced = occupants[self.slot.take(occupants) >= 0]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[new_slots], self.slot[suffixes] = suffixes, new_slots

        starts, sizes = runs(keys)
        new_groups = new_slots.take(starts)
        self.size[new_groups], self.group[suffixes] = sizes, new_groups.repeat(sizes)
