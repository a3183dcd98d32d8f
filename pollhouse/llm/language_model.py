"""Score documents with an n-gram model trained on the corpus itself and compiled to a weighted backoff automaton.

The model contains every n-gram in the training documents, so it is too large for a single machine. Instead, each block
of documents fetches the corpus-wide counts of its own n-grams and builds only the part of the automaton it can reach.

Let ``c`` be a count over the training tokens, ``N`` the number of training tokens, ``V`` the vocabulary size and ``h'``
the history ``h`` without its oldest word::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m)        m = prior_weight * c(h) ** 0.75

This is Witten-Bell smoothing, with the number of distinct words after ``h`` estimated by Heaps' law. It needs only raw
counts, so the continuations of a very common history never have to be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.llm import arrays
from pollhouse.llm.blocks import Blocks, PartialAggregate, GlobalAggregates
from pollhouse.llm.text import WHITESPACE_TABLE, Words

_HEAPS_EXPONENT = 0.75
_LANE_TOKENS = 128
# Building the automaton takes about 35 bytes of memory per byte of text.
_BLOCK_BYTES = 5 * 2**20

# Hash of the end-of-document token. When used as a history, it marks the start of the next document.
_END_TOKEN = 0
_EMPTY_HISTORY = 0

_SCORES_SCHEMA = """
    doc_id long, is_training boolean, train_tokens long, n_tokens long, n_known long, unigram_score double, score double
"""


def score_documents(
    documents: DataFrame, is_training: Column, order: int = 3, prior_weight: float = 4.0
) -> DataFrame:
    """Compute each document's log10 probability under a model trained on the rows where ``is_training`` is true.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. The result has one row per
    document: ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` under
    ``P(w)`` alone, ``score`` under the full model, and ``train_tokens``.

    Words are identified by 64-bit hashes. Hashes of longer n-grams keep enough bits to hold each n-gram's collision
    probability below one in a million.

    A null or empty text contains only the end token, and a null ``is_training`` is treated as false. Without training
    documents, every score is 0. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    lexicographically greatest text. Empty input returns an empty DataFrame.
    """
    blocks = Blocks(
        documents,
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        block_bytes=_BLOCK_BYTES,
    )
    build_levels = partial(_build_ngram_levels, order, blocks.key_mask(spare_bits=20))

    def count_ngrams(block: pa.Table) -> Iterator[PartialAggregate]:
        tokens, lengths = _hash_tokens(block)
        train_mask = np.append(
            False, np.repeat(block["is_training"].to_numpy(), lengths)
        )
        for keys, ngram_ids in build_levels(tokens, lengths):
            yield PartialAggregate(
                keys,
                [
                    np.bincount(
                        ngram_ids[train_mask & (ngram_ids >= 0)], minlength=len(keys)
                    )
                ],
            )

    def score_block(block: pa.Table, totals: GlobalAggregates) -> pa.Table:
        tokens, lengths = _hash_tokens(block)
        levels = list(build_levels(tokens, lengths))
        counts = [columns[0] for columns in totals.figures]
        train_tokens, vocab_size = totals.census
        unigram = (counts[0] + 1) / (train_tokens + vocab_size + 1)
        words = levels[0].ending_at[1:]
        weights = BackoffAutomaton.compile(
            levels, counts, unigram, prior_weight
        ).traverse(words)
        per_token = {
            "n_known": np.sign(counts[0])[words],
            "unigram_score": np.log10(unigram)[words],
            "score": weights,
        }
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "is_training": block["is_training"],
                "train_tokens": np.full(len(block), train_tokens),
                "n_tokens": lengths,
                **{
                    name: np.add.reduceat(
                        values, arrays.lengths_to_offsets(lengths)[:-1]
                    )
                    for name, values in per_token.items()
                },
            }
        )

    return blocks.with_totals(
        count_ngrams, [np.add], score_block, _SCORES_SCHEMA, with_census=True
    )


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order, and the index of the n-gram ending at each token (-1 if there is none)."""

    keys: np.ndarray
    ending_at: np.ndarray


class BackoffAutomaton(NamedTuple):
    """An automaton with a state per history, an arc per training n-gram, and failure arcs to the next shorter history.

    ``arcs`` holds ``state << 32 | word`` in ascending order. Weights are log10 probabilities. The empty history has an
    arc for every word, and the end token transitions back to ``start``.
    """

    start: int
    memory: int
    arcs: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def compile(
        cls,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        unigram: np.ndarray,
        prior_weight: float,
    ) -> BackoffAutomaton:
        """Build the automaton, smoothing counts one order at a time. N-grams below the highest order become states."""
        words = levels[0].ending_at
        state_offsets = 1 + arrays.lengths_to_offsets(
            [len(level.keys) for level in levels]
        ).astype(np.int32)
        arcs = []
        failure_arcs = [(np.zeros(1), np.zeros(1, np.int32))]
        for depth, ((keys, ngram_ids), count) in enumerate(zip(levels, counts)):
            if depth == 0:
                word = np.arange(len(keys))
                probability = unigram
                has_arc = slice(None)
                source = backoff_state = target = np.full(
                    len(keys), _EMPTY_HISTORY, np.int32
                )
            else:
                end_pos = np.empty(len(keys), np.int32)
                end_pos[ngram_ids[ngram_ids >= 0]] = np.flatnonzero(ngram_ids >= 0)
                history = levels[depth - 1].ending_at[end_pos - 1]
                suffix = levels[depth - 1].ending_at[end_pos]
                history_count = counts[depth - 1][history]
                prior = _prior(history_count, prior_weight)
                word, has_arc = words[end_pos], count > 0
                probability = (count + prior * probability[suffix]) / (
                    history_count + prior
                )
                target = target[suffix]
                source = state_offsets[depth - 1] + history
                backoff_state = state_offsets[depth - 1] + suffix
            if depth < len(levels) - 1:
                is_state = (count > 0) & ((word != _END_TOKEN) | (depth == 0))
                target = np.where(
                    is_state,
                    state_offsets[depth] + np.arange(len(keys), dtype=np.int32),
                    target,
                )
                prior = _prior(count, prior_weight)
                failure_arcs.append((np.log10(prior / (count + prior)), backoff_state))
            labels = source[has_arc].astype(np.int64) << 32 | word[has_arc]
            arc_order = np.argsort(labels)
            arcs.append(
                (
                    labels[arc_order],
                    np.log10(probability[has_arc][arc_order]),
                    target[has_arc][arc_order],
                )
            )
        labels, weights, targets = map(np.concatenate, zip(*arcs))
        return cls(
            targets[_END_TOKEN],
            len(levels) - 1,
            labels,
            weights,
            targets,
            *map(np.concatenate, zip(*failure_arcs)),
        )

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Traverse concatenated documents from left to right and return each token's weight, including failure arcs.

        Tokens are split into fixed-size lanes that are processed in lockstep. A state depends only on the last
        ``memory`` tokens, so each lane recovers its initial state by first reading that many preceding tokens.
        """
        left_pad = np.full(self.memory, _END_TOKEN)
        right_pad = np.full(-len(words) % _LANE_TOKENS, _END_TOKEN)
        padded = np.concatenate([left_pad, words, right_pad])
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, self.memory + _LANE_TOKENS
        )[::_LANE_TOKENS]
        state = np.full(len(lanes), self.start, np.int64)
        weights = np.zeros(lanes.T.shape)
        for word, weight in zip(lanes.T, weights):
            pending = np.argsort(state << 32 | word)
            while len(pending):
                arc, has_arc = arrays.search_sorted(
                    self.arcs, state[pending] << 32 | word[pending]
                )
                matched = pending[has_arc]
                arc = arc[has_arc]
                pending = pending[~has_arc]
                weight[matched] += self.arc_weight[arc]
                weight[pending] += self.failure_weight[state[pending]]
                state[matched], state[pending] = (
                    self.arc_target[arc],
                    self.failure_target[state[pending]],
                )
        return weights[self.memory :].T.reshape(-1)[: len(words)]


def _prior(history_count: np.ndarray, prior_weight: float) -> np.ndarray:
    return prior_weight * np.maximum(history_count, 1) ** _HEAPS_EXPONENT


def _hash_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's token hashes, prefixed with an end token, and the token count of each document."""
    words = Words.of(block["text"], WHITESPACE_TABLE)
    return (
        np.insert(words.hashes(), arrays.lengths_to_offsets(words.counts), _END_TOKEN),
        words.counts + 1,
    )


def _build_ngram_levels(
    order: int, key_mask: np.uint64, tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[NgramLevel]:
    """Yield the levels from unigrams up. An n-gram may start at the previous document's end token, but no earlier."""
    yield NgramLevel(*arrays.unique_with_inverse(tokens))
    history_length = np.append(0, arrays.concat_ranges(np.ones_like(lengths), lengths))
    hashes = tokens
    for depth in range(1, order):
        hashes = arrays.pair_hash(np.roll(hashes, 1), tokens)
        is_complete = history_length >= depth
        ngram_ids = np.full(len(tokens), -1, np.int32)
        keys, ngram_ids[is_complete] = arrays.unique_with_inverse(
            hashes[is_complete] & key_mask
        )
        yield NgramLevel(keys, ngram_ids)
