"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from a fresh model and includes a checksum, so it can be decoded and verified independently::

    CRC-32 of the rest | id count | alphabet bytes      three little-endian 32-bit integers
    alphabet                                            distinct ids as delta- and run-length-encoded varints
    code                                                big-endian 32-bit words

Coding is sequential within a block, so it is vectorized across blocks: each block is a lane, and all lanes advance one
id per step. Only integer arithmetic is used, which makes the output portable across machines.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from pollhouse.llm.arrays import (
    decode_varints,
    lengths_to_offsets,
    concat_ranges,
    runs,
    encode_varints,
)

_STEP_BITS = 14
MAX_BLOCK_IDS = 1 << _STEP_BITS

_SIZES_FORMAT = "<II"
_PROBABILITY_BITS = 24
_PROBABILITY_SCALE = 1 << _PROBABILITY_BITS
# Renormalization shifts by one word at a time to keep the interval width between 2**30 and 2**62.
_NARROW_BITS, _WORD_BITS = 30, 32
_NARROW = 1 << _NARROW_BITS
_WIDE = 1 << (_NARROW_BITS + _WORD_BITS)

# Symbol pairs are mapped to table slots by Fibonacci (golden ratio) hashing.
_PAIR_SLOTS, _PAIR_STRIDE = 1024, 633
_WEIGHT_SETS = 4
_LEARNING_SHIFT = 5
# Bound the order-1 and order-2 weights so they never decay to zero and always leave probability mass for order 0.
_LEAST_WEIGHT = _PROBABILITY_SCALE // 256
_MOST_WEIGHT = _PROBABILITY_SCALE - _PROBABILITY_SCALE // 64

# Matrices are processed in strips of this width to fit the CPU cache.
_STRIP_SIZE = 32


class CorruptBlockError(ValueError):
    """Raised when a block does not match its checksum."""


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode each array of 1 to ``MAX_BLOCK_IDS`` token ids."""
    if not all(0 < len(block) <= MAX_BLOCK_IDS for block in blocks):
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    alphabets, symbols = _to_symbols(blocks)
    model = _ContextMixingModel([len(alphabet) for alphabet in alphabets], symbols)
    low = np.zeros(len(blocks), np.int64)
    width = np.full(len(blocks), _WIDE)
    words = np.zeros(
        (len(blocks), len(symbols) * _PROBABILITY_BITS // _WORD_BITS + 3), np.int64
    )
    cursor = np.arange(len(blocks)) * words.shape[1]
    lengths = np.array([len(block) for block in blocks])
    first_word = cursor.copy()
    n_emitted, final_low = np.zeros((2, len(blocks)), np.int64)
    last_steps = set(lengths.tolist())
    output = words.reshape(-1)

    for step, row in enumerate(symbols, 1):
        model.predict()
        start, size = model.observe(row)
        width >>= _PROBABILITY_BITS
        low += width * start
        width *= size
        renorm_idx = (width < _NARROW).nonzero()[0]
        renorm_low = low[renorm_idx]
        pos = cursor[renorm_idx]
        output[pos], cursor[renorm_idx] = renorm_low >> _NARROW_BITS, pos + 1
        low[renorm_idx] = (renorm_low & (_NARROW - 1)) << _WORD_BITS
        width[renorm_idx] <<= _WORD_BITS
        if step in last_steps:
            is_finished = lengths == step
            n_emitted[is_finished], final_low[is_finished] = (cursor - first_word)[
                is_finished
            ], low[is_finished]

    strips = [
        slice(lane, lane + _STRIP_SIZE) for lane in range(0, len(blocks), _STRIP_SIZE)
    ]
    packed = (
        alphabet for lanes in strips for alphabet in _pack_alphabets(alphabets[lanes])
    )
    codes = (
        code
        for lanes in strips
        for code in _finalize_codes(words[lanes], n_emitted[lanes], final_low[lanes])
    )
    return list(map(_build_frame, lengths.tolist(), packed, codes))


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode blocks to token ids, whether or not they were encoded together. Raises :class:`CorruptBlockError`."""
    lengths, alphabets, codes = zip(*map(_parse_frame, blocks))
    alphabets = _unpack_alphabets(alphabets)
    symbols = np.empty((max(lengths), len(blocks)), np.uint16)
    model = _ContextMixingModel([len(alphabet) for alphabet in alphabets], symbols)
    words = np.frombuffer(b"".join(codes), ">u4").astype(np.uint32)
    cursor = lengths_to_offsets([len(code) // 4 for code in codes])[:-1] + 2
    value = words[cursor - 2].astype(np.int64) << _WORD_BITS | words[cursor - 1]
    width = np.full(len(blocks), _WIDE)
    last_steps = set(lengths)

    for step, row in enumerate(symbols, 1):
        model.predict()
        width >>= _PROBABILITY_BITS
        row[:] = model.symbol_at(value // width)
        start, size = model.observe(row)
        value -= width * start
        width *= size
        renorm_idx = (width < _NARROW).nonzero()[0]
        pos = cursor[renorm_idx]
        value[renorm_idx], cursor[renorm_idx] = (
            value[renorm_idx] << _WORD_BITS | words.take(pos, mode="clip"),
            pos + 1,
        )
        width[renorm_idx] <<= _WORD_BITS
        if step in last_steps:
            # Finished blocks keep reading the last word, which is zero padding.
            is_finished = np.equal(lengths, step)
            value[is_finished], cursor[is_finished] = 0, len(words)

    return [
        alphabet.take(lane[:length])
        for alphabet, lane, length in zip(alphabets, _transpose(symbols), lengths)
    ]


class _ContextMixingModel:
    """Models the probability of each block's next id as a weighted sum of three predictions.

    Order 0 uses the symbol counts so far. Orders 1 and 2 each predict the id that last followed the current id or
    pair of ids, and their weights track how often they were the highest order to be correct. There is one weight set
    for each combination of whether the predictions agree and whether order 2 was correct on the previous step.

    A symbol is an id's index in its block's alphabet. ``history`` has one row of symbols per step, and only past rows
    are read. Predictions and weights have one row for order 1 and one for order 2. Conditions are bitmasks, all ones
    when true. Lookups are always in bounds; ``wrap`` is used only because it is the fastest mode of ``take``.
    """

    def __init__(self, alphabet_sizes: Sequence[int], history: np.ndarray) -> None:
        lanes = np.arange(len(alphabet_sizes))
        self._alphabet_sizes = alphabet_sizes
        self._first_entry = lengths_to_offsets(alphabet_sizes)[:-1]
        self._history = history
        self._step = 0
        self._counted = 0
        self._next_recount = 0
        self._counts = np.ones(sum(alphabet_sizes), np.int64)
        self._followers = np.zeros(
            len(self._counts) + len(lanes) * _PAIR_SLOTS, np.uint16
        )
        self._first_pair = len(self._counts) + lanes * _PAIR_SLOTS
        self._contexts = np.stack([self._first_entry, self._first_pair])
        self._weight_sets = np.full(
            2 * len(lanes) * _WEIGHT_SETS, _PROBABILITY_SCALE // 16, np.int32
        )
        self._first_set = np.stack([lanes, lanes + len(lanes)]) * _WEIGHT_SETS
        self._last, self._was_right = np.zeros((2, len(lanes)), np.int32)

    def predict(self) -> None:
        """Compute the probability distribution of the next symbol."""
        if self._step == self._next_recount:
            self._recount()
        self._guesses = predictions = self._followers.take(
            self._contexts, mode="wrap"
        ).astype(np.int32)
        self._set = self._first_set + (
            self._was_right & 2 | (predictions[0] == predictions[1])
        ).astype(np.int64)
        self._weights = weights = self._weight_sets.take(self._set, mode="wrap")
        self._per_count = (
            _PROBABILITY_SCALE - weights[0] - weights[1] >> 16
        ) * self._per_total >> 8

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``. A prediction's weight starts its symbol's interval."""
        predictions = self._guesses
        weights = self._weights
        target = target.astype(np.int32)
        offset = (
            target
            - (
                self._entries.take(predictions + self._first_entry, mode="wrap")
                & 0xFFFF
            )
            * self._per_count
        )
        order2_first = predictions[1] - predictions[0] >> 31
        offset[0] -= weights[1] & order2_first
        offset[1] -= weights[0] & ~order2_first
        offset = np.minimum(offset & ~(offset >> 31), weights)
        if self._symbol_of_count is None:
            symbols = concat_ranges(
                np.zeros_like(self._first_entry), self._alphabet_sizes
            ).astype(np.uint16)
            self._symbol_of_count = np.repeat(symbols, self._counts)
        cumulative_count = (target - offset[0] - offset[1]) // self._per_count
        return self._symbol_of_count.take(
            cumulative_count + self._first_count, mode="wrap"
        )

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the symbol's current interval, and update the model with the symbol."""
        self._followers[self._contexts[0]] = self._followers[self._contexts[1]] = symbol
        symbol = symbol.astype(np.int32)
        weights = self._weights
        np.add(self._first_entry, symbol, out=self._contexts[0])
        np.add(
            self._first_pair,
            self._last * _PAIR_STRIDE + symbol & _PAIR_SLOTS - 1,
            out=self._contexts[1],
        )

        distance = self._guesses - symbol
        is_below = distance >> 31
        is_hit = distance - 1 >> 31 ^ is_below
        below = weights & is_below
        hit = weights & is_hit
        entry = self._entries.take(self._contexts[0], mode="wrap")
        start = (entry & 0xFFFF) * self._per_count + below[0] + below[1]
        size = (entry >> 16) * self._per_count + hit[0] + hit[1]

        is_hit[0] &= ~is_hit[1]
        weights += (is_hit & _MOST_WEIGHT) + _LEAST_WEIGHT - weights >> _LEARNING_SHIFT
        self._weight_sets[self._set] = weights
        self._last, self._was_right, self._step = symbol, is_hit[1], self._step + 1
        return start, size

    def _recount(self) -> None:
        """Refresh the order-0 counts. The distribution stabilizes as they grow, so refreshes become less frequent."""
        new_symbols = self._history[self._counted : self._step]
        for lanes in (
            slice(lane, lane + _STRIP_SIZE)
            for lane in range(0, new_symbols.shape[1], _STRIP_SIZE)
        ):
            offsets = self._first_entry[lanes]
            counts = np.bincount(
                (new_symbols[:, lanes] + (offsets - offsets[0])).reshape(-1)
            )
            self._counts[offsets[0] : offsets[0] + len(counts)] += counts
        self._counted, self._next_recount = self._step, 2 * self._step + 160
        cumulative = lengths_to_offsets(self._counts)
        self._first_count = cumulative[self._first_entry]
        self._per_total = (
            _PROBABILITY_SCALE
            // np.diff(self._first_count, append=cumulative[-1]).clip(2)
        ).astype(np.int32)
        cumulative = cumulative[:-1] - np.repeat(
            self._first_count, self._alphabet_sizes
        )
        self._entries, self._symbol_of_count = (self._counts << 16 | cumulative).astype(
            np.int32
        ), None


def _to_symbols(blocks: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode the blocks. Return each block's distinct ids and an index matrix with a column per block."""
    alphabets = []
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.uint16)
    steps = np.arange(symbols.shape[1], dtype=np.uint16)
    for block, row in zip(blocks, symbols):
        key_type = np.int32 if block.max() < 2 ** (31 - _STEP_BITS) else np.int64
        keys = np.sort(block.astype(key_type) << _STEP_BITS | steps[: len(block)])
        starts, counts = runs(ids := keys >> _STEP_BITS)
        row.put(keys & MAX_BLOCK_IDS - 1, steps[: len(starts)].repeat(counts))
        alphabets.append(ids[starts].astype(np.int64))
    return alphabets, _transpose(symbols)


def _transpose(matrix: np.ndarray) -> np.ndarray:
    strips = (
        matrix[start : start + _STRIP_SIZE].T.copy()
        for start in range(0, len(matrix), _STRIP_SIZE)
    )
    return np.concatenate(list(strips), axis=1)


def _finalize_codes(
    emitted: np.ndarray, counts: np.ndarray, low: np.ndarray
) -> list[bytes]:
    """Align the ``counts`` values emitted by each lane to word boundaries and propagate carries."""
    spare_bits = _WORD_BITS - _NARROW_BITS
    lanes = np.arange(len(counts))
    positions = np.arange(counts.max() + 2)
    emitted = np.where(positions < counts[:, None], emitted[:, : len(positions)], 0)
    emitted[lanes, counts] = low >> _NARROW_BITS
    words = emitted >> spare_bits
    words[lanes, counts + 1] = low & (_NARROW - 1)
    words[:, 1:] += (emitted[:, :-1] & (2**spare_bits - 1)) << _NARROW_BITS
    while (carries := words >> _WORD_BITS).any():
        words &= 2**_WORD_BITS - 1
        words[:, :-1] += carries[:, 1:]
    return [
        lane_words[: count + 2].tobytes()
        for lane_words, count in zip(words.astype(">u4"), counts.tolist())
    ]


def _pack_alphabets(alphabets: Sequence[np.ndarray]) -> list[bytes]:
    """Encode each sorted id array as varints: ``2 * delta`` for one id, or ``2 * n + 1`` for n consecutive ids."""
    ids = np.concatenate(alphabets)
    bounds = lengths_to_offsets([len(alphabet) for alphabet in alphabets])
    deltas = np.diff(ids, prepend=0)
    deltas[bounds[:-1]] = ids[bounds[:-1]]
    is_entry = (deltas != 1) | (np.roll(deltas, 1) != 1)
    is_entry[bounds[:-1]] = True
    entries = np.flatnonzero(is_entry)
    deltas = deltas[entries]
    run_lengths = np.diff(entries, append=len(ids))
    data, offsets = encode_varints(
        np.where(deltas == 1, 2 * run_lengths + 1, 2 * deltas)
    )
    return [
        data[start:end]
        for start, end in pairwise(offsets[np.searchsorted(entries, bounds)].tolist())
    ]


def _unpack_alphabets(packed: Sequence[bytes]) -> list[np.ndarray]:
    entries, offsets = decode_varints(b"".join(packed))
    is_run, values = entries & 1 > 0, entries >> 1
    counts = np.where(is_run, values, 1)
    prefix_sums = lengths_to_offsets(np.where(is_run, 1, values).repeat(counts)).astype(
        np.uint32
    )
    bounds = lengths_to_offsets(counts)[
        np.searchsorted(offsets, lengths_to_offsets([len(data) for data in packed]))
    ]
    return [
        prefix_sums[start + 1 : end + 1] - prefix_sums[start]
        for start, end in pairwise(bounds.tolist())
    ]


def _build_frame(length: int, alphabet: bytes, code: bytes) -> bytes:
    body = struct.pack(_SIZES_FORMAT, length, len(alphabet)) + alphabet + code
    return zlib.crc32(body).to_bytes(4, "little") + body


def _parse_frame(block: bytes) -> tuple[int, bytes, bytes]:
    """Verify a block's checksum and return its id count, packed alphabet, and code padded with a zero word."""
    checksum, body = block[:4], block[4:]
    if not body or zlib.crc32(body).to_bytes(4, "little") != checksum:
        raise CorruptBlockError("a block of token ids does not match its checksum")
    length, alphabet_bytes = struct.unpack_from(_SIZES_FORMAT, body)
    code_start = struct.calcsize(_SIZES_FORMAT) + alphabet_bytes
    return (
        length,
        body[struct.calcsize(_SIZES_FORMAT) : code_start],
        body[code_start:] + bytes(4),
    )
