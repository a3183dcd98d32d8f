"""Encode batches of texts as token ids, caching results so each distinct piece of text is tokenized only once."""

from __future__ import annotations

import json
from array import array
from codecs import charmap_decode
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pollhouse.llm import arrays
from pollhouse.llm.text import concat_texts, string_hashes

# Sentinel byte that never occurs in UTF-8. It is appended to every text and maps to the end-of-text token.
_TEXT_END = b"\xff"
_MEMORY_BYTES = 20 * 2**20

# Matches a single word of Latin, Greek or Cyrillic letters, which can skip pre-tokenization.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+$"
# Byte-to-Unicode mapping of byte-level models: visible characters map to themselves, the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_LETTER = 1
_WORD_START = 2
_BLANK = 4
_NEWLINE = 8
_STOP = 16
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Punctuation that ends a word. Characters commonly used in special tokens are excluded.
_BOUNDARY_PUNCTUATION = frozenset(punctuation) - set("<|>[]/_-")
# The letters from À to ÿ share their lead byte with only the multiplication and division signs.
_ACCENT_LEAD, _TIMES, _, _DIVIDED = "×÷".encode()


def _byte_class(byte: int) -> int:
    if byte < 128 and chr(byte).isalnum():
        return _LETTER | _WORD_START
    if 0xC2 <= byte <= 0xF4 and byte not in _WHITESPACE_LEAD_BYTES:
        return _WORD_START
    return {" ": _BLANK, "\n": _BLANK | _NEWLINE}.get(
        chr(byte), _STOP * (chr(byte) in _BOUNDARY_PUNCTUATION)
    )


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


class MemoizingTokenizer:
    """A wrapper around ``tokenizers.Tokenizer`` that caches the token ids of each piece of text.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word, so texts are split
    into pieces there. For other tokenizers, each text is one piece. In both cases the ids are identical to those from
    encoding each text separately.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._may_cut = _splits_at_words(json.loads(tokenizer_json))
        self._tokenizer = None
        self._forget()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, appending ``end_id`` to each. Return the token ids and the token count per text."""
        joined, offsets = concat_texts(texts, _TEXT_END)
        is_boundary = (
            _find_word_boundaries(joined)
            if self._may_cut
            else np.zeros(len(joined) + 1, bool)
        )
        is_boundary[offsets] = is_boundary[offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        cache_indices = self._numbers(
            arrays.binary_array(np.frombuffer(joined, np.uint8), boundaries)
        )
        starts = self._id_offsets.take(cache_indices)
        counts = self._id_offsets[1:].take(cache_indices) - starts
        ids = self._ids.take(arrays.concat_ranges(starts, counts))
        return ids, np.add.reduceat(counts, np.searchsorted(boundaries, offsets[:-1]))

    def _forget(self) -> None:
        self._pieces = pa.array([_TEXT_END])
        self._sorted_hashes, self._place_of_hash = string_hashes(
            self._pieces
        ), np.zeros(1, np.int32)
        self._ids, self._id_offsets = np.array([self._end_id], np.uint32), np.array(
            [0, 1]
        )

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, adding any cache misses first. The last piece must be ``_TEXT_END``."""
        if self._pieces.nbytes > _MEMORY_BYTES:
            self._forget()
        encoded = pieces.dictionary_encode()
        hashes = string_hashes(encoded.dictionary)
        dict_indices = encoded.indices.to_numpy()
        hash_order = np.argsort(hashes)
        cache_indices = np.empty(len(hashes), np.int64)
        slots = np.searchsorted(self._sorted_hashes, hashes[hash_order])
        cache_indices[hash_order] = self._place_of_hash.take(slots, mode="clip")
        cache_indices[dict_indices[-1:]] = 0
        # The hash lookup only finds a candidate. Compare the bytes so that a collision cannot produce wrong ids.
        is_miss = pc.not_equal(
            self._pieces.take(cache_indices), encoded.dictionary
        ).to_numpy(zero_copy_only=False)[hash_order]
        misses = hash_order[is_miss]
        slots = slots[is_miss]
        misses_in_text_order = np.sort(misses)
        cache_indices[misses_in_text_order] = len(self._pieces) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses_in_text_order))
        self._sorted_hashes = np.insert(self._sorted_hashes, slots, hashes[misses])
        self._place_of_hash = np.insert(
            self._place_of_hash, slots, cache_indices[misses]
        )
        return cache_indices.take(dict_indices)

    def _learn(self, pieces: pa.Array) -> None:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        plain_word_mask = pc.match_substring_regex(
            pieces.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = array("I")
        end_offsets = array("q")
        for piece, is_plain_word in zip(
            pieces.to_numpy(zero_copy_only=False), plain_word_mask
        ):
            if is_plain_word and self._may_cut:
                ids.fromlist(
                    [
                        token.id
                        for token in tokenize_word(
                            charmap_decode(piece, "strict", _BYTE_ALPHABET)[0]
                        )
                    ]
                )
            else:
                ids.fromlist(encode(piece.decode(), add_special_tokens=False).ids)
            end_offsets.append(len(ids))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._id_offsets = np.append(
            self._id_offsets, len(self._ids) + np.asarray(end_offsets)
        )
        self._ids = np.append(self._ids, ids)


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where a piece starts.

    These are the space or newline before a word, the start of a word after a newline, and the end of a word.
    """
    byte_classes = np.frombuffer(
        b"".join([b"\0", text.translate(_BYTE_CLASSES), b"\0\0"]), np.uint8
    )
    prev_class = byte_classes[:-2]
    curr_class = byte_classes[1:-1]
    next_class = byte_classes[2:]
    is_boundary = (curr_class & _BLANK > 0) & (next_class & _WORD_START > 0)
    is_boundary |= (prev_class & _NEWLINE > 0) & (curr_class & _WORD_START > 0)
    data = np.frombuffer(text, np.uint8)
    follows_word = prev_class & _LETTER > 0
    follows_word[2:] |= (
        (data[:-1] == _ACCENT_LEAD) & (data[1:] != _TIMES) & (data[1:] != _DIVIDED)
    )
    is_boundary |= follows_word & (curr_class & (_STOP | _BLANK) > 0)
    return is_boundary


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer splits at every boundary found by :func:`_find_word_boundaries`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    token_spans_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & {*" \n", *_BOUNDARY_PUNCTUATION}
        for token in config.get("added_tokens", [])
    )
    token_starts_word = any(
        _BYTE_CLASSES[token["content"].encode()[0]] & _WORD_START
        for token in config.get("added_tokens", [])
    )
    return bool(
        is_byte_level
        and not (modifies_text or token_spans_boundary or token_starts_word)
    )
