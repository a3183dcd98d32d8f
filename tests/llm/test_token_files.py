"""Test lossless round trips through the tokenizer, range coder and token files."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pollhouse.llm import queries, tokenizing
from pollhouse.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from pollhouse.llm.text import string_hashes
from pollhouse.llm.token_files import DEFAULT_TOKENIZER, read_tokens, write_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text, read_rows
from tests.support import collect_sorted

FRAGMENTS = [
    *"ab1 \n\t.,!'<é漢\u00a0\u2003\u0085",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]
FRAGMENTS += [*'ßÀÿ×÷#$")(|-_', "'re"]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def expected_documents(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes()
        start += len(token_ids)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_memoizing_tokenizer_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 20_000)
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    memoizing_tokenizer = tokenizing.MemoizingTokenizer(
        read_tokenizer_definition(name), 2
    )
    for _ in range(10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1000)
        ]
        token_ids, counts = memoizing_tokenizer.encode(
            pa.array(texts).cast(pa.binary())
        )
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokenizing, "string_hashes", lambda strings: string_hashes(strings) % 3
    )
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    memoizing_tokenizer = tokenizing.MemoizingTokenizer(read_tokenizer_definition(), 2)
    for text in (random_text(rng, 200, vocabulary=300) for _ in range(4)):
        assert memoizing_tokenizer.encode(pa.array([text.encode()]))[0].tolist() == [
            *reference_tokenizer.encode(text).ids,
            2,
        ]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(
            st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1, max_size=300
        ),
        min_size=1,
    )
)
def test_blocks_round_trip_in_batches_and_individually(blocks):
    encoded = encode_blocks([np.array(block) for block in blocks])
    assert [token_ids.tolist() for token_ids in decode_blocks(encoded)] == blocks
    assert decode_blocks(encoded[-1:])[0].tolist() == blocks[-1]
    assert encode_blocks([np.array(blocks[0])]) == encoded[:1]


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(0)
    noise = rng.permutation(MAX_BLOCK_IDS)
    skewed = rng.geometric(0.5, MAX_BLOCK_IDS)
    first_order = np.resize(rng.permutation(200), MAX_BLOCK_IDS)
    second_order = np.resize([[token, 99] for token in range(16)], MAX_BLOCK_IDS)
    blocks = [noise, skewed, first_order, second_order, np.zeros(MAX_BLOCK_IDS, int)]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))
    assert np.less(
        [8 * len(block) / MAX_BLOCK_IDS for block in encoded], [15, 2.7, 0.6, 0.3, 0.1]
    ).all()


@pytest.mark.parametrize("place", [0, 5, 20, -1])
def test_rejects_corrupt_block(place):
    block = bytearray(encode_blocks([np.arange(100)])[0])
    # Flip one bit to simulate corruption.
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_blocks([bytes(block)])


def test_files_store_documents_in_id_order(spark, tmp_path, either_join):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(200)) for _ in range(60)),
    ]
    rows = [
        *zip(rng.sample(range(-99, 99), len(texts)), texts),
        (None, "lost"),
        (100, "b"),
        (100, "a"),
        (100, "a"),
    ]
    write_tokens(
        make_corpus(spark, rows),
        str(tmp_path / "ids"),
        end_id=2,
        block_ids=100,
        file_bytes=5000,
    )
    expected = list(expected_documents(rows))
    assert collect_sorted(read_tokens(spark, str(tmp_path / "ids"))) == expected
    doc_ids_by_file = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in sorted((tmp_path / "ids").glob("part-*"))
    ]
    assert len(doc_ids_by_file) > 1 and sum(sum(doc_ids_by_file, []), []) == [
        row[0] for row in expected
    ]


def test_query_matches_reference_checksums(spark, tiny_dir):
    expected = expected_documents(read_rows(tiny_dir, "documents", "doc_id", "text"))
    result = queries.token_file_contents(spark, tiny_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert collect_sorted(result) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.round_trip_tokens(
            make_corpus(spark, []), str(tmp_path / "ids")
        ).collect()
        == []
    )
