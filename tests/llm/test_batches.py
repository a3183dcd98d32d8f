"""Tests that texts reach Python workers untruncated, in size-limited Arrow batches."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pollhouse.llm.text import BATCH_BYTES, BATCH_BYTES_SETTING, select_doc_texts

TEXT_BYTES = 2**16


@pytest.fixture
def unbounded(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield spark
    spark.conf.unset(BATCH_BYTES_SETTING)


def batch_sizes(spark, num_rows, text_bytes):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    documents_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS doc_id", f"repeat(string(id % 10), {text_bytes}) AS text"
    )
    return [
        size
        for (size,) in select_doc_texts(documents_df)
        .mapInArrow(measure_batches, "size long")
        .collect()
    ]


def test_batch_size_is_bounded_without_data_loss(unbounded):
    sizes = batch_sizes(unbounded, 300, TEXT_BYTES)
    assert sum(sizes) == 300 * TEXT_BYTES
    assert max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_text_exceeding_batch_size_is_not_split(unbounded):
    assert batch_sizes(unbounded, 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_respects_configured_batch_size(unbounded):
    unbounded.conf.set(BATCH_BYTES_SETTING, TEXT_BYTES)
    assert batch_sizes(unbounded, 5, TEXT_BYTES) == [TEXT_BYTES] * 5
