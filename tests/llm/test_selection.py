"""Test filtering and deduplicating documents by ID."""

from pollhouse.llm.selection import one_row_each, with_ids, without_ids
from tests.llm.support import make_corpus
from tests.support import make_df, sort_rows, collect_sorted


def test_filters_rows_by_exact_id(spark, either_join):
    matched = [(-(2**63), "a"), (-1, None), (0, "b"), (63, "c"), (2**63 - 1, "d")]
    duplicates = [(0, None), (0, "b"), (-1, None)]
    unmatched = [(-65, "e"), (64, "f"), (64, "f"), (127, "g")]
    docs_df = make_corpus(spark, [*matched, *duplicates, *unmatched, (None, "h")])
    ids_df = make_df(
        spark,
        "doc_id long",
        [row[:1] for row in [*matched, *duplicates, (None,), (5,)]],
    )
    for filter_fn, expected in (
        (with_ids, matched + duplicates),
        (without_ids, unmatched),
        (one_row_each, matched),
    ):
        result = filter_fn(docs_df, ids_df)
        assert result.columns == docs_df.columns
        assert collect_sorted(result, "doc_id", "text") == sort_rows(expected)
