"""Tests comparing the n-gram automaton's scores with a reference implementation of the smoothing formula."""

import random
import re
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from pollhouse.llm import queries
from pollhouse.llm.language_model import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    max_text_by_id,
    random_text,
    read_rows,
    spaced_words,
)
from tests.support import collect_sorted


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            (context[start:], word)
            for text in texts
            for context, word in self.steps(text)
            for start in range(len(context) + 1)
        )
        self.seen = Counter(context for context, _ in self.counts.elements())
        self.vocabulary = [word for context, word in self.counts if not context]

    def steps(self, text):
        tokens = ["start", *spaced_words(text), "end"]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word):
        if not context:
            return (self.counts[(), word] + 1) / (
                self.seen[()] + len(self.vocabulary) + 1
            )
        prior = 4 * max(self.seen[context], 1) ** 0.75
        return (
            self.counts[context, word] + prior * self.probability(context[1:], word)
        ) / (self.seen[context] + prior)

    def figures(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.counts[(), word] > 0 for _, word in ngrams),
            self.seen[()],
            pytest.approx(sum(log10(self.probability((), word)) for _, word in ngrams)),
            pytest.approx(sum(log10(self.probability(*ngram)) for ngram in ngrams)),
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel(["a b a b c", "b a", ""], order=3)
    for context in [(), ("start",), (b"a", b"b"), (b"c", b"a"), (b"new", b"new")]:
        assert sum(
            model.probability(context, word) for word in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(400), rng.choice([3, 50])) for _ in range(40)),
    ]
    rows = [*enumerate(texts), (None, "lost"), (3, "one"), (4, "")]
    texts = max_text_by_id(rows)
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id % 3], order
    )
    scores_df = score_documents(
        make_corpus(spark, rows), F.expr("nullif(doc_id % 3, 0) > 0"), order
    )
    assert collect_sorted(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score",
        "score",
    ) == [(doc_id, *model.figures(text)) for doc_id, text in texts.items()]


def test_query_matches_reference_model_and_reuses_exchanges(spark, tiny_dir):
    texts = max_text_by_id(read_rows(tiny_dir, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=3
    )
    result = queries.language_scores(spark, tiny_dir)
    assert result.columns == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    assert collect_sorted(result) == [
        (doc_id, held_out[doc_id], *model.figures(text))
        for doc_id, text in texts.items()
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ReusedExchange \[(\w+)", plan)) == {"block", "shard"}


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(
        make_corpus(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert collect_sorted(scores_df, "doc_id", "n_tokens", "n_known", "score") == [
        (1, 3, 0, 0),
        (2, 1, 0, 0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert score_documents(make_corpus(spark, []), F.lit(True)).collect() == []
