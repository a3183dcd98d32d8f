"""Test token budgets against hand-computed values, and sampling against a reference loop over each leaf's epochs."""

import random

import pytest
from pyspark.sql import functions as F

from pollhouse.llm import queries
from pollhouse.llm.mixing import MixConfig, mix_sources
from tests.llm.support import EDGE_CASE_TEXTS, spaced_words, with_conflicting_columns
from tests.support import make_df, collect_sorted


def documents(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, lang string, source string, text string", rows)
    )


def test_unused_budget_is_reallocated_to_siblings_before_ancestors(spark):
    sizes = [
        ("en", "a", 10),
        ("en", "b", 900),
        ("de", "b", 900),
        ("en", "novels", 40),
        ("de", "novels", 100),
    ]
    rows = [
        (i, lang, source, "w " * size)
        for i, (lang, source, size) in enumerate([*sizes, ("en", "spam", 900)])
    ]
    config = MixConfig(
        {"lang": {"en": 3}, "source": {"spam": 0}}, {"novels": "books"}, tokens=541
    )
    # Books fill only 140 tokens of their 50% share, so web gets 401. In web's 75% English share, b covers a's shortfall.
    assert collect_sorted(
        mix_sources(documents(spark, rows), config).budgets,
        "domain",
        "lang",
        "source",
        "budget",
    ) == [
        ("books", "de", "novels", 100),
        ("books", "en", "novels", 40),
        ("web", "de", "b", 101),
        ("web", "en", "a", 10),
        ("web", "en", "b", 290),
        ("web", "en", "spam", 0),
    ]


def test_each_leaf_samples_epochs_in_seeded_order_up_to_budget(spark, either_join):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(30) for _ in range(600))]
    rows = [
        (i, rng.choice(["en", "en", None]), rng.choice([*"aaaab", None]), text)
        for i, text in enumerate(texts)
    ]
    mix = mix_sources(
        documents(spark, [*rows, rows[20], (None, "en", "a", "lost")]),
        MixConfig(max_epochs=3, seed=5),
    )
    rows.append(rows[20])
    sort_keys = spark.range(len(texts)).select(
        "id", F.array(*(F.xxhash64(F.lit(5), F.lit(n), "id") for n in range(3)))
    )
    sort_keys, budgets, expected = dict(sort_keys.collect()), mix.budgets.collect(), []
    for leaf in budgets:
        leaf_rows, tokens_used = [
            row
            for row in rows
            if (row[1] or "", row[2] or "") == (leaf.lang, leaf.source)
        ], 0
        for epoch, _, doc_id in sorted(
            (epoch, sort_keys[row[0]][epoch], row[0])
            for row in leaf_rows
            for epoch in range(3)
        ):
            if tokens_used < leaf.budget or (epoch + 1) * leaf.available <= leaf.budget:
                expected.append((doc_id, epoch))
            tokens_used += len(spaced_words(texts[doc_id]))
    assert sum(leaf.budget for leaf in budgets) == sum(
        len(spaced_words(row[3])) for row in rows
    )
    assert collect_sorted(mix.draws, "doc_id", "epoch") == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_small_corpus_is_upsampled_to_max_epochs(spark):
    rows = [(1, "en", "a", "x y"), (2, "en", "b", "")]
    mix = mix_sources(documents(spark, rows), MixConfig(tokens=10**14, max_epochs=2))
    assert collect_sorted(mix.draws, "doc_id", "epoch") == [(1, 0), (1, 1)]


def test_query_approximates_domain_weights(spark, large_dir):
    tokens_by_domain = dict(
        queries.source_mix(spark, large_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixConfig()).draws.collect() == []


@pytest.mark.parametrize(
    "mistake",
    [{"weights": {"site": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(mistake):
    with pytest.raises(ValueError):
        MixConfig(**mistake)
