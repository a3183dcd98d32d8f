"""Test the generic operators against window functions or brute force, using skewed data with nulls and ties."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pollhouse.operators import checks, dedup, filters, summaries, topk
from pollhouse.operators.components import connected_components
from pollhouse.operators.cumulative import add_preceding_sums, with_descending_ranks
from pollhouse.operators.lookup import Lookup
from pollhouse.operators.pagerank import bipartite_pagerank
from pollhouse.operators.percentiles import exact_percentiles
from pollhouse.operators.versions import collapse_into_versions
from tests.support import (
    brute_force_pagerank,
    make_df,
    sort_rows,
    collect_sorted,
    settings,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share a hot key and values span the full 32-bit range."""
    rng = random.Random(1)
    values = [
        None,
        2**31 - 1,
        -(2**31),
        65535,
        65536,
        -65536,
        -1,
        0,
        1,
        1,
        1,
        *rng.sample(range(-(10**6), 10**6), 30),
    ]
    keys = ["hot"] * 40 + [None] * 5 + [f"key{number}" for number in range(35)]
    rows = [(row_id, rng.choice(keys), rng.choice(values)) for row_id in range(4000)]
    return make_df(spark, "id bigint, key string, value int", rows)


def test_keep_first_and_keep_last_preserve_nulls(spark):
    df = make_df(
        spark,
        "key int, seq int, value string",
        [(1, 2, "b"), (1, 1, None), (1, None, "n"), (None, 5, "x")],
    )
    assert collect_sorted(dedup.keep_first(df, ["key"], ["seq"])) == [
        (None, 5, "x"),
        (1, None, "n"),
    ]
    assert collect_sorted(
        dedup.keep_last(df.filter("seq < 2 OR seq IS NULL"), ["key"], ["seq"])
    ) == [(1, 1, None)]


def test_flag_duplicates_marks_all_but_first_row_per_key(skewed, either_join):
    expected = skewed.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id) > 1"
    )
    assert collect_sorted(
        dedup.flag_duplicates(skewed, ["key"], "id", "repeat"), "id", "repeat"
    ) == collect_sorted(expected)


def test_local_deduplication_keeps_every_distinct_row(skewed):
    deduplicated = collect_sorted(dedup.deduplicate_locally(skewed.select("key")))
    assert set(deduplicated) == set(collect_sorted(skewed, "key"))
    assert Counter(deduplicated)[("hot",)] <= skewed.rdd.getNumPartitions()


def test_lookup_joins_per_key_aggregates_to_every_row(skewed, either_join):
    lookup = Lookup(skewed.groupBy("key").count(), "key", "count")
    expected = skewed.selectExpr("*", "count(*) OVER (PARTITION BY key)")
    assert collect_sorted(
        lookup.attach(skewed, "count", spread_by="id")
    ) == collect_sorted(expected)


def test_large_lookup_distributes_hot_key_across_partitions(spark, skewed):
    with settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = Lookup(skewed.groupBy("key").count(), "key", "count").attach(
            skewed, "count", spread_by="id"
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined.select(F.spark_partition_id()).collect()
        )
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) < 4000 * 0.3


def test_ranks_match_unpartitioned_window(skewed, either_join):
    df = skewed.selectExpr("id", "value", "int(id % 7) AS other")
    ranked = with_descending_ranks(
        df, {"by_value": "value", "by_other": "other"}, spread_by="id"
    )
    rank_exprs = (
        f"rank() OVER (ORDER BY {column} DESC NULLS FIRST)"
        for column in ("value", "other")
    )
    assert collect_sorted(ranked) == collect_sorted(df.selectExpr("*", *rank_exprs))


def test_running_totals_carry_across_block_boundaries(skewed):
    df = skewed.filter("key IS NOT NULL")
    preceding_window = (
        "PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    totals = add_preceding_sums(
        df, ["key"], ["id"], F.expr("id div 100"), {"before": "value"}
    )
    expected = df.selectExpr("id", f"nvl(sum(value) OVER ({preceding_window}), 0)")
    assert collect_sorted(totals, "id", "before") == collect_sorted(expected)


@pytest.mark.parametrize("k", [1, 150, 10_000])
def test_top_ranked_includes_all_ties(skewed, k):
    expected = skewed.selectExpr(
        "*", "rank() OVER (ORDER BY value DESC NULLS FIRST) AS rank"
    ).filter(f"rank <= {k}")
    assert collect_sorted(
        topk.top_ranked(skewed, "value", k, "rank")
    ) == collect_sorted(expected)


def test_top_k_groups_break_ties_by_code_point_with_nulls_last(spark):
    df = make_df(
        spark, "key string", [(key,) for key in [None, "😀", "\uff5e", "z", "z"]]
    )
    assert collect_sorted(topk.filter_top_k_groups(df, "key", 2)) == [
        ("z",),
        ("z",),
        ("\uff5e",),
    ]
    assert len(collect_sorted(topk.filter_top_k_groups(df, "key", 4))) == 5


def test_exact_percentiles_match_nearest_rank_method(skewed, either_join):
    df = skewed.dropna()
    values_by_key = defaultdict(list)
    for key, value in collect_sorted(df, "key", "value"):
        values_by_key[key].append(value)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert collect_sorted(
        exact_percentiles(df, "key", "value", percentiles, block_bits=17)
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_versions_do_not_depend_on_the_block_size(spark, block_bits):
    rng = random.Random(2)
    observations = [
        (key, poll, rng.randrange(1000), rng.choice([1] * (1 + 10 * key) + [2, None]))
        for key in range(4)
        for poll in sorted(rng.sample(range(-50, 150), 90))
    ]
    expected = []
    for key, key_rows in groupby(observations, key=lambda row: row[0]):
        value_runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        end_times = [run[0][2] for run in value_runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(value_runs, end_times), 1):
            _, poll, start_time, value = run[0]
            expected.append((key, version, value, len(run), poll, start_time, end_time))
    df = make_df(spark, "key int, poll bigint, moment int, value int", observations)
    assert collect_sorted(
        collapse_into_versions(df, "key", "poll", "moment", ["value"], block_bits)
    ) == sort_rows(expected)


def test_rollups_match_separate_aggregations(skewed):
    total, by_key, by_key_and_value = summaries.compute_rollups(
        skewed, [[], ["key"], ["value", "key"]], F.count("*").alias("n")
    )
    assert collect_sorted(total) == [(4000,)]
    assert collect_sorted(by_key) == collect_sorted(
        summaries.value_counts(skewed, ["key"], "n")
    )
    assert collect_sorted(by_key_and_value) == collect_sorted(
        summaries.value_counts(skewed, ["key", "value"], "n")
    )


def test_category_share_is_relative_to_retained_categories(spark):
    df = make_df(
        spark, "kind string", [(kind,) for kind in ["a", "a", "a", "c", "b", None]]
    )
    assert collect_sorted(summaries.category_share(df, "kind")) == [
        ("a", 3, 0.6),
        ("b", 1, 0.2),
        ("c", 1, 0.2),
    ]
    assert collect_sorted(summaries.category_share(df, "kind", 2)) == [
        ("a", 3, 0.75),
        ("b", 1, 0.25),
    ]


def test_search_uses_regex_by_default(spark):
    df = make_df(
        spark,
        "name string",
        [("ABC",), ("a.c\\E",), ("CAFÉ",), ("cafe\u0301",), (None,)],
    )
    assert collect_sorted(filters.search(df, ["name"], "a.c|café")) == [
        ("ABC",),
        ("CAFÉ",),
        ("a.c\\E",),
    ]
    assert collect_sorted(filters.search(df, ["name"], "A.C\\E", regex=False)) == [
        ("a.c\\E",)
    ]
    assert filters.search(df, ["name"], "").count() == 5
    with pytest.raises(Exception, match="INVALID_PARAMETER_VALUE.PATTERN"):
        filters.search(df, ["name"], "(").collect()


def test_checks_treat_empty_strings_as_values_and_nulls_as_distinct(spark):
    df = make_df(
        spark,
        "name string, n int",
        [("", 1), ("", None), ("a", None), ("A", 2), (None, 3), (None, 4)],
    )
    assert collect_sorted(checks.count_nulls(df, ["name", "n"])) == [
        ("n", 6, 2, False),
        ("name", 6, 2, False),
    ]
    assert collect_sorted(checks.find_duplicate_values(df, "name")) == [("name", "", 2)]
    assert collect_sorted(checks.find_duplicate_values(df, "n")) == []


def test_connected_components_merge_chains_and_stars_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("pollhouse.operators.contraction.CHUNK_BYTES", 16_000)
    chain = [(f"chain{n:05d}", f"chain{n + 1:05d}") for n in range(3000)]
    star = [("star", f"star{n}") for n in range(1500)]
    pairs = [(f"pair{n}", f"pair{n}+") for n in range(50)] * 2
    edges = make_df(
        spark, "src string, dst string", [*chain, *star, *pairs, ("", ""), ("😀", "😀")]
    )
    with settings(
        spark,
        NO_COALESCE_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"},
    ):
        labelled_nodes = connected_components(edges).collect()

    nodes_by_component = defaultdict(list)
    for node, component in labelled_nodes:
        nodes_by_component[component].append(node)
    subgraphs = [chain, star, *([pair] for pair in pairs[:50]), [("",)], [("😀",)]]
    expected = [{node for edge in subgraph for node in edge} for subgraph in subgraphs]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("iterations", [0, 11])
def test_pagerank_matches_brute_force(spark, either_join, iterations):
    rng = random.Random(3)
    nodes = ["hub"] * 30 + [None, ""] + [f"n{number}" for number in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    ranks = bipartite_pagerank(
        make_df(spark, "repo string, actor string", edges), "repo", "actor", iterations
    )
    assert collect_sorted(ranks) == brute_force_pagerank(edges, iterations)
