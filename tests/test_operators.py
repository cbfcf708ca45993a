"""Tests comparing the generic operators with brute-force results, with and without hot keys."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from signupsieve.operators.components import connected_components
from signupsieve.operators.hot_keys import HotKeys, skew_aware_join
from signupsieve.operators.key_filter import KeyFilter
from signupsieve.operators.order_statistics import exact_medians, smallest_n_per_key
from signupsieve.operators.repeats import deduplicate_best_effort
from signupsieve.operators.windows import with_group_totals, with_running_totals
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_fraction,
    get_physical_plan,
    session_settings,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null and the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 9000, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return make_df(spark, key=[7, 7, 8, None, -1], value=["a", "b", "c", "d", "e"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(as_on_a_cluster, skewed, lookup, how):
    assert_same_rows(
        skew_aware_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_skew_aware_join_distributes_hot_and_null_keys(
    spark, as_on_a_cluster, skewed, lookup
):
    with session_settings(spark, NO_COALESCE_CONF):
        assert largest_partition_fraction(skewed.join(lookup, "key", "left")) > 0.5
        assert largest_partition_fraction(skew_aware_join(skewed, lookup, "key")) < 0.12


def test_skew_aware_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="copies"):
        skew_aware_join(skewed, lookup, "key", "full")


def test_only_high_frequency_keys_are_hot(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS uneven", "id % 100 AS even"
    )
    hot_keys = HotKeys.find(df, "uneven", "even", ("uneven", "even"))
    assert df.filter(hot_keys.is_hot("uneven")).count() == 30_000
    assert not hot_keys.any_on("even") and not hot_keys.any_on(("uneven", "even"))


@pytest.mark.parametrize("max_keys", [3, 4])
def test_key_filter_is_broadcast_only_within_max_keys(
    as_on_a_cluster, skewed, lookup, capsys, max_keys
):
    filtered_df = KeyFilter(lookup, xxhash64("key"), max_keys).narrow(
        skewed, xxhash64("key")
    )
    assert filtered_df.count() == 6001
    assert ("BroadcastExchange" in get_physical_plan(filtered_df, capsys)) == (
        max_keys == 4
    )


def test_best_effort_deduplication_preserves_distinct_rows_without_shuffle(
    skewed, capsys
):
    deduplicated_df = deduplicate_best_effort(skewed)
    assert_same_rows(deduplicated_df.distinct(), skewed.distinct())
    assert deduplicated_df.count() == 3000 + 2 * 32
    assert "Exchange" not in get_physical_plan(deduplicated_df, capsys)


def test_group_totals_match_window_aggregation_without_skew(spark, as_on_a_cluster):
    key_expr = "IF(id % 3 = 0, -1, id DIV 5) AS key"
    df = spark.range(0, 9000, numPartitions=32).selectExpr(key_expr, "id")
    aggregates = {"size": count("*"), "last": F.max("id")}
    window = Window.partitionBy("key")
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = with_group_totals(
            df, ("key",), aggregates, hot=HotKeys.find(df, "key")
        )
        assert_same_rows(
            result_df,
            df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            ),
        )
        assert largest_partition_fraction(result_df) < 0.1


def compute_running_totals(df, stretch):
    hot_keys = HotKeys.find(df, "key")
    return with_running_totals(
        df, ("key",), "at", ["amount"], hot=hot_keys, stretch=stretch
    )


def test_running_totals_include_ties_and_span_range_buckets(spark, as_on_a_cluster):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.randint(-50, 50), rng.randint(-3, 9))
        for _ in range(400)
    ]
    keys, positions, amounts = zip(*rows)
    expected_totals = [
        sum(n for k, p, n in rows if k == key and p <= position)
        for key, position, _ in rows
    ]
    assert_same_rows(
        compute_running_totals(
            make_df(spark, key=keys, at=positions, amount=amounts), stretch=7
        ),
        make_df(spark, key=keys, at=positions, amount=expected_totals),
    )


@pytest.mark.parametrize("position, stretch", [("id", 10), ("0L", 10), ("id", 10**5)])
def test_running_totals_distribute_single_key_across_partitions(
    spark, as_on_a_cluster, position, stretch
):
    df = spark.range(0, 9000, numPartitions=32).selectExpr(
        "id DIV 9000 AS key", f"{position} AS at", "1 AS amount"
    )
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.files.minPartitionNum": "32"}
    ):
        totals = compute_running_totals(df, stretch)
        assert largest_partition_fraction(totals.filter("amount > 0")) < 0.2
        expected = list(range(1, 9001)) if position == "id" else [9000] * 9000
        assert sorted(row.amount for row in totals.collect()) == expected


def test_smallest_n_per_key_limits_each_partition_before_shuffle(spark, capsys):
    df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id % 2 AS key", "id DIV 4 AS value"
    )
    smallest_df = smallest_n_per_key(df, "key", col("value"), 3, "first")
    assert dict(smallest_df.collect()) == {0: [0, 0, 1], 1: [0, 0, 1]}
    assert "row_number(), 3, Partial" in get_physical_plan(smallest_df, capsys)


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-20, 20) for _ in range(size)] for size in (1, 2, 3, 10, 201)
    }
    keys, values = zip(*((key, value) for key in groups for value in groups[key]))
    df = make_df(spark, key=keys, value=values)
    medians = exact_medians(df, df.groupBy("key").count(), "value", stretch=6)
    assert dict(medians.collect()) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize("max_remainder", [10, 10_000])
def test_connected_components_of_chain_star_and_pairs(
    spark, as_on_a_cluster, max_remainder
):
    nodes = random.Random(3).sample(range(-10_000, 10_000), 400)
    chain = nodes[:200]
    star = nodes[200:300]
    pairs = list(zip(nodes[300::2], nodes[301::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]
    a, b = zip(*edges)
    members = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, a=a, b=b), max_remainder
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
