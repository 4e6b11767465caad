from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.keys import consecutive_keys, interleaved_keys
from starloom.operators.ordering import BLOCK_ROWS, with_row_number, with_lag, with_rank
from starloom.sources.scratch import materialize
from tests.tables import assert_same_rows, get_executed_plan, tuples

pytestmark = pytest.mark.usefixtures("spread_out")


def make_basket_items_df(spark, baskets):
    rows = [
        (f"b{n}", f"i{item:04}") for n, basket in enumerate(baskets) for item in basket
    ]
    return materialize(spark.createDataFrame(rows, "basket string, item string"))


def count_subsets(baskets, size):
    return Counter(
        s
        for basket in baskets
        for s in combinations(sorted(f"i{i:04}" for i in basket), size)
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.shuffle.partitions": 40,
        }
    )
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    hot_key_df = joined_df.where("`max(count)` > 1")
    assert [row[2] for row in hot_key_df.collect()] == [100_000]
    assert "skew=true" in get_executed_plan(hot_key_df)


@pytest.mark.parametrize("scheme", [interleaved_keys, consecutive_keys])
def test_keys_are_unique_and_independent_of_partitioning(spark, scheme):
    def generate_keys(num_partitions):
        df = (
            spark.range(20_000)
            .selectExpr("nullif(string(id), '7') AS name")
            .repartition(num_partitions)
        )
        return dict(tuples(scheme(df, ["name"], "key", 2**40)))

    baseline_keys = generate_keys(1)
    assert (
        len(set(baseline_keys.values())) == 20_000
        and min(baseline_keys.values()) > 2**40
    )
    assert generate_keys(7) == baseline_keys


def test_blockwise_windows_match_native_window_functions(spark):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, 0, id % 11) AS team",
        "hash(id) % 3 AS day",
        f"(id - 40) * {BLOCK_ROWS // 70} AS serial",
    )
    team_window = Window.partitionBy("team")
    expected_row_number = df.withColumn(
        "n", F.row_number().over(team_window.orderBy("serial"))
    )
    assert_same_rows(
        with_row_number(df, "team", "serial", "n").select(expected_row_number.columns),
        expected_row_number,
    )
    expected_lag = df.withColumn(
        "n", F.lag("serial").over(team_window.orderBy("day", "serial"))
    )
    actual_lag = with_lag(df, "team", "day", "serial", F.col("serial"), "n")
    assert_same_rows(actual_lag.select(expected_lag.columns), expected_lag)
    expected_rank = df.withColumn("n", F.rank().over(Window.orderBy(F.desc("team"))))
    assert_same_rows(with_rank(df, F.col("team"), "n"), expected_rank)


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(500, 900)),
        (1000, 1000),
    ]
    components = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        components,
        [(n, 0) for n in chain] + [(n, 500) for n in (*range(500, 900), 999)],
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(3, 100), (3, 4), (1, 4), (5, 1)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, block_items):
    rng = Random(2)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 12, 30])) for _ in range(40)
    ]
    expected = [
        (*pair, n) for pair, n in count_subsets(baskets, 2).items() if n >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(
            make_basket_items_df(spark, baskets), min_baskets, block_items
        ),
        expected,
    )


def test_frequent_pairs_counts_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets = spark.range(400_000).selectExpr(
        "string(id % 2) AS basket", "printf('i%04d', id DIV 2) AS item"
    )
    basket_items = large_baskets.union(make_basket_items_df(spark, [[1, 2, 3]]))
    assert_same_rows(
        find_frequent_pairs(basket_items, 3),
        [(*pair, 3) for pair in count_subsets([[1, 2, 3]], 2)],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(3)
    baskets = [rng.sample(range(14), rng.randrange(1, 8)) for _ in range(40)] + [
        range(20, 26)
    ] * 4
    counts = sum((count_subsets(baskets, size) for size in range(2, 8)), Counter())
    expected = [(list(items), n) for items, n in counts.items() if n >= 4]
    assert_same_rows(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 4), expected
    )


@pytest.mark.parametrize("other_type", ["bigint", "double", "decimal(9, 2)"])
def test_lookup_matches_keys_of_different_types(spark, other_type):
    df, lookup_df = (
        spark.range(5).select(F.col("id").cast(key_type))
        for key_type in ("int", other_type)
    )
    assert lookup(df, lookup_df, "id", "inner").count() == 5
