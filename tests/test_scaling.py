"""Compare each skew-resistant algorithm against its brute-force equivalent."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of
from tests.shops import cleaned_customers, cleaned_lines, line
from tillbook.operators import baskets, leaderboard
from tillbook.scaling import components, intervals, joins, ranks, tiles, windows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("crowded_keys", [2, 100])
def test_skew_left_join_matches_left_join_with_empty_shards(
    spark, monkeypatch, crowded_keys
):
    monkeypatch.setattr(joins, "MAX_CROWDED_KEYS", crowded_keys)
    left_df = spark.createDataFrame(enumerate("aaabcdez"), "n int, key string")
    right_df = spark.createDataFrame(
        [(n, key, n % 2 or None) for n, key in enumerate("a" * 20 + "bbbcccdddey")],
        "id int, key string, detail int",
    )
    expected = left_df.join(right_df, "key", "left").select("n", "key", "detail")
    assert_rows_equal(
        joins.skew_left_join(left_df, right_df, "key", "id", shard_rows=1), expected
    )


@pytest.mark.parametrize("spread_by", ["n", "*"])
def test_skew_left_join_matches_left_join_with_arbitrary_hot_keys(spark, spread_by):
    left_df = spark.createDataFrame(
        enumerate([*"aaabcdez", None] * 20), "n int, key string"
    )
    right_df = spark.createDataFrame(
        [(n, key, n % 2 or None) for n, key in enumerate("a" * 20 + "bbbcccdddey")],
        "id int, key string, detail int",
    )
    actual = joins.skew_left_join(
        left_df, right_df, "key", "id", 1, list("abeyz"), spread_by
    )
    assert_rows_equal(
        actual, left_df.join(right_df, "key", "left").select("n", "key", "detail")
    )


def test_sliced_window_functions_match_native_windows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None] * 4 + list("abcdxyz")
    rows = [
        (rng.choice(groups), n, rng.randint(-3, 3), n if rng.random() < 0.03 else None)
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, turn int, amount int, mark int")
    sliced = windows.slice_groups(df, ["key"], [F.desc("turn")])
    assert (
        sliced.filter("key = 'hot'").select(windows.SLICE_COLUMN).distinct().count()
        >= 4
    )

    actual = windows.apply_window_functions(
        sliced,
        ["key"],
        so_far=windows.running_sum(F.col("amount")),
        total=windows.group_sum(F.col("amount")),
        before=windows.previous_non_null(F.col("mark")),
        after=windows.next_non_null(F.col("mark")),
    )
    ordered_window = Window.partitionBy("key").orderBy(F.desc("turn"))
    expected = df.select(
        "*",
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(Window.partitionBy("key")),
        F.last("mark", True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("mark", True).over(
            ordered_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert_rows_equal(actual.drop(windows.SLICE_COLUMN, windows.ROW), expected)


def test_rank_distinct_values(spark):
    rng = random.Random(2)
    values = [rng.choice([7, rng.randrange(100)]) for _ in range(300)]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    assert_rows_equal(
        ranks.rank_distinct_values(df, [], "value"),
        [
            (v, sum(x < v for x in values), sum(x <= v for x in values), 300)
            for v in set(values)
        ],
    )


@pytest.mark.parametrize("task_edges", [0, 5000, 50_000])
def test_connected_components_of_chain_star_and_cycle(spark, task_edges):
    chain = [(-n, -n - 1) for n in range(20_000)]
    star = [(1000, n) for n in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = spark.createDataFrame([*chain, *star, *cycle, (3000, 3000)], "a int, b int")
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(components.connected_components(edges, task_edges)):
        nodes_by_component[component].add(node)
    expected = [set(range(-20_000, 1)), set(range(1000, 1100)), {2000, 2001, 2002}]
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_min_value_timeline_with_many_overlapping_intervals(spark):
    rng = random.Random(3)
    starts = [(rng.choice("hhhhab"), rng.randrange(200)) for _ in range(150)]
    spans = [
        (key, start, start + rng.choice([1, 2, 5, 60]), n)
        for n, (key, start) in enumerate(starts)
    ]
    df = spark.createDataFrame(spans, "key string, start long, end long, value int")
    expected = [
        (
            key,
            t,
            min(
                (v for k, start, end, v in spans if k == key and start <= t < end),
                default=None,
            ),
        )
        for key, t in {(span[0], t) for span in spans for t in span[1:3]}
    ]
    assert_rows_equal(intervals.build_min_value_timeline(df, "key"), expected)


def test_as_of_join_uses_latest_change_at_or_before_row_time(spark):
    df = spark.createDataFrame(
        [(k, t) for k in "ab" for t in range(100)], "key string, t int"
    )
    changes = spark.createDataFrame(
        [("a", 10, "x"), ("a", 90, "y")], "key string, t int, v string"
    )
    expected = [
        ("a", t, None if t < 10 else "x" if t < 90 else "y") for t in range(100)
    ]
    expected += [("b", t, None) for t in range(100)]
    assert_rows_equal(intervals.as_of_join(df, changes, "key", "t", "v"), expected)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.fixture(scope="module")
def basket_sets():
    """Generate many small baskets, plus more wide baskets than can be handled separately."""
    rng = random.Random(5)
    products = [f"P{n:02d}" for n in range(14)]
    sizes = [rng.randint(1, 3) for _ in range(120)] + [14, 13, 9, 8, 8, 7, 7, 6]
    return [sorted(rng.sample(products, size)) for size in sizes]


def make_basket_lines(spark, basket_sets):
    rows = [
        line(f"O{n}", sku=sku) for n, basket in enumerate(basket_sets) for sku in basket
    ]
    return cleaned_lines(
        spark, [*rows, *rows[:30], line("", sku="P00"), line("O0", sku=None)]
    )


def test_pair_affinity_is_exact_with_wide_baskets(spark, basket_sets):
    actual = baskets.pair_affinity(make_basket_lines(spark, basket_sets), wide_basket=3)
    counts = Counter(pair for basket in basket_sets for pair in combinations(basket, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= 5]
    assert_rows_equal(actual.select("sku_a", "sku_b", "orders_together"), expected)


@pytest.mark.parametrize(
    ("min_orders", "min_support"), [(5, Fraction(0)), (2, Fraction(5, 128))]
)
def test_frequent_bundles_are_exact_with_wide_baskets(
    spark, basket_sets, min_orders, min_support
):
    lines = make_basket_lines(spark, basket_sets)
    counts = Counter(
        bundle
        for basket in basket_sets
        for k in range(2, 15)
        for bundle in combinations(basket, k)
    )
    expected = [
        (bundle, len(bundle), n, n / 128) for bundle, n in counts.items() if n >= 5
    ]
    assert max(size for _, size, _, _ in expected) > 2
    assert_rows_equal(
        baskets.frequent_bundles(lines, min_orders, min_support, wide_basket=3),
        expected,
    )


def test_frequent_bundles_splits_hot_sku_across_tasks(spark, monkeypatch):
    rng = random.Random(2)
    products = [f"P{n:02d}" for n in range(20)]
    basket_sets = [["BAG", *sorted(rng.sample(products, 3))] for _ in range(400)]
    captured_dfs = defaultdict(list)
    original_materialize = baskets.materialize

    def materialize_spy(df, purpose):
        captured_dfs[purpose].append(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    actual = baskets.frequent_bundles(make_basket_lines(spark, basket_sets))
    counts = Counter(
        bundle
        for basket in basket_sets
        for k in (2, 3, 4)
        for bundle in combinations(basket, k)
    )
    expected = [(bundle, n) for bundle, n in counts.items() if n >= 10]
    assert_rows_equal(actual.select("skus", "order_count"), expected)
    hot_paths = captured_dfs["bundle_paths"][0].filter(F.col("skus")[0] == "BAG")
    rows_per_task = [
        n for _, n in rows_of(hot_paths.groupBy(F.spark_partition_id()).count())
    ]
    assert max(rows_per_task) <= sum(rows_per_task) / 3


@pytest.mark.parametrize("days", [1, 5, 8])
def test_daily_top_spenders_are_exact_after_pruning(spark, days):
    rng = random.Random(days)
    dates = [date(2025, 1, 1) + timedelta(rng.randrange(60)) for _ in range(45)]
    sales = [
        (str(rng.randrange(25)), rng.choice(dates), rng.randint(1, 4))
        for _ in range(300)
    ]
    expected = []
    for as_of_date in {day for _, day, _ in sales}:
        spend = Counter()
        for mobile, day, amount in sales:
            if 0 <= (as_of_date - day).days < days:
                spend[mobile] += amount
        top_spenders = sorted(spend.items(), key=lambda item: (-item[1], item[0]))[:3]
        expected += [
            (as_of_date, rank, *item) for rank, item in enumerate(top_spenders, 1)
        ]
    rows = [
        line(mobile=mobile, time=str(day), amount=str(amount))
        for mobile, day, amount in sales
    ]
    lines = cleaned_lines(spark, rows)
    customers = cleaned_customers(spark, [])
    assert_rows_equal(
        leaderboard.daily_top_spenders(lines, customers, days, count=3), expected
    )


def test_each_pair_in_group_is_assigned_to_exactly_one_small_tile(spark):
    members = [(n, "hot" if n < 90 else None if n < 95 else "cold") for n in range(100)]
    df = spark.createDataFrame(members, "member int, team string")
    members_by_tile = defaultdict(list)
    for member, team, tile, side in rows_of(
        tiles.tile(df, "team", "member", slice_rows=10)
    ):
        members_by_tile[team, tile].append((member, side))
    pairs = [
        (a, b)
        for tile_members in members_by_tile.values()
        for (a, side_a), (b, side_b) in combinations(sorted(tile_members), 2)
        if side_a == -side_b
    ]
    assert sorted(pairs) == [
        (a, b) for (a, x), (b, y) in combinations(members, 2) if x == y
    ]
    assert max(map(len, members_by_tile.values())) < 35
