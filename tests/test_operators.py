"""Tests comparing the generic operators with brute-force results on inputs with hot keys, duplicates and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    grouping_id,
    spark_partition_id,
    upper,
)

from balcao.functions.periods import Period
from balcao.operators import components, itemsets
from balcao.operators.cube import exact_cube
from balcao.operators.joins import join_null_safe, lookup_join
from balcao.operators.merge import locate
from balcao.operators.ranking import (
    mark_first_row,
    get_most_common_per_key,
    with_running_totals,
)
from balcao.operators.series import fill_missing_days
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    settings,
    collect_sorted_rows,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows: a third are duplicates of one row, a ninth have a null key, and the rest have low-frequency keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 9 != 1 THEN string(id div 4) END AS key"
    return spark.range(9_000, numPartitions=16).selectExpr(
        key_expr, "if(id % 3 = 0, 5, nullif(id % 7, 0)) AS value"
    )


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            collect_sorted_rows(
                df.select("*", spark_partition_id().alias("task")), "task"
            )
        ).values()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_regular_join(spark, skewed, either_scale, how, null_safe):
    entries = [
        {"key": key, "label": label}
        for label, key in enumerate(["hot", "hot", None, "7", "absent"])
    ]
    lookup_df = make_df(spark, entries, {"key": "string", "label": "int"})
    expected_df = (
        join_null_safe(skewed, lookup_df, ["key"], how)
        if null_safe
        else skewed.join(lookup_df, "key", how)
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, null_safe), expected_df
    )


def test_locate_returns_only_partitions_containing_keys(spark, skewed, either_scale):
    keys_df = make_df(
        spark,
        [{"key": key} for key in ("1", "1", "hot", "absent", None)],
        {"key": "string"},
    )
    target_df = skewed.selectExpr(
        "key", "if(key = '1', value + 10, value) AS part"
    ).dropna(subset="part")
    assert sorted(locate(target_df, keys_df, "key", "part")) == [5, 14, 15]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_lookup_join_broadcasts_based_on_measured_size(spark, skewed):
    def get_join_plan(label_length: int) -> str:
        lookup_df = spark.range(100).selectExpr(
            "string(id) AS key", f"repeat('x', {label_length}) AS label"
        )
        return get_query_plan(lookup_join(skewed, lookup_df, ["key"]))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(2_000)


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, large_scale_plans
):
    lookup_df = make_df(
        spark, [{"key": "hot", "label": 1}], {"key": "string", "label": "int"}
    )
    with settings(spark, NO_COALESCING):
        assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) > 3_000
        assert get_max_partition_size(lookup_join(skewed, lookup_df, ["key"])) < 2_400


def test_exactly_one_smallest_row_per_key_is_marked(skewed, either_scale):
    marked_rows = collect_sorted_rows(
        mark_first_row(skewed, ["key"], ["value"], "first"), "key", "value", "first"
    )
    assert [row[:2] for row in marked_rows] == collect_sorted_rows(skewed)
    min_by_key = {}
    for key, value in collect_sorted_rows(skewed):
        min_by_key.setdefault(key, value)
    assert [(key, value) for key, value, is_first in marked_rows if is_first] == list(
        min_by_key.items()
    )


def test_mark_first_row_avoids_partition_skew_on_hot_key(
    spark, skewed, large_scale_plans
):
    with settings(spark, NO_COALESCING):
        assert (
            get_max_partition_size(mark_first_row(skewed, ["key"], ["value"], "first"))
            < 1_000
        )


def test_most_common_combination_with_ties_and_nulls(spark):
    pairs = [
        ("a", "x"),
        ("a", None),
        ("a", None),
        ("b", None),
        ("b", "é"),
        ("b", "z"),
        ("c", ""),
        ("c", None),
    ]
    df = make_df(
        spark,
        ({"code": a, "label": b} for a, b in pairs),
        {"code": "string", "label": "string"},
    )
    most_common_df = get_most_common_per_key(
        df, ["code", "label"], upper("code"), "key"
    )
    assert collect_sorted_rows(most_common_df, "key", "label") == [
        ("A", None),
        ("B", "z"),
        ("C", ""),
    ]


def test_running_totals_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "nullif(least(id % 10, 2), 1) AS grp", "id", "id * 7919 % 101 - 20 AS value"
    )
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("grp")
    sums = {
        "running_v": F.sum("value").over(window.orderBy(*order_by)),
        "group_v": F.sum("value").over(window),
    }
    with settings(spark, NO_COALESCING):
        assert_same_rows(
            with_running_totals(df, ["grp"], order_by, {"v": col("value")}),
            df.withColumns(sums),
        )


def test_fill_missing_days_fills_leading_interior_and_trailing_gaps(spark):
    rows = [
        {"grp": None, "day": "2024-02-28", "n": 5},
        {"grp": None, "day": "2024-03-01", "n": 7},
    ]
    series_df = make_df(spark, rows, {"grp": "string", "day": "date", "n": "int"})
    filled_df = fill_missing_days(
        series_df, ["grp"], "day", "n", Period(date(2024, 2, 27), date(2024, 3, 2))
    )
    assert [n for _, _, n in collect_sorted_rows(filled_df)] == [0, 5, 0, 7, 0]


def test_exact_cube_matches_builtin_cube(spark):
    df = spark.range(2_000).selectExpr(
        *(
            f"nullif(string(id % {cardinality}), '0') AS {name}"
            for name, cardinality in (("a", 3), ("b", 4), ("c", 5))
        ),
        "id AS amount",
        "string(nullif(id div 7, 3)) AS x",
        "string(if(id % 2 = 0, 0, id % 97)) AS y",
    )
    expected_df = df.cube("a", "b", "c").agg(
        grouping_id().alias("level"),
        F.sum("amount"),
        count_distinct("x"),
        count_distinct("y"),
    )
    cube_df = exact_cube(
        df, ["a", "b", "c"], "level", ["amount"], {"xs": "x", "ys": "y"}
    )
    assert collect_sorted_rows(
        cube_df, "a", "b", "c", "level", "amount", "xs", "ys"
    ) == collect_sorted_rows(expected_df)


def find_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_with_long_chains_hubs_and_random_edges(
    spark, either_scale, monkeypatch
):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1_000, 1_500), 500)
    edges = [(n, n + 1) for n in range(500)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    )
    edges += [(2_300, leaf) for leaf in range(2_000, 2_600)] + [(9, 9), (7_000, 7_000)]
    edges += [
        (rng.randrange(3_000, 4_000), rng.randrange(3_000, 4_000)) for _ in range(550)
    ]
    large_star_calls = []
    large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda df: large_star_calls.append(1) or large_star(df),
    )
    edges_df = make_df(
        spark,
        [{"node": a, "parent": b} for a, b in edges],
        {"node": "int", "parent": "int"},
    )
    assert collect_sorted_rows(
        components.connected_components(edges_df)
    ) == find_component_roots(edges)
    assert len(large_star_calls) <= 12


@pytest.fixture(scope="module")
def baskets() -> dict[int, set[int]]:
    """Return many small baskets, several large ones (three identical), and one containing every item."""
    rng = random.Random(5)
    small_baskets = [
        {int(rng.paretovariate(0.7)) % 60 for _ in range(rng.randint(1, 6))}
        for _ in range(300)
    ]
    large_baskets = [set(rng.sample(range(80), rng.randint(9, 25))) for _ in range(10)]
    return dict(
        enumerate(
            [*small_baskets, *large_baskets, *[set(range(80, 92))] * 3, set(range(100))]
        )
    )


def make_basket_items_df(spark, baskets):
    rows = [
        {"basket": basket, "item": item}
        for basket, items in baskets.items()
        for item in items
    ]
    basket_items_df = make_df(spark, rows, {"basket": "int", "item": "int"})
    return basket_items_df.withColumn("flag", expr("(basket + item) % 4 > 0"))


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 500), (3, 8), (1, 8), (5, 4)]
)
def test_pair_counts_are_exact_regardless_of_block_size(
    spark, baskets, min_baskets, block_size
):
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )
    assert (
        collect_sorted_rows(
            itemsets.find_frequent_pairs(
                make_basket_items_df(spark, baskets), min_baskets, block_size
            )
        )
        == expected
    )


def test_oversized_basket_counts_toward_support_without_pair_explosion(spark):
    """Every result pair needs the oversized basket to reach a support of 3, but enumerating its five billion pairs would take hours."""
    items_df = spark.range(100_000)
    two_item_baskets_df = items_df.selectExpr(
        "explode(array(id div 2 * 2, id div 2 * 2 + 1)) AS basket", "id AS item"
    )
    pairs_df = itemsets.find_frequent_pairs(
        two_item_baskets_df.union(items_df.selectExpr("-1", "id")), 3
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(col("b") - col("a"), "baskets").count()
    ) == [(1, 3, 50_000)]


def test_frequent_itemsets_are_exact(spark, baskets):
    baskets = {basket: items for basket, items in baskets.items() if len(items) < 100}
    support_counts = Counter()
    flagged_counts = Counter()
    for basket, items in baskets.items():
        for subset in (
            subset for size in (2, 3, 4) for subset in combinations(sorted(items), size)
        ):
            support_counts[subset] += 1
            flagged_counts[subset] += all((basket + item) % 4 for item in subset)
    expected = sorted(
        (list(subset), n, flagged_counts[subset])
        for subset, n in support_counts.items()
        if n >= 3
    )
    assert {len(subset) for subset, _, _ in expected} == {2, 3, 4}
    assert (
        collect_sorted_rows(
            itemsets.find_frequent_itemsets(make_basket_items_df(spark, baskets), 3, 4)
        )
        == expected
    )
