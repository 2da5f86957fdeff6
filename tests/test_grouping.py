"""Tests for connected components and affinity groups of items linked by strong rules."""

import random

from affinery.operators.components import connected_components
from affinery.operators.grouping import find_affinity_groups
from affinery.settings import Quality, Thresholds
from tests.support import make_baskets_df, rows


def test_long_path_with_random_node_order_is_one_component(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [*zip(path, path[1:]), (2, 1), (1, 2), (5, 5)]
    edges_df = spark.createDataFrame(edges, ["node", "parent"])
    assert dict(rows(connected_components(edges_df))) == {2: 1} | dict.fromkeys(
        range(101, 140), 100
    )


def test_bidirectional_rules_group_items_transitively(spark, either_join):
    # "niche" implies "hit", but not vice versa; "c" and "x" co-occur too rarely to be linked.
    baskets = [["a", "b"]] * 3 + [["b", "c"]] * 3 + [["x", "y"]] * 4 + [["c", "x"]]
    baskets += [["hit", "niche"]] * 2 + [["hit", f"own {i}"] for i in range(10)]
    baskets_df = make_baskets_df(
        spark, {f"u{i}": items for i, items in enumerate(baskets)}
    )
    assert rows(
        find_affinity_groups(baskets_df, Thresholds(0.05, 0.3), Quality(1.2, 2))
    ) == [
        ("a", 1, "a", 3, 7),
        ("b", 2, "a", 3, 7),
        ("c", 1, "a", 3, 7),
        ("x", 1, "x", 2, 5),
        ("y", 1, "x", 2, 5),
    ]


def test_empty_input_produces_no_groups(spark):
    assert rows(find_affinity_groups(make_baskets_df(spark, {}))) == []
