"""Test distributed union-find against a pure Python reference implementation."""

import random

import pytest

from affinery.llm.union_find import LINK_SCHEMA, union_find
from tests.llm.support import brute_force_components, table
from tests.support import rows


def random_edges():
    rng = random.Random(3)
    path = rng.sample(range(1000, 2000), 120)
    star = [(-5, node) for node in range(5000, 5500)]
    sparse = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    return [*zip(path, path[1:]), *star, *sparse, *sparse[:9], (7777, 7777)]


@pytest.mark.parametrize(
    "links", [[], random_edges()], ids=["none", "path, star and sparse"]
)
def test_every_node_finds_the_smallest_that_it_reaches(spark, links):
    expected_roots = brute_force_components(
        {node for link in links for node in link}, links
    )
    result_df = union_find(table(spark, links, LINK_SCHEMA))
    assert sorted(rows(result_df)) == sorted(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


def test_converges_when_components_span_multiple_partitions(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr("affinery.llm.union_find.MIN_SHARE_LINKS", 1)
    monkeypatch.setattr("affinery.llm.union_find.CONTRACTION_ROWS", 1)
    test_every_node_finds_the_smallest_that_it_reaches(spark, random_edges())
