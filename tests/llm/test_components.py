"""Test blockwise connected components against a reference that merges sets one edge at a time."""

import random

import pytest

from starplate.llm.components import merge_components
from starplate.llm.working import stored
from tests.rows import table


@pytest.mark.parametrize("block", [400, 10_000])
def test_finds_components_for_chains_stars_and_isolated_nodes(spark, block):
    rng = random.Random(8)
    edges = [(n, n + 1) for n in range(500)] + [(600, n) for n in range(600, 1000)]
    edges += [
        (rng.randrange(1000, 2000), rng.randrange(1000, 2000)) for _ in range(450)
    ]
    rng.shuffle(edges)
    expected_components = {node: frozenset([node]) for node in range(2000)}
    for a, b in edges:
        expected_components |= dict.fromkeys(
            merged := expected_components[a] | expected_components[b], merged
        )

    nodes_df = spark.range(2000).selectExpr("id", "id AS component")
    components_df = merge_components(
        nodes_df,
        table(spark, edges, a="bigint", b="bigint").repartition(6),
        stored,
        block,
    )
    members = components_df.groupBy("component").agg({"id": "collect_list"}).collect()
    assert {frozenset(ids) for _, ids in members} == set(expected_components.values())
