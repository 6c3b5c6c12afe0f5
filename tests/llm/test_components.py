import random

import numpy as np

from playlake.frames import create_small_df
from playlake.llm.components import UnionFind, connected_components
from tests.helpers import to_tuples


def compute_components(spark, edges):
    edges_df = create_small_df(spark, edges, {"node": "bigint", "root": "bigint"})
    return sorted(to_tuples(connected_components(edges_df)))


def test_union_find_links_non_root_nodes_to_component_minimum():
    union_find = UnionFind(np.array([30, 10, 20, 40, 10, 50]))
    union_find.link(np.array([0, 2, 0]), np.array([2, 4, 1]))
    assert union_find.links().to_pydict() == {"node": [20, 30], "root": [10, 10]}


def test_finds_chain_and_star_components_across_tasks(spark, crowd):
    crowd(60)
    chain = random.Random(1).sample(range(-40, 40), 80)
    star = [(1000, leaf) for leaf in range(100, 200)]
    edges = [*zip(chain, chain[1:], strict=False), *star, *star[:5], (7000, 7000)]
    expected = [(node, -40) for node in chain] + [
        (node, 100) for node in [*range(100, 200), 1000]
    ]
    assert compute_components(spark, edges) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_components(spark, []) == []
