import random

from gaugeworks.llm.components import connected_components
from gaugeworks.workspace import create_local_df


def compute_components(spark, edges):
    return dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )


def test_finds_components_of_shuffled_chain_and_large_star(spark):
    chain_nodes = random.Random(1).sample(range(-50, 50), 100)
    star_edges = [(5000, leaf) for leaf in range(1000, 3000)]
    components = compute_components(
        spark,
        [
            *zip(chain_nodes, chain_nodes[1:]),
            *star_edges,
            *star_edges[:5],
            (7000, 7000),
        ],
    )
    assert components == dict.fromkeys(range(-49, 50), -50) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, []) == {}
