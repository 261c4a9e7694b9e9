import random

import pytest

from hazecast.llm.components import EDGE_SCHEMA, find_component_roots
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_connected_components
from tests.made_up import frame


@pytest.mark.parametrize("links_per_task", [5, 1_000])
def test_finds_roots_with_chain_hub_self_loop_and_duplicate_edges(
    spark, links_per_task
):
    nodes = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:120]),
        (nodes[130], nodes[130]),
    ]
    roots_df = find_component_roots(
        frame(spark, EDGE_SCHEMA, edges * 2), links_per_task
    )
    assert_same_rows(
        roots_df,
        [
            (node, root)
            for node, root in enumerate(reference_connected_components(150, edges))
            if node != root
        ],
    )
