from __future__ import annotations

import random
from itertools import pairwise

import pytest

from shardshift.llm.components import connected_components
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("block_links", [100_000, 150])
def test_path_star_and_random_graphs_match_reference(spark, block_links):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((900, leaf) for leaf in range(600, 900)),
        *((rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(150)),
    ]
    ignored_edges = [(5000, 5000), (None, 7), (5001, None), *edges[:20]]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges + ignored_edges), block_links
    )
    assert_rows(components_df, find_connected_components(edges).items())


def test_string_node_ids_and_empty_input(spark):
    edges_df = create_df(spark, "a string, b string", [("é", "z"), ("é", "😀")])
    assert_rows(connected_components(edges_df), [("z", "z"), ("é", "z"), ("😀", "z")])
    assert_rows(connected_components(edges_df.limit(0)), [])
