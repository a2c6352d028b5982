"""Tests for connected components, both in a single pass and on graphs too large for one task."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from pixelkin.operators.graph import EDGES_PER_TASK, connected_components
from tests.brute_force import components
from tests.support import assert_same_rows, make_df

EDGE_SCHEMA = "node_a bigint, node_b bigint"


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 200])
def test_connected_components_match_reference(spark, edges_per_task):
    rng = random.Random(0)
    sorted_chain = pairwise(range(-500, 0))
    shuffled_chain = pairwise(rng.sample(range(1000), 1000))
    star_edges = [(2**62, leaf) for leaf in range(1000, 1600)]
    sparse_edges = [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ]
    edges = [
        *sorted_chain,
        *shuffled_chain,
        *star_edges,
        *sparse_edges,
        *sparse_edges[:20],
        (9000, 9000),
    ]
    rng.shuffle(edges)
    assert_same_rows(
        connected_components(make_df(spark, edges, EDGE_SCHEMA), edges_per_task),
        components(edges).items(),
    )
