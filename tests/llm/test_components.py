import random
from itertools import pairwise

import pytest

from flightmart.llm.components import connected_components
from tests.llm.corpus import collect_by_id
from tests.llm.graphs import find_connected_components


@pytest.mark.parametrize("links_per_task", [1 << 20, 30])
def test_finds_components_of_shuffled_path_star_and_cycle(spark, links_per_task):
    path_nodes = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *pairwise(path_nodes),
        *((999, leaf) for leaf in range(100, 160)),
        (70, 71),
        (71, 72),
        (72, 70),
        (71, 70),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (500, 500)], "left long, right long"
    ).coalesce(2)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        collect_by_id(connected_components(edges_df, links_per_task), "component")
        == expected
    )
