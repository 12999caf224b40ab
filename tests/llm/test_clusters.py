import random

import pytest

from tests.llm.corpus import reference_connected_components, table
from tillworks.llm.clusters import find_connected_components


def tangle() -> list[tuple[int, int]]:
    """Build a shuffled chain, a star with a non-minimum hub ID, a self-loop and duplicate edges."""
    chain = random.Random(1).sample(range(-20, 20), 40)
    return [
        *zip(chain, chain[1:]),
        *[(150, n) for n in range(100, 200)],
        (7, 7),
        (300, 301),
    ] * 2


@pytest.mark.parametrize("links", [tangle(), []], ids=["tangle", "empty"])
def test_maps_nodes_to_min_id_in_component(spark, no_broadcasts, links):
    actual = find_connected_components(
        table(spark, links, "a bigint, b bigint")
    ).collect()
    expected = reference_connected_components(
        {node for edge in links for node in edge}, links
    )
    assert sorted(map(tuple, actual)) == sorted(
        x for x in expected.items() if x[0] != x[1]
    )
