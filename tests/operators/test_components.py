import random
from itertools import pairwise, product

from kerbside.operators import components
from kerbside.operators.components import label_connected_cells, connected_components


def test_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 164), 64)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(300, 400)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 164), 100) | dict.fromkeys(
        [*range(301, 400), 500], 300
    ) | {9: 8}


def test_path_spanning_many_partitions_converges_over_multiple_passes(
    spark, monkeypatch, configure, nothing_broadcast
):
    monkeypatch.setattr(components, "EDGES_PER_PART", 10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    path = random.Random(3).sample(range(-150, 150), 300)
    roots_df = connected_components(
        spark.createDataFrame(sorted(pairwise(path)), "node bigint, other bigint")
    )
    assert sorted(roots_df.collect()) == [(node, -150) for node in range(-149, 150)]


def test_connected_cells_match_flood_fill_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(components, "TILE_BITS", 3)
    cells = random.Random(2).sample(list(product(range(-20, 20), repeat=2)), 600)
    unvisited, expected = set(cells), set()
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbours = unvisited & set(
                product(range(y - 1, y + 2), range(x - 1, x + 2))
            )
            unvisited -= neighbours
            component += neighbours
        expected.add(frozenset(component))

    cells_by_component = {}
    for y, x, component in label_connected_cells(
        spark.createDataFrame(cells, "cell_y bigint, cell_x bigint")
    ).collect():
        cells_by_component.setdefault(component, []).append((y, x))
    assert set(map(frozenset, cells_by_component.values())) == expected
    assert sum(map(len, cells_by_component.values())) == len(cells)
