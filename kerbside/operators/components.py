"""Connected components for graphs and for grid cells."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kerbside.operators.joins import lookup
from kerbside.workspace import materialize

# A tile is 2^8 cells on a side, so a task labels at most about 66,000 cells at a time.
TILE_BITS = 8

# Approximate number of edges that a task contracts at a time.
EDGES_PER_PART = 2**20

# A cell's id is row * _ROW_STRIDE + column, which sorts cells in row-major order.
_ROW_STRIDE = 2**32
_NEIGHBOUR_OFFSETS = [
    row * _ROW_STRIDE + column for row in (-1, 0, 1) for column in (-1, 0, 1)
]


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Label each distinct (`cell_y`, `cell_x`) with an `area` that identifies its 8-connected component.

    Tiles that overlap by one cell are labelled in parallel. The graph algorithm only has to merge labels
    that share a cell in the overlaps, so even a very long chain of cells takes few iterations.
    """
    cell_id = (col("cell_y") * _ROW_STRIDE + col("cell_x")).alias("cell")
    tiled = cells.select("cell_y", "cell_x", cell_id)
    for axis in "yx":
        tiles = [
            shiftright(col(f"cell_{axis}") + overlap, TILE_BITS) for overlap in (0, 1)
        ]
        tiled = tiled.withColumn(f"tile_{axis}", explode(array_distinct(array(*tiles))))
    labelled = materialize(
        tiled.groupBy("tile_y", "tile_x")
        .applyInPandas(_label_tile, "cell_y bigint, cell_x bigint, label bigint")
        .groupBy("cell_y", "cell_x")
        .agg(F.min("label").alias("node"), collect_set("label").alias("labels")),
        "tiles",
    )
    roots = connected_components(
        labelled.select("node", explode("labels").alias("other"))
    )
    areas = lookup(labelled, roots, "node", "left")
    return areas.select("cell_y", "cell_x", coalesce("root", "node").alias("area"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the (`node`, `other`) edges to its component's minimum node as `root`, omitting roots.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The small-star step runs union-find on a
    whole partition of the nodes at once, which reduces the number of iterations. That number is logarithmic
    in the component size, and each iteration is materialized to keep the lineage short.

    Edges are partitioned by their larger endpoint, so the root of a huge component does not become a hot key.
    """
    edges = edges.where("node != other").select(
        col("node").cast("bigint"), col("other").cast("bigint")
    )
    stars = materialize(edges.mapInArrow(_contract_batches, edges.schema), "edges")
    num_partitions = max(
        stars.count() // EDGES_PER_PART,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    while not _is_star_forest(stars):
        by_partition = (
            _large_star(stars)
            .withColumn("part", pmod(xxhash64("node"), lit(num_partitions)))
            .groupBy("part")
        )
        stars = materialize(
            by_partition.applyInArrow(_contract_edges, edges.schema), "edges"
        )
    return stars.withColumnRenamed("other", "root").distinct()


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list, and the minimum node in each one's component.

    The resulting star graphs preserve connectivity with one row per node, regardless of the number of edges.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Flood-fill one tile, labelling each component with its minimum cell id."""
    unvisited, labels = set(tile["cell"]), {}
    for seed in sorted(unvisited):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            labels.update(dict.fromkeys(frontier, seed))
            frontier = {
                cell + offset for cell in frontier for offset in _NEIGHBOUR_OFFSETS
            } & unvisited
    return tile[["cell_y", "cell_x"]].assign(label=tile["cell"].map(labels))


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract the edges to star graphs, with each edge directed from its larger to its smaller endpoint."""
    nodes, roots = local_connected_components(
        edges["node"].to_numpy(), edges["other"].to_numpy()
    )
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if that is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    return lookup(edges, min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    neighbours = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return neighbours.where("least < node AND least < greatest").isEmpty()
